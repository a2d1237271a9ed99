"""Declared schemas of the flat sales table and the warehouse tables.

The flat table is the 50 declared columns of a sales export, in their declared
order (CSV fields bind to them by position), plus ``source_file``, the export
file a row came from.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 1)

# The 50 declared flat columns, in declared order, with their Spark types.
FLAT_DECLARED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", MONEY),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.DateType()),
    ("sale_customer_id", T.LongType()),
    ("sale_seller_id", T.LongType()),
    ("sale_product_id", T.LongType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", MONEY),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", MONEY),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", RATING),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.DateType()),
    ("product_expiry_date", T.DateType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

FLAT_COLUMNS = [name for name, _ in FLAT_DECLARED_COLUMNS] + ["source_file"]

FLAT_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in FLAT_DECLARED_COLUMNS]
    + [T.StructField("source_file", T.StringType(), True)]
)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DIM_PET_BREED = _struct([("pet_breed_id", T.IntegerType()), ("breed_name", T.StringType())])
DIM_PET_CATEGORY = _struct([("pet_category_id", T.IntegerType()), ("category_name", T.StringType())])
DIM_CUSTOMER = _struct([
    ("customer_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("age", T.IntegerType()), ("email", T.StringType()), ("country", T.StringType()),
    ("postal_code", T.StringType()), ("pet_type", T.StringType()), ("pet_name", T.StringType()),
    ("pet_breed_id", T.IntegerType()),
])
DIM_SELLER = _struct([
    ("seller_id", T.LongType()), ("first_name", T.StringType()), ("last_name", T.StringType()),
    ("email", T.StringType()), ("country", T.StringType()), ("postal_code", T.StringType()),
])
DIM_SUPPLIER = _struct([
    ("supplier_id", T.IntegerType()), ("name", T.StringType()), ("contact", T.StringType()),
    ("email", T.StringType()), ("phone", T.StringType()), ("address", T.StringType()),
    ("city", T.StringType()), ("country", T.StringType()),
])
DIM_STORE = _struct([
    ("store_id", T.IntegerType()), ("name", T.StringType()), ("address", T.StringType()),
    ("city", T.StringType()), ("state", T.StringType()), ("country", T.StringType()),
    ("phone", T.StringType()), ("email", T.StringType()),
])
DIM_PRODUCT = _struct([
    ("product_id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
    ("price", MONEY), ("quantity", T.IntegerType()), ("weight", MONEY), ("color", T.StringType()),
    ("size", T.StringType()), ("brand", T.StringType()), ("material", T.StringType()),
    ("description", T.StringType()), ("rating", RATING), ("reviews", T.IntegerType()),
    ("release_date", T.DateType()), ("expiry_date", T.DateType()), ("pet_category_id", T.IntegerType()),
])
DIM_DATE = _struct([
    ("date_id", T.IntegerType()), ("full_date", T.DateType()), ("day", T.IntegerType()),
    ("month", T.IntegerType()), ("year", T.IntegerType()), ("quarter", T.IntegerType()),
])
FACT_SALES = _struct([
    ("sale_id", T.LongType()), ("customer_id", T.LongType()), ("seller_id", T.LongType()),
    ("product_id", T.LongType()), ("store_id", T.IntegerType()), ("supplier_id", T.IntegerType()),
    ("date_id", T.IntegerType()), ("sale_quantity", T.IntegerType()), ("sale_total_price", MONEY),
])

# Fact columns that describe a sale; two fact rows equal on these are the same sale content.
FACT_CONTENT_COLUMNS = [f.name for f in FACT_SALES.fields if f.name != "sale_id"]

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_pet_breed": DIM_PET_BREED,
    "dim_customer": DIM_CUSTOMER,
    "dim_seller": DIM_SELLER,
    "dim_supplier": DIM_SUPPLIER,
    "dim_store": DIM_STORE,
    "dim_pet_category": DIM_PET_CATEGORY,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

# Parents before children: a table is loaded only after every table it refers to.
LOAD_ORDER = [
    "dim_pet_breed", "dim_customer", "dim_seller", "dim_supplier", "dim_store",
    "dim_pet_category", "dim_product", "dim_date", "fact_sales",
]


def spark_type_for_declared(data_type: str) -> T.DataType:
    """Map a declared column type (varchar, text, integer, bigint, date, numeric(p,s))."""
    t = data_type.strip().lower()
    if t.startswith("varchar") or t == "text":
        return T.StringType()
    if t == "integer":
        return T.IntegerType()
    if t == "bigint":
        return T.LongType()
    if t == "date":
        return T.DateType()
    if t.startswith("numeric"):
        p, s = t[t.index("(") + 1:t.index(")")].split(",")
        return T.DecimalType(int(p), int(s))
    raise ValueError(f"unknown declared type: {data_type}")
