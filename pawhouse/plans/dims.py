"""The eight warehouse dimensions built from a flat sales frame.

Natural-id dimensions (customer, seller, product) keep the attributes of the
first flat row of each id, first by (source_file, id); the keep-first is a
``row_number() = 1`` that Spark limits per map task before the shuffle, so a
hot id costs one shuffled row per task. Name dimensions (breed, category,
store, supplier) are numbered 1..n in key order by the distributed dense-id
operator; NULL key parts sort first and strings compare by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawhouse.functions.calendar import calendar_parts
from pawhouse.operators.dense_ids import dense_ids
from pawhouse.operators.keep_first import keep_first

# First flat row of a key: rows are ordered by export file, then row number.
FIRST_ROW_ORDER = ["source_file", "id"]

CUSTOMER_ATTRIBUTES = [
    ("customer_first_name", "first_name"), ("customer_last_name", "last_name"), ("customer_age", "age"),
    ("customer_email", "email"), ("customer_country", "country"), ("customer_postal_code", "postal_code"),
    ("customer_pet_type", "pet_type"), ("customer_pet_name", "pet_name"),
]
SELLER_ATTRIBUTES = [
    ("seller_first_name", "first_name"), ("seller_last_name", "last_name"), ("seller_email", "email"),
    ("seller_country", "country"), ("seller_postal_code", "postal_code"),
]
PRODUCT_ATTRIBUTES = [
    ("product_name", "name"), ("product_category", "category"), ("product_price", "price"),
    ("product_quantity", "quantity"), ("product_weight", "weight"), ("product_color", "color"),
    ("product_size", "size"), ("product_brand", "brand"), ("product_material", "material"),
    ("product_description", "description"), ("product_rating", "rating"), ("product_reviews", "reviews"),
    ("product_release_date", "release_date"), ("product_expiry_date", "expiry_date"),
]
SUPPLIER_KEY = [("supplier_name", "name"), ("supplier_contact", "contact")]
SUPPLIER_ATTRIBUTES = [
    ("supplier_email", "email"), ("supplier_phone", "phone"), ("supplier_address", "address"),
    ("supplier_city", "city"), ("supplier_country", "country"),
]
STORE_KEY = [("store_name", "name"), ("store_city", "city"), ("store_state", "state")]
STORE_ATTRIBUTES = [
    ("store_location", "address"), ("store_country", "country"), ("store_phone", "phone"), ("store_email", "email"),
]
STORE_COLUMNS = ["store_id", "name", "address", "city", "state", "country", "phone", "email"]
SUPPLIER_COLUMNS = ["supplier_id", "name", "contact", "email", "phone", "address", "city", "country"]


def _renamed(pairs: list[tuple[str, str]]) -> list[Column]:
    return [F.col(src).alias(dst) for src, dst in pairs]


def name_dimension(flat: DataFrame, source_col: str, name_col: str, id_col: str) -> DataFrame:
    """Distinct non-null texts of ``source_col`` numbered 1..n in code-point order."""
    names = flat.select(F.col(source_col).alias(name_col)).filter(F.col(name_col).isNotNull()).distinct()
    return dense_ids(names, [F.col(name_col)], id_col, id_type="int").select(id_col, name_col)


def dim_pet_breed(flat: DataFrame) -> DataFrame:
    """pet_breed_id, breed_name: every distinct non-null breed text, exact, numbered in name order."""
    return name_dimension(flat, "customer_pet_breed", "breed_name", "pet_breed_id")


def dim_pet_category(flat: DataFrame) -> DataFrame:
    """pet_category_id, category_name: every distinct non-null pet category, numbered in name order."""
    return name_dimension(flat, "pet_category", "category_name", "pet_category_id")


def first_rows(flat: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The first flat row of every non-null ``key``, restricted to ``columns``."""
    needed = list(dict.fromkeys([key, "source_file", "id", *columns]))
    return keep_first(flat.select(*needed).filter(F.col(key).isNotNull()), [key], FIRST_ROW_ORDER)


def customers_with_breed_text(flat: DataFrame) -> DataFrame:
    """One row per customer id with its first-row attributes and its breed text (not yet an id)."""
    src = [s for s, _ in CUSTOMER_ATTRIBUTES] + ["customer_pet_breed"]
    return first_rows(flat, "sale_customer_id", src).select(
        F.col("sale_customer_id").alias("customer_id"), *_renamed(CUSTOMER_ATTRIBUTES),
        F.col("customer_pet_breed").alias("breed_name"),
    )


def attach_name_id(df: DataFrame, names: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Replace the text column ``name_col`` by the id that ``names`` gives it (NULL text gives NULL)."""
    return df.join(names.select(name_col, id_col), name_col, "left").drop(name_col)


def dim_customer(flat: DataFrame, breeds: DataFrame | None = None) -> DataFrame:
    """One row per non-null customer id: attributes of its first row, breed as a dimension id."""
    breeds = breeds if breeds is not None else dim_pet_breed(flat)
    out = attach_name_id(customers_with_breed_text(flat), breeds, "breed_name", "pet_breed_id")
    return out.select("customer_id", *[d for _, d in CUSTOMER_ATTRIBUTES], "pet_breed_id")


def dim_seller(flat: DataFrame) -> DataFrame:
    """One row per non-null seller id with the attributes of its first row."""
    return first_rows(flat, "sale_seller_id", [s for s, _ in SELLER_ATTRIBUTES]).select(
        F.col("sale_seller_id").alias("seller_id"), *_renamed(SELLER_ATTRIBUTES)
    )


def products_with_category_text(flat: DataFrame) -> DataFrame:
    """One row per product id with its first-row attributes and its pet category text."""
    src = [s for s, _ in PRODUCT_ATTRIBUTES] + ["pet_category"]
    return first_rows(flat, "sale_product_id", src).select(
        F.col("sale_product_id").alias("product_id"), *_renamed(PRODUCT_ATTRIBUTES),
        F.col("pet_category").alias("category_name"),
    )


def dim_product(flat: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """One row per non-null product id: attributes of its first row, pet category as a dimension id."""
    categories = categories if categories is not None else dim_pet_category(flat)
    out = attach_name_id(products_with_category_text(flat), categories, "category_name", "pet_category_id")
    return out.select("product_id", *[d for _, d in PRODUCT_ATTRIBUTES], "pet_category_id")


def keyed_first_rows(flat: DataFrame, key: list[tuple[str, str]], attributes: list[tuple[str, str]],
                     required: str) -> DataFrame:
    """One row per distinct natural key (NULL parts are values) with the attributes of its first row."""
    key_src = [s for s, _ in key]
    cols = key_src + [s for s, _ in attributes]
    rows = flat.select(*cols, "source_file", "id").filter(F.col(required).isNotNull())
    return keep_first(rows, key_src, FIRST_ROW_ORDER).select(*_renamed(key), *_renamed(attributes))


def store_rows(flat: DataFrame) -> DataFrame:
    """One row per store key (name, city, state) with its first-row attributes, no id yet."""
    return keyed_first_rows(flat, STORE_KEY, STORE_ATTRIBUTES, "store_name")


def supplier_rows(flat: DataFrame) -> DataFrame:
    """One row per supplier key (name, contact) with its first-row attributes, no id yet."""
    return keyed_first_rows(flat, SUPPLIER_KEY, SUPPLIER_ATTRIBUTES, "supplier_name")


def dim_store(flat: DataFrame) -> DataFrame:
    """One row per store (name, city, state), first-row attributes, ids 1..n in key order, NULL first."""
    rows = store_rows(flat)
    return dense_ids(rows, [F.col("name"), F.col("city"), F.col("state")], "store_id", id_type="int").select(
        *STORE_COLUMNS
    )


def dim_supplier(flat: DataFrame) -> DataFrame:
    """One row per supplier (name, contact), first-row attributes, ids 1..n in key order, NULL first."""
    rows = supplier_rows(flat)
    return dense_ids(rows, [F.col("name"), F.col("contact")], "supplier_id", id_type="int").select(
        *SUPPLIER_COLUMNS
    )


def dim_date(flat: DataFrame) -> DataFrame:
    """One row per distinct non-null sale day with its yyyymmdd key and calendar parts."""
    days = flat.select("sale_date").filter(F.col("sale_date").isNotNull()).distinct()
    return days.select(*calendar_parts(F.col("sale_date")))


def _variants(flat: DataFrame, pairs: list[tuple[str, str]], required: str, id_col: str,
              columns: list[str]) -> DataFrame:
    """Every distinct combination of the columns, numbered in name order (then the other columns)."""
    rows = flat.filter(F.col(required).isNotNull()).select(*_renamed(pairs)).distinct()
    order = [F.col(d) for _, d in pairs]
    return dense_ids(rows, order, id_col, id_type="int").select(*columns)


def dim_store_variants(flat: DataFrame) -> DataFrame:
    """Store rows as distinct combinations of all seven store columns: a key may repeat."""
    pairs = [("store_name", "name"), ("store_location", "address"), ("store_city", "city"),
             ("store_state", "state"), ("store_country", "country"), ("store_phone", "phone"),
             ("store_email", "email")]
    return _variants(flat, pairs, "store_name", "store_id", STORE_COLUMNS)


def dim_supplier_variants(flat: DataFrame) -> DataFrame:
    """Supplier rows as distinct combinations of all seven supplier columns: (name, contact) may repeat."""
    pairs = [("supplier_name", "name"), ("supplier_contact", "contact"), ("supplier_email", "email"),
             ("supplier_phone", "phone"), ("supplier_address", "address"), ("supplier_city", "city"),
             ("supplier_country", "country")]
    return _variants(flat, pairs, "supplier_name", "supplier_id", SUPPLIER_COLUMNS)
