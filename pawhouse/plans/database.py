"""The warehouse in a relational database: loads into its nine tables, and marts computed from them.

Dimensions are upserted and the fact is appended through staging tables, each
by one statement inside the database. A sale carries a key of its content and
the number of its copy; only copies beyond those that the database holds are
inserted, so a batch that is loaded again adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawhouse.operators.dense_ids import dense_ids, sequential_ids
from pawhouse.operators.idempotent_append import expand_copies
from pawhouse.operators.stable_ids import attach_ids, extend_ids
from pawhouse.plans import dims, marts
from pawhouse.plans.fact import FACT_COLUMNS, fact_content
from pawhouse.schemas import FACT_CONTENT_COLUMNS, WAREHOUSE_SCHEMAS
from pawhouse.sources import jdbc

CONTENT_KEY = "content_key"
_KEY_TYPE = f"{CONTENT_KEY} VARCHAR(32)"
_COPY = "copy_number"


@dataclass
class Database:
    """A database reached by JDBC; tables are read in ``parallel`` ranges of their first column."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    parallel: int = 8

    def ensure(self, name: str, schema: T.StructType, column_types: str | None = None) -> None:
        """Create a table with its first column as primary key, unless it exists."""
        if jdbc.table_exists(self.spark, self.url, name, self.properties):
            return
        key = schema.fields[0].name
        fields = [T.StructField(f.name, f.dataType, f.name != key) for f in schema.fields]
        jdbc.write_table(self.spark.createDataFrame([], T.StructType(fields)), self.url, name, "ignore", self.properties, column_types=column_types)
        jdbc.execute(self.spark, self.url, [f'ALTER TABLE {name} ADD PRIMARY KEY ("{key}")'], self.properties)

    def read(self, name: str) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[name]
        return jdbc.read_partitioned(self.spark, self.url, name, f'"{schema.fields[0].name}"', self.parallel, self.properties, schema)

    def upsert(self, name: str, source: DataFrame) -> None:
        schema = WAREHOUSE_SCHEMAS[name]
        self.ensure(name, schema)
        jdbc.staged_upsert(source.select(*schema.fieldNames()), self.url, name, schema.fields[0].name, self.properties)

    def upsert_named(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Upsert a dimension whose ids the warehouse gives: known ``keys`` keep theirs, new ones get the next."""
        self.ensure(name, WAREHOUSE_SCHEMAS[name])
        id_col = WAREHOUSE_SCHEMAS[name].fields[0].name
        known = self.read(name).select(*keys, id_col)
        if known.isEmpty():
            ids = dense_ids(rows.select(*keys).distinct(), [F.col(k) for k in keys], id_col, id_type="int")
        else:
            ids = extend_ids(known, rows, keys, id_col)
        self.upsert(name, attach_ids(rows, ids, keys, keys, id_col, how="inner"))
        return self.read(name)


def load_batch(db: Database, flat: DataFrame) -> None:
    """Load one flat batch: the eight dimensions, parents first, then the sales not loaded yet."""
    breeds = db.upsert_named("dim_pet_breed", flat.select(F.col("customer_pet_breed").alias("breed_name")).where("breed_name is not null").distinct(), ["breed_name"])
    db.upsert("dim_customer", dims.dim_customer(flat, breeds))
    db.upsert("dim_seller", dims.dim_seller(flat))
    suppliers = db.upsert_named("dim_supplier", dims.supplier_rows(flat), ["name", "contact"])
    stores = db.upsert_named("dim_store", dims.store_rows(flat), ["name", "city", "state"])
    categories = db.upsert_named("dim_pet_category", flat.select(F.col("pet_category").alias("category_name")).where("category_name is not null").distinct(), ["category_name"])
    db.upsert("dim_product", dims.dim_product(flat, categories))
    db.upsert("dim_date", dims.dim_date(flat))
    append_sales(db, fact_content(flat, stores, suppliers))


def append_sales(db: Database, content: DataFrame) -> None:
    """Append the copies of each content that the fact table does not hold yet, with ids above all others."""
    schema = T.StructType([*WAREHOUSE_SCHEMAS["fact_sales"].fields, T.StructField(CONTENT_KEY, T.StringType())])
    db.ensure("fact_sales", schema, _KEY_TYPE)
    _, last = jdbc.column_bounds(db.spark, db.url, "fact_sales", '"sale_id"', db.properties)
    counts = content.groupBy(*FACT_CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("_add"))
    copies = expand_copies(counts, FACT_CONTENT_COLUMNS, number=_COPY).withColumn(CONTENT_KEY, F.md5(F.to_json(F.struct(*FACT_CONTENT_COLUMNS))))
    # Ids without gaps, so that ranges of them hold equal numbers of sales.
    numbered = sequential_ids(copies, "sale_id", (last or 0) + 1)
    with jdbc.staged(numbered, db.url, "fact_sales", db.properties, _KEY_TYPE) as staging:
        jdbc.execute(db.spark, db.url, [jdbc.append_copies_statement("fact_sales", staging, CONTENT_KEY, _COPY, [*FACT_COLUMNS, CONTENT_KEY])], db.properties)


def sales_with_names(db: Database) -> DataFrame:
    """Every sale in the database with what its ids lead to in the dimension tables."""
    breeds, categories = db.read("dim_pet_breed"), db.read("dim_pet_category")
    named = db.read("fact_sales").drop("sale_id")
    for name, key, columns in (
        ("dim_date", "date_id", {"full_date": "full_date"}),
        ("dim_customer", "customer_id", {"email": "customer_email", "pet_breed_id": "pet_breed_id"}),
        ("dim_seller", "seller_id", {"email": "seller_email"}),
        ("dim_product", "product_id", {"name": "product_name", "pet_category_id": "pet_category_id"}),
        ("dim_store", "store_id", {"name": "store_name", "city": "store_city"}),
        ("dim_supplier", "supplier_id", {"name": "supplier_name"}),
    ):
        named = named.join(db.read(name).select(key, *[F.col(c).alias(a) for c, a in columns.items()]), key, "left")
    named = named.join(breeds, "pet_breed_id", "left").join(categories, "pet_category_id", "left")
    return named.select(*FACT_CONTENT_COLUMNS, "full_date", "customer_email", "breed_name", "seller_email", "product_name", "category_name",
                        "store_name", "store_city", "supplier_name")


def compute_marts(db: Database) -> dict[str, DataFrame]:
    """The six marts over the fact and five dimensions read from the database."""
    fact, products = db.read("fact_sales"), db.read("dim_product")
    return {
        "mart_product_sales": marts.mart_product_sales(fact, products),
        "mart_customer_sales": marts.mart_customer_sales(fact, db.read("dim_customer")),
        "mart_time_sales": marts.mart_time_sales(fact, db.read("dim_date")),
        "mart_store_sales": marts.mart_store_sales(fact, db.read("dim_store")),
        "mart_supplier_sales": marts.mart_supplier_sales(fact, db.read("dim_supplier"), products),
        "mart_product_quality": marts.mart_product_quality(fact, products),
    }


#: The columns of a figure, whichever mart it comes from, with the marts' own names for them.
FIGURE_COLUMNS = {
    "row_key": ("bigint", ["product_id", "customer_id", "store_id", "supplier_id"]),
    "label": ("string", ["product_name", "last_name", "store_name", "supplier_name"]),
    "revenue": ("decimal(21,2)", ["total_revenue", "total_spent"]),
    "mean_value": ("decimal(11,2)", ["avg_check", "avg_order_size", "avg_product_price"]),
    "units": ("bigint", ["total_sales"]), "country": ("string", ["country"]), "category": ("string", ["category"]),
    "rating": ("decimal(3,1)", ["rating"]), "reviews": ("int", ["reviews"]),
}


def published_figures(db: Database, names: list[str]) -> DataFrame:
    """The rows of mart tables, read from the database, under common columns (what a mart lacks is NULL)."""
    out = None
    for name in names:
        mart = jdbc.read_table(db.spark, db.url, name, db.properties)
        columns = []
        for column, (kind, sources) in FIGURE_COLUMNS.items():
            found = [F.col(c) for c in sources if c in mart.columns] or [F.lit(None)]
            if column == "row_key" and "month" in mart.columns:
                found = [F.col("year") * 100 + F.col("month")]
            columns.append(found[0].cast(kind).alias(column))
        part = mart.select(F.lit(name).alias("mart_name"), *columns)
        out = part if out is None else out.unionByName(part)
    return out


def refresh_marts(warehouse: Database, reporting: Database, create_table_options: str | None = None) -> DataFrame:
    """Compute the marts from the warehouse database, replace their tables in the reporting database, read these back."""
    found = compute_marts(warehouse)
    jdbc.replace_tables(found, reporting.url, reporting.properties, create_table_options)
    return published_figures(reporting, list(found))
