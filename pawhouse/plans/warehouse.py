"""Whole loads: flat batches into the warehouse, and the warehouse into marts.

A load writes the eight dimensions by upsert on their key, parents before
children, and then appends to the fact only the rows not loaded yet, built
from the dimensions as written. Surrogate ids of name dimensions are stable:
existing keys keep their ids and new keys get the next ones. Every write is a
new table version (see ``TableStore``), so a load that stops part-way leaves
complete tables, and running it again gives the same tables as one
uninterrupted run: upserts of equal values change nothing and the fact append
counts what is already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawhouse.functions.calendar import date_key
from pawhouse.operators.dense_ids import dense_ids
from pawhouse.operators.idempotent_append import rows_to_append
from pawhouse.operators.stable_ids import attach_ids, extend_ids
from pawhouse.operators.upsert import upsert
from pawhouse.plans import dims, marts
from pawhouse.plans.fact import FACT_COLUMNS, fact_content, fact_reconciliation, with_sale_ids
from pawhouse.schemas import FACT_CONTENT_COLUMNS, LOAD_ORDER, WAREHOUSE_SCHEMAS
from pawhouse.sinks.store import TableStore

MART_NAMES = [
    "mart_product_sales", "mart_customer_sales", "mart_time_sales",
    "mart_store_sales", "mart_supplier_sales", "mart_product_quality",
]


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop after a number of table writes."""


def _stable_ids(existing: DataFrame | None, candidates: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """(keys..., id) for every existing key and every new key of ``candidates``."""
    if existing is None:
        return dense_ids(candidates.select(*keys).distinct(), [F.col(k) for k in keys], id_col, id_type="int")
    return extend_ids(existing.select(*keys, id_col), candidates, keys, id_col)


def _keyed_dimension(existing: DataFrame | None, rows: DataFrame, keys: list[str], id_col: str,
                     columns: list[str]) -> DataFrame:
    ids = _stable_ids(existing, rows, keys, id_col)
    source = attach_ids(rows, ids, keys, keys, id_col, how="inner").select(*columns)
    return source if existing is None else upsert(existing.select(*columns), source, [id_col], check=False)


def _upserted(existing: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    return source if existing is None else upsert(existing.select(*source.columns), source, [key], check=False)


class _Writer:
    def __init__(self, store: TableStore, stop_after: int | None):
        self.store, self.stop_after, self.writes = store, stop_after, 0

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.store.write(name, df)
        self._tick()
        return self.store.read(name)

    def _tick(self) -> None:
        self.writes += 1
        if self.stop_after is not None and self.writes >= self.stop_after:
            raise LoadInterrupted(f"stopped after {self.writes} table writes")


def load_dimensions(store: TableStore, flat: DataFrame, writer: _Writer | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert the eight dimensions with one flat batch, parents first; return the written stores and suppliers."""
    w = writer or _Writer(store, None)
    breeds_in = flat.select(F.col("customer_pet_breed").alias("breed_name")).filter(F.col("breed_name").isNotNull())
    breeds = w.write("dim_pet_breed", _stable_ids(store.read("dim_pet_breed"), breeds_in, ["breed_name"],
                                                  "pet_breed_id").select("pet_breed_id", "breed_name"))
    w.write("dim_customer", _upserted(store.read("dim_customer"), dims.dim_customer(flat, breeds), "customer_id"))
    w.write("dim_seller", _upserted(store.read("dim_seller"), dims.dim_seller(flat), "seller_id"))
    suppliers = w.write("dim_supplier", _keyed_dimension(store.read("dim_supplier"), dims.supplier_rows(flat),
                                                         ["name", "contact"], "supplier_id", dims.SUPPLIER_COLUMNS))
    stores = w.write("dim_store", _keyed_dimension(store.read("dim_store"), dims.store_rows(flat),
                                                   ["name", "city", "state"], "store_id", dims.STORE_COLUMNS))
    cats_in = flat.select(F.col("pet_category").alias("category_name")).filter(F.col("category_name").isNotNull())
    cats = w.write("dim_pet_category", _stable_ids(store.read("dim_pet_category"), cats_in, ["category_name"],
                                                   "pet_category_id").select("pet_category_id", "category_name"))
    w.write("dim_product", _upserted(store.read("dim_product"), dims.dim_product(flat, cats), "product_id"))
    w.write("dim_date", _upserted(store.read("dim_date"), dims.dim_date(flat), "date_id"))
    return stores, suppliers


def load_batch(store: TableStore, flat: DataFrame, stop_after: int | None = None) -> None:
    """Load one flat batch into the warehouse held by ``store``.

    ``stop_after`` stops the load after that many table writes, to exercise restarts.
    """
    w = _Writer(store, stop_after)
    stores, suppliers = load_dimensions(store, flat, w)
    store.write("fact_reconciliation", fact_reconciliation(flat))

    append_content(store, fact_content(flat, stores, suppliers), flat.select(date_key(F.col("sale_date")).alias("date_id")))
    w._tick()


# Fact loads are partitioned by sale month (yyyymm, NULL for rows without a sale day).
FACT_PARTITION = "sale_month"
LOADED_FACT = T.StructType([*WAREHOUSE_SCHEMAS["fact_sales"].fields, T.StructField(FACT_PARTITION, T.IntegerType())])


def sale_month(date_id: F.Column) -> F.Column:
    return F.floor(date_id / 100).cast("int")


def append_content(store: TableStore, content: DataFrame, days: DataFrame) -> None:
    """Append the rows of ``content`` that the fact does not hold yet; ``days`` lists their ``date_id`` without a join."""
    loaded = loaded_fact(store)
    append_fact(store, content if loaded is None else rows_to_append(
        loaded.filter(touched_months(days)).select(*FACT_CONTENT_COLUMNS), content, FACT_CONTENT_COLUMNS))


def append_fact(store: TableStore, content: DataFrame, key: str | None = None) -> None:
    """Append fact content as a new load (once, if it has a ``key``), partitioned by sale month.

    Rows of a month come together first, in parts of a size that adaptive
    execution measures, so a load has few files. Sale ids are given in the
    writing tasks, above all loaded ones: distinct, with gaps.
    """
    by_month = content.withColumn(FACT_PARTITION, sale_month(F.col("date_id"))).hint("rebalance", FACT_PARTITION)
    rows = with_sale_ids(by_month, next_sale_id(store)).withColumn(FACT_PARTITION, sale_month(F.col("date_id")))
    if key:
        store.append_keyed("fact_sales", rows, key, FACT_PARTITION)
    else:
        store.append("fact_sales", rows, partition_by=FACT_PARTITION)


#: Sale ids taken back out of the fact, partitioned like it.
WITHDRAWN_SALES = "withdrawn_sales"
WITHDRAWN_SCHEMA = T.StructType([T.StructField("sale_id", T.LongType()), T.StructField(FACT_PARTITION, T.IntegerType())])


def loaded_fact(store: TableStore) -> DataFrame | None:
    """Every loaded fact row that was not withdrawn, with its sale month."""
    loaded = store.read_loads("fact_sales", schema=LOADED_FACT)
    withdrawn = store.read_loads(WITHDRAWN_SALES, schema=WITHDRAWN_SCHEMA)
    return loaded if loaded is None or withdrawn is None else loaded.join(withdrawn.select("sale_id"), "sale_id", "left_anti")


def read_fact(store: TableStore) -> DataFrame | None:
    """Every loaded fact row, with the fact's own columns."""
    loaded = loaded_fact(store)
    return None if loaded is None else loaded.select(*FACT_COLUMNS)


def touched_months(days: DataFrame) -> F.Column:
    """A static filter on ``sale_month`` that keeps the months of ``days`` (and NULL if it has one).

    The months come back to the driver as a short list (bounded by the
    calendar span of the batch), so only those month folders are read: they
    hold all loaded rows that a row of the batch can equal.
    """
    months = [r[0] for r in days.select(sale_month(F.col("date_id")).alias("m")).distinct().collect()]
    known = [m for m in months if m is not None]
    cond = F.col(FACT_PARTITION).isin(known)
    if len(known) < len(months):
        cond = cond | F.col(FACT_PARTITION).isNull()
    return cond


def next_sale_id(store: TableStore) -> int:
    """One past the largest loaded sale id.

    Every load numbers its rows above all earlier loads, so the largest id
    sits in the newest load that has rows: only that load is read, not the
    whole fact.
    """
    for path in reversed(store.load_paths("fact_sales")):
        top = store.spark.read.schema(LOADED_FACT).parquet(path).agg(F.max("sale_id")).first()[0]
        if top is not None:
            return top + 1
    return 1


def append_batches(store: TableStore, *batches: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Append batches (fact content, its days) one after the other and return the fact as written."""
    for content, days in batches:
        append_content(store, content, days)
    return read_fact(store)


def table_counts(store: TableStore, names: list[str], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and the rows of its current version (or of all loads)."""
    out = None
    for name in names:
        df = read_fact(store) if name == "fact_sales" else store.read(name)
        part = df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def normalise_warehouse(store: TableStore, flat: DataFrame) -> DataFrame:
    """Load ``flat`` into the warehouse and return (table_name, row_count) of the nine tables."""
    load_batch(store, flat)
    return table_counts(store, LOAD_ORDER)


def incremental_load(store: TableStore, base: DataFrame, late: DataFrame) -> DataFrame:
    """Load ``base``, then ``late`` on top; return the nine table counts."""
    load_batch(store, base)
    load_batch(store, late)
    return table_counts(store, LOAD_ORDER)


def restart_after_failure(store: TableStore, flat: DataFrame, stops: tuple[int, ...] = (3, 6)) -> DataFrame:
    """Load that is stopped after each number of writes in ``stops``, restarted from the start, then completed."""
    for stop in stops:
        try:
            load_batch(store, flat, stop_after=stop)
        except LoadInterrupted:
            pass
    load_batch(store, flat)
    return table_counts(store, LOAD_ORDER)


def compute_marts(store: TableStore) -> dict[str, DataFrame]:
    """The six marts over the fact and five dimensions read from the warehouse."""
    fact = read_fact(store)
    products, customers = store.read("dim_product"), store.read("dim_customer")
    return {
        "mart_product_sales": marts.mart_product_sales(fact, products),
        "mart_customer_sales": marts.mart_customer_sales(fact, customers),
        "mart_time_sales": marts.mart_time_sales(fact, store.read("dim_date")),
        "mart_store_sales": marts.mart_store_sales(fact, store.read("dim_store")),
        "mart_supplier_sales": marts.mart_supplier_sales(fact, store.read("dim_supplier"), products),
        "mart_product_quality": marts.mart_product_quality(fact, products),
    }


def build_marts(store: TableStore, mart_store: TableStore) -> DataFrame:
    """Compute the six marts from the warehouse, write a new version of each, return (mart_name, row_count)."""
    for name, df in compute_marts(store).items():
        mart_store.write(name, df)
    return table_counts(mart_store, MART_NAMES, "mart_name")
