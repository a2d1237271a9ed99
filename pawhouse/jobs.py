"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet file per table: ``flat_sales`` (the first export
batch), ``flat_sales_late`` (a later batch), ``flat_csv_lines`` (raw export
text) and ``column_specs`` (the declared columns). Jobs that write tables put
them in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawhouse.functions.calendar import date_key
from pawhouse.plans import approx, customers, daily_fact, deliveries, dims, fact, figures, incremental, marts, quality, recovery, reports, warehouse
from pawhouse.session import scratch_path
from pawhouse.sinks.store import TableStore
from pawhouse.sources import csv_lines
from pawhouse.sources.tables import declared_columns, read_flat, read_table


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return read_flat(spark, folder, "flat_sales")


def _late(spark: SparkSession, folder: str) -> DataFrame:
    return read_flat(spark, folder, "flat_sales_late")


def _days(flat: DataFrame) -> DataFrame:
    return flat.select(date_key(F.col("sale_date")).alias("date_id"))


def _flat_columns(spark: SparkSession, folder: str) -> list[dict]:
    return declared_columns(read_table(spark, folder, "column_specs"))


# Sources

def ingest_flat(spark: SparkSession, folder: str) -> DataFrame:
    return _base(spark, folder)


def _ingest_csv(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Parse the lines once, then write the quarantined files and the accepted rows (files absent from the quarantine)."""
    columns = _flat_columns(spark, folder)
    store.write("csv_records", csv_lines.parsed_records(read_table(spark, folder, "flat_csv_lines"), columns).drop("_texts"))
    records = store.read("csv_records")
    store.write("csv_quarantine", csv_lines.file_quarantine(records))
    store.write("flat_sales", csv_lines.accepted_rows(records, store.read("csv_quarantine"), columns))
    return store.read("flat_sales")


def load_flat_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV lines, write quarantined files and accepted rows as tables, return the flat table."""
    return _ingest_csv(spark, folder, TableStore(spark, scratch_path(spark, "ingest")))


def csv_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    _, quarantine = csv_lines.load_flat_csv(read_table(spark, folder, "flat_csv_lines"),
                                            _flat_columns(spark, folder))
    return quarantine


# Dimensions

def dim_pet_breed(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_pet_breed(_base(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_customer(_base(spark, folder))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_seller(_base(spark, folder))


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_supplier(_base(spark, folder))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_store(_base(spark, folder))


def dim_pet_category(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_pet_category(_base(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_product(_base(spark, folder))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_date(_base(spark, folder))


def dim_supplier_variants(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_supplier_variants(_base(spark, folder))


def dim_store_variants(spark: SparkSession, folder: str) -> DataFrame:
    return dims.dim_store_variants(_base(spark, folder))


# Fact

def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    flat = _base(spark, folder)
    return fact.fact_sales(flat, dims.dim_store(flat), dims.dim_supplier(flat))


def fact_sales_blank(spark: SparkSession, folder: str) -> DataFrame:
    flat = _base(spark, folder)
    return fact.fact_sales(flat, dims.dim_store(flat), dims.dim_supplier(flat), state_match="blank")


def fact_sales_fanout(spark: SparkSession, folder: str) -> DataFrame:
    flat = _base(spark, folder)
    return fact.fact_sales(flat, dims.dim_store_variants(flat), dims.dim_supplier_variants(flat),
                           state_match="blank")


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return fact.fact_reconciliation(_base(spark, folder))


def fact_append_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first batch's fact rows, append what the later batch adds, and return the written fact."""
    flats = _base(spark, folder), _late(spark, folder)
    batches = zip(incremental.batch_facts(*flats), map(_days, flats), strict=True)
    return warehouse.append_batches(TableStore(spark, scratch_path(spark, "fact")), *batches)


def fact_sales_by_day_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact by day, add the later batch, and return the rows of every day before and after."""
    store = TableStore(spark, scratch_path(spark, "fact"))
    base, late = _base(spark, folder), _late(spark, folder)
    first, second = incremental.batch_facts(base, late)
    daily_fact.load_days(store, first, _days(base))
    store.write("days_before", daily_fact.day_counts(store))
    daily_fact.load_days(store, second, _days(late))
    before = store.read("days_before").select(F.col("date_id").alias("_day"), F.col("n_rows").alias("rows_before"))
    return daily_fact.day_counts(store).join(before, F.col("date_id").eqNullSafe(F.col("_day")), "left").select(
        "date_id", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.col("n_rows").alias("rows_after"), F.col("revenue").alias("revenue_after"))


def withdraw_export_file(spark: SparkSession, folder: str, source_file: str | None = None) -> DataFrame:
    """Load both batches, take one export file back out (the last of the later batch), and return the fact."""
    store = TableStore(spark, scratch_path(spark, "fact"))
    late = _late(spark, folder)
    for content in incremental.batch_facts(_base(spark, folder), late, keep=("source_file",)):
        deliveries.load_delivery(store, content)
    source_file = source_file or late.agg(F.max("source_file")).first()[0]
    if source_file is not None:
        deliveries.withdraw_file(store, source_file)
    return warehouse.read_fact(store)


def row_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.row_hash_key(_base(spark, folder), _late(spark, folder))


def fanout_inflation_by_store(spark: SparkSession, folder: str) -> DataFrame:
    flat = _base(spark, folder)
    stores, suppliers = dims.dim_store(flat), dims.dim_supplier(flat)
    return reports.fanout_inflation_by_store(fact.fact_content(flat, stores, suppliers),
                                             fact.fact_content(flat, stores, suppliers, state_match="blank"))


# Keys

def surrogate_key_dense(spark: SparkSession, folder: str) -> DataFrame:
    from pawhouse.operators.dense_ids import dense_ids

    pairs = _base(spark, folder).select("source_file", "id").distinct()
    return dense_ids(pairs, [F.col("source_file"), F.col("id")], "row_key")


def stable_keys_store(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.stable_keys_store(_base(spark, folder), _late(spark, folder))


def stable_keys_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.stable_keys_supplier(_base(spark, folder), _late(spark, folder))


def stable_keys_pet_breed(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.stable_keys_pet_breed(_base(spark, folder), _late(spark, folder))


def stable_keys_pet_category(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.stable_keys_pet_category(_base(spark, folder), _late(spark, folder))


def stable_keys_multi_batch(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.stable_keys_multi_batch(_base(spark, folder), _late(spark, folder))


def keep_first_sale_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    both = _base(spark, folder).unionByName(_late(spark, folder))
    return reports.keep_first_sale_per_customer(both)


# Upserts and changes

def upsert_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.upsert_dim_customer(_base(spark, folder), _late(spark, folder))


def upsert_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.upsert_dim_seller(_base(spark, folder), _late(spark, folder))


def upsert_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.upsert_dim_product(_base(spark, folder), _late(spark, folder))


def upsert_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.upsert_dim_store(_base(spark, folder), _late(spark, folder))


def upsert_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.upsert_dim_supplier(_base(spark, folder), _late(spark, folder))


def upsert_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.upsert_dim_date(_base(spark, folder), _late(spark, folder))


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_changes_between(_base(spark, folder), _late(spark, folder))


def dim_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.dim_customer_history(_base(spark, folder), _late(spark, folder))


def late_dates_affected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_dates_affected(_base(spark, folder), _late(spark, folder))


def repeated_rows_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_rows_by_file(_base(spark, folder).unionByName(_late(spark, folder)))


# Marts

def _mart_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The flat rows and their fact measures.

    These marts need no store or supplier ids, and no breed or category ids of
    the dimensions that they join.
    """
    flat = _base(spark, folder)
    return flat, fact.fact_content(flat, None, None)


def mart_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    flat, f = _mart_inputs(spark, folder)
    return marts.mart_product_sales(f, dims.products_with_category_text(flat))


def mart_product_sales_all(spark: SparkSession, folder: str) -> DataFrame:
    flat, f = _mart_inputs(spark, folder)
    return marts.mart_product_sales_all(f, dims.products_with_category_text(flat))


def mart_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    flat, f = _mart_inputs(spark, folder)
    return marts.mart_customer_sales(f, dims.customers_with_breed_text(flat))


def mart_customer_sales_all(spark: SparkSession, folder: str) -> DataFrame:
    flat, f = _mart_inputs(spark, folder)
    return marts.mart_customer_sales_all(f, dims.customers_with_breed_text(flat))


def mart_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    flat, f = _mart_inputs(spark, folder)
    return marts.mart_time_sales(f, dims.dim_date(flat))


def _store_fact(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    stores = dims.dim_store(flat)
    return fact.fact_content(flat, stores, None), stores


def _supplier_fact(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    suppliers = dims.dim_supplier(flat)
    return fact.fact_content(flat, None, suppliers), suppliers


def mart_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    f, stores = _store_fact(_base(spark, folder))
    return marts.mart_store_sales(f, stores)


def mart_store_sales_all(spark: SparkSession, folder: str) -> DataFrame:
    f, stores = _store_fact(_base(spark, folder))
    return marts.mart_store_sales_all(f, stores)


def mart_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    flat = _base(spark, folder)
    f, suppliers = _supplier_fact(flat)
    return marts.mart_supplier_sales(f, suppliers, dims.products_with_category_text(flat))


def mart_supplier_sales_all(spark: SparkSession, folder: str) -> DataFrame:
    flat = _base(spark, folder)
    f, suppliers = _supplier_fact(flat)
    return marts.mart_supplier_sales_all(f, suppliers, dims.products_with_category_text(flat))


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    flat, f = _mart_inputs(spark, folder)
    return marts.mart_product_quality(f, dims.products_with_category_text(flat))


def mart_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    flat = _base(spark, folder)
    f, stores = _store_fact(flat)
    return marts.mart_sales_cube(f, dims.products_with_category_text(flat), stores)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_cohort_retention(_base(spark, folder).unionByName(_late(spark, folder)))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return customers.products_bought_together(_base(spark, folder).unionByName(_late(spark, folder)))


def _fact_of_both(spark: SparkSession, folder: str) -> DataFrame:
    return incremental.fact_append_idempotent(_base(spark, folder), _late(spark, folder))


def like_for_like_sales(spark: SparkSession, folder: str) -> DataFrame:
    return figures.like_for_like_sales(_fact_of_both(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return figures.customer_rfm_scores(_fact_of_both(spark, folder))


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Marts after the first batch, then after the later one: every figure that changed, with old and new value."""
    root = scratch_path(spark, "warehouse")
    return figures.refresh_marts(TableStore(spark, root), TableStore(spark, f"{root}/marts"), _base(spark, folder), _late(spark, folder))


def recover_dropped_sales(spark: SparkSession, folder: str) -> DataFrame:
    return recovery.recover_dropped_sales(TableStore(spark, scratch_path(spark, "warehouse")), _base(spark, folder))


def mart_time_sales_after_late(spark: SparkSession, folder: str) -> DataFrame:
    base, late = _base(spark, folder), _late(spark, folder)
    merged = incremental.fact_append_idempotent(base, late)
    return marts.mart_time_sales(merged, incremental.upsert_dim_date(base, late))


# Quality

def dq_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_primary_key({"flat_sales": _base(spark, folder), "flat_sales_late": _late(spark, folder)})


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_unique(_base(spark, folder))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_not_null(_base(spark, folder))


def dq_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_foreign_key(_base(spark, folder), _late(spark, folder))


def dq_length(spark: SparkSession, folder: str) -> DataFrame:
    limits = quality.declared_lengths(read_table(spark, folder, "column_specs"))
    return quality.dq_length(_base(spark, folder), limits)


def dq_decimal(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.dq_decimal(read_table(spark, folder, "flat_csv_lines"), _flat_columns(spark, folder))


def dq_keep_first_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_keep_first_conflicts(_base(spark, folder))


def dq_checks(spark: SparkSession, folder: str, store: TableStore | None = None) -> dict[str, DataFrame]:
    """The violation rows of every data-quality rule, by rule name; ``store`` keeps the parsed CSV lines."""
    store = store or TableStore(spark, scratch_path(spark, "quality"))
    columns = _flat_columns(spark, folder)
    numeric = [c["column_name"] for c in columns if c["data_type"].strip().lower().startswith("numeric")]
    store.write("csv_records", csv_lines.parsed_records(read_table(spark, folder, "flat_csv_lines"), columns).select(
        "file_name", "line_number", "n_fields", "bad", "_texts", *numeric))
    records = store.read("csv_records")
    return {
        "primary_key": dq_primary_key(spark, folder),
        "unique": dq_unique(spark, folder),
        "not_null": dq_not_null(spark, folder),
        "foreign_key": dq_foreign_key(spark, folder),
        "length": dq_length(spark, folder),
        "decimal": csv_lines.decimal_misfits(records, columns),
        "dropped_from_fact": fact_reconciliation(spark, folder),
        "rejected_files": csv_lines.file_quarantine(records),
    }


def dq_report(spark: SparkSession, folder: str, blocking: tuple[str, ...] = ()) -> DataFrame:
    """Write every rule's violation rows as tables, fail when a ``blocking`` rule has any, return the counts."""
    store = TableStore(spark, scratch_path(spark, "quality"))
    return quality.gate(store, dq_checks(spark, folder, store), blocking)


# Approximate statistics

def approx_distinct_customers_by_store(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_store(_base(spark, folder).unionByName(_late(spark, folder)))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(fact.matchable(_base(spark, folder)))


def approx_sale_price_quantiles_by_store(spark: SparkSession, folder: str) -> DataFrame:
    f, _ = _store_fact(_base(spark, folder))
    return approx.approx_sale_price_quantiles_by_store(f)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(fact.fact_content(_base(spark, folder), None, None))


# Whole loads

def normalise_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "warehouse"))
    return warehouse.normalise_warehouse(store, _base(spark, folder))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "warehouse"))
    return warehouse.incremental_load(store, _base(spark, folder), _late(spark, folder))


def restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "warehouse"))
    return warehouse.restart_after_failure(store, _base(spark, folder))


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    store = TableStore(spark, root)
    warehouse.load_batch(store, _base(spark, folder))
    return warehouse.build_marts(store, TableStore(spark, f"{root}/marts"))


def end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV lines to the monthly mart: parse and quarantine, load the warehouse, write all marts."""
    root = scratch_path(spark, "refresh")
    flat = _ingest_csv(spark, folder, TableStore(spark, f"{root}/ingest"))
    store = TableStore(spark, f"{root}/warehouse")
    warehouse.load_batch(store, flat)
    mart_store = TableStore(spark, f"{root}/marts")
    warehouse.build_marts(store, mart_store)
    return mart_store.read("mart_time_sales")
