"""Data-quality checks: each returns the violating rows, so a load can be gated or quarantined.

The warehouse declares keys, unique constraints, NOT NULL columns, references
and character limits. A database would abort the load on the first violation;
here every check is a distributed query whose rows name what breaks which rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.plans import dims

NOT_NULL_COLUMNS = [
    "sale_customer_id", "sale_seller_id", "sale_product_id", "store_name", "store_city",
    "supplier_name", "supplier_contact", "sale_date",
]
NATURAL_ID_COLUMNS = ["sale_customer_id", "sale_seller_id", "sale_product_id"]
CUSTOMER_CONFLICT_COLUMNS = [
    "customer_first_name", "customer_last_name", "customer_age", "customer_email", "customer_country",
    "customer_postal_code", "customer_pet_type", "customer_pet_name", "customer_pet_breed",
]


def dq_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Row identifiers (source_file, id) held by more than one row, per named table."""
    parts = [df.select(F.lit(name).alias("table_name"), "source_file", "id") for name, df in tables.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy("table_name", "source_file", "id").agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def _repeated_values(rows: DataFrame, rule: str, keys: list[str]) -> DataFrame:
    """Key values (no NULL part) held by more than one row, as (rule, key1, key2, key3, row_count)."""
    present = rows
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    counted = present.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
    padded = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
    return counted.select(
        F.lit(rule).alias("rule"), *[c.alias(f"key{i + 1}") for i, c in enumerate(padded)], "row_count"
    )


def dq_unique(flat: DataFrame) -> DataFrame:
    """Values breaking the unique constraints on seller e-mail, supplier (name, contact), store (name, city, state).

    Seller e-mails are checked on the keep-first seller dimension; suppliers
    and stores on their distinct seven-column variants, the rows a load that
    deduplicates only exact copies would write.
    """
    sellers = dims.dim_seller(flat).select("email")
    supplier_variants = (
        flat.filter(F.col("supplier_name").isNotNull())
        .select("supplier_name", "supplier_contact", "supplier_email", "supplier_phone", "supplier_address",
                "supplier_city", "supplier_country").distinct()
    )
    store_variants = (
        flat.filter(F.col("store_name").isNotNull())
        .select("store_name", "store_location", "store_city", "store_state", "store_country", "store_phone",
                "store_email").distinct()
    )
    return (
        _repeated_values(sellers, "dim_seller.email", ["email"])
        .unionByName(_repeated_values(supplier_variants, "dim_supplier.name_contact",
                                      ["supplier_name", "supplier_contact"]))
        .unionByName(_repeated_values(store_variants, "dim_store.name_city_state",
                                      ["store_name", "store_city", "store_state"]))
    )


def dq_not_null(flat: DataFrame, columns: list[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """source_file, id, column_name for every flat row and needed column that is NULL."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return flat.select("source_file", "id", F.explode(missing).alias("column_name"))


def dq_foreign_key(known: DataFrame, batch: DataFrame, columns: list[str] = NATURAL_ID_COLUMNS) -> DataFrame:
    """Rows of ``batch`` whose natural id is non-null and absent from that column of ``known``."""
    out = None
    for c in columns:
        ids = known.select(F.col(c).alias("value")).filter(F.col("value").isNotNull()).distinct()
        rows = batch.select("source_file", "id", F.lit(c).alias("column_name"), F.col(c).alias("value")).filter(
            F.col("value").isNotNull()
        )
        unknown = rows.join(ids, "value", "left_anti").select("source_file", "id", "column_name", "value")
        out = unknown if out is None else out.unionByName(unknown)
    return out


def dq_length(flat: DataFrame, limits: dict[str, int]) -> DataFrame:
    """source_file, id, column_name, length, max_length for text longer than its declared limit.

    Length counts characters (Unicode code points), not bytes.
    """
    checks = F.array(*[
        F.when(F.length(F.col(c)) > F.lit(n),
               F.struct(F.lit(c).alias("column_name"), F.length(F.col(c)).alias("length"),
                        F.lit(n).alias("max_length")))
        for c, n in limits.items()
    ])
    return flat.select("source_file", "id", F.explode(F.array_compact(checks)).alias("v")).select(
        "source_file", "id", "v.column_name", F.col("v.length").cast("int").alias("length"),
        F.col("v.max_length").cast("int").alias("max_length"),
    )


def declared_lengths(specs: DataFrame, table_name: str = "flat_sales") -> dict[str, int]:
    """Character limits of one table's varchar columns, from the spec table (fixed metadata)."""
    rows = (
        specs.filter((F.col("table_name") == table_name) & F.col("max_length").isNotNull())
        .select("column_name", "max_length").orderBy("ordinal").collect()
    )
    return {r["column_name"]: int(r["max_length"]) for r in rows}


def dq_keep_first_conflicts(flat: DataFrame, columns: list[str] = CUSTOMER_CONFLICT_COLUMNS) -> DataFrame:
    """customer_id, column_name, distinct_values for customer attributes with more than one value.

    NULL counts as a value. Rows are unpivoted and reduced to distinct
    (customer, column, value) triples before the shuffle, so a customer with
    many identical rows sends one row per value.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                       for c in columns])
    triples = (
        flat.filter(F.col("sale_customer_id").isNotNull())
        .select(F.col("sale_customer_id").alias("customer_id"), F.explode(values).alias("v"))
        .select("customer_id", "v.column_name", "v.value")
        .distinct()
    )
    return (
        triples.groupBy("customer_id", "column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
    )


class QualityGateError(RuntimeError):
    """A blocking data-quality rule found violations."""


def violation_counts(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with the number of its violation rows (0 when it has none)."""
    out = None
    for rule, rows in checks.items():
        part = rows.groupBy().agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(rule).alias("rule"), "violations")
        out = part if out is None else out.unionByName(part)
    return out


def gate(store, checks: dict[str, DataFrame], blocking: tuple[str, ...]) -> DataFrame:
    """Write each rule's violation rows as a table, then fail when a blocking rule has violations.

    The counts are read from the written tables, so each check runs once.
    """
    for rule, rows in checks.items():
        store.write(f"dq_{rule}", rows)
    counts = violation_counts({rule: store.read(f"dq_{rule}") for rule in checks})
    found = {r["rule"]: r["violations"] for r in counts.collect()}
    failed = [r for r in blocking if found.get(r, 0) > 0]
    if failed:
        raise QualityGateError(f"blocking data-quality rules violated: {', '.join(failed)}")
    return counts
