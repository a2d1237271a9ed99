"""Fact loads that remember which export file delivered what, so that a file can be withdrawn.

A batch adds only sales beyond the copies that the fact already holds, so a
loaded row says nothing about the files that held it. Next to the fact, each
load therefore keeps one count per export file and content. The fact holds a
content as often as the batch that delivered it most; without a file, that
number follows from the remaining counts.

Nothing loaded is rewritten: a withdrawal appends the ids of the sales that
go, and readers leave them out. A content that other files delivered less often
goes as a whole and the copies that stay are appended again. A run stopped in
between is completed by running it again; after that, a withdrawal changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawhouse.operators.idempotent_append import expand_copies, sum_counts
from pawhouse.plans.warehouse import FACT_PARTITION, WITHDRAWN_SALES, append_fact, loaded_fact, sale_month, touched_months
from pawhouse.schemas import FACT_CONTENT_COLUMNS, WAREHOUSE_SCHEMAS
from pawhouse.sinks.store import TableStore

DELIVERIES = "fact_deliveries"
WITHDRAWN_FILES = "withdrawn_files"
_DELIVERY = T.StructType([
    T.StructField("source_file", T.StringType()), *[f for f in WAREHOUSE_SCHEMAS["fact_sales"].fields if f.name in FACT_CONTENT_COLUMNS],
    T.StructField("n", T.LongType()), T.StructField("batch", T.IntegerType()), T.StructField(FACT_PARTITION, T.IntegerType())])
_WITHDRAWN = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("upto", T.IntegerType())])


def _copies_held(store: TableStore, months: F.Column) -> DataFrame | None:
    held = loaded_fact(store)
    return None if held is None else held.where(months).groupBy(*FACT_CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def load_delivery(store: TableStore, content: DataFrame) -> None:
    """Append a batch of fact content with its ``source_file``: new copies to the fact, counts per file beside it."""
    batch = store.next_load_number(DELIVERIES)
    counts = content.groupBy("source_file", *FACT_CONTENT_COLUMNS).agg(F.count(F.lit(1)).alias("n")).withColumns(
        {"batch": F.lit(batch), FACT_PARTITION: sale_month(F.col("date_id"))})
    path = store.append(DELIVERIES, counts.hint("rebalance", FACT_PARTITION), batch, FACT_PARTITION)
    delivered = store.spark.read.schema(_DELIVERY).parquet(path)
    held = _copies_held(store, touched_months(delivered))
    frames = {"delivered": delivered} if held is None else {"delivered": delivered, "held": held}
    surplus = F.col("delivered") - (F.lit(0) if held is None else F.col("held"))
    new = sum_counts(frames, FACT_CONTENT_COLUMNS).select(*FACT_CONTENT_COLUMNS, surplus.alias("_add")).where("_add > 0")
    append_fact(store, expand_copies(new, FACT_CONTENT_COLUMNS))


def withdraw_file(store: TableStore, source_file: str) -> None:
    """Leave the fact as if ``source_file`` had never been in any batch loaded so far.

    Sales that other files of a batch delivered too stay; ids stay as given.
    A later delivery under the same name counts again.
    """
    deliveries = store.read_loads(DELIVERIES, schema=_DELIVERY)
    if deliveries is None:
        return
    months = touched_months(deliveries.where(F.col("source_file") == source_file))
    upto = store.next_load_number(DELIVERIES) - 1
    store.append(WITHDRAWN_FILES, store.spark.createDataFrame([(source_file, upto)], _WITHDRAWN))
    gone = store.read_loads(WITHDRAWN_FILES, schema=_WITHDRAWN).groupBy("source_file").agg(F.max("upto").alias("upto"))

    marked = deliveries.where(months).join(gone, "source_file", "left")
    stays = F.when(F.col("upto").isNull() | (F.col("batch") > F.col("upto")), F.col("n")).otherwise(0)
    per_batch = marked.groupBy("batch", *FACT_CONTENT_COLUMNS).agg(
        F.sum(stays).alias("stays"), F.max(F.col("source_file").eqNullSafe(F.lit(source_file)).cast("int")).alias("mine"))
    wanted = per_batch.groupBy(*FACT_CONTENT_COLUMNS).agg(F.max("stays").alias("stays"), F.max("mine").alias("mine")).where("mine = 1")
    changes = sum_counts({"listed": wanted.withColumn("n", F.col("mine")), "wanted": wanted.withColumn("n", F.col("stays")),
                          "held": _copies_held(store, months)}, FACT_CONTENT_COLUMNS).where("listed = 1 and wanted <> held")
    # Written, as the fact that it was computed from changes next.
    store.write("withdrawal_changes", changes)
    changes = store.read("withdrawal_changes")

    too_many = changes.where("held > wanted").select(*[F.col(c).alias(f"_{c}") for c in FACT_CONTENT_COLUMNS])
    same = F.lit(True)
    for c in FACT_CONTENT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    sales = loaded_fact(store).where(months).join(too_many, same, "left_semi").select("sale_id", FACT_PARTITION)
    store.append(WITHDRAWN_SALES, sales.hint("rebalance", FACT_PARTITION), partition_by=FACT_PARTITION)
    back = F.when(F.col("held") > F.col("wanted"), F.col("wanted")).otherwise(F.col("wanted") - F.col("held"))
    append_fact(store, expand_copies(changes.withColumn("_add", back).where("_add > 0"), FACT_CONTENT_COLUMNS))
