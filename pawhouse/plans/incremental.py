"""Loading a later batch onto a warehouse built from an earlier one.

Surrogate ids stay stable: keys first seen in an earlier batch keep their ids
and new keys get the next ids in key order, even when they sort before old
keys. Dimensions are upserted on their key, and fact rows are appended only
beyond the copies already loaded, so re-sent rows and re-run loads add
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawhouse.operators.dense_ids import dense_ids
from pawhouse.operators.idempotent_append import content_counts, merged_copies
from pawhouse.operators.stable_ids import attach_ids, first_batch_ids
from pawhouse.operators.upsert import upsert
from pawhouse.functions.keys import content_hash
from pawhouse.plans import dims
from pawhouse.plans.fact import fact_content, with_sale_ids
from pawhouse.schemas import FACT_CONTENT_COLUMNS

STORE_KEY_COLUMNS = ["store_name", "store_city", "store_state"]
SUPPLIER_KEY_COLUMNS = ["supplier_name", "supplier_contact"]


def _batch_label(batch: F.Column) -> F.Column:
    return F.when(batch == 0, F.lit("base")).otherwise(F.lit("late"))


def _keyed(frames: list[tuple[DataFrame, int | F.Column]], keys: list[str], required: str) -> DataFrame:
    out = None
    for df, batch in frames:
        b = batch if isinstance(batch, F.Column) else F.lit(batch)
        part = df.filter(F.col(required).isNotNull()).select(*keys, b.alias("_batch"))
        out = part if out is None else out.unionByName(part)
    return out


def stable_keys(base: DataFrame, late: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """(keys..., id, first_batch): base keys numbered 1..n in key order, late-only keys n+1.. in key order."""
    keyed = _keyed([(base, 0), (late, 1)], keys, keys[0])
    ids = first_batch_ids(keyed, keys, "_batch", id_col)
    return ids.select(*keys, id_col, _batch_label(F.col("_batch")).alias("first_batch"))


def stable_keys_store(base: DataFrame, late: DataFrame) -> DataFrame:
    """store_name, store_city, store_state, store_id, first_batch."""
    return stable_keys(base, late, STORE_KEY_COLUMNS, "store_id")


def stable_keys_supplier(base: DataFrame, late: DataFrame) -> DataFrame:
    """supplier_name, supplier_contact, supplier_id, first_batch."""
    return stable_keys(base, late, SUPPLIER_KEY_COLUMNS, "supplier_id")


def stable_keys_pet_breed(base: DataFrame, late: DataFrame) -> DataFrame:
    """breed_name, pet_breed_id, first_batch."""
    rename = [(df.select(F.col("customer_pet_breed").alias("breed_name"))) for df in (base, late)]
    return stable_keys(rename[0], rename[1], ["breed_name"], "pet_breed_id")


def stable_keys_pet_category(base: DataFrame, late: DataFrame) -> DataFrame:
    """category_name, pet_category_id, first_batch."""
    rename = [(df.select(F.col("pet_category").alias("category_name"))) for df in (base, late)]
    return stable_keys(rename[0], rename[1], ["category_name"], "pet_category_id")


def stable_keys_multi_batch(base: DataFrame, late: DataFrame) -> DataFrame:
    """Supplier ids over a sequence of loads: the base table first, then each late file in name order.

    The batch number of a late file is 1 + its rank among the late file
    names; a key's id is then one dense numbering in (first batch, key) order,
    which equals loading the batches one after the other.
    """
    files = late.select("source_file").distinct()
    ranked = dense_ids(files, [F.col("source_file")], "_file_rank", id_type="int")
    late_batches = late.join(ranked, "source_file")
    keyed = _keyed([(base, 1), (late_batches, F.col("_file_rank") + 1)], SUPPLIER_KEY_COLUMNS, "supplier_name")
    ids = first_batch_ids(keyed, SUPPLIER_KEY_COLUMNS, "_batch", "supplier_id")
    return ids.select(*SUPPLIER_KEY_COLUMNS, "supplier_id", F.col("_batch").cast("int").alias("batch_number"))


def store_dimension_ids(keys: DataFrame) -> DataFrame:
    """Stable store keys shaped as the store dimension's (store_id, name, city, state)."""
    return keys.select("store_id", F.col("store_name").alias("name"), F.col("store_city").alias("city"),
                       F.col("store_state").alias("state"))


def supplier_dimension_ids(keys: DataFrame) -> DataFrame:
    """Stable supplier keys shaped as the supplier dimension's (supplier_id, name, contact)."""
    return keys.select("supplier_id", F.col("supplier_name").alias("name"),
                       F.col("supplier_contact").alias("contact"))


def _breed_ids(keys: DataFrame) -> DataFrame:
    return keys.select("pet_breed_id", "breed_name")


def upsert_dim_customer(base: DataFrame, late: DataFrame) -> DataFrame:
    """Customer dimension after the later batch: batch customers take its values, others stay, new ones added."""
    breeds = _breed_ids(stable_keys_pet_breed(base, late))
    return upsert(dims.dim_customer(base, breeds), dims.dim_customer(late, breeds), ["customer_id"], check=False)


def upsert_dim_seller(base: DataFrame, late: DataFrame) -> DataFrame:
    """Seller dimension after the later batch."""
    return upsert(dims.dim_seller(base), dims.dim_seller(late), ["seller_id"], check=False)


def upsert_dim_product(base: DataFrame, late: DataFrame) -> DataFrame:
    """Product dimension after the later batch, categories under stable ids."""
    cats = stable_keys_pet_category(base, late).select("pet_category_id", "category_name")
    return upsert(dims.dim_product(base, cats), dims.dim_product(late, cats), ["product_id"], check=False)


def _with_ids(rows: DataFrame, ids: DataFrame, keys: list[str], id_col: str, columns: list[str]) -> DataFrame:
    return attach_ids(rows, ids, keys, keys, id_col, how="inner").select(*columns)


def upsert_dim_store(base: DataFrame, late: DataFrame) -> DataFrame:
    """Store dimension after the later batch under stable store ids."""
    ids = store_dimension_ids(stable_keys_store(base, late))
    keys = ["name", "city", "state"]
    target = _with_ids(dims.store_rows(base), ids, keys, "store_id", dims.STORE_COLUMNS)
    source = _with_ids(dims.store_rows(late), ids, keys, "store_id", dims.STORE_COLUMNS)
    return upsert(target, source, ["store_id"], check=False)


def upsert_dim_supplier(base: DataFrame, late: DataFrame) -> DataFrame:
    """Supplier dimension after the later batch under stable supplier ids."""
    ids = supplier_dimension_ids(stable_keys_supplier(base, late))
    keys = ["name", "contact"]
    target = _with_ids(dims.supplier_rows(base), ids, keys, "supplier_id", dims.SUPPLIER_COLUMNS)
    source = _with_ids(dims.supplier_rows(late), ids, keys, "supplier_id", dims.SUPPLIER_COLUMNS)
    return upsert(target, source, ["supplier_id"], check=False)


def upsert_dim_date(base: DataFrame, late: DataFrame) -> DataFrame:
    """Date dimension over the sale days of both batches."""
    return dims.dim_date(base.select("sale_date").unionByName(late.select("sale_date")))


def batch_facts(base: DataFrame, late: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Fact content of each batch, with the flat columns in ``keep``, under store and supplier ids that are stable over both."""
    stores = store_dimension_ids(stable_keys_store(base, late))
    suppliers = supplier_dimension_ids(stable_keys_supplier(base, late))
    return fact_content(base, stores, suppliers, keep=keep), fact_content(late, stores, suppliers, keep=keep)


def fact_append_idempotent(base: DataFrame, late: DataFrame) -> DataFrame:
    """The fact after appending the later batch: every content v held max(base(v), late(v)) times."""
    b, l = batch_facts(base, late)
    return with_sale_ids(merged_copies(b, l, FACT_CONTENT_COLUMNS))


def row_hash_key(base: DataFrame, late: DataFrame) -> DataFrame:
    """One row per distinct fact content of either batch with its count in each and a 64-bit content key."""
    b, l = batch_facts(base, late)
    counts = content_counts(b, l, FACT_CONTENT_COLUMNS, "n_base", "n_late")
    return counts.select(*FACT_CONTENT_COLUMNS, "n_base", "n_late",
                         content_hash([F.col(c) for c in FACT_CONTENT_COLUMNS]).alias("row_hash"))
