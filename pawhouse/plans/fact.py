"""The sales fact: one row per flat sale that matches a store and a supplier.

Flat rows need a store name and city and a supplier name and contact to reach
the fact; the others are reported with a reason, so that loaded plus dropped
equals the input. The store match is exact by default (a NULL state equals
only NULL); ``state_match="blank"`` treats NULL and '' as equal, which lets one
sale match two stores and multiplies it.

The fact joins the large flat side to the store and supplier dimensions. Both
are at most one row per key and usually small: adaptive execution measures
them at run time and broadcasts them when they fit, and otherwise plans a
shuffle join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawhouse.functions.calendar import date_key
from pawhouse.schemas import FACT_CONTENT_COLUMNS

REQUIRED_FOR_FACT = ["store_name", "store_city", "supplier_name", "supplier_contact"]
FACT_COLUMNS = ["sale_id", *FACT_CONTENT_COLUMNS]

_FLAT_FOR_FACT = [
    "sale_customer_id", "sale_seller_id", "sale_product_id", "sale_date", "sale_quantity", "sale_total_price",
    "store_name", "store_city", "store_state", "supplier_name", "supplier_contact",
]


def matchable(flat: DataFrame) -> DataFrame:
    """Flat rows holding every value the store and supplier match needs."""
    cond = None
    for c in REQUIRED_FOR_FACT:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return flat.filter(cond)


def _state_match(flat_state: Column, dim_state: Column, state_match: str) -> Column:
    if state_match == "exact":
        return flat_state.eqNullSafe(dim_state)
    if state_match == "blank":
        return F.coalesce(flat_state, F.lit("")) == F.coalesce(dim_state, F.lit(""))
    raise ValueError(f"state_match must be 'exact' or 'blank', not {state_match!r}")


def fact_content(flat: DataFrame, stores: DataFrame | None, suppliers: DataFrame | None,
                 state_match: str = "exact", keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows without sale_id: dimension keys and measures of every matching flat row.

    Flat columns named in ``keep`` follow unchanged.

    ``stores`` or ``suppliers`` may be None when that id is not needed and the
    dimension was built from these same flat rows with exact matching: every
    matchable row then matches exactly one member, so the join would neither
    drop nor repeat a row, and the id column is left NULL instead.
    """
    f = matchable(flat.select(*_FLAT_FOR_FACT, *keep)).alias("f")
    joined = f
    store_id = F.lit(None).cast("int")
    supplier_id = F.lit(None).cast("int")
    if stores is not None:
        s = stores.select("store_id", "name", "city", "state").alias("s")
        store_cond = (
            (F.col("f.store_name") == F.col("s.name"))
            & (F.col("f.store_city") == F.col("s.city"))
            & _state_match(F.col("f.store_state"), F.col("s.state"), state_match)
        )
        joined = joined.join(s, store_cond, "inner")
        store_id = F.col("s.store_id")
    if suppliers is not None:
        p = suppliers.select("supplier_id", "name", "contact").alias("p")
        supplier_cond = (F.col("f.supplier_name") == F.col("p.name")) & (F.col("f.supplier_contact") == F.col("p.contact"))
        joined = joined.join(p, supplier_cond, "inner")
        supplier_id = F.col("p.supplier_id")
    return joined.select(
        F.col("f.sale_customer_id").alias("customer_id"),
        F.col("f.sale_seller_id").alias("seller_id"),
        F.col("f.sale_product_id").alias("product_id"),
        store_id.alias("store_id"),
        supplier_id.alias("supplier_id"),
        date_key(F.col("f.sale_date")).alias("date_id"),
        F.col("f.sale_quantity").alias("sale_quantity"),
        F.col("f.sale_total_price").alias("sale_total_price"),
        *[F.col(f"f.{c}") for c in keep],
    )


def with_sale_ids(content: DataFrame, offset: int = 0) -> DataFrame:
    """Give every row a distinct sale_id without a shuffle: ``offset`` plus a per-partition position.

    ``monotonically_increasing_id`` is unique within one computation of the
    frame and below 2**33 times the partition count, so distinct offsets keep
    separately written batches apart.
    """
    return content.select((F.monotonically_increasing_id() + F.lit(offset)).alias("sale_id"), *FACT_CONTENT_COLUMNS)


def fact_sales(flat: DataFrame, stores: DataFrame, suppliers: DataFrame, state_match: str = "exact") -> DataFrame:
    """The sales fact with sale ids."""
    return with_sale_ids(fact_content(flat, stores, suppliers, state_match))


def fact_reconciliation(flat: DataFrame) -> DataFrame:
    """source_file, id, reason for every flat row the fact drops; reason names its first missing value."""
    reason = F.when(F.col("store_name").isNull(), "null_store_name")
    for c in REQUIRED_FOR_FACT[1:]:
        reason = reason.when(F.col(c).isNull(), f"null_{c}")
    return flat.select("source_file", "id", reason.alias("reason")).filter(F.col("reason").isNotNull())
