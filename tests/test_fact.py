"""Sales fact: matching modes, ids, and the loaded-plus-dropped law."""

from __future__ import annotations

from pyspark.sql import functions as F

from pawhouse import jobs
from pawhouse.plans import dims, fact
from pawhouse.schemas import FACT_CONTENT_COLUMNS, FLAT_SCHEMA
from tests.conftest import duck
from tests.helpers import multiset, spark_rows

FACT_SQL = """
WITH store_rows AS (SELECT store_name AS name, store_city AS city, store_state AS state FROM flat_sales
                    WHERE store_name IS NOT NULL GROUP BY ALL),
st AS (SELECT row_number() OVER (ORDER BY name NULLS FIRST, city NULLS FIRST, state NULLS FIRST) AS store_id, * FROM store_rows),
sup_rows AS (SELECT supplier_name AS name, supplier_contact AS contact FROM flat_sales WHERE supplier_name IS NOT NULL GROUP BY ALL),
su AS (SELECT row_number() OVER (ORDER BY name NULLS FIRST, contact NULLS FIRST) AS supplier_id, * FROM sup_rows)
SELECT f.sale_customer_id, f.sale_seller_id, f.sale_product_id, CAST(s.store_id AS INTEGER), CAST(p.supplier_id AS INTEGER),
  CAST(strftime(f.sale_date, '%Y%m%d') AS INTEGER), f.sale_quantity, f.sale_total_price
FROM flat_sales f JOIN st s ON f.store_name = s.name AND f.store_city = s.city AND {state}
JOIN su p ON f.supplier_name = p.name AND f.supplier_contact = p.contact
"""


def test_fact_sales_matches_sql_and_ids_are_distinct(spark, small):
    df = jobs.fact_sales(spark, small).cache()
    expected = duck(small).execute(FACT_SQL.format(state="f.store_state IS NOT DISTINCT FROM s.state")).fetchall()
    assert multiset(spark_rows(df, FACT_CONTENT_COLUMNS)) == multiset(expected)
    assert df.filter(F.col("sale_id").isNull()).count() == 0
    assert df.select("sale_id").distinct().count() == df.count()


def test_blank_mode_matches_sql(spark, odd):
    df = jobs.fact_sales_blank(spark, odd)
    expected = duck(odd).execute(FACT_SQL.format(state="coalesce(f.store_state, '') = coalesce(s.state, '')")).fetchall()
    assert multiset(spark_rows(df, FACT_CONTENT_COLUMNS)) == multiset(expected)


def test_loaded_plus_dropped_equals_input(spark, odd):
    flat = jobs.ingest_flat(spark, odd)
    assert jobs.fact_sales(spark, odd).count() + jobs.fact_reconciliation(spark, odd).count() == flat.count()


def _flat(spark, rows):
    # Made-up sales rows for the test: only the columns the fact needs are set.
    names = FLAT_SCHEMA.fieldNames()
    full = []
    for r in rows:
        values = dict.fromkeys(names)
        values.update(r)
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, FLAT_SCHEMA)


def test_null_and_empty_state_fan_out_only_in_blank_mode(spark):
    common = {"store_name": "S", "store_city": "C", "supplier_name": "P", "supplier_contact": "K",
              "sale_quantity": 1, "source_file": "f"}
    flat = _flat(spark, [dict(common, id=1, store_state=None), dict(common, id=2, store_state="")])
    stores, suppliers = dims.dim_store(flat), dims.dim_supplier(flat)
    assert stores.count() == 2
    assert fact.fact_sales(flat, stores, suppliers).count() == 2
    assert fact.fact_sales(flat, stores, suppliers, state_match="blank").count() == 4


def test_fanout_fact_counts_variant_pairs(spark, small):
    sql = """
    WITH sv AS (SELECT DISTINCT store_name, store_location, store_city, store_state, store_country, store_phone, store_email
                FROM flat_sales WHERE store_name IS NOT NULL),
    pv AS (SELECT DISTINCT supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city,
           supplier_country FROM flat_sales WHERE supplier_name IS NOT NULL)
    SELECT count(*) FROM flat_sales f
    JOIN sv ON f.store_name = sv.store_name AND f.store_city = sv.store_city
      AND coalesce(f.store_state, '') = coalesce(sv.store_state, '')
    JOIN pv ON f.supplier_name = pv.supplier_name AND f.supplier_contact = pv.supplier_contact
    """
    assert jobs.fact_sales_fanout(spark, small).count() == duck(small).execute(sql).fetchall()[0][0]
