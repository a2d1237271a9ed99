"""Physical plans keep the shapes that make the jobs scale."""

from __future__ import annotations

import contextlib
import io

from pawhouse import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_keep_first_limits_before_the_shuffle(spark, small):
    for job in (jobs.dim_customer, jobs.dim_seller, jobs.dim_product):
        text = plan(job(spark, small))
        assert "WindowGroupLimit" in text and "Partial" in text, job.__name__


def test_top_k_marts_use_a_bounded_sort(spark, small):
    for job in (jobs.mart_product_sales, jobs.mart_customer_sales, jobs.mart_store_sales, jobs.mart_supplier_sales):
        assert "TakeOrderedAndProject" in plan(job(spark, small)), job.__name__


def test_dense_ids_have_no_global_window(spark, small):
    for job in (jobs.dim_store, jobs.dim_supplier, jobs.dim_pet_breed, jobs.surrogate_key_dense):
        text = plan(job(spark, small))
        assert "row_number()" not in text, job.__name__


def test_marts_aggregate_before_joining_dimensions(spark, small):
    text = plan(jobs.mart_product_sales_all(spark, small))
    assert "partial_sum" in text
    # The partial aggregate sits below the join with the product dimension.
    assert text.index("partial_sum") > text.index("Join")


def test_scans_prune_columns_and_push_filters(spark, small):
    text = plan(jobs.dim_date(spark, small))
    assert "ReadSchema: struct<sale_date:date>" in text
    assert "PushedFilters: [IsNotNull(sale_date)]" in text
