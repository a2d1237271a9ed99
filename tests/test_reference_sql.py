"""Every job with reference SQL returns exactly the rows that SQL gives in DuckDB."""

from __future__ import annotations

import pytest

from pawhouse import jobs
from pawhouse.plans.reference_sql import reference_sql, reference_sql_names
from tests.conftest import duck
from tests.helpers import multiset, spark_rows


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sample):
    folder = f"{data_root}/{sample}"
    result = duck(folder).execute(reference_sql(name))
    expected_cols = [c[0] for c in result.description]
    expected = result.fetchall()
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == expected_cols
    assert multiset(spark_rows(df)) == multiset(expected)
