"""Every query with a SQL statement returns the same rows as DuckDB running it."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import compare
from wattline.plans import area_load, cleaned_load, events, meters
from wattline.plans.reference_sql import reference_sql

SQL = reference_sql()
JOBS = {n: getattr(m, n) for m in (area_load, meters, cleaned_load, events) for n in SQL if hasattr(m, n)}


def test_every_statement_has_a_query():
    assert set(SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_statement(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.exists(os.path.join(data_dir, "area_load.parquet")):
        pytest.skip(f"no {folder} tables")
    assert compare(JOBS[name](spark, data_dir), SQL[name], data_dir) == []
