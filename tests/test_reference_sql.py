"""Each query that has reference SQL returns the same rows as that SQL, at two table sizes."""

from __future__ import annotations

import pytest

from aqpanel.plans import catalog
from aqpanel.plans.sql import reference_sql
from tests.compare import assert_same_rows, duckdb_rows

SQL = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    df = getattr(catalog, name)(spark, tables)
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(SQL[name], tables, df.columns)
    assert_same_rows(got, want)
