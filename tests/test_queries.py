"""Tests of catalog queries on sample, edge-case and empty tables, against reference SQL if any."""

import re
from math import isfinite

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables
from tillscope import scratch
from tillscope.queries.catalog import QUERIES

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
QUERIES_WITHOUT_SQL = [name for name, query in QUERIES.items() if not query.sql]
NULLABLE_COLUMNS = {"amount_spent", "invoice_number", "invoice_date"}
UNSCALABLE_PLAN_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython"
    r"|Sort .*\n.*Exchange SinglePartition, ENSURE_REQUIREMENTS"
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("sample_tables") / "sf0.001")
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(autouse=True)
def stored_plans_scale(monkeypatch):
    """Fail if a materialized plan has a cross join, row-wise UDF or single-partition sort."""
    original_store = scratch._store

    def check_plan_and_store(df, folder):
        assert not re.search(
            UNSCALABLE_PLAN_PATTERN, df._jdf.queryExecution().executedPlan().toString()
        )
        return original_store(df, folder)

    monkeypatch.setattr(scratch, "_store", check_plan_and_store)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query.run(spark, data_dir), query.sql, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_query_without_sql_handles_edge_case_and_empty_tables(spark, data_dir, name):
    for row in QUERIES[name].run(spark, data_dir).toArrow().to_pylist():
        assert all(
            isfinite(value) for value in row.values() if isinstance(value, float)
        )
        assert {
            column for column, value in row.items() if value is None
        } <= NULLABLE_COLUMNS
