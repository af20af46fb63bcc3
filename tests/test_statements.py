"""Check that each job with a SQL statement matches DuckDB's result for that statement."""

import pytest

from kerbside.cli import discover_jobs
from kerbside.statements import list_statement_names
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_jobs, run_statement, settings

JOB_NAMES = sorted(set(list_statement_names()) & set(discover_jobs()))
# Results must not depend on these Spark settings, so the edge-case run overrides them.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="module", params=["given", "odd"])
def outcome(request, spark, tables, tmp_path_factory):
    if request.param == "given":
        return tables, run_jobs(spark, tables, JOB_NAMES)
    input_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(input_dir)
    with settings(spark, NON_DEFAULT_SETTINGS):
        return input_dir, run_jobs(spark, input_dir, JOB_NAMES)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_duckdb_result(outcome, name):
    input_dir, futures = outcome
    actual = futures[name].result()
    expected = run_statement(input_dir, name)
    assert list(actual[0]) == list(expected[0])
    assert_same_rows(actual, expected)
