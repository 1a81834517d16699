"""Check that every job with a reference SQL query returns the same result as that query in DuckDB."""

from importlib import import_module

import pytest

from rotorwatch.plans import shared_sql
from tests.support.tables import assert_matches_sql, connect

PLAN_MODULES = (
    "payloads",
    "storage",
    "scoring",
    "alerting",
    "maintenance",
    "sensors",
    "training",
    "streams",
)
JOBS_WITH_REFERENCE_SQL = [
    pytest.param(
        getattr(import_module(f"rotorwatch.plans.{module_name}"), name.lower()),
        sql,
        id=name.lower(),
    )
    for module_name in PLAN_MODULES
    for name, sql in vars(import_module(f"rotorwatch.plans.{module_name}_sql")).items()
    if name.isupper() and not name.startswith("_") and not hasattr(shared_sql, name)
]


@pytest.mark.parametrize(("job", "sql"), JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(
    run_on_each, sample_tables, odd_tables, empty_tables, job, sql
):
    sample_result, edge_case_result, empty_result = run_on_each(
        job, sample_tables, odd_tables, empty_tables
    )
    assert assert_matches_sql(sample_result, connect(sample_tables), sql) > 0
    assert assert_matches_sql(edge_case_result, connect(odd_tables), sql) > 0
    assert_matches_sql(empty_result, connect(empty_tables), sql)
