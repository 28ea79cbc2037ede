"""Tests that every query runs and matches its SQL spec, if it has one."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from playmart.registry import discover_queries
from playmart.specs import has_spec, spec_sql
from tests.compare import assert_matches_sql
from tests.made_up import write_source

QUERIES = discover_queries()
EVENT_SESSION_JOIN_QUERIES = (
    "event_session_matches",
    "event_first_session",
    "session_step_flags",
    "fct_sessions",
    "fct_game_events",
    "event_attribution_audit",
    "orphan_event_nearest_session",
    "session_summary_reconciliation",
    "session_anomaly_scores",
)
CASES = [
    *((source, name) for source in ("tangled", "small", "empty") for name in QUERIES),
    *(("crowded", name) for name in EVENT_SESSION_JOIN_QUERIES),
]


@pytest.fixture(scope="module")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Check a source's selected queries concurrently, since query planning dominates runtime."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    futures = {}

    def check_query(name, source_dir):
        result = QUERIES[name](spark, source_dir)
        if has_spec(name):
            assert_matches_sql(result, source_dir, spec_sql(name))
        else:
            result.collect()

    def get_futures(source):
        if source not in futures:
            source_dir = request.getfixturevalue(f"{source}_source")
            names = [
                case["name"] for case in selected_cases if case["source"] == source
            ]
            with ThreadPoolExecutor(6) as pool:
                futures[source] = {
                    name: pool.submit(check_query, name, source_dir) for name in names
                }
        return futures[source]

    return get_futures


@pytest.mark.parametrize(("source", "name"), CASES)
def test_query_runs_and_matches_sql_spec(outcomes, source, name):
    outcomes(source)[name].result()


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT 1::BIGINT AS n, 0.5::DOUBLE AS share UNION ALL SELECT 1, 0.5",
        "SELECT 1::BIGINT AS n, 0.500001::DOUBLE AS share",
        "SELECT 1::BIGINT AS n, NULL::DOUBLE AS share",
        "SELECT 1::INT AS n, 0.5::DOUBLE AS share",
    ],
)
def test_assert_matches_sql_detects_small_differences(spark, empty_source, statement):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spark.sql("SELECT 1L AS n, 0.5D AS share"), empty_source, statement
        )
