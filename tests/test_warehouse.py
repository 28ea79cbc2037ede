"""Tests for building and validating a warehouse and resuming failed runs."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from playmart.period import AS_OF
from playmart.plans import queries, refresh, validation
from playmart.plans.catalog import Catalog, NameConflictError
from playmart.plans.project import MODELS, select_models
from playmart.plans.scratch import SCHEMA_PREFIX_CONF
from playmart.plans.warehouse import Warehouse
from playmart.quality.checks import Severity
from playmart.quality.suites import CHECKS
from tests.made_up import event, player, session, unreadable, write_source

CLEAN_TABLES = {
    "raw_players": [player("p"), player("q")],
    "raw_sessions": [session("s", "p", "2024-02-05 10:00:00", "2024-02-05 11:00:00")],
    "raw_game_events": [event("e", "p", "2024-02-05 10:30:00")],
}
DIMENSION_STEPS = ["staging", "dim_players"]


@pytest.fixture
def open_warehouse(spark, tmp_path_factory, tmp_path):
    """Return a factory that opens the same target with a new source and any table overrides."""

    def make_warehouse(**overrides):
        source = write_source(
            tmp_path_factory.mktemp("it's a source"), **CLEAN_TABLES | overrides
        )
        return Warehouse(spark, source, str(tmp_path))

    return make_warehouse


def test_models_are_published_as_views_and_tables_in_their_schemas(
    spark, open_warehouse
):
    refresh.run(open_warehouse(), AS_OF, DIMENSION_STEPS)
    assert spark.catalog.getTable("staging.stg_players").tableType == "VIEW"
    assert spark.catalog.getTable("marts.dim_players").tableType == "EXTERNAL"
    assert (
        spark.sql("SELECT sum(total_playtime_minutes) FROM marts.dim_players").first()[
            0
        ]
        == 60
    )
    for name in ("staging.stg_players", "marts.dim_players"):
        assert "player" in spark.catalog.getTable(name).description
        assert "Account" in spark.catalog.listColumns(name)[0].description
    assert (
        dict(spark.table("raw.raw_game_events_variant").dtypes)["properties"]
        == "variant"
    )


def test_date_filter_prunes_fact_table_partitions(spark, open_warehouse):
    days = ["2024-02-05", "2024-02-06", "2024-02-07", None]
    warehouse = open_warehouse(
        raw_sessions=[session(str(day), "p", day, day) for day in days],
        raw_game_events=[event(str(day), "p", day) for day in days],
    )
    refresh.run(warehouse, AS_OF, ["staging", "fct_sessions", "fct_game_events"])
    for fact, column in [
        ("fct_sessions", "session_date"),
        ("fct_game_events", "event_date"),
    ]:
        fact_df = spark.table(f"marts.{fact}")
        assert fact_df.columns == [*warehouse.read(fact).columns, column]
        with unreadable(warehouse.store.paths(fact, days[::2])):
            assert [
                row[0] for row in fact_df.filter(f"{column} = '{days[1]}'").collect()
            ] == [days[1]]
            assert [
                row[0] for row in fact_df.filter(f"{column} IS NULL").collect()
            ] == ["None"]


def test_persistent_catalog_rejects_name_owned_by_another_target(
    spark, tmp_path, monkeypatch
):
    def publish(target):
        warehouse = Warehouse(
            spark, source, str(tmp_path / target), schema_prefix="lasting_"
        )
        refresh.run(warehouse, AS_OF, ["stg_players"])

    source = write_source(tmp_path / "source")
    monkeypatch.setattr(Catalog, "is_lasting", True)
    publish("first")
    publish("first")
    with pytest.raises(NameConflictError, match="first"):
        publish("second")


def test_warehouse_run_reports_prefixed_schemas(spark, tmp_path, request):
    spark.conf.set(SCHEMA_PREFIX_CONF, "asked_")
    request.addfinalizer(lambda: spark.conf.unset(SCHEMA_PREFIX_CONF))
    for row in queries.warehouse_run(spark, write_source(tmp_path)).collect():
        assert row.schema_name.startswith("asked_")
        assert spark.catalog.tableExists(f"{row.schema_name}.{row.model}")


def test_default_schema_applies_only_to_models_without_schema(
    spark, open_warehouse, monkeypatch
):
    monkeypatch.setitem(
        MODELS, "stg_players", replace(MODELS["stg_players"], schema=None)
    )
    warehouse = open_warehouse()
    warehouse.default_schema = "dev"
    refresh.run(warehouse, AS_OF, ["staging"])
    assert [table.name for table in spark.catalog.listTables("dev")] == ["stg_players"]


def test_schema_prefix_isolates_published_tables(
    spark, open_warehouse, tmp_path_factory
):
    refresh.run(open_warehouse(), AS_OF, ["staging"])
    other_dir = tmp_path_factory.mktemp("other")
    prefixed_warehouse = Warehouse(
        spark,
        write_source(other_dir),
        str(other_dir / "target"),
        schema_prefix="trial_",
    )
    refresh.run(prefixed_warehouse, AS_OF, ["staging"])
    assert spark.table("trial_staging.stg_players").count() == 0
    assert spark.table("staging.stg_players").count() == 2


def test_rerun_replaces_tables_without_affecting_existing_readers(
    spark, open_warehouse
):
    warehouse = open_warehouse()
    refresh.run(warehouse, AS_OF, DIMENSION_STEPS)
    snapshot_df = warehouse.read("dim_players")
    refresh.run(open_warehouse(raw_players=[player("r")]), AS_OF, DIMENSION_STEPS)
    assert [row.player_id for row in spark.table("marts.dim_players").collect()] == [
        "r"
    ]
    assert snapshot_df.count() == 2


def test_recency_is_measured_from_now_by_default(open_warehouse):
    warehouse = open_warehouse(raw_players=[player("p", str(datetime.now()))])
    refresh.run(warehouse, select=DIMENSION_STEPS)
    assert warehouse.read("dim_players").first().days_since_first_seen in (0, 1)


def test_missing_raw_table_raises_instead_of_building_empty_mart(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "misspelt"), str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh.run(warehouse, AS_OF)
    assert not warehouse.built


def test_rejects_unknown_model_selector():
    with pytest.raises(ValueError, match="mart"):
        select_models(["mart"])


def test_resume_builds_remaining_models_with_original_as_of(
    open_warehouse, monkeypatch
):
    failed_warehouse = open_warehouse()
    original_publish = Warehouse.publish

    def fail_on_dim_players(warehouse, model, *drafts, **kwargs):
        if model.name == "dim_players":
            raise OSError("made-up outage")
        original_publish(warehouse, model, *drafts, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "publish", fail_on_dim_players)
        refresh.run(
            failed_warehouse, datetime(2024, 2, 15), [*DIMENSION_STEPS, "retention"]
        )

    warehouse = open_warehouse()
    assert not warehouse.has("dim_players")
    assert refresh.resume(warehouse) == {"dim_players": refresh.BUILT}
    assert warehouse.read("dim_players").first().days_since_first_seen == 10
    assert warehouse.store.paths("retention") == failed_warehouse.store.paths(
        "retention"
    )

    version = warehouse.store.version
    assert refresh.resume(warehouse) == {}
    assert warehouse.store.version == version


def test_failed_check_skips_only_downstream_models(open_warehouse):
    valid_warehouse = open_warehouse()
    report = validation.build(valid_warehouse, AS_OF)
    assert report.passed
    assert sum(map(len, report.results.values())) == 122

    invalid_warehouse = open_warehouse(raw_game_events=[event("e", "p", "no time")])
    report = validation.build(invalid_warehouse, AS_OF)
    assert not report.succeeded
    assert report.status("raw_game_events") == report.status("retention") == "passed"
    assert [result.column_name for result in report.failed("stg_game_events")] == [
        "event_at"
    ]
    assert set(report.skipped) == {"fct_sessions", "fct_game_events", "funnel_sessions"}
    assert invalid_warehouse.store.paths("fct_sessions") == valid_warehouse.store.paths(
        "fct_sessions"
    )
    assert invalid_warehouse.store.paths("retention") != valid_warehouse.store.paths(
        "retention"
    )
    assert refresh.resume(invalid_warehouse) == {}


def test_errors_block_downstream_models_but_warnings_do_not(
    open_warehouse, monkeypatch
):
    relaxed_checks = [
        (
            replace(check, severity=Severity.WARN)
            if check.column == "country_code"
            else check
        )
        for check in CHECKS["stg_players"]
    ]
    monkeypatch.setitem(CHECKS, "stg_players", relaxed_checks)
    warehouse = open_warehouse(
        raw_players=[player("p", country="xx")],
        raw_game_events=[event("e", "p", "no time")],
    )
    report = validation.build(warehouse, AS_OF)
    assert report.status("stg_players") == report.status("stg_game_events") == "failed"
    assert set(report.skipped) == {"fct_sessions", "fct_game_events", "funnel_sessions"}


def test_revalidation_overwrites_stored_overlap_failures(open_warehouse):
    nested_session = session("t", "p", "2024-02-05 10:10:00", "2024-02-05 10:20:00")
    invalid_warehouse = open_warehouse(
        raw_sessions=[*CLEAN_TABLES["raw_sessions"], nested_session]
    )
    assert validation.validate(invalid_warehouse).status("raw_sessions") == "failed"
    assert invalid_warehouse.store.read("sessions_no_overlap").first()[:3] == (
        "p",
        "s",
        "t",
    )

    valid_warehouse = open_warehouse()
    assert validation.validate(valid_warehouse).status("raw_sessions") == "passed"
    assert valid_warehouse.store.read("sessions_no_overlap").isEmpty()
