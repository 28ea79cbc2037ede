"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from playmart.models import queries
from playmart.operators.joins import lookup
from playmart.plans.project import MARTS
from playmart.plans.refresh import dry_run
from tests.made_up import session, write_source


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_marts_minimize_scans_and_need_no_broadcast(
    spark, small_source, setting, plan_of, mart
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(dry_run(spark, small_source, [mart.name])[mart.name])
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)
    event_scans = re.findall(r"ReadSchema: struct<.*event_time.*", plan)
    payload_scans = [scan for scan in event_scans if "properties" in scan]
    assert len(payload_scans) == (mart.name == "fct_game_events")
    assert len(event_scans) - len(payload_scans) == ("stg_game_events" in mart.inputs)
    assert plan.count("regexp_extract(event_time") == plan.count(
        "raw_game_events.parquet"
    )
    assert not re.search("Condition : .*regexp_extract", plan)


def test_payloads_are_never_shuffled_by_player_alone(
    spark, small_source, setting, plan_of
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(dry_run(spark, small_source, ["fct_game_events"])["fct_game_events"])
    bucket_shuffle, event_id_shuffle = re.findall(
        r"\) Exchange\nInput .*properties.*\nArguments: (.*)", plan
    )
    assert "_day" in bucket_shuffle and "event_id" in event_id_shuffle


def test_event_ids_are_partially_deduplicated_before_shuffle(
    spark, small_source, plan_of
):
    plan = plan_of(dry_run(spark, small_source, ["fct_game_events"])["fct_game_events"])
    assert re.search(r"Arguments: \[event_id#\d+\].*row_number\(\), 1, Partial", plan)


def test_view_supports_predicate_pushdown_and_column_pruning(
    spark, small_source, plan_of
):
    events_df = queries.stg_game_events(spark, small_source)
    plan = plan_of(events_df.filter("player_id = 'p'").select("event_name"))
    assert "EqualTo(player_id,p)" in plan
    assert "ReadSchema: struct<player_id:string,event_name:string>" in plan


@pytest.mark.parametrize(
    ("end", "broadcast"), [("2024-02-02", True), ("2099-01-01", False)]
)
def test_sessions_that_explode_into_many_rows_are_not_broadcast(
    spark, tmp_path, plan_of, end, broadcast
):
    short_sessions = [
        session(None, "p", f"2024-02-{day}", f"2024-02-{day}") for day in range(10, 29)
    ]
    source = write_source(
        tmp_path,
        raw_sessions=short_sessions + [session("s", "q", "2024-02-01", end)] * 9,
    )
    assert (
        "Broadcast" in plan_of(queries.event_session_matches(spark, source))
    ) == broadcast


def test_skewed_key_is_split_in_successive_joins_to_aggregated_tables(
    spark, setting, plan_of
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "20")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "rand(1) AS x"
    )
    lookup_df = spark.range(9).groupBy(col("id").alias("key")).count()
    joined_df = lookup(
        lookup(skewed_df, lookup_df.filter("key = 1"), ["key"], "anti"),
        lookup_df,
        ["key"],
    )
    assert len(joined_df.collect()) == 89_999
    assert (
        len(
            re.findall(
                r"^\(\d+\) \w+Join\(skew=true\)", plan_of(joined_df), re.MULTILINE
            )
        )
        == 2
    )
