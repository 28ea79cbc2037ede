"""Streaming event ingestion: staging, deduplication and per-load data quality checks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, struct, when

from playmart.concurrency import run_concurrently
from playmart.models.staging import EVENTS
from playmart.operators.joins import null_safe_semi_join, lookup, union_all
from playmart.operators.rows import explode_variants
from playmart.quality.checks import Relationship, RowCheck
from playmart.quality.suites import get_checks_by_type
from playmart.sources.parquet import read_deliveries, read_raw
from playmart.sources.schemas import RAW_EVENTS, RAW_PLAYERS
from playmart.storage.partitions import PartitionedTable, by_day
from playmart.storage.scratch import materialize
from playmart.storage.tables import Draft
from playmart.streaming.job import StreamJob, UpsertJob
from playmart.streaming.marks import DEDUP_KEY, with_fingerprint

_LOG = logging.getLogger(__name__)


class StagedEvents(StreamJob):
    """Stage and deduplicate raw events, quarantining rows without an id or timestamp.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict Spark's state. Each
    batch is deduplicated against the target table instead, reading only the keys for its own dates.
    """

    follows = (RAW_EVENTS.name,)
    tables = {
        "events": (
            "event_id string, player_id string, game_version string, properties string, "
            "event_at timestamp_ntz, event_name string, platform string, fingerprint bigint"
        ),
        "quarantine": f"{RAW_EVENTS.schema}, reason string",
    }

    def result(self) -> DataFrame:
        return self.store.read("events").drop("fingerprint")

    def _plan(self, raw_events: DataFrame) -> DataFrame:
        staged = EVENTS.stage(raw_events.withColumn("raw", struct("*")), keep=["raw"])
        reason = when(isnull("event_id"), "no_event_id").when(
            isnull("event_at"), "no_time"
        )
        rejection = when(reason.isNotNull(), col("raw").withField("reason", reason))
        return staged.withColumn("rejection", rejection).drop("raw")

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        events_table = PartitionedTable(
            self.store, "events", DEDUP_KEY, by_day("event_at")
        )
        valid = with_fingerprint(batch.filter("rejection IS NULL").drop("rejection"))
        rejected = batch.filter("rejection IS NOT NULL").select("rejection.*")
        return run_concurrently(
            self.spark,
            lambda: events_table.append(events_table.unseen(valid)),
            lambda: self.store.append("quarantine", rejected),
        )


class SourceChecks(UpsertJob):
    """Run row-level source checks on event deliveries, recording failures per load and check.

    The referential integrity check passes if the player is in ``raw_players``, or arrived in
    ``player_deliveries`` no later than the event's load. A check that fails for more than
    ``alert_percent`` of a load's rows is flagged and logged as an alert.
    """

    follows = (RAW_EVENTS.deliveries,)
    table = "results"
    keys = ("loaded_at", "check_name", "column_name")
    tables = {
        table: (
            "loaded_at timestamp_ntz, check_name string, column_name string, "
            "checked_rows bigint, failing_rows bigint"
        ),
        "failing_rows": f"{RAW_EVENTS.delivery_schema}, check_name string, column_name string",
    }

    def __init__(
        self, spark: SparkSession, source: str, target: str, alert_percent: float = 1
    ) -> None:
        super().__init__(spark, source, target)
        self._alert_percent = alert_percent

    def result(self) -> DataFrame:
        exceeds_threshold = (
            col("failing_rows") * 100 > col("checked_rows") * self._alert_percent
        )
        return super().result().withColumn("alert", exceeds_threshold)

    def _plan(self, event_deliveries: DataFrame) -> DataFrame:
        return event_deliveries

    def _merge(self, batch: DataFrame) -> Sequence[Draft]:
        rules = [
            (check, check.violated())
            for check in get_checks_by_type(RAW_EVENTS.name, RowCheck)
        ]
        (relationship,) = get_checks_by_type(RAW_EVENTS.name, Relationship)
        check_results = explode_variants(
            {
                "check_name": check.name,
                "column_name": check.column,
                "violated": violated,
            }
            for check, violated in (*rules, (relationship, col("unknown")))
        )
        flagged = lookup(
            batch, self._unknown_players(batch), ["player_id", "loaded_at"]
        )
        checked = flagged.select(*batch.columns, check_results)
        counts = checked.groupBy(*self.keys).agg(
            count("*").alias("checked_rows"), count_if("violated").alias("failing_rows")
        )
        return run_concurrently(
            self.spark,
            lambda: self._result.add(counts),
            lambda: self.store.append(
                "failing_rows", checked.filter("violated").drop("violated")
            ),
        )

    def _unknown_players(self, batch: DataFrame) -> DataFrame:
        """Return the batch's (player, load) pairs that have no player record as of that load."""
        player_dfs = (
            read(self.spark, self.source, RAW_PLAYERS)
            for read in (read_raw, read_deliveries)
        )
        known = (
            union_all(player_dfs)
            .selectExpr("player_id", "loaded_at AS since")
            .distinct()
        )
        batch_players = batch.select("player_id", "loaded_at").distinct()
        exists_at_load = expr("since IS NULL OR since <= loaded_at")
        unknown = lookup(
            batch_players, known, ["player_id"], "anti", where=exists_at_load
        )
        return materialize(unknown).withColumn("unknown", lit(True))

    def _after_commit(self, batch: DataFrame) -> None:
        alerts = null_safe_semi_join(
            self.result().filter("alert"), batch, ["loaded_at"]
        )
        latest_per_check = alerts.groupBy("check_name", "column_name").agg(
            F.max("loaded_at")
        )
        for alert in latest_per_check.collect():
            _LOG.warning("too many rows fail %s on %s, last in load %s", *alert)
