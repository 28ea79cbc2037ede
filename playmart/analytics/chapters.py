"""Chapter progression, death hotspots and leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
)

from playmart.functions.clock import seconds_between
from playmart.functions.payload import with_fields
from playmart.functions.ratios import ratio
from playmart.models.subsets import (
    distinct_events,
    has_event_name,
    placed_events,
    with_difficulty,
)
from playmart.operators.joins import lookup
from playmart.operators.rows import first_row_per_group, top_k_per_group
from playmart.storage.scratch import materialize

_ATTEMPT_KEYS = ["player_id", "chapter_id"]


def compute_chapter_progression(players: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate outcomes per difficulty and chapter for the players who started that chapter.

    A player counts as stopped at a chapter if they never completed it or started a higher one.
    """
    attempts = (
        _get_chapter_events(events.filter("player_id IS NOT NULL"))
        .groupBy(*_ATTEMPT_KEYS)
        .agg(
            bool_or(has_event_name("chapter_started")).alias("started"),
            bool_or(has_event_name("chapter_completed")).alias("completed"),
            count_if(has_event_name("player_died")).alias("deaths"),
        )
        .filter("started")
        .withColumn(
            "furthest", F.max("chapter_id").over(Window.partitionBy("player_id"))
        )
    )
    has_stopped = ~col("completed") & (col("chapter_id") == col("furthest"))
    return (
        with_difficulty(attempts, players)
        .groupBy("difficulty_selected", "chapter_id")
        .agg(
            count("*").alias("players_started"),
            count_if("completed").alias("players_completed"),
            F.sum("deaths").alias("deaths"),
            count_if(has_stopped).alias("players_stopped"),
        )
        .withColumn("completion_rate", ratio("players_completed", "players_started"))
    )


def compute_first_completions(events: DataFrame) -> DataFrame:
    """Compute time, starts and deaths from first start to first completion per player and chapter.

    If the chapter was never completed, all starts and deaths from the first start on are counted.
    """
    event_at = col("event_at")
    chapter_events = materialize(
        _get_chapter_events(placed_events(events)).select(
            *_ATTEMPT_KEYS, "event_name", event_at
        )
    )
    first_starts = (
        chapter_events.filter(has_event_name("chapter_started"))
        .groupBy(*_ATTEMPT_KEYS)
        .agg(F.min(event_at).alias("started_at"))
    )
    since_start = lookup(
        chapter_events,
        first_starts,
        _ATTEMPT_KEYS,
        "inner",
        where=event_at >= col("started_at"),
    )
    first_completions = (
        since_start.filter(has_event_name("chapter_completed"))
        .groupBy(*_ATTEMPT_KEYS)
        .agg(F.min(event_at).alias("completed_at"))
    )
    return (
        lookup(since_start, first_completions, _ATTEMPT_KEYS)
        .filter(col("completed_at").isNull() | (event_at <= col("completed_at")))
        .groupBy(*_ATTEMPT_KEYS, "started_at", "completed_at")
        .agg(
            seconds_between("started_at", "completed_at")
            .cast("double")
            .alias("elapsed_seconds"),
            count_if(has_event_name("chapter_started")).alias("starts"),
            count_if(has_event_name("player_died")).alias("deaths"),
        )
    )


def find_death_hotspots(events: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the top locations by death count per chapter, with the most common cause at each."""
    location_keys = ["chapter_id", "location"]
    deaths = distinct_events(
        events.filter(has_event_name("player_died")), [*location_keys, "death_reason"]
    )
    deaths = materialize(
        deaths.dropna(subset=location_keys).select(
            *location_keys, "death_reason", "player_id"
        )
    )

    location_counts = deaths.groupBy(*location_keys).agg(
        count("*").alias("deaths"), count_distinct("player_id").alias("players")
    )
    chapter_counts = deaths.groupBy("chapter_id").agg(
        count("*").alias("chapter_deaths")
    )
    reason_counts = (
        deaths.dropna(subset="death_reason")
        .groupBy(*location_keys, "death_reason")
        .count()
    )
    top_reasons = first_row_per_group(
        reason_counts, location_keys, [desc("count"), asc("death_reason")]
    )
    return (
        top_k_per_group(
            location_counts, ["chapter_id"], [desc("deaths"), asc("location")], top_k
        )
        .join(chapter_counts, "chapter_id")
        .join(top_reasons, location_keys, "left")
        .select(
            "chapter_id",
            "place",
            "location",
            "deaths",
            "players",
            ratio("deaths", "chapter_deaths").alias("share"),
            col("death_reason").alias("top_reason"),
        )
    )


def build_leaderboard(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Rank the top players by score per chapter and platform. Ties go to the earliest score."""
    board_keys = ["chapter_id", "platform"]
    score_order = [desc("best_score"), asc("achieved_at")]
    completions = placed_events(events).filter(has_event_name("chapter_completed"))
    scores = (
        with_fields(completions, ["chapter_id", "score"])
        .dropna(subset=["chapter_id", "score"])
        .selectExpr(
            *board_keys, "player_id", "score AS best_score", "event_at AS achieved_at"
        )
    )
    best_scores = materialize(
        first_row_per_group(scores, [*board_keys, "player_id"], score_order)
    )
    player_counts = best_scores.groupBy(*board_keys).agg(
        count("*").alias("board_players")
    )
    top_players = top_k_per_group(
        best_scores, board_keys, [*score_order, asc("player_id")], top_k
    )
    return lookup(
        top_players, player_counts, board_keys, "inner", nulls_match=True
    ).select(
        *board_keys, "place", "player_id", "best_score", "achieved_at", "board_players"
    )


def _get_chapter_events(events: DataFrame) -> DataFrame:
    chapter_events = events.filter(
        has_event_name("chapter_started", "chapter_completed", "player_died")
    )
    return distinct_events(chapter_events, ["chapter_id"]).dropna(subset="chapter_id")
