"""Joint chapter and player ratings based on deaths per completion.

Expected deaths per completion are the player rating times the chapter rating, which corrects for
the higher skill of players who reach late chapters. Each rating is ``(1 + deaths) / (1 + exposure)``,
where exposure is the sum of the counterpart ratings over all completions. The add-one smoothing
shrinks ratings with few observations towards 1.
"""

from dataclasses import dataclass
from math import inf, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    count,
    count_distinct,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
)

from playmart.models.subsets import distinct_events, has_event_name
from playmart.operators.joins import lookup
from playmart.storage.scratch import materialize

TOLERANCE = 1e-10

_ANDERSON_HISTORY_SIZE = 6


def fit_joint_ratings(events: DataFrame) -> DataFrame:
    """Return one row per player and per chapter with a completion. Higher ratings mean more deaths."""
    completions = events.filter(
        has_event_name("chapter_completed") & isnotnull("player_id")
    )
    pairs = materialize(
        distinct_events(completions, ["chapter_id", "deaths_count"])
        .filter("chapter_id IS NOT NULL AND deaths_count >= 0")
        .groupBy("player_id", "chapter_id")
        .agg(count("*").alias("observations"), F.sum("deaths_count").alias("deaths"))
    )
    pairs_by_player = (
        pairs.repartition("player_id").sortWithinPartitions("player_id").persist()
    )
    try:
        totals = (
            count_distinct("player_id"),
            count_distinct("chapter_id"),
            F.sum("deaths"),
        )
        ratings = _RatingSolver(
            pairs_by_player, *pairs_by_player.agg(*totals).first()
        ).chapter_ratings()
    finally:
        pairs_by_player.unpersist()

    rated_pairs = _with_player_ratings(pairs, ratings)
    return _summarize_ratings(rated_pairs, "player").unionByName(
        _summarize_ratings(rated_pairs, "chapter")
    )


def _summarize_ratings(rated_pairs: DataFrame, entity_type: str) -> DataFrame:
    entity_id = col(f"{entity_type}_id").cast("string").alias("entity_id")
    return rated_pairs.groupBy(lit(entity_type).alias("kind"), entity_id).agg(
        F.sum("observations").alias("observations"),
        F.sum("deaths").alias("deaths"),
        F.max(f"{entity_type}_rating").alias("rating"),
    )


def _with_player_ratings(pairs: DataFrame, chapter_ratings: DataFrame) -> DataFrame:
    # Each window partition has one row per chapter, regardless of the number of completions.
    player_window = Window.partitionBy("player_id")
    deaths = F.sum("deaths").over(player_window)
    exposure = F.sum(col("observations") * col("chapter_rating")).over(player_window)
    rated_pairs = lookup(pairs, chapter_ratings, ["chapter_id"], "inner")
    return rated_pairs.withColumn("player_rating", (1 + deaths) / (1 + exposure))


@dataclass(frozen=True)
class _RatingSolver:
    """Solves for ``chapter_rating`` by alternating player and chapter updates until convergence."""

    pairs: DataFrame
    players: int
    chapters: int
    deaths: int | None

    def chapter_ratings(self) -> DataFrame:
        """Iterate until the ratings converge. They stay in a DataFrame, along with recent log
        ratings (``results``) and residuals (``changes``). Only aggregates are collected to the driver.
        """
        ratings = self.pairs.select("chapter_id").distinct()
        empty_array = array().cast("array<double>")
        ratings = ratings.withColumns(
            {"chapter_rating": lit(1.0), "results": empty_array, "changes": empty_array}
        )
        history_size, best_residual = 0, inf
        while self.chapters:
            history = self._one_pass(ratings)
            max_residual, inner_products = _measure_changes(history)
            if max_residual <= TOLERANCE:
                break
            is_diverging = max_residual > 2 * best_residual
            history_size = (
                1 if is_diverging else min(history_size + 1, _ANDERSON_HISTORY_SIZE)
            )
            best_residual = min(best_residual, max_residual)
            next_log_rating = _anderson_extrapolate(
                inner_products[: history_size - 1, :history_size]
            )
            ratings = history.withColumn("chapter_rating", exp(next_log_rating))
        return ratings.select("chapter_id", "chapter_rating")

    def _one_pass(self, ratings: DataFrame) -> DataFrame:
        """Update player ratings, then chapter ratings, and prepend the result to the history."""
        exposure = F.sum(col("observations") * col("player_rating"))
        chapters = materialize(
            _with_player_ratings(
                self.pairs, ratings.select("chapter_id", "chapter_rating")
            )
            .groupBy("chapter_id")
            .agg(F.sum("deaths").alias("deaths"), exposure.alias("exposure"))
            .join(ratings, "chapter_id")
        )
        totals = chapters.selectExpr(
            "sum(chapter_rating)", "sum(chapter_rating * exposure)"
        )
        log_rating = log1p("deaths") - log1p(
            col("exposure") * self._scale(*totals.first())
        )
        latest_values = {
            "results": log_rating,
            "changes": log_rating - log("chapter_rating"),
        }
        history_cols = (
            F.slice(array_prepend(name, value), 1, _ANDERSON_HISTORY_SIZE).alias(name)
            for name, value in latest_values.items()
        )
        return chapters.select("chapter_id", *history_cols)

    def _scale(self, chapter_total: float, expected_deaths: float) -> float:
        """Return the optimal factor by which to multiply player ratings and divide chapter ratings.

        Rescaling leaves expected deaths unchanged, so plain iteration converges slowly on the scale.
        """
        player_total = self.players + self.deaths - expected_deaths
        count_diff = self.players - self.chapters
        return (
            count_diff + sqrt(count_diff**2 + 4 * player_total * chapter_total)
        ) / (2 * player_total)


def _measure_changes(history: DataFrame) -> tuple[float, np.ndarray]:
    """Return the latest maximum absolute residual and the inner products for Anderson acceleration.

    Matrix rows correspond to the differences between the latest residual and each earlier one.
    Columns correspond to the latest residual, followed by the same differences.
    """
    diffs = [
        f"(changes[0] - get(changes, {lag}))"
        for lag in range(1, _ANDERSON_HISTORY_SIZE)
    ]
    product_exprs = (
        f"sum({diff} * {other})" for diff in diffs for other in ("changes[0]", *diffs)
    )
    max_residual, *inner_products = history.selectExpr(
        "max(abs(changes[0]))", *product_exprs
    ).first()
    return max_residual, np.array(inner_products, float).reshape(len(diffs), -1)


def _anderson_extrapolate(inner_products: np.ndarray) -> Column:
    """Apply Anderson acceleration: combine recent iterates to minimise their combined residual."""
    norms = np.sqrt(inner_products[:, 1:].diagonal()).clip(min=1e-100)
    weights, *_ = np.linalg.lstsq(
        inner_products[:, 1:] / np.outer(norms, norms), inner_products[:, 0] / norms
    )
    iterates = col("results")
    correction = lit(0.0)
    for lag, weight in enumerate((weights / norms).tolist(), 1):
        correction += weight * (iterates[0] - iterates[lag])
    return iterates[0] - least(greatest(correction, lit(-1)), lit(1))
