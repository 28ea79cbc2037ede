"""Predefined queries that fit a model and compare it with actuals from the reporting period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playmart.learning import (
    anomalies,
    churn,
    forecast,
    playtime,
    ratings,
    releases,
    segments,
    walks,
)
from playmart.models.staging import EVENTS, PLAYERS, SESSIONS, STAGING_MODELS
from playmart.period import AS_OF, LAST_DAY, LAUNCH_DAY
from playmart.quality.suites import PLATFORMS
from playmart.storage.scratch import materialize, new_scratch_path, create_scratch_store


def checkpoint_completion_odds(spark: SparkSession, source: str) -> DataFrame:
    """Return, per checkpoint, the probability of completing a chapter before closing the game.

    A low probability indicates a section where players drop off.
    """
    return walks.compute_completion_probabilities(EVENTS.read(spark, source))


def chapter_difficulty_ratings(spark: SparkSession, source: str) -> DataFrame:
    """Rate chapters and players jointly by deaths per completion.

    Simple averages understate the difficulty of late chapters, which only skilled players reach.
    """
    return ratings.fit_joint_ratings(EVENTS.read(spark, source))


def churn_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict churn in the period's last two weeks, training on the preceding two.

    The scores identify at-risk players early enough to re-engage them.
    """
    sessions = SESSIONS.read(spark, source)
    model_path = new_scratch_path(spark, "churn-model")
    window = timedelta(churn.WINDOW_DAYS)
    cutoff = AS_OF.date() - window
    churn.train(sessions, cutoff - window, model_path)
    return churn.score(sessions, cutoff, model_path)


def playtime_prediction(spark: SparkSession, source: str) -> DataFrame:
    """Predict playtime in weeks two to four for later cohorts, training on the launch cohorts.

    This allows a campaign to be evaluated after one week instead of four.
    """
    players = PLAYERS.read(spark, source)
    sessions = SESSIONS.read(spark, source)
    model_path = new_scratch_path(spark, "playtime-model")
    train_end = LAUNCH_DAY + timedelta(13)
    last_mature_date = AS_OF.date() - timedelta(playtime.HORIZON_DAYS)
    playtime.train(
        playtime.newcomers(players, sessions, LAUNCH_DAY, train_end), model_path
    )
    holdout_df = playtime.newcomers(
        players, sessions, train_end + timedelta(1), last_mature_date
    )
    return playtime.score(holdout_df, model_path)


def player_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster players into four play styles and save the centroids.

    Changes to the game can then be evaluated per segment.
    """
    action_shares = materialize(
        segments.compute_action_shares(EVENTS.read(spark, source))
    )
    centroids = create_scratch_store(spark, "segments").save(
        "centres", segments.fit_centroids(action_shares)
    )
    return segments.with_segment(action_shares, centroids)


def active_players_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the daily active players forecast against actuals for the period's last week.

    The forecast error distinguishes unexpected changes from normal cohort decay.
    """
    start_date = AS_OF.date() - timedelta(weeks=1)
    return forecast.forecast_actives(
        SESSIONS.read(spark, source), PLATFORMS, start_date
    )


def session_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank sessions by how anomalous their duration, event rate, event mix and payload values are.

    This detects bots and broken clients that no existing rule covers.
    """
    return anomalies.score_session_anomalies(
        SESSIONS.read(spark, source), EVENTS.read(spark, source)
    )


def release_retention_effect(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each game version's effect on 7-day retention among otherwise similar players.

    Raw rates suffer from selection bias, because more engaged players update first.
    """
    players, sessions, events = (
        staging.read(spark, source) for staging in STAGING_MODELS
    )
    return releases.estimate_retention_effects(players, sessions, events, LAST_DAY)
