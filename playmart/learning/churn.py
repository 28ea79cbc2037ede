"""Churn prediction: which recently active players will be inactive for the next two weeks.

The model is a logistic regression on recency and frequency of play. In-session behaviour adds
almost no predictive power, so events are not read.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, every, lit, when

from playmart.learning.regression import Regression
from playmart.models.subsets import active_days

WINDOW_DAYS = 14

_CHURN_MODEL = Regression(
    "binomial",
    features=(
        "idle_days",
        "ln(idle_days)",
        "ln(recent_active_days)",
        "ln(active_days)",
        "ln(tenure_days)",
    ),
    label="churned",
)


def build_churn_features(sessions: DataFrame, cutoff: date) -> DataFrame:
    """Build features for players active in the two weeks before the start of ``cutoff``.

    Features cover all history before the cutoff. Only the ``churned`` label uses later data: it is
    true if no session starts in the two weeks beginning at the cutoff.
    """
    days_ago = datediff(lit(cutoff), "session_date")
    return (
        active_days(sessions)
        .filter(days_ago > -WINDOW_DAYS)
        .groupBy("player_id")
        .agg(
            F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
            count_if(days_ago.between(1, WINDOW_DAYS)).alias("recent_active_days"),
            count_if(days_ago > 0).alias("active_days"),
            F.max(days_ago).alias("tenure_days"),
            every(days_ago > 0).alias("churned"),
        )
        .filter("recent_active_days > 0")
    )


def train(sessions: DataFrame, cutoff: date, model_path: str) -> None:
    """Train the model and save it to a new directory. ``cutoff`` must be at least two weeks old."""
    _CHURN_MODEL.train(build_churn_features(sessions, cutoff), model_path)


def score(sessions: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the saved model's ``churn_probability`` and the label to date per eligible player."""
    scored = _CHURN_MODEL.score(build_churn_features(sessions, cutoff), model_path)
    return scored.select(
        "player_id", "churned", col("prediction").alias("churn_probability")
    )
