"""Source freshness checks that detect stalled feeds before downstream models are built."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from playmart.functions.clock import DAY, HOUR, seconds_between, timestamp_ntz_literal
from playmart.operators.joins import union_all
from playmart.operators.rows import with_pushdown_barrier


def compute_freshness(
    timestamp_dfs: Mapping[str, DataFrame],
    as_of: datetime,
    stale_after_hours: float = 24,
) -> DataFrame:
    """Return each relation's latest timestamp up to ``as_of`` and its week-over-week daily volume.

    ``timestamp_dfs`` maps each relation to a DataFrame with a single timestamp column. Future-dated
    rows are counted separately so that clock skew cannot make a stalled feed look fresh. ``status``
    is ``stale`` if there is no row within ``stale_after_hours``, otherwise ``thin`` if the last day
    has fewer than half as many rows as the same day a week earlier, otherwise ``fresh``.
    """
    age = seconds_between("time", timestamp_ntz_literal(as_of))
    metrics = (
        F.max(when(age >= 0, col("time"))).alias("newest_at"),
        count_if((age >= 0) & (age < DAY)).alias("rows_last_day"),
        count_if((age >= 7 * DAY) & (age < 8 * DAY)).alias("rows_week_before"),
        count_if(age < 0).alias("future_rows"),
    )
    metrics_df = union_all(
        with_pushdown_barrier(df.toDF("time"), "time").agg(
            lit(name).alias("relation"), *metrics
        )
        for name, df in timestamp_dfs.items()
    )
    lag_seconds = seconds_between("newest_at", timestamp_ntz_literal(as_of))
    status = (
        when(lag_seconds.isNull() | (lag_seconds > stale_after_hours * HOUR), "stale")
        .when(col("rows_last_day") * 2 < col("rows_week_before"), "thin")
        .otherwise("fresh")
    )
    return metrics_df.withColumn("status", status)
