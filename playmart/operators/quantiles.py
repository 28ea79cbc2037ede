"""Distributed exact quantiles and ranks. Spark's built-ins process a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    log1p,
    signum,
    when,
    zeroifnull,
)

from playmart.operators.joins import lookup
from playmart.operators.running import RunningAggregate, with_running_aggregates
from playmart.storage.scratch import materialize

# Values are ranked in chunks on a logarithmic scale, each about 0.4% wide.
_CHUNKS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, given a map of output column to percentage.

    Each result is the smallest value with at least that percentage of rows at or below it.
    Nulls are ignored, and groups with only nulls are omitted.
    """
    agg_exprs = [
        _min_if(value_col, col("_through") * 100 >= col("_total") * percent).alias(
            output_col
        )
        for output_col, percent in percentiles.items()
    ]
    return _cumulative_histogram(df, keys, value_col).groupBy(*keys).agg(*agg_exprs)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median per group, ignoring nulls. Even counts average the two middle values."""
    lower = _min_if(value_col, col("_through") * 2 >= col("_total"))
    upper = _min_if(value_col, col("_through") * 2 > col("_total"))
    return (
        _cumulative_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias(output_col))
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's descending rank within its group, starting at 1. Ties share a rank."""
    rank = zeroifnull("_above") + 1
    ranks = _cumulative_histogram(df, keys, value_col).select(
        *keys, value_col, rank.alias(output_col)
    )
    return lookup(df, ranks, [*keys, value_col], nulls_match=True)


def ks_distance(
    df: DataFrame, keys: Sequence[str], subgroup_col: str, value_col: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each subgroup and its whole group.

    Returns the number of ``observations`` and the ``distance``, the maximum gap between the two
    empirical CDFs. The maximum occurs at or just below one of the subgroup's own values, so there
    is no need to join each subgroup to every value in its group.
    """
    histogram = materialize(_histogram(df, [*keys, subgroup_col], value_col))
    pooled = histogram.groupBy(*keys, value_col).agg(F.sum("count").alias("count"))
    cdf = col("_through") / col("_total")
    cdf_below = (col("_through") - col("count")) / col("_total")
    pooled_cdf = _with_cumulative_counts(pooled, keys, value_col).select(
        *keys, value_col, cdf.alias("_whole_through"), cdf_below.alias("_whole_below")
    )
    subgroup_counts = _with_cumulative_counts(
        histogram, [*keys, subgroup_col], value_col
    )
    gap = greatest(cdf - col("_whole_through"), col("_whole_below") - cdf_below)
    return (
        lookup(subgroup_counts, pooled_cdf, [*keys, value_col], nulls_match=True)
        .groupBy(*keys, subgroup_col)
        .agg(F.sum("count").alias("observations"), F.max(gap).alias("distance"))
    )


def _min_if(value_col: str, condition: Column) -> Column:
    return F.min(when(condition, col(value_col)))


def _histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()


def _cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    return _with_cumulative_counts(_histogram(df, keys, value_col), keys, value_col)


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the count of rows at or below each distinct value, and the group's total count."""
    magnitude = log1p(F.abs(col(value_col).cast("double")))
    cumulative = with_running_aggregates(
        histogram,
        keys,
        order=[value_col],
        chunk=floor(signum(value_col) * magnitude * _CHUNKS_PER_LOG_UNIT),
        _through=RunningAggregate(F.sum, "count"),
        _above=RunningAggregate(F.sum, "count", backward=True, exclusive=True),
    )
    return cumulative.withColumn("_total", col("_through") + zeroifnull("_above"))
