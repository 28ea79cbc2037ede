"""Player segmentation: k-means on each player's share of checkpoints, kills, deaths and crafting."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    isnotnull,
    lit,
    struct,
)

from playmart.functions.ratios import ratio
from playmart.models.subsets import distinct_events, has_event_name
from playmart.operators.rows import create_literal_df

SHARES = {
    "checkpoint_share": "checkpoint_reached",
    "kill_share": "enemy_killed",
    "death_share": "player_died",
    "craft_share": "item_crafted",
}

_CENTROID_SCHEMA = ", ".join(["segment int", *(f"{share} double" for share in SHARES)])
_MIN_TASKS = 8
_POINTS_PER_TASK = 200_000


def compute_action_shares(events: DataFrame, min_actions: int = 10) -> DataFrame:
    """Compute each action type's share per player with at least ``min_actions`` distinct actions."""
    actions = distinct_events(
        events.filter(isnotnull("player_id") & has_event_name(*SHARES.values()))
    )
    count = F.count("*")
    share_cols = (
        ratio(count_if(has_event_name(event)), count).alias(name)
        for name, event in SHARES.items()
    )
    action_shares = actions.groupBy("player_id").agg(
        count.alias("actions"), *share_cols
    )
    return action_shares.filter(col("actions") >= min_actions)


def fit_centroids(
    action_shares: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return ``num_segments`` k-means centroids, or fewer if there are fewer distinct points."""
    points = action_shares.groupBy(array(*SHARES).alias("point")).agg(
        F.count("*").alias("players")
    )
    num_points = points.count()
    if num_points <= num_segments:
        centroids = [row.point for row in points.collect()]
    else:
        # Initialisation depends on partitioning and row order, so derive both from the values alone.
        num_partitions = max(_MIN_TASKS, num_points // _POINTS_PER_TASK)
        partitioned = points.repartition(num_partitions, "point").sortWithinPartitions(
            "point"
        )
        estimator = KMeans(
            k=num_segments, weightCol="players", seed=seed, initSteps=4, maxIter=200
        )
        model = estimator.fit(
            partitioned.withColumn("features", array_to_vector("point"))
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    rows = [(segment, *centroid) for segment, centroid in enumerate(sorted(centroids))]
    return create_literal_df(action_shares.sparkSession, rows, _CENTROID_SCHEMA)


def with_segment(action_shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each row the ``segment`` of its nearest centroid from :func:`fit_centroids`."""
    distances = [
        struct(_squared_distance(centroid), lit(centroid.segment))
        for centroid in centroids.collect()
    ]
    nearest = array_min(
        array(*distances).cast("array<struct<distance: double, segment: int>>")
    )
    return action_shares.withColumn("segment", nearest["segment"])


def _squared_distance(centroid: Row) -> Column:
    return sum((col(share) - centroid[share]) ** 2 for share in SHARES)
