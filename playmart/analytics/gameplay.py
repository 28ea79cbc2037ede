"""Weapon stats, crafting stats and cheat detection from the payloads of deduplicated events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    sqrt,
    zeroifnull,
)

from playmart.functions.clock import HOUR, MINUTE, duration, time_bucket
from playmart.functions.ratios import ratio, sum_if
from playmart.models.subsets import distinct_events, has_event_name, placed_events
from playmart.operators.joins import lookup
from playmart.operators.quantiles import exact_median
from playmart.operators.rows import explode_variants
from playmart.operators.running import RunningAggregate, with_running_aggregates
from playmart.storage.scratch import materialize


def compute_weapon_stats(events: DataFrame) -> DataFrame:
    """Aggregate kills, players, damage, distance, and headshot and stealth rates per weapon."""
    weapon_keys = ["weapon_type", "weapon_name"]
    fields = [
        *weapon_keys,
        "damage_dealt",
        "distance_meters",
        "headshot",
        "stealth_kill",
    ]
    kills = distinct_events(events.filter(has_event_name("enemy_killed")), fields)
    kills = materialize(kills.select("player_id", *fields))
    count = F.count("*")
    usage = kills.groupBy(*weapon_keys).agg(
        count.alias("kills"),
        count_distinct("player_id").alias("players"),
        ratio(count, F.sum(count).over(Window.partitionBy("weapon_type"))).alias(
            "share_of_type"
        ),
        avg("damage_dealt").alias("avg_damage"),
        avg(col("headshot").cast("int")).alias("headshot_rate"),
        avg(col("stealth_kill").cast("int")).alias("stealth_rate"),
    )
    median_distances = exact_median(
        kills, weapon_keys, "distance_meters", "median_distance"
    )
    return lookup(usage, median_distances, weapon_keys, nulls_match=True).select(
        *weapon_keys,
        "kills",
        "players",
        "share_of_type",
        "avg_damage",
        "median_distance",
        "headshot_rate",
        "stealth_rate",
    )


def compute_material_usage(events: DataFrame) -> DataFrame:
    """Count units used, and units wasted in failed attempts, per crafted item and material."""
    fields = ["item_type", "materials_used", "success"]
    recipe_counts = (
        distinct_events(events.filter(has_event_name("item_crafted")), fields)
        .groupBy(*fields)
        .count()
    )
    # The outer explode keeps a null row for crafts without materials, so item totals include them.
    units = recipe_counts.select(
        "*", posexplode_outer("materials_used").alias("index", "material")
    )
    is_first_occurrence = (
        array_position("materials_used", col("material")) == col("index") + 1
    )
    crafts_with_material = sum_if(is_first_occurrence, "count")
    craft_count = sum_if(zeroifnull("index") == 0, "count")
    crafts_per_item = F.sum(craft_count).over(Window.partitionBy("item_type"))
    return (
        units.groupBy("item_type", "material")
        .agg(
            F.sum("count").alias("units"),
            crafts_with_material.alias("crafts"),
            sum_if(~col("success"), "count").alias("wasted_units"),
            ratio(crafts_with_material, crafts_per_item).alias("share_of_crafts"),
        )
        .dropna(subset="material")
    )


def flag_suspected_cheaters(
    events: DataFrame,
    min_kills: int = 10,
    z_threshold: float = 4,
    burst_threshold: int = 30,
) -> DataFrame:
    """Flag improbable headshot rates or kill bursts among players with at least ``min_kills``.

    ``z_score`` compares a player's headshots with the global headshot rate. A burst is the kill
    count in a sliding 60-second window: a running sum of +1 at each kill and -1 a minute later.
    """
    kills = distinct_events(
        placed_events(events).filter(has_event_name("enemy_killed")), ["headshot"]
    )
    deltas = explode_variants(
        [
            {"at": col("event_at"), "change": 1},
            {"at": col("event_at") + duration(MINUTE), "change": -1},
        ]
    )
    is_kill = col("change") > 0
    net_deltas = (
        kills.dropna(subset="headshot")
        .select("player_id", "headshot", deltas)
        .groupBy("player_id", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(is_kill).alias("kills"),
            count_if(is_kill & col("headshot")).alias("headshots"),
        )
    )
    bursts = with_running_aggregates(
        net_deltas,
        ["player_id"],
        ["at"],
        time_bucket("at", HOUR),
        burst=RunningAggregate(F.sum, "change"),
    )
    totals = materialize(
        bursts.groupBy("player_id").agg(
            F.sum("kills").alias("kills"),
            F.sum("headshots").alias("headshots"),
            F.max("burst").alias("max_kills_per_minute"),
        )
    )

    global_rate = totals.select(ratio(F.sum("headshots"), F.sum("kills"))).scalar()
    expected = col("kills") * col("rate")
    z_score = ratio(col("headshots") - expected, sqrt(expected * (1 - col("rate"))))
    is_suspicious = (z_score > z_threshold) | (
        col("max_kills_per_minute") > burst_threshold
    )
    return (
        totals.filter(col("kills") >= min_kills)
        .withColumn("rate", global_rate)
        .select(
            "player_id",
            "kills",
            "headshots",
            z_score.alias("z_score"),
            "max_kills_per_minute",
            coalesce(is_suspicious, lit(False)).alias("suspicious"),
        )
    )
