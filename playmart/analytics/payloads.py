"""Typed tables and schema drift detection for event payloads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    expr,
    isnull,
    length,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from playmart.concurrency import map_concurrently
from playmart.functions.payload import (
    EVENT_FIELDS,
    Kind,
    with_fields,
    with_member_types,
)
from playmart.functions.ratios import ratio, sum_if
from playmart.models.subsets import has_event_name
from playmart.operators.joins import union_all
from playmart.operators.rows import explode_variants
from playmart.storage.scratch import new_scratch_path
from playmart.storage.tables import Draft, TableStore
from playmart.storage.writing import write_partitioned

OTHER_EVENTS = "other_events"

# Matches the next number or escape-free string in a JSON object. Each match is anchored to the end
# of the previous one, so matching stops at unexpected input and never changes a payload's validity.
_JSON_KEY_PATTERN = r'[{,] ?"\w++": ?'
_NEXT_SCALAR_PATTERN = (
    rf"\G(?<before>{_JSON_KEY_PATTERN}(?:(?:true|false|null){_JSON_KEY_PATTERN})*+)"
    r'(?:(?<quote>")[^"\\\x00-\x1f]*+"|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}]))'
)


def write_typed_tables(events: DataFrame, store: TableStore) -> None:
    """Overwrite one table per event name, with the documented payload fields as typed columns.

    Events with an unknown or null name are written to ``other_events`` unchanged. The input is read
    once and partitioned by name to avoid a full scan for each table.
    """
    spark = store.spark
    routed = events.withColumn(
        "table",
        when(has_event_name(*EVENT_FIELDS), col("event_name")).otherwise(OTHER_EVENTS),
    )
    scratch_path = new_scratch_path(spark, "routed-events")
    write_partitioned(routed, scratch_path, "table")
    routed = spark.read.schema(routed.schema).parquet(scratch_path)

    def write_table(table: str) -> Draft:
        table_events = routed.filter(col("table") == table).drop("table")
        return store.replace(
            table, with_fields(table_events, EVENT_FIELDS.get(table, ()))
        )

    store.commit(*map_concurrently(spark, write_table, [*EVENT_FIELDS, OTHER_EVENTS]))


def profile_typed_tables(store: TableStore) -> DataFrame:
    """Compute the row count, non-null count and control total per typed table and field."""
    profiles = []
    for event_name, fields in EVENT_FIELDS.items():
        measures = [
            struct(
                count(name).alias("filled"),
                zeroifnull(
                    F.sum(_control_total_value(name, kind).cast("double"))
                ).alias("total"),
            ).alias(name)
            for name, kind in fields.items()
        ]
        field_rows = explode_variants(
            {"field_name": name, "measures": col(name)} for name in fields
        )
        totals = store.read(event_name).agg(count("*").alias("events"), *measures)
        profiles.append(
            totals.select(lit(event_name).alias("event_name"), "events", field_rows)
        )
    return union_all(profiles).select(
        "event_name", "field_name", "events", "measures.*"
    )


def detect_schema_drift(events: DataFrame) -> DataFrame:
    """Report the top-level payload keys and their JSON types per event name and game version.

    Null payloads are reported as ``absent`` and other non-object payloads as ``invalid``, both with
    a null key. Scalar values are masked first, leaving few distinct payloads, so parsing is cheap.
    """
    group_keys = ["event_name", "game_version"]
    masked = regexp_replace(
        "properties", _NEXT_SCALAR_PATTERN, "${before}${quote}0${quote}"
    )
    payload_counts = events.groupBy(*group_keys, masked.alias("properties")).count()

    error_type = when(isnull("properties"), "absent").when(isnull("members"), "invalid")
    # The outer explode keeps a row with a null type for empty objects, so totals include them.
    json_keys = posexplode_outer(array_distinct(map_keys("members"))).alias(
        "index", "field_name"
    )
    field_types = (
        with_member_types(payload_counts)
        .select("*", json_keys)
        .withColumn("json_type", coalesce(error_type, expr("members[field_name]")))
    )
    event_count = sum_if(zeroifnull("index") == 0, "count")
    events_per_group = F.sum(event_count).over(Window.partitionBy(*group_keys))
    documented_fields = create_map(
        *(
            lit(part)
            for name, fields in EVENT_FIELDS.items()
            for part in (name, list(fields))
        )
    )
    is_documented = array_contains(
        documented_fields[col("event_name")], col("field_name")
    )
    return (
        field_types.groupBy(*group_keys, "field_name", "json_type")
        .agg(
            F.sum("count").alias("events"),
            ratio(F.sum("count"), events_per_group).alias("share"),
        )
        .dropna(subset="json_type")
        .withColumn("documented", coalesce(is_documented, lit(False)))
    )


def _control_total_value(field: str, kind: Kind) -> Column:
    """Return the value to sum: the length of a string or list, else the value (1 for true)."""
    if kind is Kind.TEXT:
        return length(field)
    if kind is Kind.LIST:
        return array_size(field)
    return col(field)
