"""Strictly typed extraction of fields from JSON event payloads.

A field is null if the payload is not a valid JSON object, the key is absent, or the value is null
or has the wrong type. For example, ``"42"`` is not a number and ``42.0`` is not an integer.
"""

from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    substring,
    transform_values,
    when,
    xxhash64,
)


class Kind(Enum):
    """Data type of a payload field. Each value is the corresponding Spark SQL type."""

    INT = "bigint"
    NUM = "double"
    BOOL = "boolean"
    TEXT = "string"
    LIST = "array<string>"


# Documented payload fields by event name.
EVENT_FIELDS = {
    "game_started": {
        "load_time_ms": Kind.INT,
        "resolution": Kind.TEXT,
        "fps_target": Kind.INT,
        "audio_quality": Kind.TEXT,
    },
    "chapter_started": {
        "chapter_id": Kind.INT,
        "chapter_name": Kind.TEXT,
        "location": Kind.TEXT,
        "weather": Kind.TEXT,
        "time_of_day": Kind.TEXT,
    },
    "checkpoint_reached": {
        "chapter_id": Kind.INT,
        "checkpoint_id": Kind.TEXT,
        "time_since_chapter_start_seconds": Kind.INT,
        "health_percentage": Kind.NUM,
        "ammo_count": Kind.INT,
        "inventory_items": Kind.INT,
    },
    "enemy_killed": {
        "chapter_id": Kind.INT,
        "enemy_type": Kind.TEXT,
        "enemy_name": Kind.TEXT,
        "weapon_type": Kind.TEXT,
        "weapon_name": Kind.TEXT,
        "damage_dealt": Kind.INT,
        "headshot": Kind.BOOL,
        "distance_meters": Kind.NUM,
        "xp_gained": Kind.INT,
        "stealth_kill": Kind.BOOL,
    },
    "player_died": {
        "chapter_id": Kind.INT,
        "death_reason": Kind.TEXT,
        "health_at_death": Kind.INT,
        "time_survived_seconds": Kind.INT,
        "last_enemy_type": Kind.TEXT,
        "location": Kind.TEXT,
        "death_count_in_chapter": Kind.INT,
    },
    "item_crafted": {
        "chapter_id": Kind.INT,
        "item_type": Kind.TEXT,
        "materials_used": Kind.LIST,
        "crafting_time_seconds": Kind.NUM,
        "success": Kind.BOOL,
        "workbench_used": Kind.BOOL,
    },
    "chapter_completed": {
        "chapter_id": Kind.INT,
        "completion_time_seconds": Kind.INT,
        "score": Kind.INT,
        "collectibles_found": Kind.INT,
        "deaths_count": Kind.INT,
        "enemies_killed": Kind.INT,
        "accuracy_percentage": Kind.NUM,
    },
    "game_closed": {
        "session_duration_seconds": Kind.INT,
        "reason": Kind.TEXT,
        "total_deaths": Kind.INT,
        "total_enemies_killed": Kind.INT,
        "chapters_completed": Kind.INT,
        "achievements_unlocked": Kind.INT,
        "final_score": Kind.INT,
    },
}

EVENT_NAMES = tuple(EVENT_FIELDS)
FIELD_KINDS = {
    name: kind for fields in EVENT_FIELDS.values() for name, kind in fields.items()
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Spark coerces any JSON value to a string, so parse these kinds as variants and check their type.
_TEXT_KINDS = (Kind.TEXT, Kind.LIST)
# Match any JSON string, capturing its content only if it is an object key.
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = (
    rf'"(?:({_STRING_CONTENT_PATTERN})"(?=\s*+:)|{_STRING_CONTENT_PATTERN}")'
)
_JSON_TYPE_BY_FIRST_CHAR = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def with_fields(
    events: DataFrame, fields: Iterable[str], of: Sequence[str] = ()
) -> DataFrame:
    """Add a typed column for each requested payload field, parsing each payload once.

    If ``of`` lists event names, only those events are parsed and all others get nulls.
    """
    kinds = {name: FIELD_KINDS[name] for name in fields}
    if not kinds:
        return events
    ddl_fields = (
        f"{name}: {'variant' if k in _TEXT_KINDS else k.value}"
        for name, k in kinds.items()
    )
    json_col = col("properties")
    if of:
        json_col = when(col("event_name").isin(*of), json_col)
    parsed = _with_parsed_json(
        events, json_col, f"struct<{', '.join(ddl_fields)}, _seal: string>", "_fields"
    )
    typed_columns = {
        name: _cast_to_kind(col("_fields")[name], kind) for name, kind in kinds.items()
    }
    return parsed.withColumns(typed_columns).drop("_fields")


def with_member_types(events: DataFrame) -> DataFrame:
    """Add ``members``, a map of top-level keys to JSON types, or null for an invalid object.

    String values are blanked first, so each type can be inferred from the value's first character
    without building nested structures.
    """
    type_by_first_char = create_map(
        *(lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )

    def infer_json_type(key: Column, value: Column) -> Column:
        fallback_type = when(value.isNull(), "null").otherwise("number")
        return coalesce(type_by_first_char[substring(value, 1, 1)], fallback_type)

    blanked_json = regexp_replace("properties", _KEY_OR_STRING_PATTERN, '"$1"')
    member_types = transform_values(
        from_json(blanked_json, "map<string, string>"), infer_json_type
    )
    validated = _with_parsed_json(
        events, col("properties"), "struct<_seal: string>", "members"
    )
    return validated.withColumn(
        "members", explode(array(when(isnotnull("members"), member_types)))
    )


def _with_parsed_json(
    events: DataFrame, json_col: Column, schema: str, output_column: str
) -> DataFrame:
    """Parse ``json_col`` into a struct column, or null if it is not a strictly valid JSON object."""
    checksum = xxhash64(json_col)
    # Spark ignores anything after the first JSON value. To detect trailing content, append a
    # sentinel containing the payload's checksum and verify that it directly follows the value.
    # `_seal` is parsed as a string, which accepts any value, so a payload key of that name is safe.
    envelope = concat(
        lit('{"pair": ['),
        json_col,
        lit(', {"_seal": '),
        checksum.cast("string"),
        lit("}]}"),
    )

    def parse_envelope(element_type: str) -> Column:
        return from_json(
            envelope, f"pair array<{element_type}>, flaw string", _STRICT_JSON_OPTIONS
        )

    checksum_matches = get("_parsed.pair", 1)["_seal"].try_cast("bigint") == checksum
    # Reparse corrupt records without payload fields to tell syntax errors from type mismatches.
    syntax_error = when(
        isnotnull("_parsed.flaw"), parse_envelope("struct<_seal: string>")["flaw"]
    )
    payload = when(checksum_matches & syntax_error.isNull(), get("_parsed.pair", 0))
    # A single-element explode blocks predicate pushdown, which would repeat the parse in filters.
    return (
        events.withColumn("_parsed", parse_envelope(schema))
        .withColumn(output_column, explode(array(payload)))
        .drop("_parsed")
    )


def _cast_to_kind(value: Column, kind: Kind) -> Column:
    if kind not in _TEXT_KINDS:
        return value
    cast_value = value.try_cast(kind.value)
    spark_type = schema_of_variant(value)
    if kind is Kind.TEXT:
        return when(spark_type == "STRING", cast_value)
    has_no_nulls = size(array_compact(cast_value)) == size(cast_value)
    return when(
        spark_type.isin("ARRAY<STRING>", "ARRAY<VOID>") & has_no_nulls, cast_value
    )
