"""The deduplication key and slim event records that the streaming jobs store."""

from pyspark.sql import DataFrame

from playmart.functions.identity import fingerprint
from playmart.models.staging import EVENTS
from playmart.models.subsets import placed_events

DEDUP_KEY = ("fingerprint", "event_id", "event_at")
DEDUP_KEY_SCHEMA = "fingerprint bigint, event_id string, event_at timestamp_ntz"
SLIM_EVENT_SCHEMA = f"{DEDUP_KEY_SCHEMA}, player_id string, event_name string"


def with_fingerprint(events: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` of all columns, so that only exact duplicates share a ``DEDUP_KEY``."""
    return events.withColumn("fingerprint", fingerprint(events.columns))


def to_slim_events(raw_events: DataFrame) -> DataFrame:
    """Stage raw events and select only the deduplication key, player id and event name."""
    events = with_fingerprint(placed_events(EVENTS.stage(raw_events)))
    return events.select(*DEDUP_KEY, "player_id", "event_name")
