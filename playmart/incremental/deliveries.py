"""Helpers for deliveries: records that arrive after the initial raw load and are upserted by id."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from playmart.functions.clock import timestamp_ntz_literal
from playmart.operators.joins import lookup, union_all
from playmart.operators.rows import first_row_per_group


def get_latest_deliveries(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest delivery per key by ``loaded_at``, breaking ties by ``delivery_id``."""
    return first_row_per_group(
        deliveries, keys, [desc("loaded_at"), desc("delivery_id")]
    )


def merge_deliveries(df: DataFrame, deliveries: DataFrame, id_column: str) -> DataFrame:
    """Upsert the latest delivery per id, replacing all existing rows with that id.

    Deliveries with a null id are ignored.
    """
    latest = get_latest_deliveries(deliveries.dropna(subset=id_column), [id_column])
    unchanged = lookup(df, latest.select(id_column), [id_column], "anti")
    return unchanged.unionByName(latest.select(*df.columns))


def compute_increment_cutoffs(
    deliveries: Iterable[DataFrame], num_increments: int
) -> list[datetime]:
    """Split the ``loaded_at`` range into equal intervals and return the end of each."""
    load_times = union_all(df.select("loaded_at") for df in deliveries)
    start, end = load_times.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if start is None:
        return []
    return [
        start + (end - start) * i // num_increments
        for i in range(1, num_increments + 1)
    ]


def is_loaded_by(cutoff: datetime) -> Column:
    """Return a predicate matching deliveries loaded at or before ``cutoff``."""
    return col("loaded_at") <= timestamp_ntz_literal(cutoff)
