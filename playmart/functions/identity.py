"""Hash fingerprints for comparing wide rows."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import isnull, xxhash64


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns`` to detect exact duplicates without shuffling wide rows.

    The hash is too short to be a unique key across billions of rows. Only compare it between rows
    with the same ID, where two different rows collide with a probability of 1 in 2^64.
    """
    # xxhash64 skips nulls, so pair each value with a null flag to preserve its position.
    return xxhash64(*(part for name in columns for part in (isnull(name), name)))
