"""Overlap detection for ranges whose bounds are unparsed strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
    substring,
    when,
)

from playmart.operators.joins import lookup
from playmart.operators.rows import repeat_rows
from playmart.operators.sieve import Sieve, should_prefilter
from playmart.storage.scratch import materialize

# ISO timestamp prefix lengths for an hour, a day, ten days, a month and a catch-all.
# Truncation preserves lexicographic order, so other formats are slower but never miss a pair.
_PREFIX_LENGTHS = (13, 10, 9, 7, 0)


def find_overlapping_pairs(
    ranges: DataFrame,
    key: str,
    name_col: str,
    start_col: str,
    end_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Find same-key row pairs where each starts before the other ends, compared as strings.

    Returns the key and the structs ``first`` and ``second`` (``name``, ``start``, ``end``), where
    ``first`` has the smaller name. Rows with nulls or equal names are not paired. Duplicate rows
    produce duplicate pairs.

    When two ranges overlap, the later start falls within the other range. Starts are therefore
    binned into cells, and each range is compared only with the starts in the cells it covers. Most
    ranges cover no start but their own and are pruned beforehand in large tables. ``row_count``
    only affects performance and is computed if omitted.
    """
    use_prefilter = should_prefilter(ranges.count() if row_count is None else row_count)
    non_null_ranges = (
        ranges.select(key, name_col, start_col, end_col)
        .dropna()
        .toDF(key, "name", "start", "end")
    )
    binned = non_null_ranges.withColumn("cell", _cell("start"))
    range_struct = struct("name", "start", "end")

    # Join each range to its candidate cells on the longest prefix shared by its bounds.
    common_prefixes = [
        when(
            _prefix("start", length) == _prefix("end", length), _prefix("start", length)
        )
        for length in _PREFIX_LENGTHS
    ]
    valid_ranges = non_null_ranges.filter(col("start") < col("end")).withColumn(
        "stem", coalesce(*common_prefixes)
    )
    cell_prefixes = array_distinct(
        array(*(_prefix("cell", length) for length in _PREFIX_LENGTHS))
    )
    cells = binned.groupBy(key, "cell").agg(count("*").alias("starts"))
    cells = cells.withColumn("stem", explode(cell_prefixes))
    if use_prefilter:
        cells = cells.filter(Sieve.of(valid_ranges, [key, "stem"]).passes(key, "stem"))
    covers_cell = col("cell").between(_cell("start"), _cell("end"))
    has_other_starts = (col("starts") > 1) | (col("cell") != _cell("start"))
    range_cells = (
        _with_copies(valid_ranges)
        .transform(
            lookup, cells, [key, "stem"], "inner", where=covers_cell & has_other_starts
        )
        .select(key, "cell", range_struct.alias("early"), "copies")
    )
    if use_prefilter:
        range_cells = materialize(range_cells)
        binned = binned.filter(Sieve.of(range_cells, [key, "cell"]).passes(key, "cell"))
    starts = _with_copies(binned).select(
        key, "cell", range_struct.alias("late"), col("copies").alias("late_copies")
    )

    early, late = col("early"), col("late")
    same_start = (early["start"] == late["start"]) & (early["name"] < late["name"])
    later_start = (early["start"] < late["start"]) & (early["name"] != late["name"])
    overlaps = (late["start"] < early["end"]) & (early["start"] < late["end"])
    is_pair = (same_start | later_start) & overlaps
    pairs = lookup(starts, range_cells, [key, "cell"], "inner", where=is_pair)
    pair_counts = pairs.select(
        key,
        least(early, late).alias("first"),
        greatest(early, late).alias("second"),
        (col("copies") * col("late_copies")).alias("copies"),
    )
    return repeat_rows(pair_counts, "copies")


def _with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _prefix(col_name: str, length: int) -> Column:
    return substring(col_name, 1, length)


def _cell(col_name: str) -> Column:
    return _prefix(col_name, _PREFIX_LENGTHS[0])
