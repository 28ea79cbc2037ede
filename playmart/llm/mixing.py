"""Temperature mixing: flatten the token distribution across sources and resample to match."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from playmart.llm.dealing import deal
from playmart.operators.joins import lookup
from playmart.operators.running import RunningAggregate, with_running_aggregates
from playmart.storage.scratch import materialize

ADDED_COLUMNS = ("weight", "epoch", "position", "progress")


@dataclass(frozen=True)
class MixTarget:
    """Target source distribution and token budget for a data mix.

    Weights are token shares raised to an exponent from 0 (uniform) to 1 (proportional). The largest
    exponent is used whose weights have ``entropy`` bits or, if that is unset, close a ``flatten``
    fraction of the gap between the original and maximum entropy. The exponent is then increased as
    needed to keep every source within ``max_epochs``. ``tokens`` defaults to the corpus size.
    """

    entropy: float | None = None
    flatten: float = 0.75
    max_epochs: float = 4.0
    tokens: int | None = None

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the exponent, given ``source_counts[i]`` sources of ``sizes[i]`` tokens each."""
        total_tokens = sizes @ source_counts
        budget = total_tokens if self.tokens is None else self.tokens
        if budget > self.max_epochs * total_tokens:
            raise ValueError(f"{budget} tokens need more than {self.max_epochs} epochs")

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (sizes**exponent @ source_counts)

        def compute_entropy(exponent: float) -> float:
            return (
                -(compute_weights(exponent) * np.log2(compute_weights(exponent)))
                @ source_counts
            )

        target_entropy = self.entropy
        if target_entropy is None:
            target_entropy = compute_entropy(1) + self.flatten * (
                compute_entropy(0) - compute_entropy(1)
            )
        return max(
            _bisect(lambda exponent: compute_entropy(exponent) <= target_entropy),
            _bisect(
                lambda exponent: (budget * compute_weights(exponent) / sizes).max()
                <= self.max_epochs
            ),
        )


def mix(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    block_rows: int = 512,
) -> DataFrame:
    """Upsample or downsample each ``source`` so its share of ``n_tokens`` matches its weight.

    Each source is partitioned into blocks of up to roughly ``block_rows`` rows. Blocks are
    reshuffled every epoch and sampled until the source's budget is met to within half a document.
    Each sampled row keeps its columns and gains these, replacing any of the same name: the source's
    ``weight``, the zero-based ``epoch``, the token offset within the source (``position``), and
    ``progress`` from 0 to 1. Sorting by ``progress`` interleaves the sources by weight.

    A null source is treated as its own source, and rows are not deduplicated. Rows without a
    positive ``n_tokens`` are dropped. The result depends on ``seed`` and ``doc_id``, not on
    partitioning.
    """
    rows_df = deal(
        documents.drop(*ADDED_COLUMNS), ["doc_id", "n_tokens"], block_rows, seed
    )
    rows_df = rows_df.filter(col("row.n_tokens") > 0).select(
        "row", "draw", struct("row.source", "group").alias("block")
    )
    blocks_df = materialize(
        rows_df.groupBy("block").agg(F.sum("row.n_tokens").alias("tokens"))
    )
    blocks_df = blocks_df.withColumn("source", col("block.source"))
    budgeted_df = lookup(
        blocks_df,
        _compute_token_budgets(blocks_df, target),
        ["source"],
        nulls_match=True,
    )
    schedule_df = _schedule_blocks(budgeted_df, seed)

    running_window = (
        Window.partitionBy("block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tokens = col("row.n_tokens")
    position = col("reading.position") + col("in_block")
    return (
        rows_df.withColumn("in_block", F.sum(tokens).over(running_window) - tokens)
        .join(schedule_df, "block")
        .filter(position + tokens / 2 < col("budget"))
        .select(
            "row.*",
            "weight",
            "reading.epoch",
            position.alias("position"),
            try_divide(position + tokens / 2, "budget").alias("progress"),
        )
    )


def _compute_token_budgets(blocks_df: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's ``size``, ``weight`` and ``budget``.

    Only distinct sizes are collected to the driver; there are at most sqrt(2N) for N tokens.
    """
    sources_df = blocks_df.groupBy("source").agg(F.sum("tokens").alias("size"))
    sizes, counts = (
        np.array(sources_df.groupBy("size").count().collect(), float).reshape(-1, 2).T
    )
    exponent = target.exponent(sizes, counts) if len(sizes) else 1.0
    weight = try_divide(F.pow("size", exponent), lit(float(sizes**exponent @ counts)))
    budget = float(sizes @ counts if target.tokens is None else target.tokens)
    return sources_df.withColumns({"weight": weight, "budget": weight * budget})


def _schedule_blocks(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Compute each block's starting token offset in each epoch, up to its source's budget."""
    epochs = sequence(lit(0), floor(col("budget") / col("size")).cast("int"))
    shuffled_df = blocks_df.withColumn("epoch", explode(epochs)).withColumn(
        "turn", xxhash64(lit(seed), "epoch", "block")
    )
    cumulative_df = with_running_aggregates(
        materialize(shuffled_df),
        keys=["source", "epoch"],
        order=["turn", "block"],
        chunk=shiftright("turn", 56),
        through=RunningAggregate(F.sum, "tokens"),
    )
    position = col("epoch") * col("size") + col("through") - col("tokens")
    schedule_entry = struct("epoch", position.alias("position")).alias("reading")
    return cumulative_df.filter(position < col("budget")).select(
        "block", "weight", "budget", schedule_entry
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
