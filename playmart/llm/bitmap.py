"""A fixed-size bitmap of integers that can be broadcast regardless of input size."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright


def broadcast_bitmap(df: DataFrame, column: Column, n_bits: int) -> Broadcast:
    """Broadcast a bitmap of the low ``n_bits`` bits of ``column`` (``2 ** n_bits / 8`` bytes)."""
    values = df.select(column.bitwiseAND((1 << n_bits) - 1).cast("int").alias("number"))
    words = values.groupBy(shiftright("number", 6).alias("word")).agg(
        bit_or(expr("shiftleft(1L, number & 63)")).alias("bits")
    )
    word_table = words.toArrow()
    bitmap = np.zeros(1 << n_bits - 6, np.int64)
    bitmap[word_table["word"].to_numpy()] = word_table["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def contains(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values whose low bits are in the bitmap."""
    return (bitmap[values >> 6 & len(bitmap) - 1] >> (values & 63) & 1).astype(bool)
