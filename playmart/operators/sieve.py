"""A Bloom filter for pruning rows by key without a shuffle.

A join or window shuffles all of its input, even when only a few percent of the rows are relevant.
The filter keeps those rows plus some false positives, and only they need the exact operation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    collect_list,
    expr,
    get,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from playmart.functions import ColumnOrName
from playmart.storage.scratch import materialize

# Up to this many rows, a shuffle is only a few MB, so building a filter isn't worth the extra jobs.
FEW_ROWS = 200_000

_KEYS_PER_WORD = 3
_MOST_WORDS = 1 << 21
# Enough to select a word and three of its bits. More would only increase shuffle size.
_HASH_BITS = 40


def should_prefilter(row_count: int) -> bool:
    """Return whether the row count justifies a Bloom filter. This only affects performance."""
    return row_count > FEW_ROWS


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter, stored as one row of ``size`` 64-bit ``words`` (16 MB at most).

    Each key sets three bits in one word. Beyond six million keys the false positive rate rises,
    which hurts performance but does not change results.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from the keys in ``df``, including null keys. ``df`` is read twice."""
        return cls._of_hashes(df.select(_hash(*keys).alias("hash")))

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> "Sieve":
        """Build a filter from the duplicate keys in ``df``. Only key hashes are shuffled."""
        counts = df.groupBy(_hash(*keys).alias("hash")).count()
        return cls._of_hashes(materialize(counts.filter("count > 1").select("hash")))

    @classmethod
    def of_words(cls, words: DataFrame) -> "Sieve":
        """Restore a filter from its stored ``words``."""
        return cls(words, words.select(F.size("words")).first()[0])

    def passes(self, *key: ColumnOrName) -> Column:
        """Test whether the filter might contain ``key``. Types must match the inserted keys."""
        word_index, mask = _word_index_and_mask(_hash(*key), self.size)
        return get(self.words.scalar(), word_index).bitwiseAND(mask) == mask

    def sift(self, df: DataFrame, *key: ColumnOrName) -> "Sifted":
        """Keep the rows whose key might be in the filter."""
        might_contain = self.passes(*key)
        return Sifted(might_contain, df.filter(might_contain))

    @classmethod
    def _of_hashes(cls, hashes: DataFrame) -> "Sieve":
        size = min(hashes.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        zero_words = hashes.sparkSession.range(0, size, 1, 1).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        masks = zero_words.union(
            hashes.select(*_word_index_and_mask(col("hash"), size))
        )
        words = masks.groupBy("word").agg(bit_or("bits").alias("bits"))
        sorted_words = sort_array(collect_list(struct("word", "bits")))
        return cls(materialize(words.agg(sorted_words["bits"].alias("words"))), size)


@dataclass(frozen=True, eq=False)
class Sifted:
    """The ``rows`` of a table that satisfy the predicate ``passes``, which is never null."""

    passes: Column
    rows: DataFrame

    def stored(self) -> "Sifted":
        """Materialize the rows to a scratch table so that multiple consumers share one scan."""
        return Sifted(self.passes, materialize(self.rows))


def _hash(*key: ColumnOrName) -> Column:
    return shiftrightunsigned(xxhash64(*key), 64 - _HASH_BITS)


def _word_index_and_mask(key_hash: Column, size: int) -> tuple[Column, Column]:
    """Derive the word index from the hash's high bits and the bit mask from its low bits."""
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", expr("1L"), shiftright(key_hash, shift).bitwiseAND(63)
        )
        for shift in (0, 6, 12)
    )
    word_index = (shiftrightunsigned(key_hash, 18) % size).cast("int")
    return word_index, first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
