"""Bloom filter for pruning, without a shuffle, the rows that cannot match a small set of keys.

The filter is stored as a table of 64-bit words. Its size is bounded, so it can always be broadcast. It has no false
negatives, but its false positive rate grows as it fills, so it must be followed by an exact match.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlake.scratch import store

# With ten million keys, the false positive rate is about 1 in 15.
WORDS = 1 << 20

# The filter is effective as long as it has at least eight bits per key.
USEFUL_KEYS = 8 * WORDS

# Upper bound on build I/O per key: its word and the word index are shuffled once and written once.
BYTES_PER_KEY = 2 * (8 + 8)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over ``keys``, with its bit array stored in ``words``. Key matching is null-safe."""

    words: DataFrame
    keys: Sequence[Column | str]

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Key types must match those used at build time."""
        word_index, mask = _word_index_and_mask()
        joined = _add_key_hash(rows, self.keys).join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.filter(might_match).select(*rows.columns), joined.filter(
            ~might_match
        ).select(*rows.columns)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match."""
        return self.split(rows)[0]


def build_bloom_filter(rows: DataFrame, keys: Sequence[Column | str]) -> BloomFilter:
    """Build a Bloom filter from the values of ``keys`` in ``rows``."""
    word_index, mask = _word_index_and_mask()
    words = (
        _add_key_hash(rows, keys)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    return BloomFilter(store(words).rows, keys)


def _add_key_hash(rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return rows.withColumn("_hash", F.xxhash64(*keys))


def _word_index_and_mask() -> tuple[Column, Column]:
    """Return a key's word index and three-bit mask, derived from different parts of a single hash."""
    key_hash, one = F.col("_hash"), F.expr("1L")
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", one, F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        )
        for offset in (40, 46, 52)
    )
    return F.pmod(key_hash, F.lit(WORDS)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )
