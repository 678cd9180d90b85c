"""Bloom filtering to keep non-matching rows out of a join's shuffle."""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallyhouse.sizing import broadcast_memory
from tallyhouse.workspace import stage

_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 40


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame: each key sets a few ``bits`` in one 64-bit ``word``.

    It has no false negatives and a false positive rate of a few percent. Its size is capped to
    fit in a broadcast, so the false positive rate rises for very large key sets.
    """

    words: DataFrame
    word: Column
    bits: Column

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> Self:
        """Build a filter from the keys of ``df``, which should be materialized."""
        max_words = broadcast_memory(df.sparkSession) // _BYTES_PER_WORD
        num_words = min(df.count() // _KEYS_PER_WORD + 1, max_words)
        key_hash = xxhash64(key)
        one = lit(1).cast("long")
        word = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
        positions = (
            shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", one, pos.cast("int")) for pos in positions
        )
        bits = reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks)
        words = df.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
        return cls(stage(words), word, bits)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        probed = df.join(broadcast(self.words), self.word == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(self.bits).eqNullSafe(self.bits)
        return probed.filter(may_match).select(df.columns), probed.filter(
            ~may_match
        ).select(df.columns)
