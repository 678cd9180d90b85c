"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, sha2, trim, unhex

from tallyhouse.llm.batches import expand_runs, flatten_text_bytes

# The base of the polynomial hash is odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_POWER_CACHE_SIZE = 1 << 20


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``symbols[starts[i]:ends[i]]``.

    Text ``t`` contains the words from ``bounds[t]`` up to, but excluding, ``bounds[t + 1]``.
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        data, text_offsets = flatten_text_bytes(texts)
        return cls.runs(data, (data != 32) & ((data < 9) | (data > 13)), text_offsets)

    @classmethod
    def runs(
        cls, symbols: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
    ) -> Self:
        """Build words from contiguous runs in ``word_mask``, splitting at text boundaries."""
        is_continuation = np.zeros(len(symbols) + 1, bool)
        np.logical_and(word_mask[:-1], word_mask[1:], out=is_continuation[1:-1])
        is_continuation[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return cls(symbols, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, adding its length to distinguish trailing zero bytes."""
        lengths = (self.ends - self.starts).view(np.uint64)
        return hash_spans(self.symbols, self.starts, self.ends) + lengths

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        text_idx, position = expand_runs(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.bounds[text_idx] + position


def normalize_whitespace(text: Column | str) -> Column:
    """Trim and collapse whitespace to single spaces, matching :meth:`Words.between_spaces`."""
    return trim(regexp_replace(text, r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))


def hash_text(text: Column | str) -> Column:
    """Return the SHA-256 digest of the text, for use as a join key."""
    return unhex(sha2(text, 256)).alias("text_key")


def hash_spans(
    values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
):
    """Return a 64-bit hash of each ``values[start:end]``, in O(1) per span using prefix sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _compute_powers(_BASE, len(values)), out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix64(
        (sums[ends] - sums[starts]) * _compute_powers(_INVERSE, len(sums))[starts]
    )


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of ``width`` values."""
    num_windows = max(len(values) - width + 1, 0)
    return hash_spans(values, slice(0, num_windows), slice(width, width + num_windows))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def deduplicate_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs, sorted by key and then value. Both must be below 2**31."""
    pairs = np.sort((keys << 32) | values)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _compute_powers(base: int, count: int) -> np.ndarray:
    if count <= _POWER_CACHE_SIZE:
        return _get_cached_powers(base)[:count]
    return np.cumprod(np.full(count, base, np.uint64))


@lru_cache
def _get_cached_powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(_POWER_CACHE_SIZE, base, np.uint64))
