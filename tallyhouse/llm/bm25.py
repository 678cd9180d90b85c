"""BM25 index that uses block-max WAND to retrieve all entries meeting a score threshold.

The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
Blocks are entry ID ranges shared by all posting lists, as in Dimopoulos et al. (2013), so block
upper bounds are summed for a whole query batch at once and cursors only scan unpruned blocks.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

from tallyhouse.llm.batches import sizes_to_offsets, split_ranges_by_size, expand_runs
from tallyhouse.llm.words import deduplicate_pairs

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 8

_MAX_BLOCK_BOUNDS_PER_BATCH = 1 << 20
# Floating-point sums depend on summation order; rounding error must not prune a valid hit.
_EPSILON = 1e-9


class CollectionStats(NamedTuple):
    """Statistics for the full collection of ``entries``; an index may hold only one partition.

    ``spread`` is the collection-wide document frequency of each indexed term, ordered by hash.
    """

    entries: int
    mean_length: float
    spread: np.ndarray


class BlockMaxIndex:
    """Inverted index of hashed terms, built from one (entry, hash) pair per term occurrence.

    A query's BM25 score for an entry is normalized by the score of the entry's own terms. Scores
    range from 0 to 1, so one threshold works regardless of entry length or vocabulary. Given global
    ``collection`` statistics, partitioned indexes return the same scores as a single full index.
    """

    def __init__(
        self,
        entries: np.ndarray,
        hashes: np.ndarray,
        block_entries: int = BLOCK_ENTRIES,
        collection: CollectionStats | None = None,
    ):
        vocabulary, term_ids = np.unique(hashes, return_inverse=True)
        postings, term_freq = np.unique(term_ids << 32 | entries, return_counts=True)
        term = postings >> 32
        entry = postings & 0xFFFFFFFF
        lengths = np.bincount(entries, minlength=1)
        num_entries, mean_length, doc_freq = collection or (
            len(lengths),
            lengths.mean(),
            np.bincount(term),
        )
        idf = np.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = K1 * (1 - B + B * lengths[entry] / mean_length)
        weights = idf[term] * term_freq * (K1 + 1) / (term_freq + length_norm)
        impacts = weights / np.bincount(entry, weights)[entry]
        starts = np.flatnonzero(
            np.diff(term << 32 | entry // block_entries, prepend=-1)
        )

        self._vocabulary = pd.Index(vocabulary)
        self._entries, self._impacts = entry, impacts
        # A *segment* is the slice of a term's posting list that falls within one block.
        self._term_segments = sizes_to_offsets(np.bincount(term[starts]))
        self._segment_postings = np.append(starts, len(entry))
        self._segment_blocks = entry[starts] // block_entries
        self._segment_maxima = np.maximum.reduceat(impacts, starts)

    def search(
        self, query_ids: np.ndarray, hashes: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` that meets ``threshold``, which must be positive.

        Query ``query_ids[i]`` contains term ``hashes[i]``. Terms are deduplicated per query.
        """
        term_ids = self._vocabulary.get_indexer(hashes)
        query_ids, term_ids = deduplicate_pairs(
            query_ids[term_ids >= 0], term_ids[term_ids >= 0]
        )
        segment_counts = (
            self._term_segments[term_ids + 1] - self._term_segments[term_ids]
        )
        query_offsets = sizes_to_offsets(np.bincount(query_ids))
        for start, end in split_ranges_by_size(
            sizes_to_offsets(segment_counts)[query_offsets], _MAX_BLOCK_BOUNDS_PER_BATCH
        ):
            batch = slice(query_offsets[start], query_offsets[end])
            pair_idx, segment_offsets = expand_runs(segment_counts[batch])
            segments = self._term_segments[term_ids[batch]][pair_idx] + segment_offsets
            key_idx, keys = pd.factorize(
                query_ids[batch][pair_idx] << 32 | self._segment_blocks[segments]
            )
            is_candidate = (
                np.bincount(key_idx, self._segment_maxima[segments])
                >= threshold - _EPSILON
            )[key_idx]
            candidates = sorted(
                zip(
                    keys[key_idx[is_candidate]].tolist(),
                    segments[is_candidate].tolist(),
                )
            )
            for key, group in groupby(candidates, itemgetter(0)):
                block_segments = np.array([segment for _, segment in group])
                for entry, score in self._wand(block_segments, threshold - _EPSILON):
                    yield key >> 32, entry, score

    def _wand(
        self, segments: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Run WAND on one block, scoring only entries whose upper bound meets ``threshold``."""
        starts = self._segment_postings[segments]
        ends = self._segment_postings[segments + 1]
        max_impacts = self._segment_maxima[segments]
        cursor_fields = (self._entries[starts], max_impacts, starts, ends)
        cursors = sorted(zip(*(field.tolist() for field in cursor_fields)))
        while True:
            upper_bounds = list(accumulate(cursor[1] for cursor in cursors))
            if (pivot_idx := bisect_left(upper_bounds, threshold)) == len(cursors):
                return
            pivot = cursors[pivot_idx][0]
            if cursors[0][0] == pivot:
                score = self._impacts[
                    [start for entry, _, start, _ in cursors if entry == pivot]
                ].sum()
                if score >= threshold:
                    yield pivot, min(float(score), 1.0)
                pivot += 1
            cursors = sorted(
                (int(self._entries[next_pos]), max_impact, next_pos, end)
                for _, max_impact, start, end in cursors
                if (next_pos := bisect_left(self._entries, pivot, start, end)) < end
            )
