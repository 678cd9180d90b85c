"""Match texts to items by the number of item words covered by shared n-grams."""

from collections import defaultdict

import numpy as np
import pandas as pd

from tallyhouse.llm.batches import sizes_to_offsets, split_ranges_by_size, expand_runs
from tallyhouse.llm.words import Words, deduplicate_pairs, hash_windows

_POSITIONS_PER_BATCH = 1 << 20


class NgramIndex:
    """Inverted index from word n-grams to their positions in a set of items.

    Item ``i`` matches when at least ``min_words[i]`` of its words are covered. N-grams are
    compared by hash, so collisions can cause false positives but never false negatives.
    """

    def __init__(self, items: Words, ngram_size: int, min_words: np.ndarray):
        _, positions = items.windows(ngram_size)
        hashes = hash_windows(items.hashes(), ngram_size)[positions]
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._runs = pd.Index(unique_hashes)
        self._run_bounds = sizes_to_offsets(counts)
        self._places = positions[np.argsort(hashes)]
        self._item_bounds = items.bounds
        self._width, self._least = ngram_size, min_words

    def covered_items(self, words: Words) -> dict[int, set[int]]:
        """Map each text to the items whose coverage by shared n-grams meets their threshold."""
        text_idx, starts = words.windows(self._width)
        ngram_idx = self._runs.get_indexer(
            hash_windows(words.hashes(), self._width)[starts]
        )
        text_idx, ngram_idx = deduplicate_pairs(
            text_idx[ngram_idx >= 0], ngram_idx[ngram_idx >= 0]
        )
        posting_starts = self._run_bounds[ngram_idx]
        text_offsets = sizes_to_offsets(np.bincount(text_idx))
        posting_sizes = self._run_bounds[ngram_idx + 1] - posting_starts

        items_by_text: dict[int, set[int]] = defaultdict(set)
        for start, end in split_ranges_by_size(
            sizes_to_offsets(posting_sizes)[text_offsets], _POSITIONS_PER_BATCH
        ):
            batch = slice(text_offsets[start], text_offsets[end])
            pair_idx, offsets = expand_runs(posting_sizes[batch])
            hit_texts, positions = deduplicate_pairs(
                text_idx[batch][pair_idx],
                self._places[posting_starts[batch][pair_idx] + offsets],
            )
            newly_covered = np.minimum(
                np.diff(hit_texts << 32 | positions, prepend=-self._width), self._width
            )
            hit_items = np.searchsorted(self._item_bounds, positions, "right") - 1
            group_idx, keys = pd.factorize(hit_texts << 32 | hit_items)
            meets_threshold = (
                np.bincount(group_idx, newly_covered) >= self._least[keys & 0xFFFFFFFF]
            )
            for key in keys[meets_threshold].tolist():
                items_by_text[key >> 32].add(key & 0xFFFFFFFF)
        return items_by_text
