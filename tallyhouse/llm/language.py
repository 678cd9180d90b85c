"""Language identification with a byte-level convolutional network over windows of the full text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substr,
    xxhash64,
)

from tallyhouse.llm.batches import (
    map_batches_to_column,
    expand_runs,
    flatten_text_bytes,
)
from tallyhouse.llm.byte_network import MAX_KERNEL_WIDTH, ByteNetwork, train
from tallyhouse.llm.sampling import sample_within_budget
from tallyhouse.operators.frames import with_expensive_columns

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 12_000
TRAINING_STEPS = 600
EXCERPT_CHARS = 512
WINDOW_BYTES = 96

_TRAINING_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 512
# Pads a window past the end of its text. This byte never occurs in UTF-8.
_PADDING = 0xFF


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level network and the language label for each of its output classes."""

    network: ByteNetwork
    languages: tuple[str, ...]

    def predict(self, text: Column) -> Column:
        """Return a struct with the most likely ``lang`` and its ``score`` between 0 and 1.

        The score is the mean probability over all windows of the text, weighted by letter count.
        Null text or text without letters yields ``und`` with score 0, as does any text if the model
        has no languages. Ties are broken alphabetically.
        """
        valid_text = make_valid_utf8(text.cast("string"))
        return map_batches_to_column(
            self._predict, "struct<lang: string, score: double>", valid_text
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
        text_indices, window_indices = expand_runs(-(-np.diff(offsets) // WINDOW_BYTES))
        starts = offsets[text_indices] + window_indices * WINDOW_BYTES
        scores = np.zeros((len(texts), max(len(self.languages), 1)))
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            letter_counts = ((windows >= ord("a")) & (windows != _PADDING)).sum(axis=0)
            np.add.at(
                scores,
                text_indices[batch],
                (self.network.probabilities(windows) * letter_counts).T,
            )

        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_prediction = has_letter.to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        label_indices = np.where(
            has_prediction, scores.argmax(axis=1), len(self.languages)
        )
        fields = {
            "lang": pa.array([*self.languages, UNDETERMINED]).take(label_indices),
            "score": has_prediction
            * scores.max(axis=1)
            / np.maximum(scores.sum(axis=1), 1e-12),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_language_model(
    documents_df: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    steps: int = TRAINING_STEPS,
    excerpt_chars: int = EXCERPT_CHARS,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    The network is fitted on at most ``max_training_rows`` rows, balanced across languages. Each row
    contributes ``excerpt_chars`` characters from an offset derived from its text hash. Duplicates
    count once.
    """
    text = col("text")
    labelled_df = documents_df.selectExpr(
        "string(lang) AS label", "make_valid_utf8(text) AS text"
    )
    start = pmod(xxhash64(text), greatest(length(text) - excerpt_chars + 1, lit(1)))
    excerpt = substr(text, start.cast("int") + 1, lit(excerpt_chars))
    excerpts_df = with_expensive_columns(
        labelled_df.filter(text.rlike(r"\p{L}")), excerpt=excerpt
    ).drop("text")
    sample = sample_within_budget(excerpts_df, max_training_rows).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("excerpt", "ascending")])

    labels = sample["label"].combine_chunks().dictionary_encode()
    languages = tuple(labels.dictionary.to_pylist())
    rng = np.random.default_rng(0)
    network = ByteNetwork.random(max(len(languages), 1), rng)
    if len(languages) > 1:
        texts = sample["excerpt"].combine_chunks()
        train(
            network,
            _generate_training_batches(texts, labels.indices.to_numpy(), rng),
            steps,
        )
    return LanguageModel(network, languages)


def _generate_training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random batches of windows and labels indefinitely.

    About a third of the windows are truncated to mimic short texts and final windows.
    """
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    while True:
        row_indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        lengths = rng.integers(8, 3 * WINDOW_BYTES, _TRAINING_BATCH_SIZE)
        lengths = np.minimum(lengths, WINDOW_BYTES + MAX_KERNEL_WIDTH - 1)
        text_starts = offsets[row_indices]
        text_ends = offsets[row_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_ends - lengths, text_starts) + 1
        )
        yield _extract_windows(
            data, starts, np.minimum(starts + lengths, text_ends)
        ), labels[row_indices]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract padded, fixed-length windows that overlap so every filter covers every position."""
    positions = starts + np.arange(WINDOW_BYTES + MAX_KERNEL_WIDTH - 1)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), _PADDING
    ).astype(np.intp)
