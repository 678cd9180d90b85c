"""Token counts per field or section, based on tokenizing the whole document.

Encoding sections separately changes the tokens at their boundaries and inflates the total.
Instead, each document is encoded once and its tokens are assigned to sections by character span.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.llm.batches import (
    Columns,
    sizes_to_offsets,
    expand_runs,
    map_batches,
    flatten_text_bytes,
)
from tallyhouse.llm.tokenizer import ENCODE_BATCH_BYTES, Vocabulary

RULES = ("majority", "first", "last")

_TITLE_OR_PARAGRAPH = r"(?s)\A.+?(?:[.?!] |\n+|\z)|[^\n]*+\n+|[^\n]+"
_COUNTS_SCHEMA = (
    "doc_id bigint, section int, name string, char_start bigint, char_end bigint, "
    "n_tokens bigint, n_crossing bigint"
)


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: str = "majority",
) -> DataFrame:
    """Return one row per ``doc_id`` and zero-based ``section``, with its span and ``n_tokens``.

    ``sections`` is an array of ``(name, text)`` whose texts concatenate to the document. A token
    that overlaps several sections counts toward ``n_crossing`` in each but ``n_tokens`` in only
    one, so ``n_tokens`` sums to the document total. ``rule`` selects the section containing the
    ``majority`` of its characters (the earlier on a tie), its ``first`` character or its ``last``.

    Null text is treated as empty, and a document without sections gets one empty, unnamed section.
    Rows are processed independently, regardless of id. No shuffle is required.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    typed_sections = sections.cast("array<struct<name: string, text: string>>")
    default_sections = array(
        struct(lit(None).cast("string").alias("name"), lit("").alias("text"))
    )
    sections_df = documents.select(
        col("doc_id").cast("bigint"), typed_sections.alias("parts")
    ).withColumn(
        "parts", when(size("parts") > 0, col("parts")).otherwise(default_sections)
    )
    count_tokens = partial(_count_batch_tokens, vocabulary=vocabulary, rule=rule)
    return map_batches(sections_df, count_tokens, _COUNTS_SCHEMA, ENCODE_BATCH_BYTES)


def split_title_and_paragraphs(text: Column) -> Column:
    """Split text into sections: the first sentence as ``title``, then each line as ``paragraph``.

    Each section includes its trailing space or line breaks.
    """

    def label_section(part: Column, index: Column) -> Column:
        return struct(when(index == 0, "title").otherwise("paragraph"), part)

    parts = regexp_extract_all(make_valid_utf8(text), lit(_TITLE_OR_PARAGRAPH), 0)
    return transform(parts, label_section)


def build_sections_from_columns(*column_names: str, separator: str = "\n\n") -> Column:
    """Build one section per column, appending ``separator`` to all but the last."""
    texts = [concat_ws("", name, lit(separator)) for name in column_names[:-1]] + [
        col(column_names[-1])
    ]
    return array(
        *(
            struct(lit(name).alias("name"), make_valid_utf8(text).alias("text"))
            for name, text in zip(column_names, texts)
        )
    )


def _count_batch_tokens(
    doc_ids: pa.Array, sections: pa.Array, vocabulary: Vocabulary, rule: str
) -> Columns:
    encoder = vocabulary.encoder()
    section_counts = sections.value_lengths().to_numpy()
    names, texts = sections.flatten().flatten()
    data, byte_offsets = flatten_text_bytes(texts)
    token_ids, _ = encoder.encode_bytes(
        data, byte_offsets[sizes_to_offsets(section_counts)]
    )

    # A token that contains part of a multi-byte character spans the whole character.
    char_counts = sizes_to_offsets((data & 0xC0) != 0x80)
    token_offsets = sizes_to_offsets(encoder.token_bytes[token_ids])
    starts = char_counts[token_offsets[:-1] + 1] - 1
    ends = char_counts[token_offsets[1:]]
    section_offsets = char_counts[byte_offsets]
    token_sections, crossed_sections = _assign_tokens_to_sections(
        starts, ends, section_offsets, rule
    )

    doc_idx, section_idx = expand_runs(section_counts)
    doc_starts = section_offsets[sizes_to_offsets(section_counts)[doc_idx]]
    return {
        "doc_id": doc_ids.take(doc_idx),
        "section": section_idx,
        "name": names,
        "char_start": section_offsets[:-1] - doc_starts,
        "char_end": section_offsets[1:] - doc_starts,
        "n_tokens": np.bincount(token_sections, minlength=len(section_idx)),
        "n_crossing": np.bincount(crossed_sections, minlength=len(section_idx)),
    }


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join token spans to the sections delimited by ``offsets``.

    Returns each token's assigned section, and one section index per overlap with a token that
    crosses a section boundary.
    """
    token_sections = np.searchsorted(offsets, starts, "right") - 1
    crossing_idx = np.flatnonzero(ends > offsets[token_sections + 1])
    num_sections = (
        np.searchsorted(offsets, ends[crossing_idx]) - token_sections[crossing_idx]
    )
    group_idx, rank = expand_runs(num_sections)
    token_idx = crossing_idx[group_idx]
    section_idx = token_sections[token_idx] + rank
    overlap_start = np.maximum(starts[token_idx], offsets[section_idx])
    overlap = np.minimum(ends[token_idx], offsets[section_idx + 1]) - overlap_start
    sort_key = {"majority": -overlap, "first": rank, "last": -rank}[rule]
    token_sections[crossing_idx] = section_idx[
        np.lexsort((sort_key, group_idx))[sizes_to_offsets(num_sections)[:-1]]
    ]
    return token_sections, section_idx[overlap > 0]
