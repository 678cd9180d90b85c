"""Tests for packing documents into token sequences."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs, packing
from tallyhouse.llm.packing_plan import plan_packing, round_up_in_groups
from tallyhouse.operators.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            chunk = ids[max(end - capacity, 0) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def sequence_lengths(packed_rows):
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


def sequences(plan):
    return sum(run.sequences for run in plan)


def test_packs_sample_documents_losslessly_with_low_padding(spark, sample, tokenizer):
    packed_rows = jobs.pack_documents(spark, sample).collect()
    rows = [(row["doc_id"], row["text"]) for row in stored(sample, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_pieces(tokenizer, rows, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) == 1024
    assert len(lengths) <= 1.01 * sum(lengths) / 1024


def test_packs_and_assembles_edge_case_documents(large_spark, vocabulary, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(3000, 1)),
        (8, " a" * 15),
        *[(7, "same row")] * 300,
    ]
    chunks_df = packing.split_into_chunks(
        make_documents_df(large_spark, rows), vocabulary, 16
    )
    packed_df = packing.pack_chunks(with_conflicting_columns(chunks_df), 16)
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(
        expected_pieces(tokenizer, rows, 16)
    )
    assert max(sequence_lengths(actual)) == 16
    ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_empty_input_returns_no_chunks(spark, vocabulary):
    assert (
        packing.pack_chunks(
            packing.split_into_chunks(make_documents_df(spark, []), vocabulary)
        ).count()
        == 0
    )


@pytest.mark.parametrize("length", [None, 17])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="capacity"):
        packing.pack_chunks(
            create_dataframe(spark, [(length,)], "length int"), 16, order=()
        )


@given(st.dictionaries(st.integers(1, 64), st.integers(0, 10**12)), st.integers(1, 40))
@example({13: 1, 14: 0, 15: 3}, 1)
@settings(deadline=None)
def test_plan_assigns_every_item_exactly_once(counts, num_groups):
    assigned_counts = Counter()
    for run in plan_packing(counts, 64, num_groups):
        assert run.sequences > 0 and 0 <= run.free < 64
        assert run.free == 64 - sum(length * repeats for length, repeats in run.slots)
        for length, repeats in run.slots:
            assigned_counts[length] += run.sequences * repeats
    assert assigned_counts == Counter(counts)


def test_groups_have_equal_cardinality():
    groups = round_up_in_groups({9: 1, 8: 4, 7: 2, 5: 2}, 3)
    assert {size: list(queue) for size, queue in groups.items()} == {
        9: [(9, 1), (8, 2)],
        8: [(8, 2), (7, 1)],
        7: [(7, 1), (5, 2)],
    }


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert sequences(plan_packing({51: 600, 27: 600, 26: 600, 23: 1200}, 100)) == 900


def test_plan_for_trillion_items_is_compact_and_near_optimal():
    rng = random.Random(1)
    counts = {
        size: (2048 - size) * rng.randint(10**6, 11 * 10**5) for size in range(1, 1024)
    }
    plan = plan_packing(counts, 1024)
    assert len(plan) < 5_000
    assert (
        sequences(plan)
        <= 1.004 * sum(length * n for length, n in counts.items()) / 1024
    )
