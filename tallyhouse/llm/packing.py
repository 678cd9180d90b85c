"""Pack tokenized documents into as few fixed-capacity sequences as possible."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyhouse.llm.batches import Columns, sizes_to_offsets, expand_runs, map_batches
from tallyhouse.llm.packing_plan import GROUPS, Run, plan_packing
from tallyhouse.llm.tokenizer import ENCODE_BATCH_BYTES, ID_TYPE, Vocabulary
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.operators.ordering import number_rows
from tallyhouse.workspace import stage

CAPACITY = 1024
END_ID = 2

_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, repeats bigint, "
    "first_sequence bigint, first_offset bigint"
)


def split_into_chunks(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32). Only a document's first chunk can be
    shorter than ``capacity``. Null or empty text yields one chunk containing only ``end_id``. Each
    row is treated as a separate document, even if its ``doc_id`` is null or duplicated.
    """

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        token_ids, offsets = vocabulary.encoder().encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        doc_indices, chunk_indices = expand_runs(-(-doc_lengths // capacity))
        ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + chunk_indices * capacity
        lengths = np.minimum(ends, capacity)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(lengths) * ID_TYPE.itemsize),
            pa.py_buffer(token_ids),
        ]
        return {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(chunk_indices), buffers
            ),
        }

    texts_df = documents_df.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts_df, chunk_batch, schema, ENCODE_BATCH_BYTES)


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = CAPACITY,
    num_groups: int = GROUPS,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps.

    :func:`plan_packing` builds the plan from a histogram of lengths, so at most ``capacity`` rows
    are collected and the broadcast plan does not grow with the input. Rows are matched to slots by
    their rank over length and ``order``, which avoids skew by spreading a common length across many
    tasks. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("length")
    row = struct("*").alias("row")
    row_id = monotonically_increasing_id().alias("row_id")
    staged_df = stage(
        chunks_df.drop("sequence_id", "offset").select(row, length, row_id)
    )
    counts = dict(staged_df.groupBy("length").count().take(capacity + 1))
    slots_df = create_dataframe(
        chunks_df.sparkSession,
        _build_slot_ranges(plan_packing(counts, capacity, num_groups)),
        _SLOTS_SCHEMA,
    )

    sort_keys = {f"key_{index}": col("row")[name] for index, name in enumerate(order)}
    keys_df = staged_df.withColumns(sort_keys).drop("row")
    ranked_df = number_rows(keys_df, ["length", *sort_keys, "row_id"], "rank", start=0)
    placements_df = (
        ranked_df.join(broadcast(slots_df), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row_id",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )
    return staged_df.join(placements_df, "row_id").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one ``ids`` row per sequence, with doc ids and lengths."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _build_slot_ranges(runs: list[Run]) -> list[tuple]:
    """Return the range of row ranks assigned to each slot of each run."""
    counts: Counter[int] = Counter()
    for run in runs:
        for length, repeats in run.slots:
            counts[length] += run.sequences * repeats
    lengths = sorted(counts)
    next_rank = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=0))
    )

    slot_ranges, sequence_id = [], 0
    for run in runs:
        offset = 0
        for length, repeats in run.slots:
            first_rank = next_rank[length]
            next_rank[length] += run.sequences * repeats
            slot_ranges.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += length * repeats
        sequence_id += run.sequences
    return slot_ranges
