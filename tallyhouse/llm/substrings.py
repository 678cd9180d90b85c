"""Exact substring deduplication using a compacted De Bruijn graph of the corpus.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a text is a
walk through the graph. The algorithm has four steps:

1. Equal windows share an *anchor*: the short n-gram with the minimum hash (a minimizer). A window
   whose anchor occurs once is unique, so only the *regions* around shared anchors enter the graph.
2. Edges are counted, and those traversed only once are dropped.
3. An edge is merged with its successor if all walks through either go through both. This produces
   nonbranching *paths*, which a walk can only enter at the first edge.
4. Each occurrence of a path is read back from its source and compared by SHA-256. Collisions in
   the 64-bit hashes of the earlier steps therefore affect only performance, never the result.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lead,
    lit,
    monotonically_increasing_id,
    nullif,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    Columns,
    map_batches_to_column,
    expand_runs,
    map_batches,
    flatten_text_bytes,
)
from tallyhouse.llm.words import Words, hash_text, hash_windows
from tallyhouse.operators.frames import with_expensive_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import stage, stage_and_release

WINDOW_WORDS = 35

# A region has at most 2**12 windows. The ``place`` column packs a region id and a window offset.
_OFFSET_BITS = 12
_REGION_WINDOWS = 1 << _OFFSET_BITS
_REGIONS_PER_TASK_BITS = 28
_NO_EDGE = -1


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS, edge_bits: int = 63
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    those within one text or in duplicate rows; ids are ignored. Each word is removed with its
    trailing whitespace, and everything else is preserved, including null texts. Adds or replaces
    ``n_words`` and ``n_removed``. ``edge_bits`` is the edge hash width and does not affect results.
    """
    grouped_spans = find_repeated_spans(documents, window, edge_bits).groupBy(
        "text_key"
    )
    spans_by_text = grouped_spans.agg(
        collect_list(struct("first", "end")).alias("spans")
    )
    text = col("text").cast("string")
    keyed_docs = documents.select(hash_text(text), struct("*").alias("row"))
    schema = "struct<text: string, n_words: bigint, n_removed: bigint>"
    cleaned = map_batches_to_column(
        _remove_spans, schema, col("row.text").cast("string"), col("spans")
    )
    joined = with_expensive_columns(
        join_lookup(keyed_docs, spans_by_text, "text_key", "left"), cut=cleaned
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col("cut")[name])
    return joined.select(row.alias("row")).select("row.*")


def find_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, edge_bits: int = 63
) -> DataFrame:
    """Return verified duplicate word spans ``[first, end)`` with their text's SHA-256 ``text_key``.

    Each span is one occurrence of a path, so spans overlap where the graph branches.
    """
    if window < 1 or not 1 <= edge_bits <= 63:
        raise ValueError("window must be positive, and edge_bits between 1 and 63")
    regions = _find_candidate_regions(
        documents.select(col("text").cast("string")), window
    )
    transitions = map_batches(
        regions.select("region", "words", "copies"),
        partial(_build_edge_transitions, window=window, edge_bits=edge_bits),
        "edge bigint, successor bigint, place bigint, copies bigint",
    )
    paths = compact_paths(stage_and_release(find_repeated_edges(transitions)))
    occurrences = transitions.select("edge", "place").join(paths, "edge")
    hashed_spans = stage_and_release(
        _add_spans_and_digests(occurrences, regions, window)
    )
    return _verify_paths(hashed_spans, regions, window).select(
        "text_key", "first", "end"
    )


def find_repeated_edges(transitions: DataFrame) -> DataFrame:
    """Return edges traversed more than once, with their first position and successor, if unique."""
    unique_successor = when(
        F.min("successor") == F.max("successor"), F.min("successor")
    )
    edges = transitions.groupBy("edge").agg(
        F.sum("copies").alias("walks"),
        F.min("place").alias("home"),
        nullif(unique_successor, lit(_NO_EDGE)).alias("successor"),
    )
    return edges.filter(col("walks") > 1)


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and number of ``windows`` of each maximal nonbranching path.

    Joining edges to their successors leaves path heads and tails unmatched. A path is contiguous
    in the first region that contains it, so its tail is the next one after its head in that
    region. A single join therefore compacts paths of any length.
    """
    # Give each edge without a successor a unique negative join key to avoid skew.
    join_key = coalesce("successor", bitwise_not("edge")).alias("edge")
    outgoing = edges.select(join_key, "walks", col("home").alias("tail"))
    incoming = edges.select("edge", "walks", col("home").alias("head"))
    endpoints = outgoing.join(incoming, ["edge", "walks"], "full").filter(
        "head IS NULL OR tail IS NULL"
    )
    position = coalesce("head", "tail")
    window_spec = Window.partitionBy(shiftright(position, _OFFSET_BITS)).orderBy(
        position, "tail"
    )
    num_windows = lead("tail").over(window_spec) - col("head") + 1
    return endpoints.select("edge", num_windows.alias("windows")).filter(
        col("windows").isNotNull()
    )


def _find_candidate_regions(texts: DataFrame, window: int) -> DataFrame:
    """Find regions of distinct texts that may contain repeated windows and assign each an id."""
    # A key collision is harmless: the affected texts only gain each other's candidate windows.
    keyed_texts = texts.select(xxhash64("text").alias("key"), "text")
    schema = "anchor bigint, key bigint, first int, end int"
    anchors = stage(
        map_batches(keyed_texts, partial(_find_anchor_runs, window=window), schema)
    )
    shared_anchors = (
        anchors.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    runs = join_lookup(anchors, shared_anchors, "anchor").groupBy("key")
    candidates = stage_and_release(
        runs.agg(collect_set(struct("first", "end")).alias("runs"))
    )

    candidate_texts = keyed_texts.join(candidates, "key").select(
        hash_text("text"), "text", "runs"
    )
    schema = "text_key binary, first int, words binary"
    regions = map_batches(
        candidate_texts, partial(_build_regions, window=window), schema
    )
    distinct_regions = regions.groupBy(*regions.columns).agg(count("*").alias("copies"))
    partition_offset = shiftleft(
        spark_partition_id().cast("bigint"), _REGIONS_PER_TASK_BITS
    )
    region_id = partition_offset + monotonically_increasing_id() % (
        1 << _REGIONS_PER_TASK_BITS
    )
    return stage_and_release(distinct_regions.withColumn("region", region_id))


def _add_spans_and_digests(
    occurrences: DataFrame, regions: DataFrame, window: int
) -> DataFrame:
    """Add the source text span and the digest of its words to each ``(edge, place, windows)``."""
    region_id = shiftright("place", _OFFSET_BITS).alias("region")
    spans_by_region = occurrences.groupBy(region_id).agg(
        collect_list(struct("edge", "place", "windows")).alias("spans")
    )
    joined = regions.join(spans_by_region, "region").select(
        "text_key", "first", "words", "copies", "spans"
    )
    schema = (
        "edge bigint, place bigint, windows bigint, digest binary, copies bigint, "
        "text_key binary, first bigint, end bigint"
    )
    return map_batches(joined, partial(_digest_spans, window=window), schema)


def _verify_paths(
    hashed_spans: DataFrame, regions: DataFrame, window: int
) -> DataFrame:
    """Keep paths whose occurrences share one digest, and recheck the rest window by window."""
    digests_match = (F.min("digest") == F.max("digest")).alias("agreed")
    collisions = stage_and_release(
        hashed_spans.groupBy("edge").agg(digests_match).filter("NOT agreed")
    )
    if collisions.isEmpty():
        return hashed_spans
    positions = explode(sequence("place", col("place") + col("windows") - 1)).alias(
        "place"
    )
    single_windows = hashed_spans.join(collisions, "edge").select(
        "edge", positions, lit(1).alias("windows")
    )
    hashed_windows = stage(_add_spans_and_digests(single_windows, regions, window))
    digest_counts = hashed_windows.groupBy("digest").agg(F.sum("copies").alias("walks"))
    verified = join_lookup(
        hashed_windows, digest_counts.filter(col("walks") > 1), "digest", "left_semi"
    )
    return hashed_spans.join(collisions, "edge", "left_anti").unionByName(verified)


def _find_anchor_runs(keys: pa.Array, texts: pa.Array, window: int) -> Columns:
    """Return each anchor occurrence and the windows ``[first, end)`` it is the minimizer of."""
    words = Words.between_spaces(texts)
    ngram_size = window // 3 + 1
    ngram_hashes = hash_windows(words.hashes(), ngram_size)
    # Pack the position into the low 32 bits so the minimum also gives the leftmost argmin.
    minimizers = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    width = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(width, ngrams_per_window - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    text_idx, first_word = words.windows(window)
    anchor_positions = minimizers[first_word].view(np.int64) & 0xFFFFFFFF
    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    first = first_word[run_starts] - words.bounds[text_idx[run_starts]]
    return {
        "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
        "key": keys.take(text_idx[run_starts]),
        "first": first,
        "end": first + np.diff(run_starts, append=len(anchor_positions)),
    }


def _build_regions(
    text_keys: pa.Array, texts: pa.Array, runs: pa.Array, window: int
) -> Columns:
    """Merge each text's candidate windows into regions, joining their words with single spaces."""
    words = Words.between_spaces(texts)
    text_idx, first, end = _merge_spans(runs, np.maximum(words.counts - window + 1, 0))
    span_idx, chunk_idx = expand_runs(-((first - end) // _REGION_WINDOWS))
    text_idx = text_idx[span_idx]
    first = first[span_idx] + chunk_idx * _REGION_WINDOWS
    last_word = np.minimum(first + _REGION_WINDOWS, end[span_idx]) + window - 2
    text_starts = words.bounds[text_idx]
    spans = zip(words.starts[text_starts + first], words.ends[text_starts + last_word])
    return {
        "text_key": text_keys.take(text_idx),
        "first": first,
        "words": [
            b" ".join(words.symbols[start:stop].tobytes().split())
            for start, stop in spans
        ],
    }


def _build_edge_transitions(
    regions: pa.Array, texts: pa.Array, copies: pa.Array, window: int, edge_bits: int
) -> Columns:
    """Return the edge and its successor for every window in each region."""
    words = Words.between_spaces(texts)
    text_idx, first_word = words.windows(window)
    edges = (hash_windows(words.hashes(), window)[first_word] >> (64 - edge_bits)).view(
        np.int64
    )
    is_last = first_word + window == words.bounds[text_idx + 1]
    return {
        "edge": edges,
        "successor": np.where(is_last, _NO_EDGE, np.roll(edges, -1)),
        "place": (regions.to_numpy()[text_idx] << _OFFSET_BITS)
        + first_word
        - words.bounds[text_idx],
        "copies": copies.take(text_idx),
    }


def _digest_spans(
    text_keys: pa.Array,
    firsts: pa.Array,
    texts: pa.Array,
    copies: pa.Array,
    spans: pa.Array,
    window: int,
) -> Columns:
    words = Words.between_spaces(texts)
    region_idx = spans.value_parent_indices().to_numpy()
    edges, positions, num_windows = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    first = positions % _REGION_WINDOWS
    end = first + num_windows + window - 1
    starts = words.starts[words.bounds[region_idx] + first].tolist()
    stops = words.ends[words.bounds[region_idx] + end - 1].tolist()
    data = memoryview(words.symbols)
    region_starts = firsts.to_numpy()[region_idx]
    return {
        "edge": edges,
        "place": positions,
        "windows": num_windows,
        "digest": [
            hashlib.sha256(data[start:stop]).digest()
            for start, stop in zip(starts, stops)
        ],
        "copies": copies.take(region_idx),
        "text_key": text_keys.take(region_idx),
        "first": region_starts + first,
        "end": region_starts + end,
    }


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.between_spaces(texts)
    data, offsets = flatten_text_bytes(texts)
    text_idx, first, end = _merge_spans(spans, words.counts)
    starts = words.starts[words.bounds[text_idx] + first]
    next_word_starts = np.append(words.starts, len(data))[words.bounds[text_idx] + end]
    stops = np.minimum(next_word_starts, offsets[text_idx + 1])

    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    retained_data = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    removed_bytes = np.cumsum(
        np.bincount(text_idx + 1, stops - starts, len(offsets)), dtype=np.int64
    )
    validity = np.packbits(
        texts.is_valid().to_numpy(zero_copy_only=False), bitorder="little"
    )
    buffers = [
        pa.py_buffer(array)
        for array in (validity, offsets - removed_bytes, retained_data)
    ]
    fields = {
        "text": pa.Array.from_buffers(pa.large_string(), len(texts), buffers),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, end - first, len(texts)).astype(np.int64),
    }
    return pa.record_batch(fields).to_struct_array()


def _merge_spans(
    spans: pa.Array, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's spans, clipped to its limit, into sorted row indices, starts and ends."""
    row_idx = spans.value_parent_indices().to_numpy()
    # Pack the row index into the high bits so a single sweep merges the spans of all rows.
    first, end = (
        row_idx << 32 | np.minimum(field.to_numpy(), limits[row_idx])
        for field in spans.flatten().flatten()
    )
    first, end = np.sort(first[first < end]), np.sort(end[first < end])
    is_new_span = first > np.append(-1, end)[:-1]
    first = first[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    return first >> 32, first & 0xFFFFFFFF, end & 0xFFFFFFFF
