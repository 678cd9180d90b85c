"""SimHash near-duplicate detection using a meet-in-the-middle Hamming distance search."""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import map_batches_to_column
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import shuffle_partitions, stage, stage_and_release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Each connected components task merges this many edges locally before any shuffle.
_EDGES_PER_TASK = 1_000_000
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def compute_simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64
    of more than half of the shingles, counting duplicates. A text shorter than a shingle is treated
    as one shingle, and a null text or one without words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> np.ndarray:
        fingerprints = (
            _compute_simhash_bytes(text or b"", shingle_words)
            for text in texts.to_pylist()
        )
        return np.frombuffer(b"".join(fingerprints), ">i8").astype(np.int64)

    return map_batches_to_column(
        hash_batch, "bigint", text.cast("string").cast("binary")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Duplicate rows are preserved. Rows with null ids
    are matched normally; a component containing only such rows has a null id.
    """
    fingerprint = compute_simhash(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = stage(documents.select("doc_id", fingerprint))
    groups = _group_fingerprints(
        hashed_docs.withColumnRenamed("doc_id", "id"), max_distance
    )
    component_ids = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    # For most rows component_id equals doc_id, so the lookup only needs the duplicates.
    duplicates = join_lookup(groups, component_ids, "group").filter(
        "copies > 1 OR NOT id <=> component_id"
    )
    joined = hashed_docs.join(
        stage(duplicates.select("fingerprint", "component_id")), "fingerprint", "left"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per :func:`find_near_duplicate_groups` component.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by the
    hash of the text.
    """
    # The cast makes the fields nullable to match the staged schema, avoiding a second join shuffle.
    key_type = f"struct<unnamed: boolean, doc_id: {dict(documents.dtypes)['doc_id']}, hash: bigint>"
    row_key = struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(key_type)
    fingerprint = compute_simhash(col("text"), shingle_words).alias("fingerprint")
    groups = _group_fingerprints(
        documents.select(row_key.alias("id"), fingerprint), max_distance
    )
    ids_to_keep = groups.groupBy("group").agg(F.min("id").alias("id"))
    keyed_docs = documents.select(row_key.alias("id"), struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["id"])
        .join(ids_to_keep, "id", "left_semi")
        .select("row.*")
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build verified ``(fingerprint, hub)`` edges with the same components as an all-pairs search.

    Two fingerprints within ``max_distance`` share a bit-flip variant at half their distance,
    rounded down from one and up from the other. A variant's hub is the smallest fingerprint within
    ``max_distance // 2`` of it. Every fingerprint with that variant is within ``max_distance`` of
    the hub, so one edge is enough. Fingerprints are deduplicated first, which bounds the rows per
    variant by the number of variants per fingerprint.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(64), num_bits)
    ]
    masks = expr(
        f"array({', '.join(f'{mask}L' for mask in np.uint64(flip_masks).view(np.int64))})"
    )
    fingerprint = col("fingerprint")
    variant = col("variant")
    # Set the partition count, or Spark would coalesce partitions that are small before the explode.
    distinct = (
        fingerprints.select(fingerprint)
        .distinct()
        .repartition(shuffle_partitions(fingerprints.sparkSession))
    )
    variants = distinct.select(fingerprint, explode(masks).alias("mask")).select(
        fingerprint, fingerprint.bitwiseXOR(col("mask")).alias("variant")
    )
    hub_candidate = when(
        bit_count(fingerprint.bitwiseXOR(variant)) <= max_distance // 2, fingerprint
    )
    edges = variants.select(
        fingerprint, F.min(hub_candidate).over(Window.partitionBy(variant)).alias("hub")
    )
    return edges.filter(
        bit_count(fingerprint.bitwiseXOR(col("hub"))).between(1, max_distance)
    ).distinct()


def _group_fingerprints(hashed_docs: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id``, ``copies`` count and ``group``.

    ``group`` is the representative fingerprint of the connected component. Duplicates are
    aggregated map-side first, so joins see only one row per fingerprint.
    """
    aggregations = F.min("id").alias("id"), count("*").alias("copies")
    fingerprints = stage_and_release(
        hashed_docs.groupBy("fingerprint").agg(*aggregations)
    )
    edges = stage_and_release(build_hamming_edges(fingerprints, max_distance))
    components = stage(
        connected_components(edges.coalesce(edges.count() // _EDGES_PER_TASK + 1))
    )
    joined = fingerprints.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _compute_simhash_bytes(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    digests = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    )
    # Building a histogram for each of the eight bytes is cheaper than counting 64 individual bits.
    bins = np.frombuffer(digests, np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(bins.ravel(), minlength=8 * 256).reshape(8, 256) @ _BITS_OF_BYTE
    )
    return np.packbits(2 * bit_counts > len(bins)).tobytes()
