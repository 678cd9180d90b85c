"""Tests for SimHash near-duplicate detection."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import jobs, simhash
from tallyhouse.operators.frames import create_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, stored
from tests.support import rows_of, sample_folder

LONG_TEXT = generate_text(3000, 1)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, LONG_TEXT),
    (9, LONG_TEXT.upper().replace(" ", "\n ") + " more"),
    (None, LONG_TEXT),
    (None, "only a null id has this"),
    (11, "Two words"),
    (12, "TWO\twords"),
    (13, "Éclair"),
    (14, "éclair"),
    (14, "another text under the same id"),
    *[(15, "the same row again")] * 50,
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, near_duplicate_pairs(fingerprints, 2)
    )
    candidates = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in candidates
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_sample_documents_match_brute_force(spark):
    folder = sample_folder("sf0.001")
    expected = brute_force(
        [(row["doc_id"], row["text"]) for row in stored(folder, "documents")]
    )
    actual = rows_of(jobs.group_near_duplicates(spark, folder))
    assert sorted(actual) == sorted(
        (doc_id, f"{fp:016x}", group_id) for doc_id, fp, group_id in expected
    )


def test_edge_case_rows_match_brute_force(large_spark):
    groups = rows_of(
        simhash.find_near_duplicate_groups(
            make_documents_df(large_spark, EDGE_CASE_ROWS)
        )
    )
    actual_unsigned = Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in groups
    )
    assert actual_unsigned == Counter(brute_force(EDGE_CASE_ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    id_counts = Counter(row[0] for row in rows_of(deduplicated_df))
    assert id_counts == Counter([0, 3, 4, 5, 9, None, 11, 13, 14, 14, 15])


def test_deduplication_shuffles_text_once(large_spark, capsys):
    simhash.drop_near_duplicates(
        make_documents_df(large_spark, EDGE_CASE_ROWS[:3])
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("hashpartitioning(id#") == 2 and "hashpartitioning(cast" not in plan
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, 0, -1]
    for _ in range(120):
        bit_masks = rng.sample(
            [1 << bit for bit in range(63)] + [-(2**63)], rng.randint(1, 4)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(bit_masks))
    df = create_dataframe(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    edges = rows_of(simhash.build_hamming_edges(df, distance))
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_duplicate_pairs(fingerprints, distance)
    )
