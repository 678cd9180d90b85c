"""Tests for detecting benchmark leaks in training text. Questions and answers are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import bm25, decontamination, jobs
from tallyhouse.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    split_answers,
)
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.sources import files
from tallyhouse.workspace import shared_folder, ship_library
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import rows_of

QUESTION = generate_text(30, 1)
ANSWER = generate_text(12, 2)
ESSAY = generate_text(900, 3)
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, ESSAY, None),
    (None, "Wo liegt Österreichs höchster Berg?", "Tirol"),
    (4, "the end", ""),
    (5, None, None),
]


def make_items_df(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, rows, "item_id int, question string, answer string")
    )


def flat(term_lists):
    list_ids = [list_id for list_id, terms in enumerate(term_lists) for _ in terms]
    return np.array(list_ids), np.array(
        [term for terms in term_lists for term in terms], np.uint64
    )


def reference_bm25_scores(entries, queries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        length_norm = bm25.K1 * (1 - bm25.B + bm25.B * len(entry) / mean_length)
        weights = {
            term: math.log((len(entries) + 1) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            yield query_id, entry_id, sum(weights.get(t, 0) for t in set(query)) / sum(
                weights.values()
            )


@pytest.mark.parametrize(
    "threshold, block_entries", [(0.05, 1), (0.3, 8), (0.7, 64), (1.0, 8)]
)
def test_wand_matches_exhaustive_scoring(threshold, block_entries):
    rng = random.Random(block_entries)
    terms = range(1, 300)
    weights = [1 / term for term in terms]
    term_lists = [rng.choices(terms, weights, k=rng.randint(1, 30)) for _ in range(220)]
    entries = term_lists[:150]
    queries = [[], [999], *term_lists[140:]]
    hits = bm25.BlockMaxIndex(*flat(entries), block_entries).search(
        *flat(queries), threshold
    )
    expected = sorted(
        hit
        for hit in reference_bm25_scores(entries, queries)
        if hit[2] >= threshold - 1e-9
    )
    assert np.array(sorted(hits)) == pytest.approx(np.array(expected))


def test_flags_only_contaminated_sample_documents(spark, sample):
    actual = {
        row.doc_id: row for row in jobs.find_benchmark_leaks(spark, sample).collect()
    }
    items = stored(sample, "benchmark")
    for document in stored(sample, "documents"):
        leaked_ids = [
            item["item_id"] for item in items if item["text"] in document["text"]
        ]
        row = actual[document["doc_id"]]
        assert (row.contaminated, row.n_items) == (bool(leaked_ids), len(leaked_ids))
        assert row.item_id in (leaked_ids or [None])
    assert any(row.contaminated for row in actual.values())


def test_job_lists_all_leaked_items_per_document(spark, tmp_path):
    half_question = " ".join(QUESTION.split()[:15])
    texts = [(1, f"{half_question} {ESSAY}"), (2, "clean")]
    documents = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts]
    for table, rows in (
        (DOCUMENTS, documents),
        (BENCHMARK, [(7, QUESTION), (8, ESSAY)]),
    ):
        create_dataframe(spark, rows, table.ddl).write.parquet(
            f"{tmp_path}/{table.name}.parquet"
        )
    flagged, clean = sorted(jobs.find_benchmark_leaks(spark, str(tmp_path)).collect())
    assert (flagged.n_items, flagged.item_id, flagged.item_ids) == (2, 8, [7, 8])
    assert [(leak.item_id, leak.question_overlap) for leak in flagged.leaks] == [
        (7, 0.5),
        (8, 1),
    ]
    assert (clean.item_id, clean.item_ids, clean.leaks) == (None, [], [])


@pytest.mark.parametrize("max_index_chars", [10**6, 100])
def test_detects_leaks_regardless_of_position_formatting_and_edits(
    spark, max_index_chars
):
    edited = " ".join(
        "X" if n % 10 == 9 else word for n, word in enumerate(QUESTION.split())
    )
    full_item = f"{QUESTION}\n{ANSWER}"
    shuffled = " ".join(sorted(QUESTION.split()))
    cases = [
        *(
            (text, [])
            for text in (*EDGE_CASE_TEXTS, generate_text(5000, 4), shuffled, "The end.")
        ),
        *(
            (f"{generate_text(n, 5)} {full_item} {generate_text(200, 6)}", [(1, 1, 1)])
            for n in range(90, 170)
        ),
        (
            f"{generate_text(100_000, 7)} {QUESTION.upper().replace(' ', ', “')}",
            [(1, 1, 0)],
        ),
        (f"{ANSWER}; {ESSAY}", [(1, 0, 1), (2, 1, None)]),
        (edited, [(1, 0.9, 0)]),
        (" ".join(ESSAY.split()[400:418]), [(2, 0.02, None)]),
        ("WO LIEGT ÖSTERREICHS HÖCHSTER BERG – TIROL", [(None, 1, 1)]),
    ]
    documents = make_documents_df(
        spark, ((n, text) for n, (text, _) in enumerate(cases))
    )
    result_df = find_leaks(
        documents, make_items_df(spark, ITEMS), max_index_chars=max_index_chars
    )
    actual = [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in sorted(result_df.collect())
    ]
    assert actual == [leaks for _, leaks in cases]


@pytest.mark.parametrize("part_words", [33, 40])
def test_detects_every_13_gram_overlap(spark, part_words):
    question = generate_text(part_words, 10)
    answer = generate_text(part_words, 11)
    words = f"{question} {answer}".split()
    num_ngrams = 2 * part_words - 12
    ngrams = [
        " ".join(words[n : n + size]) for size in (13, 12) for n in range(num_ngrams)
    ]
    items = make_items_df(spark, [(1, question, answer)])
    result_df = find_leaks(make_documents_df(spark, enumerate(ngrams)), items)
    assert [len(row.leaks) for row in sorted(result_df.collect())] == [
        1
    ] * num_ngrams + [0] * num_ngrams


def test_common_and_fragmented_overlaps_match_exhaustive_scoring(spark):
    preamble = generate_text(13, 12)
    essay_words = ESSAY.split()
    rows = [(n, f"{preamble} {generate_text(20, 20 + n)}", "") for n in range(9)] + [
        (9, ESSAY, "")
    ]
    fragmented = f" {generate_text(300, 13)} ".join(
        " ".join(essay_words[n : n + 4]) for n in range(0, 16, 4)
    )
    documents = make_documents_df(
        spark, enumerate([preamble, fragmented, f"{ESSAY} {preamble}"])
    )
    actual, exhaustive = (
        [
            row.leaks
            for row in sorted(
                find_leaks(documents, make_items_df(spark, rows), rule).collect()
            )
        ]
        for rule in (LeakRule(), LeakRule(min_score=1e-6))
    )
    assert [[leak.item_id for leak in leaks] for leaks in actual] == [
        [*range(9)],
        [9],
        [*range(10)],
    ]
    assert actual == exhaustive


def test_scores_are_independent_of_index_size(spark):
    preamble = generate_text(10, 8)
    items = make_items_df(
        spark, [(n, f"{preamble} {generate_text(20, 20 + n)}", "") for n in range(3)]
    )
    documents = make_documents_df(
        spark, [(n, generate_text(20, 20 + n)) for n in range(3)]
    )
    unsharded, sharded = (
        sorted(rows_of(result_df.selectExpr("doc_id", "leaks.item_id", "leaks.score")))
        for result_df in (
            find_leaks(documents, items, max_index_chars=size) for size in (10**6, 1)
        )
    )
    assert sharded == unsharded and [row[1] for row in unsharded] == [[0], [1], [2]]


def test_multi_pass_scan_materializes_only_hits(spark):
    items = make_items_df(spark, [(n, generate_text(20, 20 + n), "") for n in range(4)])
    clean = generate_text(200_000, 9)
    contaminated = (
        f"{generate_text(20, 23)} {generate_text(20, 20)} {generate_text(20, 21)}"
    )
    documents = make_documents_df(
        spark, [(1, clean), (2, contaminated), (2, contaminated), (3, None)]
    )
    ship_library(spark)
    size_before = files.size(spark, shared_folder(spark))
    result_df = find_leaks(documents, items, max_index_chars=1)
    actual = sorted(map(tuple, result_df.select("doc_id", "leaks.item_id").collect()))
    assert actual == [(1, []), (2, [0, 1, 3]), (2, [0, 1, 3]), (3, [])]
    assert result_df.columns == documents.columns
    assert files.size(spark, shared_folder(spark)) - size_before < len(clean) / 10


def test_items_are_not_read_or_indexed_on_driver(large_spark, monkeypatch):
    def fail_on_driver(*_, **__):
        raise AssertionError("items were handled outside of a task")

    items = make_items_df(
        large_spark, [(n or None, generate_text(20, 20 + n), "") for n in range(6)]
    )
    documents = make_documents_df(
        large_spark, [(1, " ".join(generate_text(20, 20 + n) for n in range(6)))]
    )
    monkeypatch.setattr(decontamination, "BlockMaxIndex", fail_on_driver)
    monkeypatch.setattr(type(items), "toLocalIterator", fail_on_driver)
    leaks = find_leaks(documents, items, max_index_chars=400).first().leaks
    assert [leak.item_id for leak in leaks] == [None, 1, 2, 3, 4, 5]


def test_only_contaminated_rows_are_dropped(spark):
    documents = make_documents_df(
        spark, [(None, None), (1, "clean"), (1, "clean"), (1, QUESTION)]
    )
    assert (
        rows_of(drop_contaminated(documents, make_items_df(spark, ITEMS)))
        == rows_of(documents)[:3]
    )
    for empty_items in ([], ITEMS[-1:]):
        assert (
            drop_contaminated(documents, make_items_df(spark, empty_items)).count() == 4
        )
    assert (
        drop_contaminated(
            make_documents_df(spark, []), make_items_df(spark, ITEMS)
        ).count()
        == 0
    )


def test_split_answers_uses_last_sentence_as_answer(spark):
    texts = ["One. Two? Three. ", "Line\nlast", "whole", None]
    items = split_answers(
        create_dataframe(spark, list(enumerate(texts)), "item_id int, text string")
    )
    assert rows_of(items.drop("item_id")) == [
        ("One. Two? ", "Three. "),
        ("Line\n", "last"),
        ("whole", ""),
        (None, None),
    ]
