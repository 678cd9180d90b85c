"""Tests for repeated passage removal (substring deduplication)."""

import random
import re
from collections import Counter

import pytest

from tallyhouse.llm import check_sql, jobs
from tallyhouse.llm.substrings import remove_repeated_passages, find_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    generate_text,
)
from tests.support import rows_of, sorted_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), *(
            w for i, w in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(spark, rows, window, **options):
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, **options
    )
    actual = rows_of(deduplicated_df.select("doc_id", "n_words", "n_removed", "text"))
    expected = Counter(brute_force(rows, window))
    assert Counter((*row[:3], *split_words(row[3])) for row in actual) == expected
    return actual


def test_sample_documents_match_sql(spark, sample):
    result_df = jobs.remove_repeated_passages(spark, sample)
    assert_matches_sql(
        result_df, sample, "documents", check_sql.WORDS_WITHOUT_REPEATED_PASSAGES
    )


def test_edge_case_rows_match_brute_force(large_spark):
    long_text = generate_text(12_000, 0)
    passage = generate_text(35, 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, f"Start.\n{passage}\n\nEnd  here."),
        (11, passage.replace(" ", "\t\r\n")),
        (12, passage.rpartition(" ")[0] + " \n"),
        (13, f"{long_text} left"),
        (13, f"right {long_text}"),
        (None, f"{generate_text(50, 2)} twice {generate_text(50, 2)}"),
        (14, "la " * 35),
        (15, "di " * 36),
        (16, "tick tock " * 5000),
        *[(17, generate_text(40, 3))] * 3,
    ]
    texts = {
        row[0]: row[3] for row in assert_matches_brute_force(large_spark, rows, 35)
    }
    assert [texts[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert (texts[10], texts[11], texts[12]) == (
        "Start.\nEnd  here.",
        "",
        dict(rows)[12],
    )


@pytest.mark.parametrize("window, edge_bits", [(1, 63), (10, 63), (10, 9)])
def test_highly_branched_graph_matches_brute_force_despite_hash_collisions(
    spark, window, edge_bits
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(60)]
    rows += [(n, generate_text(20, n % 7) + f" end{n}") for n in range(60, 70)]
    assert_matches_brute_force(spark, rows, window, edge_bits=edge_bits)


def test_passage_compacts_to_single_path_until_it_branches(spark):
    passage = generate_text(300, 1).split()
    texts = [["a", *passage], ["b", "c", *passage, "d"], [*passage[:100], "e"]]
    spans_df = find_repeated_spans(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    shared_by_three = [(0, 100), (1, 101), (2, 102)]
    shared_by_two = [(67, 301), (68, 302)]
    assert (
        sorted_rows(spans_df.select("first", "end")) == shared_by_three + shared_by_two
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
