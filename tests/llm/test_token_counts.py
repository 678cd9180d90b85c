"""Tests for per-section token counts."""

from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm import jobs
from tallyhouse.llm.token_counts import (
    RULES,
    count_section_tokens,
    build_sections_from_columns,
    split_title_and_paragraphs,
)
from tallyhouse.operators.frames import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import rows_of, sample_folder

PARTS = [
    ["un", "believ", "", "able inter", "national"],
    ["Title ", "body\n", "\n", None, "😀", "日本語"],
    ["t", "h", "e"],
    [generate_text(2000, 1)[:5001], generate_text(2000, 2)[1:]],
]


def brute_force(tokenizer, parts, rule):
    parts = [part or "" for part in parts]
    spans = list(pairwise(accumulate(map(len, parts), initial=0)))
    token_counts = Counter()
    crossing_counts = Counter()
    for start, end in tokenizer.encode(
        "".join(parts), add_special_tokens=False
    ).offsets:
        overlaps = [min(end, right) - max(start, left) for left, right in spans]
        section_ids = [
            section for section, overlap in enumerate(overlaps) if overlap > 0
        ]
        section_by_rule = {
            "majority": overlaps.index(max(overlaps)),
            "first": section_ids[0],
            "last": section_ids[-1],
        }
        token_counts[section_by_rule[rule]] += 1
        crossing_counts.update(section_ids if len(section_ids) > 1 else ())
    return [
        (i, "part", *span, token_counts[i], crossing_counts[i])
        for i, span in enumerate(spans)
    ]


@pytest.mark.parametrize("rule", RULES)
def test_assigns_tokens_to_sections_by_offset_and_rule(
    spark, vocabulary, tokenizer, rule
):
    documents = [*enumerate(PARTS), (None, PARTS[0]), (0, PARTS[0])]
    rows = [
        (doc_id, [{"name": "part", "text": part} for part in parts])
        for doc_id, parts in documents
    ]
    df = create_dataframe(
        spark, rows, "doc_id int, sections array<struct<name: string, text: string>>"
    )
    counts_df = count_section_tokens(
        with_conflicting_columns(df), col("sections"), vocabulary, rule
    )
    assert Counter(rows_of(counts_df)) == Counter(
        (doc_id, *row)
        for doc_id, parts in documents
        for row in brute_force(tokenizer, parts, rule)
    )


def test_section_counts_sum_to_document_totals(spark, tokenizer):
    folder = sample_folder("sf0.001")
    grouped = jobs.count_section_tokens(spark, folder).groupBy("doc_id")
    assert set(rows_of(grouped.agg(F.sum("n_tokens"), F.max("char_end")))) == {
        (row["doc_id"], len(tokenizer.encode(row["text"]).ids), len(row["text"]))
        for row in stored(folder, "documents")
    }


def test_every_edge_case_text_produces_a_row(spark, vocabulary, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "Hi. One\n\ntwo"]
    sections = split_title_and_paragraphs(col("text"))
    documents_df = make_documents_df(spark, enumerate(texts))
    rows = rows_of(count_section_tokens(documents_df, sections, vocabulary))
    assert rows[:2] == [(0, 0, None, 0, 0, 0, 0), (1, 0, None, 0, 0, 0, 0)]
    spans = [row[2:5] for row in rows[-3:]]
    assert spans == [("title", 0, 4), ("paragraph", 4, 9), ("paragraph", 9, 12)]
    assert sum(row[5] for row in rows) == sum(
        len(tokenizer.encode(text or "")) for text in texts
    )
    assert (
        count_section_tokens(make_documents_df(spark, []), sections, vocabulary).count()
        == 0
    )


def test_counts_columns_as_sections_of_concatenated_text(spark, vocabulary):
    rows = [(1, "hello", "big world"), (2, None, None)]
    df = create_dataframe(spark, rows, "doc_id int, a string, b string")
    counts_df = count_section_tokens(
        df, build_sections_from_columns("a", "b", separator=" "), vocabulary
    )
    assert rows_of(counts_df.select("name", "n_tokens")) == [
        ("a", 1),
        ("b", 2),
        ("a", 1),
        ("b", 0),
    ]
