"""End-to-end and per-stage tests for the corpus pipeline."""

import shutil
import struct
from collections import defaultdict

import pytest

import corpus_pipeline
from tallyhouse.llm.tables import DOCUMENTS
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.workspace import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import rows_of

PASSAGE = generate_text(60, 500)


def make_documents_df(spark, texts):
    rows = [(doc_id, text, "aa", None, len(text or "")) for doc_id, text in texts]
    return create_dataframe(spark, rows, DOCUMENTS.ddl).coalesce(2)


def generate_noisy_uppercase_text(seed):
    return generate_text(50, seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def corpus(spark, sample, tmp_path_factory):
    """Write a corpus of 40 clean texts, 20 low-quality texts and one test case per stage."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = {
        n: (
            generate_text(40 * (n + 1), n)
            if n < 40
            else generate_noisy_uppercase_text(n)
        )
        for n in range(60)
    }
    texts[100], texts[101] = texts[3], texts[39] + " ka"
    texts[102], texts[103] = (
        f"{generate_text(300, 102)} {PASSAGE}",
        f"{PASSAGE} {generate_text(300, 103)}",
    )
    texts[104] = f"{generate_text(900, 104)} {stored(sample, 'benchmark')[0]['text']}"
    make_documents_df(spark, texts.items()).write.parquet(f"{folder}/documents.parquet")
    labels_df = create_dataframe(
        spark, [(n, int(n < 40)) for n in range(60)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    shutil.copy(f"{sample}/benchmark.parquet", folder)
    return str(folder), texts


def test_removes_duplicates_and_contamination_and_preserves_clean_documents(
    spark, corpus, tokenizer
):
    folder, texts = corpus
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    expected = {n: texts[n] for n in range(40)} | {
        102: generate_text(300, 102) + " ",
        103: generate_text(300, 103),
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, corpus, name, step):
    folder = corpus[0]
    clean_text = generate_text(80, 900)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (7, f"a b {PASSAGE}"),
        *[(8, PASSAGE)] * 2,
    ]
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = stage(step(spark, documents_df, folder))
    assert step(spark, stage(documents_df.limit(0)), folder).count() == 0
    if name == "best_fit_packing":
        assert result_df.filter("piece = 0").count() == len(rows)
        return
    assert result_df.dtypes == documents_df.dtypes
    assert (
        None,
        clean_text,
        "aa",
        None,
        len(clean_text),
        *CONFLICTING_COLUMNS,
    ) in rows_of(result_df)
    assert all(
        row[4:] == (len(row[1] or ""), *CONFLICTING_COLUMNS)
        for row in rows_of(result_df)
    )
