"""Tests for word splitting, tokenization, batching and sampling."""

import re
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, repeat, when
from tokenizers import Tokenizer

from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.sampling import sample_within_budget
from tallyhouse.llm.tokenizer import Vocabulary
from tallyhouse.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, stored
from tests.support import sorted_rows

FRAGMENTS = [
    *"ab Z9'.<é日😀\t\n\r\x0b\x00\x01\x02\x1c\x85\u00a0\u2003\u3000",
    *("  ", "\n\n", "'s", "'ll", " the", "<|endoftext|>", "\x01 \x02"),
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()
)


def encode_texts(vocabulary, texts):
    ids, bounds = vocabulary.encoder().encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(TEXTS)
@example(["0", "0\x00"])
@settings(deadline=None)
def test_splits_on_whitespace_and_hashes_words_uniquely(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    actual = [
        words.symbols[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@given(texts=TEXTS)
@example(texts=["\n\n", "0"])
@settings(deadline=None, max_examples=400)
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, texts):
    assert encode_texts(vocabulary, texts) == expected_ids(tokenizer, texts)


def test_encodes_sample_documents_and_very_long_words(vocabulary, tokenizer, sample):
    texts = [row["text"] for row in stored(sample, "documents")[:100]]
    texts += [*EDGE_CASE_TEXTS, " " * 50_000 + "x", "é" * 20_000 + "<|endoftext|>"]
    assert encode_texts(vocabulary, texts) == expected_ids(tokenizer, texts)


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    reference = Tokenizer.from_str(vocabulary.definition)
    reference.encode_special_tokens = True
    texts = ["a\n\n<|endoftext|> b", "x" * 2000 + "<|endoftext|>"]
    assert encode_texts(Vocabulary.load(special_as_text=True), texts) == expected_ids(
        reference, texts
    )


def test_rejects_non_byte_level_tokenizer(tmp_path):
    (path := tmp_path / "words.json").write_text(
        '{"normalizer": null, "pre_tokenizer": null}'
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(path))


def test_batches_respect_byte_limit(spark):
    texts_df = spark.range(100, numPartitions=1).select(array(repeat(lit("x"), 1000)))
    batch_sizes = map_batches(
        texts_df, lambda batch: {"n": [len(batch)]}, "n int", 10_000
    ).collect()
    assert sum(row.n for row in batch_sizes) == 100
    assert max(row.n for row in batch_sizes) == 10


def test_sampling_is_bounded_stratified_and_deterministic(spark):
    label = when(col("id") < 20, "rare").when(col("id") < 5000, "common")
    df = spark.range(6000).withColumn("label", label)
    sample = sorted_rows(sample_within_budget(df, 300, size=lit(3)))
    assert Counter(label for _, label in sample) == {"rare": 20, "common": 50}
    assert sample == sorted_rows(
        sample_within_budget(df.repartition(3), 300, size=lit(3))
    )
