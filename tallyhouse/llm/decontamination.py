"""Detect benchmark contamination in training text by BM25 passage retrieval, then word overlap."""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    substr,
)

from tallyhouse.llm.batches import (
    Columns,
    map_batches_to_column,
    sizes_to_offsets,
    expand_runs,
    map_batches,
    flatten_text_bytes,
)
from tallyhouse.llm.bm25 import BlockMaxIndex, CollectionStats
from tallyhouse.llm.built_parts import BuiltPart, build_parts
from tallyhouse.llm.shared_runs import NgramIndex
from tallyhouse.llm.words import Words, hash_text, hash_windows
from tallyhouse.operators.frames import union_all, with_expensive_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import Slices
from tallyhouse.workspace import stage

MAX_INDEX_CHARS = 8_000_000

# Terms are word bigrams: their posting lists stay short, and unrelated texts share few of them.
TERM_WORDS = 2
# Items are indexed as overlapping entries. Passages overlap by a full entry, so no entry is split.
ENTRY_TERMS, ENTRY_STRIDE = 32, 16
PASSAGE_TERMS, PASSAGE_STRIDE = 160, 128
# A word in an item matches if it is part of an n-gram of this length that also occurs in the text.
MATCH_WORDS = 4

_ITEM_FIELDS = ("question", "answer")
_LEAKS_DDL = (
    "array<struct<item_id: bigint, score: double, question_overlap: double, "
    "answer_overlap: double>>"
)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a text contains a benchmark item.

    A leak requires at least ``min_words`` matched words and an overlap ratio of ``min_overlap`` in
    the question, the answer or both combined; alternatively, ``run_words`` consecutive matched
    words. Shorter items must match in full, and items with fewer than :data:`MATCH_WORDS` words
    are too short to indicate contamination and never match.

    The initial search retrieves passages that reach ``min_score``, a fraction of the BM25 score of
    one of the item's entries. A match can score lower if it spans the question and answer, is
    fragmented or consists of common words. The n-gram index catches these cases, so ``min_score``
    does not affect recall.
    """

    min_score: float = 0.25
    min_overlap: float = 0.5
    min_words: int = 8
    run_words: int = 13

    def words_needed(self, part: int, item_len: int) -> float:
        """Return the matched words required in a ``part`` of an item, given both word counts."""
        return max(min(self.min_words, item_len), self.min_overlap * part)

    def fewest_words(self, question: int, item_len: int) -> float:
        """Return a lower bound on the matched words in any leak of an item with these lengths."""
        thresholds = {
            part: self.words_needed(part, item_len)
            for part in (question, item_len - question, item_len)
        }
        return min(
            [
                self.run_words,
                *(
                    required
                    for part, required in thresholds.items()
                    if required <= part
                ),
            ]
        )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Add or replace ``leaks``: the benchmark items in each row's ``text``, sorted by ``item_id``.

    ``items`` has columns ``item_id``, ``question`` and ``answer``. Each leak holds its best passage
    ``score`` and the match ratios ``question_overlap`` and ``answer_overlap``, which are null for a
    field with no words. Words are lowercased sequences of letters, marks and digits. Null texts are
    treated as empty, items are deduplicated, and uncontaminated rows get an empty array.

    The index is built in partitions on the executors and distributed to the tasks that scan the
    documents. Each partition holds up to ``max_index_chars`` characters plus at most one more item.
    Each extra partition costs another scan, which stages only its hits; these are joined back once
    at the end. Term statistics are global, so the partition size does not affect scores.
    """
    item_stats_df, num_entries, mean_length = _compute_term_statistics(items, rule)
    build_fn = partial(
        _build_detector, entries=num_entries, mean_length=mean_length, rule=rule
    )
    hit_dfs = []
    leaks_col = array().cast(_LEAKS_DDL)
    for scan_idx, detector in enumerate(
        build_parts(_partition_items(item_stats_df, max_index_chars), build_fn)
    ):
        if scan_idx:
            hit_dfs.append(stage(_find_contaminated_texts(documents, leaks_col)))
        leaks_col = map_batches_to_column(
            partial(_detect_leaks, detector), _LEAKS_DDL, make_valid_utf8("text")
        )
    annotated_df = documents.withColumn("leaks", leaks_col)
    return _append_leaks(annotated_df, union_all(hit_dfs)) if hit_dfs else annotated_df


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` detects a leak and return the rest unchanged."""
    annotated_df = find_leaks(
        documents.select("text", struct("*").alias("row")), items, rule
    )
    return annotated_df.filter(F.size("leaks") == 0).select("row.*")


def split_answers(benchmark: DataFrame) -> DataFrame:
    """Split each ``text`` into an ``answer`` (last sentence or line) and ``question`` (the rest)."""
    prefix = regexp_extract("text", r"(?s)^(.*(?:[.?!]\s|\n))\s*\S", 1)
    question = coalesce(nullif(prefix, lit("")), "text")
    answer = substr("text", length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[str]
    question_words: int
    terms: np.ndarray


class _LeakDetector:
    """Detects leaks of one partition of benchmark items using BM25 and n-gram indexes."""

    def __init__(self, rows: list[Row], collection: CollectionStats, rule: LeakRule):
        questions, answers = (
            pa.array([row[field] for row in rows]) for field in _ITEM_FIELDS
        )
        self._item_of_entry, entries, terms = _entries(questions, answers, rule)
        self._index = BlockMaxIndex(entries, terms, collection=collection)
        words = _normalize_words(
            pa.array([f"{row.question} {row.answer}" for row in rows])
        )
        question_lengths = _normalize_words(questions).counts.tolist()
        self._items = [
            _BenchmarkItem(
                row.item_id,
                _decode_words(words, i),
                question_lengths[i],
                np.array(row.terms),
            )
            for i, row in enumerate(rows)
        ]
        min_matched_words = list(
            map(rule.fewest_words, question_lengths, words.counts.tolist())
        )
        self._run_table = NgramIndex(words, MATCH_WORDS, np.array(min_matched_words))
        self._rule = rule

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = _normalize_words(texts)
        bm25_hits = self._search(words, self._rule.min_score)
        ngram_hits = self._run_table.covered_items(words)

        leaks: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx in bm25_hits.keys() | ngram_hits.keys():
            scores, text_ngrams = bm25_hits[text_idx], set(
                _runs(_decode_words(words, text_idx))
            )
            verified = {
                item_idx: overlaps
                for item_idx in sorted(scores.keys() | ngram_hits[text_idx])
                if (overlaps := self._verify(self._items[item_idx], text_ngrams))
            }
            if unscored_terms := [
                self._items[i].terms for i in verified if i not in scores
            ]:
                text_words = _normalize_words(texts.slice(text_idx, 1))
                terms = np.concatenate(unscored_terms)
                scores = self._search(text_words, sys.float_info.min, terms)[0] | scores
            leaks[text_idx] = [
                (self._items[i].item_id, scores[i], *verified[i]) for i in verified
            ]
        return leaks

    def _search(
        self, words: Words, min_score: float, term_filter: np.ndarray | None = None
    ) -> dict[int, dict[int, float]]:
        """Return, for each text, the best passage score of each item that reaches ``min_score``."""
        passage_to_text, passages, terms = _build_term_windows(
            words, PASSAGE_TERMS, PASSAGE_STRIDE
        )
        if term_filter is not None:
            mask = np.isin(terms, term_filter.view(np.uint64))
            passages, terms = passages[mask], terms[mask]
        scores_by_text: dict[int, dict[int, float]] = defaultdict(dict)
        for passage, entry, score in self._index.search(passages, terms, min_score):
            scores = scores_by_text[passage_to_text[passage]]
            item_idx = self._item_of_entry[entry]
            scores[item_idx] = max(score, scores.get(item_idx, 0.0))
        return scores_by_text

    def _verify(
        self, item: _BenchmarkItem, text_ngrams: set[tuple]
    ) -> list[float | None]:
        """Return the question and answer overlap ratios, or an empty list if the rule is not met."""
        matched = bytearray(len(item.words))
        for start, ngram in enumerate(_runs(item.words)):
            if ngram in text_ngrams:
                matched[start : start + MATCH_WORDS] = b"\1" * MATCH_WORDS
        parts = matched[: item.question_words], matched[item.question_words :]
        rule = self._rule
        if b"\1" * rule.run_words in matched or any(
            sum(part) >= rule.words_needed(len(part), len(matched))
            for part in (*parts, matched)
        ):
            return [sum(part) / len(part) if part else None for part in parts]
        return []


def _find_contaminated_texts(documents: DataFrame, leaks_col: Column) -> DataFrame:
    """Return ``text_key`` and ``leaks`` for each distinct text where ``leaks_col`` is non-empty."""
    hits_df = with_expensive_columns(documents.select("text"), leaks=leaks_col).filter(
        F.size("leaks") > 0
    )
    return hits_df.select(hash_text("text"), "leaks").dropDuplicates(["text_key"])


def _append_leaks(annotated_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge the leaks from ``hits_df`` into each row's ``leaks``, joining on the text hash."""
    leaks_df = hits_df.groupBy("text_key").agg(
        flatten(collect_list("leaks")).alias("more")
    )
    keyed_df = annotated_df.select(hash_text("text"), struct("*").alias("row"))
    leaks_col = sort_array(concat("row.leaks", coalesce("more", array())))
    joined_df = keyed_df.join(stage(leaks_df), "text_key", "left")
    return joined_df.select(
        col("row").withField("leaks", leaks_col).alias("row")
    ).select("row.*")


def _compute_term_statistics(
    items: DataFrame, rule: LeakRule
) -> tuple[DataFrame, int, float]:
    """Return the distinct items that have terms, the total entry count and the mean entry length.

    Each item includes its ``terms`` and their document frequencies over all entries (``spread``).
    """
    field_exprs = (
        f"coalesce(make_valid_utf8(string({field})), '') AS {field}"
        for field in _ITEM_FIELDS
    )
    distinct_df = items.selectExpr("bigint(item_id)", *field_exprs).distinct()
    numbered_df = stage(distinct_df.withColumn("number", monotonically_increasing_id()))
    list_entries_fn = partial(_list_entries, rule=rule)
    ddl = "number bigint, terms array<bigint>"
    entries_df = stage(
        map_batches(numbered_df.select("number", *_ITEM_FIELDS), list_entries_fn, ddl)
    )
    num_entries, mean_length = entries_df.agg(count("*"), avg(F.size("terms"))).first()

    postings_df = entries_df.select(
        "number", explode(array_distinct("terms")).alias("term")
    )
    doc_freqs_df = (
        join_lookup(postings_df, postings_df.groupBy("term").count(), "term")
        .groupBy("number")
        .agg(collect_set(struct("term", "count")).alias("pairs"))
        .selectExpr("number", "pairs.term AS terms", "pairs.count AS spread")
    )
    return stage(numbered_df.join(doc_freqs_df, "number")), num_entries, mean_length


def _list_entries(
    numbers: pa.Array, questions: pa.Array, answers: pa.Array, rule: LeakRule
) -> Columns:
    entry_to_item, entries, terms = _entries(questions, answers, rule)
    term_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(entries)), terms.view(np.int64)
    )
    return {"number": numbers.take(entry_to_item), "terms": term_lists}


def _entries(
    questions: pa.Array, answers: pa.Array, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into index entries; return the entry-to-item mapping and (entry, term) pairs."""
    min_lengths = np.minimum(
        _normalize_words(questions).counts, _normalize_words(answers).counts
    )
    # Index the question and answer separately when each is long enough to be a leak on its own.
    texts_by_item = [
        parts if min_length >= rule.min_words else [" ".join(parts)]
        for *parts, min_length in zip(
            questions.to_pylist(), answers.to_pylist(), min_lengths
        )
    ]
    words = _normalize_words(
        pa.array([text for texts in texts_by_item for text in texts])
    )
    entry_to_text, entries, terms = _build_term_windows(
        words, ENTRY_TERMS, ENTRY_STRIDE
    )
    return expand_runs(list(map(len, texts_by_item)))[0][entry_to_text], entries, terms


def _get_document_frequencies(items: list[Row]) -> np.ndarray:
    """Return the document frequencies of the items' distinct terms, ordered by unsigned hash."""
    terms, doc_freqs = (
        np.concatenate([item[name] for item in items]) for name in ("terms", "spread")
    )
    return doc_freqs[np.unique(terms.view(np.uint64), return_index=True)[1]]


def _partition_items(items: DataFrame, max_chars: int) -> DataFrame:
    """Add each item's character offset ``start`` and partition ``part``, by ID with nulls first."""
    sort_keys = [isnotnull("item_id"), coalesce("item_id", lit(0)), *_ITEM_FIELDS]
    char_count = length("question") + length("answer") + 1
    cumulative_df = Slices.of_result(items, [], sort_keys).running_sums(
        chars=char_count
    )
    offsets_df = cumulative_df.select(
        *items.columns, (col("running_chars") - char_count).alias("start")
    )
    return offsets_df.withColumn("part", floor(col("start") / max(max_chars, 1)))


def _build_detector(
    items: pa.Table, entries: int, mean_length: float, rule: LeakRule
) -> _LeakDetector:
    rows = [Row(**item) for item in items.sort_by("start").to_pylist()]
    return _LeakDetector(
        rows,
        CollectionStats(entries, mean_length, _get_document_frequencies(rows)),
        rule,
    )


def _detect_leaks(
    detector: BuiltPart[_LeakDetector], texts: pa.Array
) -> list[list[tuple]]:
    return detector.value.leaks(texts)


def _build_term_windows(
    words: Words, size: int, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build sliding windows of terms; return the window-to-text mapping and (window, term) pairs."""
    counts = np.maximum(words.counts - TERM_WORDS + 1, 0)
    text_idx, window_num = expand_runs(
        np.where(counts > size, 1 - (size - counts) // stride, counts > 0)
    )
    starts = np.minimum(window_num * stride, np.maximum(counts[text_idx] - size, 0))
    window_idx, offsets = expand_runs(np.minimum(counts[text_idx], size))
    terms = hash_windows(words.hashes(), TERM_WORDS)
    return (
        text_idx,
        window_idx,
        terms[(words.bounds[text_idx] + starts)[window_idx] + offsets],
    )


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into words of lowercase code points, replacing separators with spaces."""
    joined = flatten_text_bytes(texts)[0].tobytes().decode()
    code_points = _build_case_folding_table().take(
        np.frombuffer(joined.encode("utf-32-le"), np.int32)
    )
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Words.runs(code_points, code_points != ord(" "), sizes_to_offsets(lengths))


def _decode_words(words: Words, text: int) -> list[str]:
    start, end = words.bounds[text : text + 2]
    if start == end:
        return []
    code_points = words.symbols[words.starts[start] : words.ends[end - 1]]
    return code_points.tobytes().decode("utf-32-le").split()


def _runs(words: list[str]) -> Iterator[tuple[str, ...]]:
    return zip(*(words[offset:] for offset in range(MATCH_WORDS)))


@cache
def _build_case_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " " for c in characters
    )
    return np.frombuffer("".join(folded).encode("utf-32-le"), np.uint32)
