"""Corpus processing jobs that read their input tables from a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tallyhouse.llm import (
    chat,
    decontamination,
    extraction,
    language,
    packing,
    quality,
    simhash,
    stages,
    substrings,
    tables,
    token_counts,
    topk,
)
from tallyhouse.llm.sampling import assign_fold
from tallyhouse.llm.tables import read_repartitioned
from tallyhouse.llm.tokenizer import Vocabulary
from tallyhouse.llm.words import normalize_whitespace
from tallyhouse.sources.tables import read_table


def score_quality(
    spark: SparkSession,
    folder: str,
    max_training_rows: int = quality.MAX_TRAINING_ROWS,
    max_training_features: int = quality.MAX_TRAINING_FEATURES,
) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    model = stages.fit_quality_model_from_tables(
        spark, folder, max_training_rows, max_training_features
    )
    scored_df = read_repartitioned(spark, folder, tables.DOCUMENTS).select(
        "doc_id",
        stages.is_quality_holdout().alias("held_out"),
        model.score(col("text")).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def format_conversations(
    spark: SparkSession,
    folder: str,
    tokens: int = chat.TokenBudget.tokens,
    tokenizer: str | None = None,
) -> DataFrame:
    """Format each conversation as training windows with token ids and loss masks."""
    turns_df = read_table(spark, folder, tables.CONVERSATIONS)
    budget = chat.TokenBudget(tokens, history_tokens=tokens // 4)
    return chat.format_conversations(turns_df, Vocabulary.load(tokenizer), budget)


def count_section_tokens(
    spark: SparkSession,
    folder: str,
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Count each document's tokens by section (title and paragraphs)."""
    documents_df = read_repartitioned(spark, folder, tables.DOCUMENTS)
    sections = token_counts.split_title_and_paragraphs(col("text"))
    return token_counts.count_section_tokens(
        documents_df, sections, Vocabulary.load(tokenizer), rule
    )


def pack_documents(
    spark: SparkSession,
    folder: str,
    capacity: int = packing.CAPACITY,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack tokenized documents into sequences and return each chunk's placement and checksum."""
    documents_df = read_repartitioned(spark, folder, tables.DOCUMENTS)
    chunks_df = packing.split_into_chunks(
        documents_df, Vocabulary.load(tokenizer), capacity
    )
    return packing.pack_chunks(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def group_near_duplicates(
    spark: SparkSession,
    folder: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    documents_df = read_repartitioned(spark, folder, tables.DOCUMENTS)
    groups_df = simhash.find_near_duplicate_groups(
        documents_df, shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def remove_repeated_passages(
    spark: SparkSession, folder: str, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Deduplicate passages and return per-document word counts and a hash of the remaining text."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_repartitioned(spark, folder, tables.DOCUMENTS), window
    )
    text_hash = sha2(normalize_whitespace(coalesce("text", lit(""))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report all benchmark items found in each document, along with the highest-scoring match."""
    items_df = decontamination.split_answers(
        read_table(spark, folder, tables.BENCHMARK)
    )
    leaks_df = decontamination.find_leaks(
        read_repartitioned(spark, folder, tables.DOCUMENTS), items_df
    )
    best_match_index = (
        array_position("leaks.score", array_max("leaks.score")).cast("int") - 1
    )
    return leaks_df.withColumn("strongest", get("leaks", best_match_index)).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        "strongest.*",
        col("leaks.item_id").alias("item_ids"),
        "leaks",
    )


def search_embeddings(
    spark: SparkSession, folder: str, k: int = 10, every: int = 100, scale: int = 1024
) -> DataFrame:
    """Find the top-k inner products over all vectors for each id that is a multiple of ``every``."""
    vector = topk.quantize(col("embedding"), scale).alias("vector")
    vectors_df = read_table(spark, folder, tables.EMBEDDINGS).select("vec_id", vector)
    return topk.find_top_inner_products(
        vectors_df.filter(col("vec_id") % every == 0), vectors_df, k
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's article text, excluding site boilerplate."""
    return extraction.extract_main_text(read_repartitioned(spark, folder, tables.PAGES))


def identify_languages(
    spark: SparkSession,
    folder: str,
    max_training_rows: int = language.MAX_TRAINING_ROWS,
    excerpt_chars: int = language.EXCERPT_CHARS,
) -> DataFrame:
    """Predict each document's language with a model trained with one of five folds held out."""
    is_held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    training_df = read_table(spark, folder, tables.DOCUMENTS).filter(~is_held_out)
    model = language.fit_language_model(
        training_df, max_training_rows, excerpt_chars=excerpt_chars
    )
    predictions_df = read_repartitioned(spark, folder, tables.DOCUMENTS).select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.predict(col("text")).alias("guess"),
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )
