"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the remaining documents and the folder containing the corpus
tables. All but the last preserve the input columns, including extra ones. Empty input produces
empty output. Null and duplicate ids are allowed, and null text is treated as empty.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, struct, when

from tallyhouse.llm import (
    decontamination,
    packing,
    quality,
    simhash,
    substrings,
    tables,
)
from tallyhouse.llm.sampling import assign_fold
from tallyhouse.llm.tokenizer import Vocabulary
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import stage_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Keep all if there are no training labels."""
    return docs.filter(
        fit_quality_model_from_tables(spark, folder).score(col("text")) >= 0.5
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove every occurrence of a repeated passage and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Other documents are unchanged.
    """
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduplicated = substrings.remove_repeated_passages(docs.select("text", metadata))
    row = col("row").withField("text", col("text"))
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    remaining = deduplicated.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return remaining.select(row.alias("row")).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Keep all if the benchmark is empty."""
    items = decontamination.split_answers(read_table(spark, folder, tables.BENCHMARK))
    return decontamination.drop_contaminated(docs, items)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    chunks = packing.split_into_chunks(docs, Vocabulary.load())
    packed = packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


def run_stages(
    spark: SparkSession, folder: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on ``documents``, writing each result to Parquet and reading it back."""
    docs = tables.read_repartitioned(spark, folder, tables.DOCUMENTS)
    for _, stage_fn in stages:
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, folder))
    return docs


def is_quality_holdout() -> Column:
    """Return a predicate for the third of ids held out to evaluate the quality model."""
    return assign_fold("doc_id", 3).eqNullSafe(1)


def fit_quality_model_from_tables(
    spark: SparkSession,
    folder: str,
    max_training_rows: int = quality.MAX_TRAINING_ROWS,
    max_training_features: int = quality.MAX_TRAINING_FEATURES,
) -> quality.QualityModel:
    """Train the quality model on the ``documents`` and ``labels`` tables, excluding the holdout."""
    labels = read_table(spark, folder, tables.LABELS).filter(~is_quality_holdout())
    documents = read_table(spark, folder, tables.DOCUMENTS)
    return quality.fit_quality_model(
        documents, labels, max_training_rows, max_training_features
    )
