"""Table schemas for the training corpus, stored as Parquet like the sales tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import Table
from tallyhouse.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "bigint"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def read_repartitioned(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table, repartitioning small inputs so expensive per-row work uses all cores.

    A few small files usually contain only a few row groups, and each is read by a single task.
    """
    df = read_table(spark, folder, table)
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        2 * len(df.inputFiles()) <= num_cores and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores, table.key) if needs_repartition else df
