"""Helpers for building synthetic text and small test DataFrames."""

import random
from collections import Counter
from collections.abc import Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.frames import create_dataframe
from tests.support import rows_of

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "Ünï cödé 😀\x0b日本語\x00", "a" * 3000]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row id key label group fingerprint text_key spans cut leaks n_words length rank row_id "
    "features parts host tree layout vector conversation tokens odd.name"
).split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate a deterministic pseudo-random word sequence that differs by seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu shi van po le dor".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any :data:`CONFLICTING_COLUMNS` that are missing from ``df``."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_dataframe(spark, list(rows), "doc_id bigint, text string").coalesce(3)
    )


def stored(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(df: DataFrame, data_dir: str, table: str, sql: str) -> None:
    """Assert that ``df`` has the columns, types and rows of a DuckDB query over one table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert Counter(rows_of(actual)) == Counter(rows_of(expected))
