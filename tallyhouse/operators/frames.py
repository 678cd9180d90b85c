"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by its unique ``key`` if it would use at most half of the cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if 2 * df.rdd.getNumPartitions() <= cores else df


def with_expensive_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a projected column's expression into every filter on that column. It does not
    inline through a generator, so a single-row generator prevents the recomputation.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(record)))


def create_dataframe(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
