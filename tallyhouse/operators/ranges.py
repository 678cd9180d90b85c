"""Explode rows over integer ranges that may be very large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tallyhouse.workspace import shuffle_partitions

RUN_LENGTH = 250_000


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Repeat each row for every integer ``output_col`` from ``start`` to ``end``, inclusive.

    Rows with ``start > end`` are dropped. Ranges are split into chunks of ``run_length`` and
    repartitioned before exploding, so no single array or task has to hold a large range.
    """
    chunk_starts = sequence(start.cast("long"), end.cast("long"), lit(run_length))
    chunks_df = df.filter(start <= end).withColumn("_start", explode(chunk_starts))
    # An explicit count stops Spark from coalescing partitions that look small before the explode.
    num_partitions = shuffle_partitions(df.sparkSession)
    chunk_values = sequence("_start", least(col("_start") + (run_length - 1), end))
    return (
        chunks_df.repartition(num_partitions)
        .withColumn(output_col, explode(chunk_values))
        .drop("_start")
    )
