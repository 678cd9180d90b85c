"""Deterministic, size-limited sampling of labelled rows for single-process model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

# Oversample, because sampling variance and duplicates can leave a sample below its target size.
_OVERSAMPLING_FACTOR = 2


def assign_fold(key: Column | str, num_folds: int) -> Column:
    """Return the CRC-32 of the key cast to a string, modulo ``num_folds``; null for a null key."""
    column = col(key) if isinstance(key, str) else key
    return crc32(column.cast("string")) % num_folds


def sample_within_budget(
    df: DataFrame, budget: int, size: Column | None = None
) -> DataFrame:
    """Return a stratified sample of distinct rows whose total ``size`` is at most ``budget``.

    ``size`` defaults to 1 per row. The budget is split evenly across non-null ``label`` values.
    Rows are selected in hash order, so the sample is independent of partitioning and row order.
    """
    size = lit(1) if size is None else size
    labelled = df.filter(col("label").isNotNull())
    totals = dict(labelled.groupBy("label").agg(F.sum(size)).take(budget + 1))
    if len(totals) > budget:
        raise ValueError(f"a sample of {budget} is too small to hold every label")
    if not totals:
        return labelled.limit(0)

    label_budget = budget // len(totals)
    fractions = [
        min(_OVERSAMPLING_FACTOR * label_budget / max(total, 1), 1.0)
        for total in totals.values()
    ]
    fraction = map_from_arrays(lit(list(totals)), lit(fractions))[col("label")]
    uniform_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53
    sampled = labelled.filter(
        (uniform_hash < fraction) & (size <= label_budget)
    ).distinct()
    running_size = F.sum(size).over(Window.partitionBy("label").orderBy(uniform_hash))
    return (
        sampled.withColumn("_spent", running_size)
        .filter(col("_spent") <= label_budget)
        .drop("_spent")
    )
