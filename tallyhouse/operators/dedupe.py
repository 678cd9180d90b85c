"""Deduplication by key. Map-side partial aggregation reduces hot keys before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the earliest row per key by ``order_by``, plus any ``aggs`` over the key's rows."""
    return _deduplicate_by_key(df, keys, order_by, F.min, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any ``aggs`` over the key's rows."""
    return _deduplicate_by_key(df, keys, order_by, F.max, aggs)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggs: Sequence[Column],
) -> DataFrame:
    payload = [column for column in df.columns if column not in (*keys, *order_by)]
    deduped = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *payload)).alias("_row"), *aggs
    )
    return deduped.select(*keys, "_row.*", *deduped.columns[len(keys) + 1 :])
