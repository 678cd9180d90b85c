"""Operators for ``;``-delimited list columns whose items are aligned by position."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrays_zip,
    col,
    posexplode,
)

from tallyhouse.functions.text import split_list, strip


def explode_aligned(
    df: DataFrame,
    keep_cols: Sequence[str],
    required: Mapping[str, str],
    optional: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode lists into one row per 1-based position, up to the shortest ``required`` list.

    ``required`` and ``optional`` map each list column to the output column for its stripped items.
    An optional list is padded with nulls instead of truncating the others. Only ``keep_cols`` are
    repeated, so a long list is never copied once per item.
    """
    aliases = {**required, **(optional or {})}
    arrays = df.select(
        *keep_cols,
        *(split_list(source).alias(item) for source, item in aliases.items()),
    )
    min_length = array_min(array(*(array_size(item) for item in required.values())))
    aligned = F.slice(arrays_zip(*aliases.values()), 1, min_length)
    return arrays.select(
        *keep_cols, posexplode(aligned).alias("_index", "_items")
    ).select(
        *keep_cols,
        (col("_index") + 1).cast("long").alias("position"),
        *(strip(f"_items.{item}").alias(item) for item in aliases.values()),
    )
