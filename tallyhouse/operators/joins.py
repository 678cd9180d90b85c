"""Many-to-one joins that stay parallel when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, greatest

from tallyhouse.sizing import (
    COMPRESSED_BYTES_PER_TASK,
    fits_broadcast,
    is_auto_broadcastable,
    estimate_size_bytes,
)
from tallyhouse.workspace import shuffle_partitions

_MAX_ERROR_EXAMPLES = 5


class UnresolvedKeyError(LookupError):
    """Raised when a strict lookup has unmatched rows."""


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup`` table that has one row per join key.

    Spark broadcasts the lookup table if its runtime size allows. Otherwise it shuffles both sides
    and AQE splits skewed partitions, but only if each side comes directly from a shuffle. An
    aggregate on the join key would reuse its own partitioning and disable this skew handling.
    Wrapping the keys in no-op expressions hides that partitioning from the planner.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup.withColumns({key: greatest(key, key) for key in keys}), keys, how
    )


def join_parent(
    df: DataFrame, parent: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a smaller stored table, which should have only the columns needed.

    Once the parent exceeds the auto-broadcast threshold, Spark shuffles and sorts all the rows.
    This function instead broadcasts the parent if it fits in memory. Otherwise it uses a shuffle
    hash join built on the parent, which streams ``df`` without buffering, regardless of skew. If
    the parent's partitions are too large for that, it falls back to sort-merge, which can spill.
    """
    if df.isStreaming or is_auto_broadcastable(parent) or is_auto_broadcastable(df):
        return df.join(parent, key, how)
    if fits_broadcast(parent):
        parent = broadcast(parent)
    elif estimate_size_bytes(parent) <= COMPRESSED_BYTES_PER_TASK * shuffle_partitions(
        df.sparkSession
    ):
        parent = parent.hint("shuffle_hash")
    return df.join(parent, key, how)


def require_resolved(unresolved: DataFrame, message: str) -> None:
    """Raise :class:`UnresolvedKeyError` with a few examples unless ``unresolved`` is empty."""
    examples = (
        unresolved.distinct().orderBy(*unresolved.columns).take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = "; ".join(str(row.asDict()) for row in examples)
        raise UnresolvedKeyError(f"{message}: {details}")
