"""Frequent itemset mining with exact support counts.

Itemsets are grown one item at a time. A basket only extends a frequent prefix, and only with
items already known to be frequent alongside it.

The few *oversized* baskets, whose combinations would dominate the cost, are excluded from
candidate generation. They are too few to make an itemset frequent by themselves, so the other
baskets generate every relevant candidate, and the oversized ones only contribute to its support
count. Each remaining large basket is split across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.workspace import checkpoint, shuffle_partitions, stage

# A basket with at most this many frequent items is never treated as oversized.
LARGE_BASKET_THRESHOLD = 128


def frequent_sets(
    basket_items: DataFrame,
    min_count: int,
    max_size: int,
    ordinary_size: int = LARGE_BASKET_THRESHOLD,
) -> list[DataFrame]:
    """Return the itemsets in at least ``min_count`` baskets, for sizes 1 to ``max_size``.

    ``basket_items`` has one row per basket and ``item``; its other columns identify the basket. It
    is read several times. The result has one DataFrame per size k, with the columns ``item_1`` to
    ``item_k``, rarest item first, and ``basket_count``.
    """
    basket_keys = [column for column in basket_items.columns if column != "item"]
    is_frequent = col("basket_count") >= min_count
    singletons = stage(_count_support(basket_items, ["item"]).filter(is_frequent))

    # Only frequent items are collected, so each list has at most (total rows / min_count) items.
    rarest_first = sort_array(collect_list(struct("basket_count", "item")))["item"]
    grouped = (
        basket_items.join(singletons, "item")
        .groupBy(*basket_keys)
        .agg(rarest_first.alias("rest"))
    )
    baskets = checkpoint(grouped.filter(F.size("rest") > 1))
    size_limit, num_oversized = _find_basket_size_limit(
        baskets, ordinary_size, min_count // 2
    )
    oversized = baskets.filter(F.size("rest") > size_limit)
    suffixes = baskets.filter(F.size("rest") <= size_limit).select("rest")

    levels = [singletons.withColumnRenamed("item", "item_1")]
    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        *prefix, last = item_cols
        extended = _extend_prefixes(
            suffixes.filter(F.size("rest") <= ordinary_size), prefix[-1]
        )
        if size_limit > ordinary_size:
            large = suffixes.filter(F.size("rest") > ordinary_size)
            extended = extended.unionByName(
                distribute_prefixes(large, prefix[-1], ordinary_size**2)
            )
        counts = _count_support(
            extended.select(*prefix, explode("rest").alias(last)), item_cols
        )
        if num_oversized:
            candidates = stage(
                counts.filter(col("basket_count") >= min_count - num_oversized)
            )
            counts = _add_basket_support(candidates, item_cols, oversized, basket_keys)
        levels.append(stage(counts.filter(is_frequent)))
        if size < max_size:
            extensions = (
                levels[-1].groupBy(*prefix).agg(collect_list(last).alias("partners"))
            )
            suffix = array_intersect("rest", "partners").alias("rest")
            pruned = join_lookup(extended, extensions, prefix).select(*prefix, suffix)
            suffixes = checkpoint(pruned.filter(F.size("rest") > 1))
    return levels


def distribute_prefixes(
    suffixes: DataFrame, item_col: str, pairs_per_split: int
) -> DataFrame:
    """Explode ``rest`` into one row per item and its suffix, balancing the work across tasks.

    A basket is replicated in the shuffle once per ``pairs_per_split`` pairs that it will generate.
    Each split takes every n-th item, so all splits get a similar mix of long and short suffixes.
    """
    size = F.size("rest")
    num_splits = least(size, ceil(size**2 / (2 * pairs_per_split)).cast("int"))
    # Set the count explicitly, or AQE would coalesce partitions that look small before exploding.
    splits = suffixes.withColumn(
        "_hand", explode(sequence(lit(0), num_splits - 1))
    ).repartition(shuffle_partitions(suffixes.sparkSession))
    exploded = splits.withColumn(
        "_index", explode(sequence("_hand", size - 1, num_splits))
    )
    suffix = F.slice("rest", col("_index") + 2, size)
    return exploded.withColumns({item_col: get("rest", "_index"), "rest": suffix}).drop(
        "_hand", "_index"
    )


def _count_support(df: DataFrame, item_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*item_cols).agg(F.count("*").alias("basket_count"))


def _extend_prefixes(suffixes: DataFrame, item_col: str) -> DataFrame:
    """Explode ``rest`` into ``item_col``, keeping the subsequent items as the new ``rest``."""
    exploded = suffixes.select("*", posexplode("rest").alias("_index", item_col))
    suffix = F.slice("rest", col("_index") + 2, F.size("rest"))
    return exploded.withColumn("rest", suffix).drop("_index")


def _find_basket_size_limit(
    baskets: DataFrame, ordinary_size: int, max_oversized: int
) -> tuple[int, int]:
    """Return a basket size limit and the number of baskets that exceed it.

    The limit is the smallest size >= ``ordinary_size`` exceeded by at most ``max_oversized``
    baskets.
    """
    sizes = baskets.groupBy(F.size("rest").alias("size")).count()
    num_oversized = 0
    for size, count in sorted(
        sizes.filter(col("size") > ordinary_size).collect(), reverse=True
    ):
        if num_oversized + count > max_oversized:
            return size, num_oversized
        num_oversized += count
    return ordinary_size, num_oversized


def _add_basket_support(
    counts: DataFrame,
    item_cols: Sequence[str],
    baskets: DataFrame,
    basket_keys: Sequence[str],
) -> DataFrame:
    """Increase each itemset's support by the number of ``baskets`` containing all its items."""
    rarest_col, *other_cols = item_cols
    basket_items = stage(baskets.select(*basket_keys, explode("rest")))
    matched = counts.join(basket_items.toDF(*basket_keys, rarest_col), rarest_col)
    for column in other_cols:
        matched = matched.join(
            basket_items.toDF(*basket_keys, column), [*basket_keys, column], "left_semi"
        )
    combined = counts.unionByName(_count_support(matched, item_cols))
    return combined.groupBy(*item_cols).agg(F.sum("basket_count").alias("basket_count"))
