"""Market basket and purchase sequence analysis.

A *basket* is the set of products that one customer buys on one day.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, col, lit, sort_array

from tallyhouse import sales
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.itemsets import frequent_sets
from tallyhouse.operators.pagerank import page_rank
from tallyhouse.sizing import limit_task_size
from tallyhouse.workspace import stage


def find_product_pairs(
    orders: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return product pairs that meet ``min_baskets`` and ``min_support``, in both directions.

    Support is a fraction of all baskets. ``confidence`` is the fraction of the product's baskets
    that also contain the other product, and ``lift`` divides it by the other product's support.
    """
    (singletons, pairs), total_baskets = _mine_frequent_itemsets(
        orders, min_baskets, min_support, max_size=2
    )
    directed_pairs = pairs.union(pairs.select("item_2", "item_1", "basket_count"))
    pair_counts = (
        directed_pairs.toDF("product_id", "other_product_id", "basket_count")
        .join(singletons.toDF("product_id", "own_baskets"), "product_id")
        .join(singletons.toDF("other_product_id", "other_baskets"), "other_product_id")
    )
    confidence = col("basket_count") / col("own_baskets")
    return pair_counts.select(
        "product_id",
        "other_product_id",
        "basket_count",
        confidence.alias("confidence"),
        (confidence / (col("other_baskets") / total_baskets)).alias("lift"),
    )


def find_frequent_itemsets(
    orders: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 1_000),
    max_size: int = 4,
) -> DataFrame:
    """Return sets of 2 to ``max_size`` products that meet ``min_baskets`` and ``min_support``."""
    itemsets_by_size, _ = _mine_frequent_itemsets(
        orders, min_baskets, min_support, max_size
    )

    def format_itemsets(itemsets: DataFrame) -> DataFrame:
        item_columns = itemsets.drop("basket_count").columns
        product_ids = sort_array(array(*item_columns)).cast("array<string>")
        return itemsets.select(
            array_join(product_ids, ",").alias("product_ids"),
            lit(len(item_columns)).cast("long").alias("set_size"),
            "basket_count",
        )

    return union_all(map(format_itemsets, itemsets_by_size[1:]))


def compute_product_pagerank(
    orders: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank over transitions between each customer's consecutive purchases."""
    purchases = sales.filter_purchases(orders)
    with limit_task_size(orders):
        transitions = sales.slice_orders_by_customer(purchases).with_previous(
            "product_id", "source"
        )
        weights = transitions.groupBy("source", "product_id").count()
        transition_counts = stage(weights.toDF("source", "target", "weight"))
    nodes = transition_counts.select(col("target").alias("node")).distinct()
    edges = transition_counts.filter(col("source") != col("target"))
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )


def _mine_frequent_itemsets(
    orders: DataFrame, min_baskets: int, min_support: Fraction, max_size: int
) -> tuple[list[DataFrame], int]:
    """Return one DataFrame of frequent itemsets per itemset size, and the total basket count."""
    purchases = sales.filter_purchases(orders)
    basket_items = stage(
        purchases.select(
            "customer_id", "order_date", col("product_id").alias("item")
        ).distinct()
    )
    total_baskets = basket_items.drop("item").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return frequent_sets(basket_items, min_count, max_size), total_baskets
