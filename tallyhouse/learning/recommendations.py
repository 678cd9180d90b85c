"""Recommend products based on customer category affinity and product popularity.

A product's score is the probability that the customer chooses its category, multiplied by the
product's share of that category's buyers. The ranking within a category is therefore the same for
every customer, so candidates come from the most popular products without scoring the full catalog.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, row_number

from tallyhouse import sales
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.ranges import explode_range
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import stage

NUM_RECOMMENDATIONS = 10
HELD_OUT_DAYS = 90
# Prior strength, in products, for smoothing preferences toward the global category distribution.
PRIOR_PRODUCTS = 10

_CANDIDATE_COLUMNS = ("customer_id", "product_id", "buyers", "own_total")


def recommend_products(
    tables: SalesTables,
    k: int = NUM_RECOMMENDATIONS,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Return each customer's top ``k`` unpurchased products, with ``position`` and ``score``.

    Training uses only purchases at least ``held_out_days`` old, leaving later purchases for
    evaluation. Pass 0 to train on all data.
    """
    history = sales.filter_purchases(sales.with_age(tables.orders)).filter(
        col("age") >= held_out_days
    )
    pairs = history.select("customer_id", "product_id").distinct()
    category = col("product_category_id").alias("category")
    purchases = stage(
        pairs.join(tables.products, "product_id").select(*pairs.columns, category)
    )
    popularity = stage(
        purchases.groupBy("product_id", "category").agg(count("*").alias("buyers"))
    )
    preferences = (
        purchases.groupBy("customer_id", "category")
        .agg(count("*").alias("own"))
        .withColumn("own_total", F.sum("own").over(Window.partitionBy("customer_id")))
    )

    category_candidates = _get_purchased_category_candidates(
        preferences, popularity, k
    ).join(purchases, ["customer_id", "product_id"], "left_anti")
    candidates = category_candidates.unionByName(
        _get_new_category_candidates(preferences, popularity, k)
    )
    prior = PRIOR_PRODUCTS / max(purchases.count(), 1)
    score = (
        col("buyers") * (col("affinity") + prior) / (col("own_total") + PRIOR_PRODUCTS)
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.select("customer_id", "product_id", score.alias("score"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .select("customer_id", col("position").cast("long"), "product_id", "score")
    )


def _get_purchased_category_candidates(
    preferences: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return enough top products per customer and purchased category to include ``k`` new ones."""
    ranked = number_rows(popularity, ["category", desc("buyers"), "product_id"], "slot")
    category_stats = ranked.groupBy("category").agg(
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
        F.sum("buyers").alias("demand"),
    )
    last_rank = least("last", col("first") + col("own") + (k - 1))
    candidate_ranks = explode_range(
        join_lookup(preferences, category_stats, "category"),
        col("first"),
        last_rank,
        "slot",
    )
    affinity = (col("own") / col("demand")).alias("affinity")
    return candidate_ranks.join(ranked.drop("category"), "slot").select(
        *_CANDIDATE_COLUMNS, affinity
    )


def _get_new_category_candidates(
    preferences: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return globally popular products in categories the customer has not purchased from."""
    ranked = number_rows(popularity, [desc("buyers"), "product_id"], "slot")
    customers = preferences.select("customer_id", "own_total").distinct()
    candidate_ranks = explode_range(customers, lit(1), col("own_total") + k, "slot")
    candidates = candidate_ranks.join(ranked, "slot").join(
        preferences.select("customer_id", "category"),
        ["customer_id", "category"],
        "left_anti",
    )
    return candidates.select(*_CANDIDATE_COLUMNS, lit(0.0).alias("affinity"))
