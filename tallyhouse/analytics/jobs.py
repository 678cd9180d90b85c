"""Analytics jobs that run on the sales tables stored in a directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    baskets,
    customer_value,
    estimates,
    identity,
    loyalty,
    returns,
    trends,
)
from tallyhouse.sources.tables import open_tables, save
from tallyhouse.workspace import output_folder


def customer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Build customer statements with a running total on each order line."""
    return customer_value.build_customer_statements(open_tables(spark, folder))


def match_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Match returned units to earlier purchases in FIFO order and report unmatched units."""
    return returns.match_returns(open_tables(spark, folder).orders)


def customer_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by sales and compute their cumulative share of total sales."""
    return customer_value.compute_sales_concentration(open_tables(spark, folder))


def customer_rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's quarter-over-quarter change in sales rank."""
    return customer_value.compute_rank_movement(open_tables(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value."""
    return customer_value.compute_rfm_scores(open_tables(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by first order quarter."""
    return loyalty.compute_cohort_retention(open_tables(spark, folder).orders)


def order_gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the days between a customer's orders, by country."""
    return loyalty.compute_order_gap_distribution(open_tables(spark, folder))


def buying_spells(
    spark: SparkSession, folder: str, pause: int = loyalty.SESSION_GAP_DAYS
) -> DataFrame:
    """Group each customer's orders into sessions separated by inactivity gaps."""
    return loyalty.sessionize_orders(open_tables(spark, folder).orders, pause)


def top_products_per_category(
    spark: SparkSession, folder: str, k: int = trends.DEFAULT_TOP_K
) -> DataFrame:
    """Return the top k products by sales per category and year, including ties."""
    return trends.get_top_products_per_category(open_tables(spark, folder), k)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and distinct buyers by region, category and year, with all subtotals."""
    return trends.build_sales_cube(open_tables(spark, folder))


def monthly_sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each country's monthly sales month over month and year over year."""
    return trends.compute_monthly_sales_growth(open_tables(spark, folder))


def trailing_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each product's units by day and over trailing 7-day and 28-day windows."""
    return trends.compute_trailing_product_demand(open_tables(spark, folder).orders)


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of products frequently bought together, with confidence and lift."""
    return baskets.find_product_pairs(open_tables(spark, folder).orders)


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of two to four products."""
    return baskets.find_frequent_itemsets(open_tables(spark, folder).orders)


def next_purchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score products by PageRank over transitions between consecutive purchases."""
    return baskets.compute_product_pagerank(open_tables(spark, folder).orders)


def similar_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of customer names in the same city with an edit distance of 1."""
    return identity.find_similar_customer_names(open_tables(spark, folder).customers)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer records that share a name or an address, and sum each group's sales."""
    return identity.resolve_identity_groups(open_tables(spark, folder))


def approx_active_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save monthly buyer sketches per category and estimate distinct buyer counts from them."""
    sketches = estimates.build_monthly_buyer_sketches(open_tables(spark, folder))
    saved_sketches = save(sketches, output_folder(spark, output), "buyer_sketches")
    return estimates.estimate_active_customers(saved_sketches)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of order line amounts per region and year."""
    return estimates.estimate_amount_quantiles(open_tables(spark, folder))


def approx_dominant_keys(
    spark: SparkSession, folder: str, percent: int = estimates.HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Find heavy-hitter customers and products without counting every key."""
    return estimates.find_heavy_hitters(open_tables(spark, folder).orders, percent)


def approx_category_buyer_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the buyer overlap for each pair of categories."""
    return estimates.estimate_category_buyer_overlap(open_tables(spark, folder))
