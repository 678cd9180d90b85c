"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from tallyhouse import sales
from tallyhouse.functions.dates import year_of
from tallyhouse.operators.ordering import number_rows
from tallyhouse.operators.ranges import explode_range
from tallyhouse.sources.tables import SalesTables

# Sketches keep 2^13 entries, for a standard error of about 1.1%.
SKETCH_LOG_SIZE = 13
# Limits a quantile's rank error to about 1/2,000 of the group size.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_PERCENT = 1


def build_monthly_buyer_sketches(tables: SalesTables) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs (``buyers``) for each category and month."""
    order_lines = tables.orders.join(tables.products, "product_id")
    month = trunc("order_date", "month").alias("month_start")
    return order_lines.groupBy("product_category_id", month).agg(
        hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("buyers")
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category from the sketches, by month and overall (``all``)."""
    month = date_format("month_start", "yyyy-MM").alias("period")
    all_time = sketches.groupBy("product_category_id", lit("all").alias("period")).agg(
        hll_union_agg("buyers").alias("buyers")
    )
    by_period = sketches.select("product_category_id", month, "buyers").unionByName(
        all_time
    )
    return by_period.withColumn(
        "customer_estimate", hll_sketch_estimate("buyers")
    ).drop("buyers")


def estimate_amount_quantiles(tables: SalesTables) -> DataFrame:
    """Count order lines and estimate the :data:`QUANTILES` of their amounts per region and year."""
    order_lines = sales.with_region(
        sales.price_order_lines(tables.orders, tables.products), tables, columns=[]
    )
    estimates = percentile_approx(
        col("amount").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return order_lines.groupBy(
        col("region_name").alias("region"), year_of().alias("year")
    ).agg(
        count("*").alias("line_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(
    orders: DataFrame, min_percent: int = HEAVY_HITTER_PERCENT
) -> DataFrame:
    """Return customers and products that account for at least ``min_percent`` of order lines.

    The first pass uses 200 / ``min_percent`` counters per column to find candidates with no false
    negatives. The second counts only those candidates, so neither pass shuffles a row per key.
    """
    key_columns = ["customer_id", "product_id"]
    frequent_items = orders.freqItems(key_columns, support=min_percent / 200).toDF(
        *key_columns
    )
    candidates = frequent_items.unpivot([], key_columns, "key_column", "values").select(
        "key_column", explode("values").alias("key_value")
    )
    counts = (
        orders.unpivot([], key_columns, "key_column", "key_value")
        .join(broadcast(candidates), candidates.columns)
        .groupBy(*candidates.columns)
        .agg(count("*").alias("line_estimate"))
    )
    line_count = orders.select(count("*")).scalar()
    return counts.filter(col("line_estimate") * 100 >= line_count * min_percent)


def estimate_category_buyer_overlap(tables: SalesTables) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Each category's buyers are aggregated into one theta sketch, so the pairwise join runs on
    sketches rather than on order lines or customers.
    """
    order_lines = sales.filter_purchases(tables.orders).join(
        tables.products, "product_id"
    )
    sketches = number_rows(
        order_lines.groupBy("product_category_id").agg(
            theta_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("buyers")
        ),
        ["product_category_id"],
        "b",
    )
    pairs = (
        explode_range(sketches.select("b"), lit(1), col("b") - 1, "a")
        .join(sketches.toDF("a", "category_a", "buyers_a"), "a")
        .join(sketches.toDF("b", "category_b", "buyers_b"), "b")
    )
    union_size = theta_sketch_estimate(
        theta_union("buyers_a", "buyers_b", SKETCH_LOG_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("buyers_a", "buyers_b")
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_estimate"),
        least(intersection_size, union_size).alias("both_estimate"),
    )
