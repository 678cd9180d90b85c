"""Customer value analytics: statements, rankings and RFM scores.

Rankings span all customers, so they use the sliced operators instead of SQL window functions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    expr,
    lag,
    try_divide,
    unix_date,
    when,
)

from tallyhouse import sales
from tallyhouse.functions.dates import days_between
from tallyhouse.functions.money import line_amount, to_cents
from tallyhouse.functions.text import full_name
from tallyhouse.operators.ordering import Slices
from tallyhouse.operators.ranking import rank_all, compute_rank_counts
from tallyhouse.reports.periods import format_quarterly_sales
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import checkpoint, stage

SCORE_LEVELS = 5


def build_customer_statements(tables: SalesTables) -> DataFrame:
    """Return order lines with each customer's running total (by date and ID) and overall total."""
    order_lines = (
        sales.slice_orders_by_customer(tables.orders)
        .join(tables.products, "product_id")
        .running_sums(amount=line_amount())
    )
    return order_lines.join(tables.customers, "customer_id").select(
        "order_id",
        "customer_id",
        full_name().alias("name"),
        "order_date",
        "product_name",
        to_cents(line_amount()).alias("total"),
        to_cents("running_amount").alias("running_total"),
        to_cents("overall_amount").alias("customer_total"),
    )


def compute_sales_concentration(tables: SalesTables) -> DataFrame:
    """Rank customers by sales and compute the cumulative share of sales, including ties."""
    totals = checkpoint(
        sales.customer_amounts(tables).withColumn("amount", F.round("amount", 2))
    )
    tie_groups = totals.groupBy("amount").agg(
        count("*").alias("tied"), F.sum("amount").alias("sales")
    )
    cumulative_share = try_divide(
        col("running_sales").cast("double"), col("overall_sales")
    )
    descending_slices = Slices.of_result(tie_groups, [], [desc("amount")])
    ranks = descending_slices.running_sums(tied=col("tied"), sales=col("sales")).select(
        "amount",
        (col("running_tied") - col("tied") + 1).alias("total_rank"),
        cumulative_share.alias("cumulative_share"),
    )
    return totals.join(ranks, "amount").select(
        "customer_id",
        to_cents("amount").alias("total"),
        "total_rank",
        "cumulative_share",
    )


def compute_rank_movement(tables: SalesTables) -> DataFrame:
    """Compute each customer's quarterly rank and its change from the previous calendar quarter."""
    amounts = sales.quarter_amounts(tables.orders, tables.products)
    rounded_amounts = checkpoint(amounts.withColumn("amount", F.round("amount", 0)))
    ranks = rank_all(rounded_amounts, ["quarter_start"], "amount", "customer_rank")
    window = Window.partitionBy("customer_id").orderBy("quarter_start")
    is_consecutive = lag("quarter_start").over(window) == add_months(
        "quarter_start", -3
    )
    previous_rank = when(is_consecutive, lag("customer_rank").over(window))
    with_previous_rank = ranks.withColumn("previous_rank", previous_rank)
    return format_quarterly_sales(
        with_previous_rank, "customer_rank", "previous_rank"
    ).withColumn("places_gained", col("previous_rank") - col("customer_rank"))


def compute_rfm_scores(tables: SalesTables) -> DataFrame:
    """Score customers from 1 to 5 by rank quintile on recency, frequency and monetary value."""
    daily_totals = sales.sum_amounts(
        sales.price_order_lines(tables.orders, tables.products),
        "customer_id",
        "order_date",
    )
    customer_stats = checkpoint(
        daily_totals.groupBy("customer_id").agg(
            F.max("order_date").alias("last_date"),
            count("*").alias("order_days"),
            F.round(F.sum("amount"), 2).alias("amount"),
        )
    )
    # Higher is better for all three measures. A common type lets them be ranked in a single pass.
    measures = {
        "recency": unix_date("last_date"),
        "frequency": col("order_days"),
        "money": col("amount"),
    }
    rfm = customer_stats.withColumns(
        {name: value.cast("decimal(38,2)") for name, value in measures.items()}
    )
    unpivoted = rfm.unpivot([], list(measures), "measure", "value")
    score = expr(f"1 + {SCORE_LEVELS} * below div (below + equal + above)")
    score_lookup = stage(
        compute_rank_counts(unpivoted, ["measure"], "value").withColumn("score", score)
    )
    for name in measures:
        measure_scores = score_lookup.filter(col("measure") == name).select(
            "value", "score"
        )
        rfm = rfm.join(measure_scores.toDF(name, f"{name}_score"), name)
    latest_date = customer_stats.select(F.max("last_date")).scalar()
    return rfm.select(
        "customer_id",
        days_between("last_date", latest_date).alias("recency_days"),
        "order_days",
        to_cents("amount").alias("total"),
        *(f"{name}_score" for name in measures),
    )
