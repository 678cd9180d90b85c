"""Retention and repeat-purchase analytics, at day or quarter grain rather than per order line."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from tallyhouse import sales
from tallyhouse.functions.dates import calendar_months_between, quarter_start
from tallyhouse.operators.ranking import quantile, compute_rank_counts
from tallyhouse.sources.tables import SalesTables

SESSION_GAP_DAYS = 30


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute quarterly retention for customer cohorts defined by first order quarter."""
    activity = orders.select("customer_id", quarter_start().alias("quarter")).distinct()
    first_quarter = F.min("quarter").over(Window.partitionBy("customer_id"))
    counts = (
        activity.withColumn("cohort_start", first_quarter)
        .groupBy("cohort_start", "quarter")
        .count()
    )
    # The collected map stays small: at most one entry per calendar quarter for each cohort.
    cohorts = counts.groupBy("cohort_start").agg(
        map_from_entries(collect_list(struct("quarter", "count"))).alias("active")
    )
    elapsed_months = calendar_months_between("cohort_start", sales.latest_date(orders))
    spans = cohorts.withColumn("span", floor(elapsed_months / 3))
    cohort_quarters = spans.withColumn(
        "quarters_since", explode(sequence(lit(0), "span"))
    )
    quarter = add_months("cohort_start", (col("quarters_since") * 3).cast("int"))
    return cohort_quarters.select(
        "cohort_start",
        "quarters_since",
        try_element_at("active", "cohort_start").alias("cohort_size"),
        coalesce(try_element_at("active", quarter), lit(0)).alias("active_customers"),
    ).withColumn("retention", col("active_customers") / col("cohort_size"))


def compute_order_gap_distribution(tables: SalesTables) -> DataFrame:
    """Compute the count, mean, exact median, p90 and maximum of order gaps per country."""
    gaps = sales.aggregate_order_days(tables.orders).filter(col("gap_days").isNotNull())
    country_gaps = sales.with_country(gaps, tables).withColumnRenamed(
        "country_name", "country"
    )
    return (
        compute_rank_counts(country_gaps, ["country"], "gap_days")
        .groupBy("country")
        .agg(
            F.sum("equal").alias("gap_count"),
            (F.sum(col("gap_days") * col("equal")) / F.sum("equal")).alias("mean_days"),
            quantile("gap_days", Fraction(1, 2)).alias("median_days"),
            quantile("gap_days", Fraction(9, 10)).alias("p90_days"),
            F.max("gap_days").alias("max_days"),
        )
    )


def sessionize_orders(
    orders: DataFrame, max_gap_days: int = SESSION_GAP_DAYS
) -> DataFrame:
    """Group each customer's orders into sessions, splitting at gaps over ``max_gap_days``."""
    session_number = (
        count_if(col("gap_days") > max_gap_days).over(sales.customer_day_window()) + 1
    )
    return (
        sales.aggregate_order_days(orders)
        .withColumn("spell_no", session_number)
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            count("*").alias("order_days"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
    )
