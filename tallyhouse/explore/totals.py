"""Quick counts, totals and rankings of the stored order lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, to_date

from tallyhouse import sales
from tallyhouse.functions.dates import days_between, month_name, quarter_label, year_of
from tallyhouse.functions.money import line_amount, sum_units, to_cents, to_whole
from tallyhouse.operators.ranking import top_per_group, top_rows
from tallyhouse.schema import ORDER_INBOX
from tallyhouse.sources.tables import SalesTables, open_tables, read_table


def order_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored order lines."""
    return open_tables(spark, folder).orders.select(count("*").alias("line_count"))


def lines_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count order lines by year and month."""
    month = F.month("order_date").cast("long").alias("month")
    by_month = open_tables(spark, folder).orders.groupBy(year_of().alias("year"), month)
    return by_month.agg(count("*").alias("line_count"))


def units_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the units ordered in each quarter, across all years."""
    by_quarter = open_tables(spark, folder).orders.groupBy(
        quarter_label().alias("quarter")
    )
    return by_quarter.agg(sum_units().cast("long").alias("units"))


def returns_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count total order lines and returns by calendar month, across all years."""
    by_month = open_tables(spark, folder).orders.groupBy(
        F.month("order_date").alias("month_no")
    )
    return by_month.agg(
        month_name(F.min("order_date")).alias("month"),
        count("*").alias("line_count"),
        count_if(col("quantity_ordered") < 0).alias("return_count"),
    ).drop("month_no")


def first_purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's first purchase date."""
    purchases = sales.filter_purchases(open_tables(spark, folder).orders)
    return purchases.groupBy("customer_id").agg(
        F.min("order_date").alias("first_purchase_date")
    )


def longest_pauses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's longest gap between orders in days; null if only one order date."""
    order_days = sales.aggregate_order_days(open_tables(spark, folder).orders)
    return order_days.groupBy("customer_id").agg(
        F.max("gap_days").alias("longest_pause_days")
    )


def inbox_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Count inbox messages by the delay in days from order date to receipt."""
    delay = days_between("order_date", to_date("received_at")).alias("delay_days")
    by_delay = read_table(spark, folder, ORDER_INBOX).groupBy(delay)
    return by_delay.agg(count_distinct("delivery_id").alias("message_count"))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum sales by product category."""
    totals = sales.sum_amounts(
        _get_product_sales_with_category(open_tables(spark, folder)), "product_category"
    )
    return totals.select("product_category", to_cents("amount").alias("total"))


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Sum sales by year and quarter."""
    period_cols = year_of().alias("year"), quarter_label().alias("quarter")
    product_sales = _aggregate_product_sales(open_tables(spark, folder), *period_cols)
    totals = sales.sum_amounts(product_sales, "year", "quarter")
    return totals.select("year", "quarter", to_cents("amount").alias("total"))


def rounding_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare yearly sales rounded per line (as in the monthly ranking) and after summing."""
    tables = open_tables(spark, folder)
    by_year = sales.price_order_lines(tables.orders, tables.products).groupBy(
        year_of().alias("year")
    )
    return by_year.agg(
        to_whole(F.sum(F.round("amount", 0))).alias("rounded_per_line"),
        to_whole(F.sum("amount")).alias("rounded_once"),
    )


def weekday_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the days of the week by sales, using ISO weekday numbers (Monday is 1)."""
    weekday = (F.weekday("order_date") + 1).cast("long").alias("weekday")
    totals = sales.sum_amounts(
        _aggregate_product_sales(open_tables(spark, folder), weekday), "weekday"
    )
    rank = F.rank().over(Window.orderBy(desc("amount"))).cast("long")
    return totals.select(
        "weekday", to_cents("amount").alias("total"), rank.alias("total_rank")
    )


def category_rank_in_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the categories by sales within each year."""
    product_sales = _get_product_sales_with_category(
        open_tables(spark, folder), year_of().alias("year")
    )
    rank = (
        F.rank().over(Window.partitionBy("year").orderBy(desc("amount"))).cast("long")
    )
    return sales.sum_amounts(product_sales, "year", "product_category").select(
        "year",
        "product_category",
        to_cents("amount").alias("total"),
        rank.alias("total_rank"),
    )


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top k products by sales, breaking ties by lowest product ID."""
    totals = _aggregate_product_sales(open_tables(spark, folder)).select(
        "product_id", "product_name", to_cents("amount").alias("total")
    )
    return top_rows(totals, [desc("total"), "product_id"], k, "position")


def top_customers_per_country(
    spark: SparkSession, folder: str, k: int = 3
) -> DataFrame:
    """Return the top k customers by sales in each country, including ties."""
    tables = open_tables(spark, folder)
    customer_sales = sales.with_country(sales.customer_amounts(tables), tables)
    return top_per_group(
        customer_sales, ["country_name"], "amount", k, "customer_rank"
    ).select(
        "country_name",
        "customer_id",
        to_cents("amount").alias("total"),
        "customer_rank",
    )


def _aggregate_product_sales(tables: SalesTables, *period_cols: Column) -> DataFrame:
    """Compute ``amount`` per product and period, summing units before the join to avoid skew."""
    product_units = tables.orders.groupBy("product_id", *period_cols).agg(
        sum_units().alias("units")
    )
    return product_units.join(tables.products, "product_id").withColumn(
        "amount", line_amount(quantity="units")
    )


def _get_product_sales_with_category(
    tables: SalesTables, *period_cols: Column
) -> DataFrame:
    return _aggregate_product_sales(tables, *period_cols).join(
        tables.categories, "product_category_id"
    )
