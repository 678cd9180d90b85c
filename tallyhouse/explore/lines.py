"""Listings of stored order lines, customers and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tallyhouse import sales
from tallyhouse.functions.money import to_cents, to_whole
from tallyhouse.functions.text import full_name, name_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import number_rows
from tallyhouse.schema import ORDER_DETAIL
from tallyhouse.sources.tables import open_tables


def priced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List order lines with their product name and unit price."""
    tables = open_tables(spark, folder)
    lines = sales.price_order_lines(tables.orders, tables.products)
    return lines.select(*ORDER_DETAIL.columns, "product_name", "product_unit_price")


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's amount rounded to cents and to whole currency units."""
    tables = open_tables(spark, folder)
    return sales.price_order_lines(tables.orders, tables.products).select(
        "order_id",
        to_cents("amount").alias("total"),
        to_whole("amount").alias("whole_total"),
    )


def located_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the order lines included in regional reports, with their city, country and region."""
    tables = open_tables(spark, folder)
    lines = sales.price_order_lines(
        tables.orders, tables.products.select("product_id", "product_unit_price")
    )
    return sales.with_region(lines, tables, columns=["city"]).select(
        "order_id",
        "city",
        "country_name",
        "region_name",
        to_cents("amount").alias("total"),
    )


def returns_and_voids(spark: SparkSession, folder: str) -> DataFrame:
    """List order lines that are returns (negative quantity) or voids (zero quantity)."""
    quantity = col("quantity_ordered")
    lines = open_tables(spark, folder).orders.filter(quantity <= 0)
    return lines.withColumn("kind", when(quantity == 0, "void").otherwise("return"))


def season_lines(
    spark: SparkSession, folder: str, first_month: int = 10, last_month: int = 12
) -> DataFrame:
    """List order lines from any year in an inclusive month range, which may wrap past December."""
    month = F.month("order_date")
    in_season = month.between(first_month, last_month)
    if first_month > last_month:
        in_season = ~month.between(last_month + 1, first_month - 1)
    return open_tables(spark, folder).orders.filter(in_season)


def largest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the order lines with the maximum quantity for each customer, including ties."""
    orders = open_tables(spark, folder).orders
    max_quantities = orders.groupBy("customer_id").agg(
        F.max("quantity_ordered").alias("quantity_ordered")
    )
    return join_lookup(orders, max_quantities, max_quantities.columns).select(
        *ORDER_DETAIL.columns
    )


def previous_line_dates(spark: SparkSession, folder: str) -> DataFrame:
    """List order lines with the date of the customer's previous line, in date and ID order."""
    lines = open_tables(spark, folder).orders.select(
        "order_id", "customer_id", "order_date"
    )
    return sales.slice_orders_by_customer(lines).with_previous(
        "order_date", "previous_order_date"
    )


def repeat_visits(spark: SparkSession, folder: str) -> DataFrame:
    """List each customer's repeat order dates, with the days since their previous order."""
    order_days = sales.aggregate_order_days(open_tables(spark, folder).orders)
    repeat_days = order_days.filter(col("previous_order_date").isNotNull())
    return repeat_days.select(
        "customer_id", "order_date", "previous_order_date", "gap_days"
    )


def customer_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's display name for reports and lookup key for loads."""
    return open_tables(spark, folder).customers.select(
        "customer_id", full_name().alias("name"), name_key().alias("lookup_name")
    )


def customer_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Assign customers 1-based row numbers, ordered by last name, first name and ID."""
    sort_cols = ["last_name", "first_name", "customer_id"]
    return number_rows(
        open_tables(spark, folder).customers.select(*sort_cols), sort_cols, "entry_no"
    )


def price_list(spark: SparkSession, folder: str) -> DataFrame:
    """List products ordered by category, descending price, name and ID."""
    tables = open_tables(spark, folder)
    return (
        tables.products.join(tables.categories, "product_category_id")
        .select("product_category", "product_unit_price", "product_name", "product_id")
        .orderBy(
            "product_category", desc("product_unit_price"), "product_name", "product_id"
        )
    )
