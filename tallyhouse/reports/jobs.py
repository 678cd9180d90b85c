"""Sales reports on the tables stored in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.reports import customers, geography, periods
from tallyhouse.reports.runner import run_reports
from tallyhouse.sources.tables import open_tables
from tallyhouse.workspace import output_folder


def customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full customer names that the single-customer reports accept."""
    return customers.customer_names(open_tables(spark, folder))


def customer_order_lines(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Return a customer's order lines. Defaults to the first entry of :func:`customer_names`."""
    return customers.customer_order_lines(open_tables(spark, folder), name)


def customer_total(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Return a customer's total spend. Defaults to the first entry of :func:`customer_names`."""
    return customers.customer_total(open_tables(spark, folder), name)


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per customer, highest first."""
    return customers.sales_by_customer(open_tables(spark, folder))


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total sales."""
    return customers.top_customers(open_tables(spark, folder), k)


def longest_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's longest gap between orders."""
    return customers.longest_order_gap(open_tables(spark, folder))


def sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per region, highest first."""
    return geography.sales_by_region(open_tables(spark, folder))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per country, rounded to whole currency units, highest first."""
    return geography.sales_by_country(open_tables(spark, folder))


def country_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries by sales within their region."""
    return geography.country_rank_in_region(open_tables(spark, folder))


def top_country_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top country by sales in each region, including ties."""
    return geography.top_country_per_region(open_tables(spark, folder))


def customer_sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per customer and calendar quarter."""
    return periods.customer_sales_by_quarter(open_tables(spark, folder))


def top_customers_per_quarter(
    spark: SparkSession, folder: str, k: int = periods.TOP_K_PER_QUARTER
) -> DataFrame:
    """Return the top ``k`` customers by sales in each quarter, including ties."""
    return periods.top_customers_per_quarter(open_tables(spark, folder), k)


def month_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank calendar months by total sales across all years."""
    return periods.month_sales_rank(open_tables(spark, folder))


def run_all_reports(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    keys: list[str] | None = None,
    name: str | None = None,
) -> DataFrame:
    """Write the eleven standard reports, or those in ``keys``, and return a summary of each."""
    tables = open_tables(spark, folder)
    return run_reports(spark, tables, output_folder(spark, output), keys, name)
