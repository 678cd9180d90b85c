"""Sales by quarter and month. These reports include orders with no matching customer row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, month

from tallyhouse import sales
from tallyhouse.functions.dates import month_name, quarter_label, year_of
from tallyhouse.functions.money import to_whole
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.tables import SalesTables

TOP_K_PER_QUARTER = 5


def format_quarterly_sales(amounts: DataFrame, *extra_cols: str) -> DataFrame:
    """Format ``sales.quarter_amounts`` as quarter, year, customer and total in whole units."""
    return amounts.select(
        quarter_label("quarter_start").alias("quarter"),
        year_of("quarter_start").alias("year"),
        "customer_id",
        to_whole("amount").alias("total"),
        *extra_cols,
    )


def quarter_leaders(amounts: DataFrame, k: int = TOP_K_PER_QUARTER) -> DataFrame:
    """Return the ``sales.quarter_amounts`` rows whose ``customer_rank`` is at most ``k``.

    Customers are ranked within each quarter by amount rounded to whole currency units.
    """
    rounded = amounts.withColumn("whole", F.round("amount", 0))
    return top_per_group(rounded, ["quarter_start"], "whole", k, "customer_rank").drop(
        "whole"
    )


def customer_sales_by_quarter(tables: SalesTables) -> DataFrame:
    """Return total sales per customer and calendar quarter, rounded to whole currency units."""
    amounts = sales.quarter_amounts(tables.orders, tables.products)
    return format_quarterly_sales(amounts).orderBy("year", "quarter", "customer_id")


def top_customers_per_quarter(
    tables: SalesTables, k: int = TOP_K_PER_QUARTER
) -> DataFrame:
    """Return the top ``k`` customers by sales in each quarter, including ties."""
    top_customers = quarter_leaders(
        sales.quarter_amounts(tables.orders, tables.products), k
    )
    formatted = format_quarterly_sales(top_customers, "customer_rank")
    return formatted.orderBy("year", "quarter", "customer_rank", "customer_id")


def month_sales_rank(tables: SalesTables) -> DataFrame:
    """Rank calendar months by total sales across all years.

    Unlike the other reports, this one rounds each line to whole currency units before summing.
    """
    monthly_sales = (
        sales.price_order_lines(tables.orders, tables.products)
        .groupBy(month("order_date"))
        .agg(
            F.min("order_date").alias("day"),
            F.sum(F.round("amount", 0)).alias("amount"),
        )
    )
    rank = F.rank().over(Window.orderBy(desc("amount")))
    return monthly_sales.select(
        month_name("day").alias("month"),
        to_whole("amount").alias("total"),
        rank.cast("long").alias("total_rank"),
    ).orderBy("total_rank", "month")
