"""Sales by country and region.

Order lines are pre-aggregated by customer, so the customer join has one row per key. Countries
and regions are grouped by name, so ids that share a name are combined.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse import sales
from tallyhouse.functions.money import to_cents, to_whole
from tallyhouse.sources.tables import SalesTables


def sales_by_region(tables: SalesTables) -> DataFrame:
    """Return total sales per region, rounded to cents, highest first."""
    customer_sales = sales.with_region(sales.customer_amounts(tables), tables)
    return (
        sales.sum_amounts(customer_sales, col("region_name").alias("region"))
        .select("region", to_cents("amount").alias("total"))
        .orderBy(desc("total"), "region")
    )


def sales_by_country(tables: SalesTables) -> DataFrame:
    """Return total sales per country, rounded to whole currency units, highest first.

    Countries with no matching region are included.
    """
    customer_sales = sales.with_country(sales.customer_amounts(tables), tables)
    return (
        sales.sum_amounts(customer_sales, col("country_name").alias("country"))
        .select("country", to_whole("amount").alias("total"))
        .orderBy(desc("total"), "country")
    )


def country_rank_in_region(tables: SalesTables) -> DataFrame:
    """Rank each region's countries by unrounded sales; report totals in whole currency units."""
    customer_sales = sales.with_region(sales.customer_amounts(tables), tables)
    rank = F.rank().over(Window.partitionBy("region_name").orderBy(desc("amount")))
    ranked = sales.sum_amounts(customer_sales, "region_name", "country_name").select(
        col("region_name").alias("region"),
        col("country_name").alias("country"),
        to_whole("amount").alias("country_total"),
        rank.cast("long").alias("total_rank"),
    )
    return ranked.orderBy("region", "total_rank", "country")


def top_country_per_region(tables: SalesTables) -> DataFrame:
    """Return the top country by sales in each region, including ties."""
    return (
        country_rank_in_region(tables)
        .filter(col("total_rank") == 1)
        .withColumnRenamed("total_rank", "country_regional_rank")
        .orderBy("region", "country")
    )
