"""Shared joins and rollups over the sales tables.

The customer and product tables grow over time, so they are broadcast only when small enough;
otherwise Spark shuffles and splits skewed partitions. Parent tables are joined one at a time,
because Spark knows the size of a stored table but not of a join result. Functions that take
``columns`` add only those and the join keys, so unused string columns do not inflate that size.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit

from tallyhouse.functions.dates import days_between, quarter_start
from tallyhouse.functions.money import line_amount
from tallyhouse.operators.joins import join_parent
from tallyhouse.operators.ordering import Slices
from tallyhouse.schema import CUSTOMER, Table
from tallyhouse.sources.tables import SalesTables


def price_order_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join order lines to products and add each line's exact ``amount``."""
    return join_parent(orders, products, "product_id").withColumn(
        "amount", line_amount()
    )


def sum_amounts(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the exact sum of ``amount``, grouped by ``keys``."""
    return df.groupBy(*keys).agg(F.sum("amount").alias("amount"))


def customer_amounts(tables: SalesTables) -> DataFrame:
    """Sum the exact ``amount`` per ``customer_id``, including ids not in the customer table."""
    return sum_amounts(price_order_lines(tables.orders, tables.products), "customer_id")


def quarter_amounts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the exact ``amount`` per ``quarter_start`` and ``customer_id``."""
    quarter = quarter_start().alias("quarter_start")
    return sum_amounts(price_order_lines(orders, products), quarter, "customer_id")


def with_country(
    df: DataFrame, tables: SalesTables, columns: Collection[str] | None = None
) -> DataFrame:
    """Inner join ``df`` to the customer and country dimensions."""
    joined_df = join_parent(
        df, _select_columns(tables, CUSTOMER, columns), "customer_id"
    )
    return joined_df.join(tables.countries, "country_id")


def with_region(
    df: DataFrame, tables: SalesTables, columns: Collection[str] | None = None
) -> DataFrame:
    """Inner join ``df`` to the customer, country and region dimensions."""
    return with_country(df, tables, columns).join(tables.regions, "region_id")


def left_join_parents(
    df: DataFrame,
    tables: SalesTables,
    *parents: Table,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Left join each parent table in order; an unmatched foreign key yields nulls down its chain.

    Adds a ``has_<parent name>`` column that is true where the parent matched and null otherwise.
    """
    for parent in parents:
        parent_df = _select_columns(tables, parent, columns).withColumn(
            f"has_{parent.name}", lit(True)
        )
        df = join_parent(df, parent_df, parent.key, "left")
    return df


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Keep order lines with a positive quantity, excluding returns and zero quantities."""
    return orders.filter(col("quantity_ordered") > 0)


def latest_date(orders: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery."""
    return orders.select(F.max("order_date")).scalar()


def with_age(orders: DataFrame) -> DataFrame:
    """Add ``age``, the number of days from each line's order date to the latest in ``orders``."""
    return orders.withColumn("age", days_between("order_date", latest_date(orders)))


def slice_orders_by_customer(orders: DataFrame) -> Slices:
    """Slice stored order lines by customer, ordered by date and id, for window calculations."""
    return Slices.of_table(orders, ["customer_id"], ["order_date", "order_id"])


def aggregate_order_days(orders: DataFrame) -> DataFrame:
    """Aggregate order lines into ``line_count`` and ``units`` per customer and order date.

    Also adds ``previous_order_date`` and ``gap_days``, both null on a customer's first order date.
    Aggregating first limits each window partition to one row per day, even for skewed customers.
    """
    daily_df = orders.groupBy("customer_id", "order_date").agg(
        count("*").alias("line_count"), F.sum("quantity_ordered").alias("units")
    )
    lagged_df = daily_df.withColumn(
        "previous_order_date", lag("order_date").over(customer_day_window())
    )
    return lagged_df.withColumn(
        "gap_days", days_between("previous_order_date", "order_date")
    )


def customer_day_window() -> WindowSpec:
    """Return a per-customer window, ordered by date, for :func:`aggregate_order_days` rows."""
    return Window.partitionBy("customer_id").orderBy("order_date")


def _select_columns(
    tables: SalesTables, table: Table, columns: Collection[str] | None
) -> DataFrame:
    if columns is None:
        return tables[table]
    required_columns = {table.key, *(parent.key for parent in table.parents), *columns}
    return tables[table].select(
        *(column for column in table.columns if column in required_columns)
    )
