"""Customer reports: order history, total spend and gaps between orders."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, nvl2

from tallyhouse import sales
from tallyhouse.functions.money import to_cents
from tallyhouse.functions.text import full_name
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.ranges import explode_range
from tallyhouse.operators.ranking import top_rows
from tallyhouse.sources.tables import SalesTables


def customer_names(tables: SalesTables) -> DataFrame:
    """Return the distinct full customer names, sorted by code point."""
    return tables.customers.select(full_name().alias("name")).distinct().orderBy("name")


def find_customer(tables: SalesTables, name: str | None = None) -> Row | None:
    """Return ``name`` and ``customer_id`` for the exact full-name match with the highest id.

    Defaults to the first entry of :func:`customer_names`, if any. An unknown name raises
    ``KeyError``.
    """
    candidates = tables.customers.select(full_name().alias("name"), "customer_id")
    if name is not None:
        candidates = candidates.filter(col("name") == name)
    customer = candidates.orderBy("name", desc("customer_id")).first()
    if customer is None and name is not None:
        raise KeyError(f"unknown customer {name!r}")
    return customer


def customer_order_lines(tables: SalesTables, name: str | None = None) -> DataFrame:
    """Return a customer's order lines with product, price and amount, sorted by ``order_id``."""
    lines = _get_customer_lines(tables, name).orderBy("order_id")
    return lines.select(
        "name",
        "product_name",
        "order_date",
        col("product_unit_price").cast("double"),
        "quantity_ordered",
        to_cents("amount").alias("total"),
    )


def customer_total(tables: SalesTables, name: str | None = None) -> DataFrame:
    """Return a customer's total spend, or an empty DataFrame if they have no order lines."""
    totals = sales.sum_amounts(_get_customer_lines(tables, name), "name")
    return totals.select("name", to_cents("amount").alias("total"))


def sales_by_customer(tables: SalesTables) -> DataFrame:
    """Return total sales per customer, highest first. Customers sharing a name stay separate."""
    return (
        _get_customer_totals(tables)
        .orderBy(desc("total"), "customer_id")
        .select("name", "total")
    )


def top_customers(tables: SalesTables, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by total sales, breaking ties by lowest id."""
    return top_rows(
        _get_customer_totals(tables), [desc("total"), "customer_id"], k, "position"
    )


def longest_order_gap(tables: SalesTables) -> DataFrame:
    """Return each customer's longest gap between consecutive order lines, the earliest if tied.

    The report has a row for each order line that ends this gap. That is one row per customer,
    unless all n of their lines share a date, which produces n - 1 rows with a 0-day gap.
    """
    order_days = sales.aggregate_order_days(tables.orders).select(
        "customer_id",
        "order_date",
        coalesce("previous_order_date", "order_date").alias("previous_order_date"),
        coalesce(-col("gap_days"), lit(0)).alias("negated_gap"),
        nvl2("gap_days", lit(1), col("line_count") - 1).alias("copies"),
    )
    longest_gaps = first_per_key(
        order_days, ["customer_id"], ["negated_gap", "order_date"]
    )
    enriched = sales.with_country(longest_gaps, tables).select(
        "customer_id",
        "first_name",
        "last_name",
        col("country_name").alias("country"),
        "order_date",
        "previous_order_date",
        F.abs("negated_gap").cast("double").alias("max_days_without_order"),
        "copies",
    )
    exploded = explode_range(enriched, lit(1), col("copies"), "copy")
    # The copy index in the sort key lets Spark split a customer's identical rows across tasks.
    ordered = exploded.orderBy(
        desc("max_days_without_order"), desc("customer_id"), "copy"
    )
    return ordered.drop("copies", "copy")


def _get_customer_lines(tables: SalesTables, name: str | None) -> DataFrame:
    # Resolve the name to a literal id first so the filter can be pushed down to the order scan.
    resolved_name, customer_id = find_customer(tables, name) or ("", None)
    orders = tables.orders.filter(col("customer_id") == customer_id)
    return sales.price_order_lines(orders, tables.products).withColumn(
        "name", lit(resolved_name)
    )


def _get_customer_totals(tables: SalesTables) -> DataFrame:
    customer_sales = sales.customer_amounts(tables).join(
        tables.customers, "customer_id"
    )
    total = to_cents("amount").alias("total")
    return customer_sales.select("customer_id", full_name().alias("name"), total)
