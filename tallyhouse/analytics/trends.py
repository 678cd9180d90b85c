"""Sales trends by product, geography and time period."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from tallyhouse import sales
from tallyhouse.functions.dates import calendar_months_between, year_of
from tallyhouse.functions.money import line_amount, sum_units, to_cents
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.tables import SalesTables

DEFAULT_TOP_K = 5


def get_top_products_per_category(
    tables: SalesTables, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` products by sales per category and year, including ties."""
    yearly_units = tables.orders.groupBy("product_id", year_of().alias("year")).agg(
        sum_units().alias("units")
    )
    totals = yearly_units.join(tables.products, "product_id").withColumn(
        "total", F.round(line_amount(quantity="units"), 2)
    )
    top_products = top_per_group(
        totals, ["product_category_id", "year"], "total", k, "product_rank"
    )
    return top_products.join(tables.categories, "product_category_id").select(
        "product_category",
        "year",
        "product_id",
        "product_name",
        col("units").cast("long"),
        col("total").cast("double"),
        "product_rank",
    )


def build_sales_cube(tables: SalesTables) -> DataFrame:
    """Build a cube of line counts, distinct buyers and sales by region, category and year.

    Null means "all". Each customer has one region, so buyer counts are additive across regions.
    Lines are pre-aggregated by customer, category and year, and only a customer's first row in a
    group counts as a buyer. Subtotals can therefore be computed after aggregating to region level.
    """
    dimensions = ["product_category", "year"]
    sum_exprs = [F.sum(column).alias(column) for column in ("line_count", "amount")]
    # Join category names after the shuffles to avoid shuffling the strings.
    customer_totals = (
        sales.price_order_lines(tables.orders, tables.products)
        .groupBy("customer_id", "product_category_id", year_of().alias("year"))
        .agg(count("*").alias("line_count"), F.sum("amount").alias("amount"))
        .repartition("customer_id")
        .join(tables.categories, "product_category_id")
    )
    first_row_flags = {
        "in_cell": _is_run_start("product_category", dimensions)
        | _is_run_start("year", dimensions),
        "in_category": _is_run_start("product_category", dimensions),
        "in_year": _is_run_start("year", ["year"]),
        "in_all": row_number().over(_customer_window(dimensions)) == 1,
    }
    region_totals = (
        sales.with_region(customer_totals.withColumns(first_row_flags), tables)
        .groupBy("region_name", *dimensions)
        .agg(
            *sum_exprs,
            *(count_if(name).alias(f"buyers_{name}") for name in first_row_flags),
        )
    )
    subtotals = region_totals.selectExpr(
        "region_name",
        "line_count",
        "amount",
        """stack(4,
            product_category, year, buyers_in_cell,
            product_category, NULL, buyers_in_category,
            NULL, year, buyers_in_year,
            NULL, NULL, buyers_in_all
        ) AS (product_category, year, customer_count)""",
    )
    return subtotals.groupingSets(
        [["region_name", *dimensions], dimensions], "region_name", *dimensions
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("customer_count").alias("customer_count"),
        to_cents(F.sum("amount")).alias("total"),
    )


def compute_monthly_sales_growth(tables: SalesTables) -> DataFrame:
    """Compare each country's gap-filled monthly sales month over month and year over year."""
    month = trunc("order_date", "month").alias("month_start")
    by_customer = sales.sum_amounts(
        sales.price_order_lines(tables.orders, tables.products), "customer_id", month
    )
    country = col("country_name").alias("country")
    by_country = sales.sum_amounts(
        sales.with_country(by_customer, tables), country, "month_start"
    )

    # Fill gaps: each month with sales also generates rows for the missing months that follow it.
    window = Window.partitionBy("country").orderBy("month_start")
    fill_until = coalesce(
        add_months(lead("month_start").over(window), -1), "month_start"
    )
    offsets = explode(sequence(lit(0), calendar_months_between("month_start", "until")))
    filled_months = by_country.withColumn("until", fill_until).withColumn(
        "offset", offsets
    )
    totals = filled_months.select(
        "country",
        add_months("month_start", "offset").alias("month_start"),
        when(col("offset") == 0, to_cents("amount")).otherwise(0.0).alias("total"),
    )
    with_previous_totals = totals.withColumns(
        {
            "previous_month_total": lag("total", 1).over(window),
            "previous_year_total": lag("total", 12).over(window),
        }
    )
    previous_year_total = col("previous_year_total")
    ratio = when(previous_year_total > 0, col("total") / previous_year_total)
    return with_previous_totals.withColumn("yearly_ratio", ratio)


def compute_trailing_product_demand(orders: DataFrame) -> DataFrame:
    """Sum units per product and order date, with trailing sums over 7 and 28 calendar days."""
    window = Window.partitionBy("product_id").orderBy("day_number")

    def sum_trailing_units(days: int) -> Column:
        return (
            F.sum("units")
            .over(window.rangeBetween(1 - days, 0))
            .alias(f"units_{days}d")
        )

    daily_units = orders.groupBy("product_id", "order_date").agg(
        F.sum("quantity_ordered").alias("units")
    )
    with_day_number = daily_units.withColumn("day_number", unix_date("order_date"))
    return with_day_number.select(
        *daily_units.columns, sum_trailing_units(7), sum_trailing_units(28)
    )


def _customer_window(order_by: list[str]) -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(*order_by)


def _is_run_start(column: str, order_by: list[str]) -> Column:
    """Flag each customer's first row by ``order_by``, and every row where ``column`` changes."""
    window = _customer_window(order_by)
    return (row_number().over(window) == 1) | ~lag(column).over(window).eqNullSafe(
        col(column)
    )
