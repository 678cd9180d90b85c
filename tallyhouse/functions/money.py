"""Monetary expressions that use decimal arithmetic so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Data type for unrounded amounts and their sums.
AMOUNT_TYPE = "decimal(38,4)"


def line_amount(
    price: str = "product_unit_price", quantity: str = "quantity_ordered"
) -> Column:
    """Multiply price by quantity without rounding."""
    return col(price) * col(quantity)


def sum_units(quantity: str = "quantity_ordered") -> Column:
    """Sum quantities as decimals to avoid overflow on erroneous values near the 64-bit limit."""
    return F.sum(col(quantity).cast("decimal(20,0)"))


def to_cents(exact: Column | str) -> Column:
    """Round an amount half away from zero to 2 decimal places for reporting."""
    return F.round(exact, 2).cast("double")


def to_whole(exact: Column | str) -> Column:
    """Round an amount half away from zero to whole currency units for reporting."""
    return F.round(exact, 0).cast("double")
