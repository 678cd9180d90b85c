"""FIFO matching of returned units to earlier purchases, without row-by-row iteration.

Purchased and returned units are numbered separately for each customer and product. Each order
line then covers a range of unit numbers, and a return matches the purchases it overlaps.
The ranges come from running sums and maxima, which are computed in slices for any group size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from tallyhouse.functions.dates import days_between
from tallyhouse.operators.ordering import Slices
from tallyhouse.workspace import stage

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_SORT_COLUMNS = ["order_date", "order_id"]


def match_returns(orders: DataFrame) -> DataFrame:
    """Match returns to purchases, with the ``units`` and ``days_held`` for each match.

    Returned units with no matching earlier purchase get an extra row with a null purchase ID.
    """
    ranges = stage(_compute_unit_ranges(orders))
    is_return = col("quantity_ordered") < 0
    line_struct = struct("end", "order_id", "order_date")
    # Each overlap begins at the start of a range and ends when either of the two open ranges ends.
    non_empty_ranges = ranges.filter(col("start") < col("end"))
    overlaps = Slices.of_result(
        non_empty_ranges, _CUSTOMER_PRODUCT_KEY, ["start", "order_id"]
    ).running_maxima(
        bought=when(~is_return, line_struct), returned=when(is_return, line_struct)
    )
    matched = overlaps.filter("bought.end > start AND returned.end > start").select(
        col("returned.order_id").alias("return_order_id"),
        col("bought.order_id").alias("purchase_order_id"),
        *_CUSTOMER_PRODUCT_KEY,
        (least("bought.end", "returned.end") - col("start"))
        .cast("long")
        .alias("units"),
        days_between("bought.order_date", "returned.order_date").alias("days_held"),
    )
    unmatched_units = (col("start") - col("end") - col("quantity_ordered")).try_cast(
        "long"
    )
    unmatched = ranges.filter(is_return).select(
        col("order_id").alias("return_order_id"),
        *_CUSTOMER_PRODUCT_KEY,
        unmatched_units.alias("units"),
    )
    return matched.unionByName(
        unmatched.filter(col("units") > 0), allowMissingColumns=True
    )


def _compute_unit_ranges(orders: DataFrame) -> DataFrame:
    """Compute each line's ``[start, end)`` unit range for customer-product pairs with returns."""
    quantity = col("quantity_ordered").cast("decimal(20,0)")
    units_bought = greatest(quantity, lit(0))
    units_returned = greatest(-quantity, lit(0))
    return_keys = stage(
        orders.filter(col("quantity_ordered") < 0)
        .select(*_CUSTOMER_PRODUCT_KEY)
        .distinct()
    )
    order_lines = orders.filter(col("quantity_ordered") != 0).join(
        return_keys, _CUSTOMER_PRODUCT_KEY, "left_semi"
    )
    running_totals = Slices.of_result(
        order_lines, _CUSTOMER_PRODUCT_KEY, _SORT_COLUMNS
    ).running_sums(bought=units_bought, returned=units_returned)

    # The peak excess of returns over purchases so far is the number of permanently unmatched units.
    running_bought = col("running_bought")
    running_returned = col("running_returned")
    excess = running_returned - running_bought
    with_max_excess = Slices.of_result(
        running_totals, _CUSTOMER_PRODUCT_KEY, _SORT_COLUMNS
    ).running_maxima(before=excess + quantity, after=excess)
    matched_before = running_returned - units_returned - col("before")
    matched_after = running_returned - greatest("before", "after")
    return with_max_excess.select(
        *orders.columns,
        when(quantity > 0, running_bought - units_bought)
        .otherwise(matched_before)
        .alias("start"),
        when(quantity > 0, running_bought).otherwise(matched_after).alias("end"),
    )
