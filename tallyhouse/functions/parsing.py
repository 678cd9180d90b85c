"""Strict parsers for the feed's trimmed list items. Invalid input returns null and never raises.

Spark's casts are more permissive than the feed format, so each value is validated with a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, when

from tallyhouse.schema import PRICE_TYPE

# Valid formats for prices, quantities and yyyyMMdd dates (year 1 or later).
PRICE_PATTERN = r"\A[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
QUANTITY_PATTERN = r"\A[+-]?[0-9]++\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"

_ROUND_TO_ZERO_THRESHOLD = 1e-5


def parse_price(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to 4 places. Return null on overflow."""
    # The decimal cast fails on extreme exponents, even when the value would round to zero.
    rounds_to_zero = F.abs(text.try_cast("double")) < _ROUND_TO_ZERO_THRESHOLD
    price = when(rounds_to_zero, "0").otherwise(text).try_cast(PRICE_TYPE)
    return when(text.rlike(PRICE_PATTERN), price)


def parse_quantity(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return when(text.rlike(QUANTITY_PATTERN), text.try_cast("long"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in eight-digit yyyyMMdd format."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(DATE_PATTERN), iso_date.try_cast("date"))
