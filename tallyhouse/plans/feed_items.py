"""Extract locations, customers, products and orders from parsed feed lines, before id assignment.

Each view aligns only the lists it needs, so a truncated price list, for example, does not drop
any of a line's orders. The views also support streaming, unless they select a first item per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.parsing import parse_date, parse_price, parse_quantity
from tallyhouse.functions.text import full_name, split_name
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.frames import with_expensive_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.lists import explode_aligned
from tallyhouse.sources.feed import filter_lines_with_field

# Sort key for an item's position in the feed; defines "first" and "last".
FEED_ORDER = ("line_id", "position")
PRODUCT_KEY = ("product_name", "product_category")

_ORDER_LISTS = {
    "product_names": "product_name",
    "quantities": "quantity_text",
    "order_dates": "date_text",
}


def extract_line_locations(lines: DataFrame) -> DataFrame:
    """Return each line's ``country_name`` and ``region_name``; either may be empty."""
    return filter_lines_with_field(lines, "region").select(
        "line_id",
        col("country").alias("country_name"),
        col("region").alias("region_name"),
    )


def get_distinct_locations(lines: DataFrame) -> DataFrame:
    """Return the distinct (country, region) pairs with a non-empty region."""
    return (
        extract_line_locations(lines)
        .filter(col("region_name") != "")
        .drop("line_id")
        .distinct()
    )


def get_known_countries(lines: DataFrame) -> DataFrame:
    """Return each distinct ``country_name`` that has a region on at least one line."""
    return (
        extract_line_locations(lines)
        .filter(col("region_name") != "")
        .select("country_name")
        .distinct()
    )


def filter_customer_lines(
    lines: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    """Return customer fields for lines with a multi-word name and a country in ``countries``.

    ``countries`` must be unique on ``country_name``; its other columns are added to the result.
    It defaults to :func:`get_known_countries` of the same feed.
    """
    if countries is None:
        countries = get_known_countries(lines)
    first_name, last_name = split_name("name")
    full_name_lines = filter_lines_with_field(lines, "country").filter(
        col("name").contains(" ")
    )
    customers = full_name_lines.select(
        "line_id",
        "file_id",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        "address",
        "city",
        col("country").alias("country_name"),
    )
    return join_lookup(customers, countries, "country_name")


def extract_category_items(lines: DataFrame) -> DataFrame:
    """Return the non-empty category items that have a corresponding description."""
    list_columns = {
        "categories": "product_category",
        "descriptions": "product_category_description",
    }
    items = explode_aligned(
        filter_lines_with_field(lines, "descriptions"), ["line_id"], list_columns
    )
    return items.filter(col("product_category") != "")


def extract_priced_items(lines: DataFrame) -> DataFrame:
    """Return the product items with a non-empty category and a valid ``product_unit_price``."""
    list_columns = {
        "product_names": "product_name",
        "categories": "product_category",
        "unit_prices": "price_text",
    }
    items = explode_aligned(
        filter_lines_with_field(lines, "unit_prices"), ["line_id"], list_columns
    )
    priced = with_expensive_columns(
        items, product_unit_price=parse_price(col("price_text"))
    )
    is_valid = (col("product_category") != "") & col("product_unit_price").isNotNull()
    return priced.filter(is_valid).drop("price_text")


def extract_products(
    lines: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    """Return the first priced item per product name and category, limited to ``categories``.

    ``categories`` must be unique on ``product_category``; its other columns are added to the
    result. It defaults to the categories that have a description in the feed.
    """
    if categories is None:
        categories = extract_category_items(lines).select("product_category").distinct()
    deduplicated = first_per_key(extract_priced_items(lines), PRODUCT_KEY, FEED_ORDER)
    return join_lookup(deduplicated, categories, "product_category")


def extract_order_items(lines: DataFrame) -> DataFrame:
    """Return each order item with its category and price. Invalid values become null."""
    items = _parse_order_items(
        lines, ["line_id", "name"], categories="category", unit_prices="price_text"
    )
    return items.select(
        *FEED_ORDER,
        col("name").alias("customer_name"),
        "product_name",
        "category",
        parse_price(col("price_text")).alias("unit_price"),
        "quantity_ordered",
        "order_date",
    )


def resolve_items(
    lines: DataFrame, customer_lookup: DataFrame, product_lookup: DataFrame, how: str
) -> DataFrame:
    """Join order items to lookup tables that are unique on customer ``name`` and ``product_name``.

    Customers are looked up once per line, before the lists are exploded.
    """
    normalized_lines = lines.select(
        "line_id",
        "file_id",
        "field_count",
        full_name(*split_name("name")).alias("name"),
        *_ORDER_LISTS,
    )
    keep_columns = ["line_id", "file_id", *customer_lookup.drop("name").columns]
    items = _parse_order_items(
        join_lookup(normalized_lines, customer_lookup, "name", how), keep_columns
    )
    return join_lookup(items, product_lookup, "product_name", how)


def get_loadable_items(
    lines: DataFrame, customer_lookup: DataFrame, product_lookup: DataFrame
) -> DataFrame:
    """Return order items with resolved customer and product ids and a valid quantity and date."""
    items = resolve_items(lines, customer_lookup, product_lookup, "inner")
    valid = items.filter(
        col("quantity_ordered").isNotNull() & col("order_date").isNotNull()
    )
    return valid.select(
        *FEED_ORDER, "customer_id", "product_id", "order_date", "quantity_ordered"
    )


def _parse_order_items(
    lines: DataFrame, keep_columns: Sequence[str], **optional_lists: str
) -> DataFrame:
    return with_expensive_columns(
        explode_aligned(
            filter_lines_with_field(lines, "order_dates"),
            keep_columns,
            _ORDER_LISTS,
            optional_lists,
        ),
        quantity_ordered=parse_quantity(col("quantity_text")),
        order_date=parse_date(col("date_text")),
    )
