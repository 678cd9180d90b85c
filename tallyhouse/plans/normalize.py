"""Build the six normalized sales tables from parsed feed lines.

Ids are consecutive from 1 and depend only on the feed, so a table gets the same ids when it is
rebuilt or built independently of the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse import keys, schema
from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import join_lookup, require_resolved
from tallyhouse.operators.ordering import number_items, number_rows
from tallyhouse.plans import feed_items
from tallyhouse.plans.feed_items import FEED_ORDER
from tallyhouse.workspace import stage


def require_regions(lines: DataFrame) -> None:
    """Raise an error naming the country if any line has an empty region (strict mode)."""
    missing_region = feed_items.extract_line_locations(lines).filter(
        col("region_name") == ""
    )
    require_resolved(missing_region.select("country_name"), "country without a region")


def regions(lines: DataFrame) -> DataFrame:
    """Return the distinct non-empty regions, with ids assigned in name order."""
    region_names = (
        feed_items.extract_line_locations(lines)
        .select("region_name")
        .filter(col("region_name") != "")
    )
    return number_rows(region_names.distinct(), ["region_name"], "region_id")


def countries(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the distinct (country, region) pairs, with ids assigned in name order."""
    locations = join_lookup(
        feed_items.get_distinct_locations(lines),
        keys.build_region_lookup(regions),
        "region_name",
    )
    numbered = number_rows(locations, ["country_name", "region_name"], "country_id")
    return numbered.select(*schema.COUNTRY.columns)


def customers(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one customer per line, keeping duplicate names; ids follow name, then feed order."""
    numbered = _number_customers(lines, keys.build_country_lookup(countries))
    return numbered.select(*schema.CUSTOMER.columns)


def categories(lines: DataFrame) -> DataFrame:
    """Return each distinct category and its first description, with ids assigned in name order."""
    deduplicated = first_per_key(
        feed_items.extract_category_items(lines), ["product_category"], FEED_ORDER
    )
    return number_rows(
        deduplicated.drop(*FEED_ORDER), ["product_category"], "product_category_id"
    )


def products(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each (name, category) with its first valid price; ids follow name, then feed order."""
    numbered = _number_products(lines, keys.build_category_lookup(categories))
    return numbered.select(*schema.PRODUCT.columns)


def order_lines(
    lines: DataFrame, customers: DataFrame, products: DataFrame, first_id: int = 1
) -> DataFrame:
    """Return one order line per list item, with ids in feed order. Drop only the invalid items."""
    return _number_orders(
        lines,
        keys.build_customer_lookup(customers),
        keys.build_product_lookup(products),
        first_id,
    )


def build_order_lines_only(lines: DataFrame) -> DataFrame:
    """Build the order lines of a full load without assigning region, country or category ids."""
    customer_lookup, product_lookup = run_concurrently(
        lines.sparkSession,
        lambda: stage(keys.build_customer_lookup(_number_customers(lines))),
        lambda: stage(keys.build_product_lookup(_number_products(lines))),
    )
    return _number_orders(lines, customer_lookup, product_lookup)


def _number_orders(
    lines: DataFrame,
    customer_lookup: DataFrame,
    product_lookup: DataFrame,
    first_id: int = 1,
) -> DataFrame:
    items = stage(feed_items.get_loadable_items(lines, customer_lookup, product_lookup))
    numbered = number_items(items, *FEED_ORDER, "order_id", first_id)
    return numbered.select(*schema.ORDER_DETAIL.columns)


def _number_customers(
    lines: DataFrame, countries: DataFrame | None = None
) -> DataFrame:
    customer_lines = feed_items.filter_customer_lines(lines, countries)
    return number_rows(
        customer_lines, ["first_name", "last_name", "line_id"], "customer_id"
    )


def _number_products(
    lines: DataFrame, categories: DataFrame | None = None
) -> DataFrame:
    feed_products = feed_items.extract_products(lines, categories)
    return number_rows(feed_products, ["product_name", *FEED_ORDER], "product_id")
