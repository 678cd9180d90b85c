"""Queries that inspect the stored ``feed_lines`` at each load stage to debug suspect values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, length, lit, nullif

from tallyhouse import keys
from tallyhouse.functions.parsing import parse_date, parse_price, parse_quantity
from tallyhouse.functions.text import split_name, strip
from tallyhouse.operators.dedupe import first_per_key, last_per_key
from tallyhouse.operators.lists import explode_aligned
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans import feed_items
from tallyhouse.plans.feed_items import FEED_ORDER, PRODUCT_KEY
from tallyhouse.schema import COUNTRY, FEED_LINES
from tallyhouse.sources.feed import open_feed, filter_lines_with_field
from tallyhouse.sources.tables import read_table

# The last field that each table requires from a feed line.
_LAST_REQUIRED_FIELDS = {
    "dim_region": "region",
    "dim_country": "region",
    "dim_customer": "country",
    "dim_category": "descriptions",
    "dim_product": "unit_prices",
    "order_detail": "order_dates",
}


def stripped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Strip surrounding whitespace from each line and count the characters removed."""
    stripped_text = strip("line_text")
    removed_count = (length("line_text") - length(stripped_text)).cast("long")
    return read_table(spark, folder, FEED_LINES).select(
        "line_id", stripped_text.alias("stripped_text"), removed_count.alias("removed")
    )


def lines_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count the data lines with and without the required fields for each table."""
    count_exprs = (
        count(field).alias(table) for table, field in _LAST_REQUIRED_FIELDS.items()
    )
    wide_df = open_feed(spark, folder).select(count("*").alias("lines"), *count_exprs)
    counts_df = wide_df.unpivot(
        "lines", list(_LAST_REQUIRED_FIELDS), "table_name", "long_enough"
    )
    return counts_df.withColumn("too_short", col("lines") - col("long_enough")).drop(
        "lines"
    )


def feed_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer name and single-line postal address for each feed line."""
    address_parts = (nullif(field, lit("")) for field in ("address", "city", "country"))
    return filter_lines_with_field(open_feed(spark, folder), "country").select(
        "line_id",
        col("name").alias("customer_name"),
        concat_ws(", ", *address_parts).alias("postal_address"),
    )


def split_names(spark: SparkSession, folder: str) -> DataFrame:
    """Split each line's customer name into first and last names."""
    first_name, last_name = split_name("name")
    return open_feed(spark, folder).select(
        "line_id", "name", first_name.alias("first_name"), last_name.alias("last_name")
    )


def latest_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest address for each customer name, based on feed order."""
    lines_df = filter_lines_with_field(open_feed(spark, folder), "country")
    addresses_df = lines_df.select("name", "line_id", "address", "city", "country")
    return last_per_key(addresses_df, ["name"], ["line_id"])


def feed_places(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct (country, region) pairs."""
    return feed_items.get_distinct_locations(open_feed(spark, folder))


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each non-empty region and category; rare values are often errors."""
    lines_df = open_feed(spark, folder)
    regions_df = feed_items.extract_line_locations(lines_df).select(
        lit("region"), "region_name"
    )
    exploded_df = explode_aligned(
        filter_lines_with_field(lines_df, "categories"), [], {"categories": "category"}
    )
    categories_df = exploded_df.select(lit("category"), "category")
    labels_df = (
        regions_df.union(categories_df).toDF("kind", "label").filter(col("label") != "")
    )
    return labels_df.groupBy("kind", "label").agg(count("*").alias("mentions"))


def customers_in_stored_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored country ID for each line's customer, dropping unmatched lines."""
    country_lookup_df = keys.build_country_lookup(read_table(spark, folder, COUNTRY))
    customers_df = feed_items.filter_customer_lines(
        open_feed(spark, folder), country_lookup_df
    )
    return customers_df.select("line_id", "first_name", "last_name", "country_id")


def listed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the product lists, including items past the end of a shorter parallel list."""
    return _items(spark, folder, "product_names", "product_name")


def price_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw price string with its count and parsed value (null if invalid)."""
    return _count_raw_values(spark, folder, "unit_prices", parse_price)


def quantity_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw quantity string with its count and parsed value (null if invalid)."""
    return _count_raw_values(spark, folder, "quantities", parse_quantity)


def date_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List each distinct raw date string with its count and parsed value (null if invalid)."""
    return _count_raw_values(spark, folder, "order_dates", parse_date)


def first_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's first valid price with its source line and position."""
    return first_per_key(
        feed_items.extract_priced_items(open_feed(spark, folder)),
        PRODUCT_KEY,
        FEED_ORDER,
    )


def clean_items(spark: SparkSession, folder: str) -> DataFrame:
    """List the order items whose price, quantity and date are all valid."""
    items_df = feed_items.extract_order_items(open_feed(spark, folder))
    return items_df.dropna(subset=["unit_price", "quantity_ordered", "order_date"])


def numbered_items(spark: SparkSession, folder: str) -> DataFrame:
    """Assign 1-based row numbers to the valid order items in feed order."""
    items_df = clean_items(spark, folder).select(*FEED_ORDER, "product_name")
    return number_rows(items_df, FEED_ORDER, "item_no")


def _items(spark: SparkSession, folder: str, field: str, name: str) -> DataFrame:
    return explode_aligned(
        filter_lines_with_field(open_feed(spark, folder), field),
        ["line_id"],
        {field: name},
    )


def _count_raw_values(
    spark: SparkSession, folder: str, field: str, parse: Callable[[Column], Column]
) -> DataFrame:
    counts_df = (
        _items(spark, folder, field, "text")
        .groupBy("text")
        .agg(count("*").alias("items"))
    )
    return counts_df.withColumn("value", parse(col("text")))
