"""Audit a feed for data that the load would silently drop, truncate or override.

The audits only check whether a name resolves, not to which id, so they assign no surrogate keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse import keys
from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.money import line_amount, to_cents
from tallyhouse.functions.text import full_name, list_length
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.joins import join_lookup, require_resolved
from tallyhouse.plans import feed_items
from tallyhouse.plans.feed_items import FEED_ORDER, PRODUCT_KEY
from tallyhouse.sources.feed import FIELDS, filter_lines_with_field
from tallyhouse.workspace import checkpoint, stage

_LIST_COUNTS = {
    "product_names": "product_count",
    "categories": "category_count",
    "descriptions": "description_count",
    "unit_prices": "price_count",
    "quantities": "quantity_count",
    "order_dates": "date_count",
}


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that produce no customer or no orders, with the first matching reason."""
    countries = feed_items.get_known_countries(lines).select(
        col("country_name").alias("country"), lit(True).alias("has_country")
    )
    reason = (
        when(col("name") == "", "blank")
        .when(col("country").isNull(), "too_few_fields")
        .when(~col("name").contains(" "), "one_word_name")
        .when(col("has_country").isNull(), "unknown_country")
        .when(col("field_count") < len(FIELDS), "no_order_fields")
    )
    validated = lines.join(stage(countries), "country", "left").withColumn(
        "reason", reason
    )
    return validated.filter(col("reason").isNotNull()).select(
        "line_id", "file_id", "field_count", "reason", "line_text"
    )


def rejected_items(lines: DataFrame) -> DataFrame:
    """Return order items that the load rejects, with the first matching reason."""
    rejected = _validate_items(lines).filter(col("reason").isNotNull())
    return rejected.select(
        *FEED_ORDER, "product_name", "quantity_text", "date_text", "reason"
    )


def find_list_mismatches(lines: DataFrame) -> DataFrame:
    """Return lines whose six list fields differ in length, with the number of truncated items."""
    lengths = filter_lines_with_field(lines, "order_dates").select(
        "line_id",
        *(
            list_length(field).alias(count_col)
            for field, count_col in _LIST_COUNTS.items()
        )
    )
    mismatched = lengths.filter(_length_range(*_LIST_COUNTS.values()) > 0)
    return mismatched.withColumn(
        "items_cut", _length_range("product_count", "quantity_count", "date_count")
    )


def reconcile_load(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize the records read, loaded and rejected for each ``file_id`` in ``files``."""
    is_loaded = col("reason").isNull()
    row_count = count("*")
    item_aggs = (
        row_count.alias("items_read"),
        count_if(is_loaded).alias("items_loaded"),
        count_if(~is_loaded).alias("items_rejected"),
        to_cents(F.sum(when(is_loaded, line_amount()))).alias("loaded_total"),
    )
    for df, aggs in (
        (lines, [row_count.alias("data_lines")]),
        (
            feed_items.filter_customer_lines(lines),
            [row_count.alias("customers_loaded")],
        ),
        (_validate_items(lines), item_aggs),
    ):
        files = files.join(df.groupBy("file_id").agg(*aggs), "file_id", "left")
    return files.fillna(0)


def find_price_conflicts(lines: DataFrame) -> DataFrame:
    """Return products with conflicting prices in the feed. The load keeps the first price."""
    feed_position = struct(*FEED_ORDER)
    prices = (
        feed_items.extract_priced_items(lines)
        .groupBy(*PRODUCT_KEY, col("product_unit_price").alias("price"))
        .agg(
            F.min(feed_position).alias("since"),
            F.max(feed_position).alias("until"),
            count("*").alias("items"),
        )
    )
    products = prices.groupBy(
        "product_name", col("product_category").alias("category")
    ).agg(
        count("*").alias("price_count"),
        min_by("price", "since").alias("first_price"),
        max_by("price", "until").alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum("items") - min_by("items", "since")).alias("overridden_items"),
    )
    return products.filter(col("price_count") > 1)


def resolve_regions(
    lines: DataFrame, regions: DataFrame, strict: bool = False
) -> DataFrame:
    """Look up the stored ``region_id`` for each country/region pair in the feed; null if missing.

    With ``strict``, an unmatched pair raises an error that includes the country name.
    """
    pairs = (
        feed_items.extract_line_locations(lines)
        .groupBy("country_name", "region_name")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    resolved = join_lookup(
        pairs, keys.build_region_lookup(regions), "region_name", "left"
    ).select("country_name", "region_name", "region_id", "line_count", "first_line_id")
    if strict:
        resolved = checkpoint(resolved)
        unmatched = resolved.filter(col("region_id").isNull()).select(
            "country_name", "region_name"
        )
        require_resolved(unmatched, "country in an unknown region")
    return resolved


def _validate_items(lines: DataFrame) -> DataFrame:
    """Return all order items with the price the load assigns and any rejection ``reason``."""
    customer_names = (
        feed_items.filter_customer_lines(lines)
        .select(full_name().alias("name"))
        .distinct()
    )
    # Products sharing a name get ids in feed order, so the name resolves to the last one.
    latest_products = last_per_key(
        feed_items.extract_products(lines), ["product_name"], FEED_ORDER
    )
    lookups = [
        customer_names.withColumn("has_customer", lit(True)),
        latest_products.select("product_name", "product_unit_price"),
    ]
    customers, prices = map_concurrently(lines.sparkSession, stage, lookups)
    reason = (
        when(col("has_customer").isNull(), "unknown_customer")
        .when(col("product_unit_price").isNull(), "unknown_product")
        .when(col("quantity_ordered").isNull(), "bad_quantity")
        .when(col("order_date").isNull(), "bad_date")
    )
    return feed_items.resolve_items(lines, customers, prices, "left").withColumn(
        "reason", reason
    )


def _length_range(*length_cols: str) -> Column:
    return greatest(*length_cols) - least(*length_cols)
