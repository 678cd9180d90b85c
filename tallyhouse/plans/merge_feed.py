"""Merge a new feed into the existing tables while preserving their ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tallyhouse import keys
from tallyhouse.functions.dates import year_of
from tallyhouse.functions.money import line_amount, sum_units, to_cents
from tallyhouse.functions.text import strip
from tallyhouse.operators.dedupe import first_per_key, last_per_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.merging import Merge, plan_merge
from tallyhouse.operators.ordering import number_rows
from tallyhouse.plans import feed_items
from tallyhouse.schema import CUSTOMER, PRODUCT
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import stage

_CUSTOMER_NAME = ["first_name", "last_name"]
_PRODUCT_NAME = ["product_name", "product_category_id"]


def with_new_regions(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Return the existing regions plus the feed's new ones, assigned the next ids."""
    region_names = (
        feed_items.get_distinct_locations(lines).select("region_name").distinct()
    )
    return _insert_missing_by_name(tables.regions, region_names, ["region_name"])


def with_new_countries(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Return the existing countries plus new ones in existing regions, assigned the next ids."""
    locations = join_lookup(
        feed_items.get_distinct_locations(lines),
        keys.build_region_lookup(tables.regions),
        "region_name",
    )
    return _insert_missing_by_name(
        tables.countries, locations, ["country_name", "region_name"]
    )


def with_new_categories(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Return the existing categories plus the feed's new ones, each with its first description."""
    natural_key = ["product_category"]
    deduplicated = first_per_key(
        feed_items.extract_category_items(lines), natural_key, feed_items.FEED_ORDER
    )
    return _insert_missing_by_name(tables.categories, deduplicated, natural_key)


def merge_customers(lines: DataFrame, tables: SalesTables) -> Merge:
    """Plan a customer upsert from the last feed line for each name.

    A match updates the customer with the highest id for that name and preserves the stored
    spelling. An unmatched name is inserted as a new customer.
    """
    incoming = feed_items.filter_customer_lines(
        lines, keys.build_country_lookup(tables.countries)
    )
    latest = last_per_key(
        incoming.drop("file_id", "country_name"), _CUSTOMER_NAME, ["line_id"]
    )
    existing_names = tables.customers.select(
        "customer_id",
        *(strip(column).alias(column) for column in _CUSTOMER_NAME),
        *(col(column).alias(f"stored_{column}") for column in _CUSTOMER_NAME),
    )
    matched = latest.join(
        last_per_key(existing_names, _CUSTOMER_NAME, ["customer_id"]),
        _CUSTOMER_NAME,
        "left",
    ).withColumns(
        {column: coalesce(f"stored_{column}", column) for column in _CUSTOMER_NAME}
    )
    return _merge(tables.customers, matched, CUSTOMER.key, _CUSTOMER_NAME)


def merge_products(lines: DataFrame, tables: SalesTables) -> Merge:
    """Plan a product upsert from each product's first valid price in the feed.

    A match on name and category updates the highest product id; unmatched products are inserted.
    """
    return _merge(
        tables.products, _match_products(lines, tables), PRODUCT.key, _PRODUCT_NAME
    )


def compute_repricing_impact(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Compute historical sales per category and year, before and after :func:`merge_products`.

    Order lines do not store a price, so a price change restates all past sales of the product.
    """
    new_prices = _match_products(lines, tables).select(
        "product_id", col("product_unit_price").alias("new_price")
    )
    prices = tables.products.join(new_prices, "product_id", "left").withColumn(
        "new_price", coalesce("new_price", "product_unit_price")
    )
    yearly_sales = tables.orders.groupBy("product_id", year_of().alias("year")).agg(
        count("*").alias("line_count"), sum_units().alias("units")
    )
    is_repriced = col("new_price") != col("product_unit_price")
    return (
        yearly_sales.join(prices, "product_id")
        .groupBy("product_category_id", "year")
        .agg(
            F.sum(when(is_repriced, col("line_count")).otherwise(0)).alias(
                "repriced_lines"
            ),
            to_cents(F.sum(line_amount("product_unit_price", "units"))).alias(
                "old_total"
            ),
            to_cents(F.sum(line_amount("new_price", "units"))).alias("new_total"),
        )
    )


def get_next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    return (df.select(F.max(id_column)).first()[0] or 0) + 1


def _match_products(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Look up ``product_id`` for feed products in existing categories; null for new products."""
    category_lookup = keys.build_category_lookup(tables.categories)
    incoming = join_lookup(
        feed_items.extract_products(lines), category_lookup, "product_category"
    )
    product_lookup = tables.products.groupBy(*_PRODUCT_NAME).agg(
        F.max("product_id").alias("product_id")
    )
    return incoming.join(product_lookup, _PRODUCT_NAME, "left")


def _merge(
    target: DataFrame, source: DataFrame, id_column: str, order_by: Sequence[str]
) -> Merge:
    """Plan an upsert of ``source``, assigning the next ids by ``order_by`` where the id is null."""
    staged = stage(source.select(*target.columns))
    unmatched = staged.filter(col(id_column).isNull()).drop(id_column)
    inserts = number_rows(
        unmatched, order_by, id_column, get_next_id(target, id_column)
    )
    return plan_merge(
        target,
        stage(staged.filter(col(id_column).isNotNull()).unionByName(inserts)),
        id_column,
    )


def _insert_missing_by_name(
    target: DataFrame, source: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append ``source`` rows whose name (the first ``order_by`` column) is not in ``target``."""
    id_column = target.columns[0]
    inserts = number_rows(
        source.join(target, order_by[0], "left_anti"),
        order_by,
        id_column,
        get_next_id(target, id_column),
    )
    return target.unionByName(inserts.select(*target.columns))
