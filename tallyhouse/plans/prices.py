"""Effective-dated price history (SCD Type 2), so price changes do not restate past sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from tallyhouse import keys
from tallyhouse.functions.money import line_amount, to_cents
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans import feed_items, merge_feed
from tallyhouse.plans.feed_items import FEED_ORDER, PRODUCT_KEY
from tallyhouse.sources.tables import SalesTables

_PRICE = "product_unit_price"


def build_price_history(lines: DataFrame, tables: SalesTables) -> DataFrame:
    """Build each product's price periods: ``version``, ``valid_from`` and exclusive ``valid_to``.

    Ids match the merged product table. An existing product starts with its stored price and a null
    ``valid_from``. The first priced feed item per date sets the price, and each change starts a new
    period. Items are deduplicated per day first, so the number of dates bounds each window's size.
    """
    items = feed_items.extract_order_items(lines).withColumnRenamed(
        "category", "product_category"
    )
    dated_prices = items.select(
        *PRODUCT_KEY, "order_date", *FEED_ORDER, "unit_price"
    ).dropna()
    daily_prices = first_per_key(dated_prices, [*PRODUCT_KEY, "order_date"], FEED_ORDER)

    natural_key = ["product_name", "product_category_id"]
    merged = merge_feed.merge_products(lines, tables).rows()
    product_lookup = merged.groupBy(*natural_key).agg(
        F.max("product_id").alias("product_id")
    )
    with_category_id = join_lookup(
        daily_prices, keys.build_category_lookup(tables.categories), "product_category"
    )
    prices = tables.products.select(
        "product_id", _PRICE, lit(None).alias("valid_from")
    ).union(
        join_lookup(with_category_id, product_lookup, natural_key).select(
            "product_id", "unit_price", "order_date"
        )
    )
    date_window = Window.partitionBy("product_id").orderBy("valid_from")
    flagged = prices.withColumn(
        "same", lag(_PRICE).over(date_window).eqNullSafe(col(_PRICE))
    )
    return flagged.filter("NOT same").select(
        "product_id",
        row_number().over(date_window).cast("long").alias("version"),
        _PRICE,
        "valid_from",
        lead("valid_from").over(date_window).alias("valid_to"),
    )


def compute_point_in_time_sales(history: DataFrame, tables: SalesTables) -> DataFrame:
    """Compute each line's ``total`` as of its order date and ``restatement`` at the latest price.

    Both are null for unknown products. The price period is resolved once per product and order
    date, then equi-joined to the order lines, so each line matches at most one period.
    """
    join_keys = ["product_id", "order_date"]
    period = struct("version", _PRICE).alias("period")
    known_product_history = history.join(tables.products, "product_id", "left_semi")
    periods = known_product_history.select(
        "product_id", col("valid_from").alias("order_date"), period
    )
    timeline = periods.unionByName(
        tables.orders.select(*join_keys).distinct(), allowMissingColumns=True
    )
    product_window = Window.partitionBy("product_id")
    daily_prices = timeline.withColumns(
        {
            "held": F.max("period").over(product_window.orderBy("order_date")),
            "latest_price": F.max("period").over(product_window)[_PRICE],
        }
    ).filter(col("period").isNull())
    priced = tables.orders.join(
        daily_prices.select(*join_keys, "held.*", "latest_price"), join_keys, "left"
    )
    return priced.select(
        "order_id",
        *join_keys,
        "quantity_ordered",
        "version",
        _PRICE,
        to_cents(line_amount()).alias("total"),
        to_cents(line_amount("latest_price") - line_amount()).alias("restatement"),
    )
