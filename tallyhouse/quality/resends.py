"""Detect resent feed lines, whose orders a load would double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex

from tallyhouse.functions.money import line_amount, to_cents
from tallyhouse.functions.text import name_key, strip
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.frames import with_expensive_columns
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans import feed_items
from tallyhouse.sources.feed import parse_lines
from tallyhouse.workspace import stage


def find_resent_lines(feed_lines: DataFrame) -> DataFrame:
    """Return non-empty duplicate data lines (by stripped text) with their first occurrence's ids.

    Lines can be megabytes long, so only their SHA-256 digests are shuffled.
    """
    stripped = with_expensive_columns(
        feed_lines.filter(col("line_no") != 1), text=strip("line_text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = stage(
        stripped.filter(col("text") != "").select("line_id", "file_id", digest)
    )
    # Line ids increase with file ids, so both minimums come from the same line.
    first_occurrences = digests.groupBy("digest").agg(
        F.min("line_id").alias("first_line_id"),
        F.min("file_id").alias("first_file_id"),
        count("*").alias("copies"),
    )
    duplicates = join_lookup(
        digests, first_occurrences.filter(col("copies") > 1), "digest"
    )
    return duplicates.filter(col("line_id") > col("first_line_id")).drop(
        "digest", "copies"
    )


def with_duplicate_order_totals(resent: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Add each line's full-load item count (``doubled_items``) and amount (``doubled_total``)."""
    lines = parse_lines(feed_lines)
    customer_names = (
        feed_items.filter_customer_lines(lines)
        .select(name_key().alias("name"))
        .distinct()
    )
    # Products sharing a name get ids in feed order, so the name resolves to the last one.
    prices = last_per_key(
        feed_items.extract_products(lines), ["product_name"], feed_items.FEED_ORDER
    )
    items = feed_items.resolve_items(
        parse_lines(feed_lines.join(resent, "line_id", "left_semi")),
        customer_names,
        prices.select("product_name", "product_unit_price"),
        "inner",
    )
    duplicate_totals = (
        items.dropna(subset=["quantity_ordered", "order_date"])
        .groupBy("line_id")
        .agg(
            count("*").alias("doubled_items"),
            to_cents(F.sum(line_amount())).alias("doubled_total"),
        )
    )
    return resent.join(duplicate_totals, "line_id", "left").fillna(0)
