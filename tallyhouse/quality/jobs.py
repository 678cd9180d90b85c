"""Data quality checks on the tables stored in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators.frames import repartition_if_needed
from tallyhouse.plans import inbox
from tallyhouse.quality import constraints, feed_audit, resends, table_audit
from tallyhouse.schema import FEED_LINES, ORDER_DETAIL, ORDER_INBOX, REGION
from tallyhouse.sources.feed import open_feed, stage_feed
from tallyhouse.sources.tables import open_tables, read_table, save, write_table
from tallyhouse.workspace import (
    checkpoint,
    output_folder,
    separate_output_folder,
    stage,
)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count key and not-null violations per constraint in the six sales tables and the inbox."""
    messages = read_table(spark, folder, ORDER_INBOX)
    return constraints.count_violations(open_tables(spark, folder), messages)


def feed_resent_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated feed and return the resent lines with their duplicate order totals."""
    target = separate_output_folder(spark, folder, output)
    lines = repartition_if_needed(read_table(spark, folder, FEED_LINES), "line_id")
    resent = stage(resends.find_resent_lines(lines))
    write_table(
        lines.join(resent, "line_id", "left_anti").orderBy("line_id"),
        target,
        FEED_LINES,
    )
    return resends.with_duplicate_order_totals(resent, lines)


def feed_rejected_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feed lines that produce no customer or no orders, with rejection reasons."""
    rejected = feed_audit.rejected_lines(open_feed(spark, folder))
    return save(rejected, output_folder(spark, output), "rejected_lines")


def feed_rejected_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the order items that a load drops, with rejection reasons."""
    rejected = feed_audit.rejected_items(stage_feed(spark, folder))
    return save(rejected, output_folder(spark, output), "rejected_items")


def feed_list_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed lines whose list fields differ in length."""
    return feed_audit.find_list_mismatches(open_feed(spark, folder))


def feed_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile a load's line counts, item counts and amounts by source file."""
    files = read_table(spark, folder, FEED_LINES).select("file_id").distinct()
    return feed_audit.reconcile_load(stage_feed(spark, folder), files)


def feed_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return products that have more than one price in the feed."""
    return feed_audit.find_price_conflicts(open_feed(spark, folder))


def resolve_feed_regions(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Resolve feed regions against the region table; with ``strict``, raise if any is missing."""
    regions = read_table(spark, folder, REGION)
    return feed_audit.resolve_regions(open_feed(spark, folder), regions, strict)


def validate_order_inbox(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate inbox messages and route them to the accepted or quarantine table."""
    messages = read_table(spark, folder, ORDER_INBOX)
    target = output_folder(spark, output)
    validated = checkpoint(
        inbox.validate_messages(messages, open_tables(spark, folder))
    )
    is_accepted = col("verdict") == inbox.ACCEPTED
    save(
        validated.filter(is_accepted).select(*ORDER_INBOX.columns),
        target,
        "accepted_messages",
    )
    save(validated.filter(~is_accepted), target, "quarantined_messages")
    return validated.select("delivery_id", "order_id", "copies", "verdict")


def find_shadowed_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return dimension rows that lookups miss because a row with a higher id has the same name."""
    return table_audit.shadowed_names(open_tables(spark, folder))


def find_orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines excluded from regional reports by a foreign key violation."""
    return table_audit.orphan_order_lines(open_tables(spark, folder))


def find_duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of order lines that are likely duplicates."""
    return table_audit.repeated_order_lines(read_table(spark, folder, ORDER_DETAIL))


def find_quantity_outliers(
    spark: SparkSession, folder: str, factor: int = table_audit.OUTLIER_FACTOR
) -> DataFrame:
    """Return order lines with an unusually high quantity for the product, which may be a typo."""
    return table_audit.quantity_outliers(
        read_table(spark, folder, ORDER_DETAIL), factor
    )
