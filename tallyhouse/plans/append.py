"""Incrementally append feeds to the stored tables without rewriting their order history.

Each feed is fully processed into its own staging directory before it is committed. Commits are
idempotent, so a run interrupted at any point is completed by the next.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tallyhouse.concurrency import map_concurrently
from tallyhouse.plans import merge_feed, normalize
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    Table,
)
from tallyhouse.sources import files
from tallyhouse.sources.feed import FIELDS
from tallyhouse.sources.tables import SalesTables, open_tables, table_path, write_table

_MERGES = {
    REGION: merge_feed.with_new_regions,
    COUNTRY: merge_feed.with_new_countries,
    CATEGORY: merge_feed.with_new_categories,
    CUSTOMER: lambda feed_df, tables: merge_feed.merge_customers(
        feed_df, tables
    ).rows(),
    PRODUCT: lambda feed_df, tables: merge_feed.merge_products(feed_df, tables).rows(),
}
# A commit marker is an empty file named after the feed's fingerprint and its order id range.
# It is stored in the order table's directory, so overwriting that table also removes it.
_COMMIT_MARKER = "_APPENDED"
_STAGING_DIR = "_appending"


def append_feed(feed_df: DataFrame, input_dir: str, output_dir: str) -> DataFrame:
    """Append the feed to the six tables in ``output_dir`` and return the feed's order lines.

    If ``output_dir`` has no order table yet, it is initialized from the tables in ``input_dir``.
    Existing ids are preserved, new ids continue from the maximum, and the order table is
    append-only. Feeds are identified by content hash, so appending the same feed again is a no-op.
    """
    spark = feed_df.sparkSession
    orders_path = table_path(output_dir, ORDER_DETAIL.name)
    if not files.exists(spark, orders_path):
        _initialize_output(spark, input_dir, output_dir)
    elif not files.is_folder(spark, orders_path):
        raise ValueError(
            f"{orders_path} is a single file and cannot grow; name another output folder"
        )
    _commit_staged_appends(spark, output_dir)
    fingerprint = F.sum(xxhash64("line_no", *FIELDS).cast("decimal(38,0)"))
    marker_prefix = f"{_COMMIT_MARKER}_{feed_df.select(fingerprint).first()[0] or 0}"
    if not files.list_names(spark, orders_path, f"{marker_prefix}_*"):
        staging_dir = _new_staging_dir(output_dir)
        _stage_append(
            feed_df, open_tables(spark, output_dir), staging_dir, marker_prefix
        )
        _commit_staged_appends(spark, output_dir)
        files.remove(spark, staging_dir)
    first_id, end_id = map(
        int,
        files.list_names(spark, orders_path, f"{marker_prefix}_*")[0].split("_")[-2:],
    )
    return open_tables(spark, output_dir).orders.filter(
        col("order_id").between(first_id, end_id - 1)
    )


def _initialize_output(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Copy the tables, publishing the order table and its commit markers last in a single move."""
    source_tables = open_tables(spark, input_dir)
    staging_dir = _new_staging_dir(output_dir)
    _overwrite_parent_tables(source_tables, output_dir)
    write_table(source_tables.orders, staging_dir, ORDER_DETAIL)
    source_path, staged_path, target_path = (
        table_path(path, ORDER_DETAIL.name)
        for path in (input_dir, staging_dir, output_dir)
    )
    for marker in files.list_names(spark, source_path, f"{_COMMIT_MARKER}_*"):
        files.touch(spark, f"{staged_path}/{marker}")
    files.move(spark, staged_path, target_path)
    files.remove(spark, staging_dir)


def _stage_append(
    feed_df: DataFrame,
    existing_tables: SalesTables,
    staging_dir: str,
    marker_prefix: str,
) -> None:
    """Stage the five merged tables and the new order lines, then write the commit marker."""
    spark = feed_df.sparkSession

    def merge_table(table: Table) -> None:
        map_concurrently(spark, merge_table, table.parents)
        staged_tables = open_tables(spark, staging_dir)
        tables = SalesTables(
            lambda requested: (
                existing_tables[table]
                if requested is table
                else staged_tables[requested]
            )
        )
        write_table(_MERGES[table](feed_df, tables), staging_dir, table)

    map_concurrently(spark, merge_table, ORDER_DETAIL.parents)
    merged_tables = open_tables(spark, staging_dir)
    first_id = merge_feed.get_next_id(existing_tables.orders, "order_id")
    new_orders_df = normalize.order_lines(
        feed_df, merged_tables.customers, merged_tables.products, first_id
    )
    num_rows = write_table(new_orders_df, staging_dir, ORDER_DETAIL).count()
    files.touch(
        spark, f"{staging_dir}/{marker_prefix}_{first_id}_{first_id + num_rows}"
    )


def _commit_staged_appends(spark: SparkSession, output_dir: str) -> None:
    """Commit every staged append that has a marker. Moving the marker completes the commit."""
    orders_path = table_path(output_dir, ORDER_DETAIL.name)
    for dir_name in files.list_names(spark, f"{output_dir}/{_STAGING_DIR}"):
        staging_dir = f"{output_dir}/{_STAGING_DIR}/{dir_name}"
        for marker in files.list_names(spark, staging_dir, f"{_COMMIT_MARKER}_*"):
            _overwrite_parent_tables(open_tables(spark, staging_dir), output_dir)
            staged_path = table_path(staging_dir, ORDER_DETAIL.name)
            for part_file in files.list_names(spark, staged_path, "part-*"):
                files.move(
                    spark, f"{staged_path}/{part_file}", f"{orders_path}/{part_file}"
                )
            files.move(spark, f"{staging_dir}/{marker}", f"{orders_path}/{marker}")


def _overwrite_parent_tables(tables: SalesTables, output_dir: str) -> None:
    spark = tables.regions.sparkSession
    map_concurrently(
        spark, lambda table: write_table(tables[table], output_dir, table), _MERGES
    )


def _new_staging_dir(output_dir: str) -> str:
    """Return a unique staging directory path. Only the run that creates it removes it."""
    return f"{output_dir}/{_STAGING_DIR}/{uuid.uuid4().hex}"
