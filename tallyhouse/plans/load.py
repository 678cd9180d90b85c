"""Write the normalized feed, either one table at a time or all six in a resumable run."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import sales
from tallyhouse.concurrency import map_concurrently
from tallyhouse.plans import normalize
from tallyhouse.quality.constraints import require_consistent
from tallyhouse.schema import (
    CATEGORY,
    COUNTRY,
    CUSTOMER,
    ORDER_DETAIL,
    PRODUCT,
    REGION,
    SALES_TABLES,
    Table,
)
from tallyhouse.sources import files
from tallyhouse.sources.feed import feed_fingerprint, read_feed, stage_feed
from tallyhouse.sources.tables import SalesTables, open_tables, table_path, write_table
from tallyhouse.workspace import temporary_scratch

logger = logging.getLogger(__name__)

# Each step takes the parsed feed lines, followed by its parent tables.
STEPS = {
    REGION: normalize.regions,
    COUNTRY: normalize.countries,
    CUSTOMER: normalize.customers,
    CATEGORY: normalize.categories,
    PRODUCT: normalize.products,
    ORDER_DETAIL: normalize.order_lines,
}


def run_step(
    lines: DataFrame, table: Table, parents: SalesTables, output: str
) -> DataFrame:
    """Build one table against the existing ``parents``; overwrite only that table in ``output``."""
    df = STEPS[table](lines, *(parents[parent] for parent in table.parents))
    return write_table(df, output, table)


def load_tables(
    lines: DataFrame,
    output: str,
    pending: Collection[Table] = SALES_TABLES,
    fingerprint: str | None = None,
) -> SalesTables:
    """Load the ``pending`` tables in dependency order, running independent steps concurrently.

    If a feed ``fingerprint`` is given, write a completion marker with it for each loaded table.
    """
    spark = lines.sparkSession

    def load_with_parents(table: Table) -> None:
        map_concurrently(spark, load_with_parents, table.parents)
        if table in pending:
            run_step(lines, table, open_tables(spark, output), output)
            if fingerprint:
                files.touch(spark, _get_marker_path(output, fingerprint, table))
            logger.info("stored %s in %s", table.name, output)

    load_with_parents(ORDER_DETAIL)
    return open_tables(spark, output)


def load_all_tables(spark: SparkSession, folder: str, output: str) -> SalesTables:
    """Load all six tables from the feed in ``folder``, then clean up the staged feed."""
    with temporary_scratch(spark):
        return load_tables(stage_feed(spark, folder), output)


def load_feed(
    spark: SparkSession,
    feed_folder: str,
    output: str,
    strict: bool = False,
    id_pattern: str | None = None,
) -> SalesTables:
    """Overwrite the six tables in ``output`` from the feed in ``feed_folder``.

    A rerun skips tables already loaded from the same files. The output tables are validated
    and then registered as SQL views. ``strict`` fails on a country without a region before
    anything is overwritten. See ``read_feed_files`` for ``id_pattern``.
    """
    fingerprint = feed_fingerprint(spark, feed_folder, id_pattern)
    marker_path = partial(_get_marker_path, output, fingerprint)
    pending = [
        table for table in SALES_TABLES if not files.exists(spark, marker_path(table))
    ]
    if pending or strict:
        with temporary_scratch(spark):
            lines = read_feed(spark, feed_folder, id_pattern)
            if strict:
                normalize.require_regions(lines)
            load_tables(lines, output, pending, fingerprint)
    tables = open_tables(spark, output)
    require_consistent(tables, dense_ids=True)
    tables.register_views()
    return tables


def join_loaded_tables(tables: SalesTables) -> DataFrame:
    """Join the order lines to the five dimension tables."""
    orders_with_region = sales.with_region(
        tables.orders, tables, columns=["first_name", "last_name"]
    )
    lines = sales.price_order_lines(orders_with_region, tables.products)
    return lines.join(tables.categories, "product_category_id").select(
        "order_id",
        "order_date",
        "quantity_ordered",
        "customer_id",
        "first_name",
        "last_name",
        "country_id",
        "country_name",
        "region_id",
        "region_name",
        *PRODUCT.columns,
        "product_category",
    )


def _get_marker_path(output: str, fingerprint: str, table: Table) -> str:
    # The marker is inside the table's folder, so overwriting the table also deletes it.
    return f"{table_path(output, table.name)}/_LOADED_FROM_{fingerprint}"
