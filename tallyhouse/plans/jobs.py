"""Load, merge and extract jobs for the tables stored in a folder.

Jobs that write take an ``output`` folder, which defaults to a new scratch folder. Merges never
overwrite their input, so an interrupted merge is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schema
from tallyhouse.plans import (
    append,
    compare,
    extracts,
    feed_items,
    inbox,
    load,
    merge_feed,
    normalize,
    prices,
    refresh,
)
from tallyhouse.reports.geography import country_rank_in_region
from tallyhouse.sources.feed import (
    CUSTOMER_FIELDS,
    export_feed_files,
    open_feed,
    stage_feed,
)
from tallyhouse.sources.tables import open_tables, read_table, save, write_table
from tallyhouse.workspace import (
    output_folder,
    scratch_folder,
    separate_output_folder,
    temporary_scratch,
)


def normalize_feed(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    strict: bool = False,
    id_pattern: str | None = None,
) -> DataFrame:
    """Load a folder of feed text files into the six tables, resuming an interrupted load."""
    tables = load.load_feed(
        spark, folder, output_folder(spark, output), strict, id_pattern
    )
    return load.join_loaded_tables(tables)


def build_region(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feed's regions, with ids assigned in name order."""
    regions = normalize.regions(open_feed(spark, folder))
    return write_table(regions, output_folder(spark, output), schema.REGION)


def build_country(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the feed's countries with their region ids; strict mode fails on an empty region."""
    target = output_folder(spark, output)
    with temporary_scratch(spark):
        lines = stage_feed(spark, folder, ["country", "region"])
        if strict:
            normalize.require_regions(lines)
        countries = normalize.countries(lines, normalize.regions(lines))
        return write_table(countries, target, schema.COUNTRY)


def build_customer(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one customer per valid feed line, with ids assigned in name order."""
    target = output_folder(spark, output)
    with temporary_scratch(spark):
        lines = stage_feed(spark, folder, CUSTOMER_FIELDS)
        customers = normalize.customers(
            lines, normalize.countries(lines, normalize.regions(lines))
        )
        return write_table(customers, target, schema.CUSTOMER)


def build_product_category(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feed's categories, each with its first description."""
    categories = normalize.categories(open_feed(spark, folder))
    return write_table(categories, output_folder(spark, output), schema.CATEGORY)


def build_product(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feed's products, each with its first valid price."""
    lines = open_feed(spark, folder)
    products = normalize.products(lines, normalize.categories(lines))
    return write_table(products, output_folder(spark, output), schema.PRODUCT)


def build_order_detail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the feed's order lines, using customer and product ids derived from the same feed."""
    target = output_folder(spark, output)
    with temporary_scratch(spark):
        orders = normalize.build_order_lines_only(stage_feed(spark, folder))
        return write_table(orders, target, schema.ORDER_DETAIL)


def reload_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str = "order_detail",
) -> DataFrame:
    """Run a single load step, resolving foreign keys against the existing parent tables."""
    lines = open_feed(spark, folder)
    parents = open_tables(spark, folder)
    return load.run_step(
        lines, schema.get_sales_table(table), parents, output_folder(spark, output)
    )


def feed_to_country_ranking(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all six tables from the feed, then rank the countries within each region."""
    return country_rank_in_region(
        load.load_all_tables(spark, folder, output_folder(spark, output))
    )


def compare_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Report what a full reload would add, drop, change and renumber, and the impact on sales."""
    reloaded = load.load_all_tables(spark, folder, scratch_folder(spark, "reload"))
    return compare.compare_tables(open_tables(spark, folder), reloaded)


def explode_parallel_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the feed into typed order items, each with its own price and feed position."""
    return feed_items.extract_order_items(open_feed(spark, folder))


def merge_feed_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert customers from the feed, inserting new ones and updating changed addresses."""
    target = separate_output_folder(spark, folder, output)
    merge = merge_feed.merge_customers(
        open_feed(spark, folder), open_tables(spark, folder)
    )
    return merge.with_actions(write_table(merge.rows(), target, schema.CUSTOMER))


def merge_feed_products(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert products from the feed, inserting new ones and updating changed prices."""
    target = separate_output_folder(spark, folder, output)
    merge = merge_feed.merge_products(
        open_feed(spark, folder), open_tables(spark, folder)
    )
    return merge.with_actions(write_table(merge.rows(), target, schema.PRODUCT))


def append_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append a feed to the output tables, which are initialized from the input folder's tables."""
    target = output_folder(spark, output)
    with temporary_scratch(spark):
        return append.append_feed(stage_feed(spark, folder), folder, target)


def product_price_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each product's price history with effective date ranges."""
    target = output_folder(spark, output)
    with temporary_scratch(spark):
        history = prices.build_price_history(
            stage_feed(spark, folder), open_tables(spark, folder)
        )
        return save(history, target, "product_price_history")


def sales_at_dated_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Value each order line at the price effective on its order date and at the latest price."""
    history = product_price_history(spark, folder)
    return prices.compute_point_in_time_sales(history, open_tables(spark, folder))


def repricing_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how merging the feed's prices would restate past sales."""
    return merge_feed.compute_repricing_impact(
        open_feed(spark, folder), open_tables(spark, folder)
    )


def upsert_order_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected order lines from the inbox into the order table."""
    target = separate_output_folder(spark, folder, output)
    messages = read_table(spark, folder, schema.ORDER_INBOX)
    merge = inbox.upsert_order_lines(messages, open_tables(spark, folder))
    return merge.with_actions(write_table(merge.rows(), target, schema.ORDER_DETAIL))


def refresh_quarterly_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the inbox to the stored quarterly customer report and return the changed totals."""
    messages = read_table(spark, folder, schema.ORDER_INBOX)
    tables = open_tables(spark, folder)
    return refresh.refresh_quarterly_sales(
        messages, tables, output_folder(spark, output)
    )


def export_feed(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the stored tables as feed text files to the output's "feed" subfolder."""
    lines = extracts.feed_lines(open_tables(spark, folder))
    export_feed_files(extracts.sort_for_export(lines), output_folder(spark, output))
    return lines


def sales_wide_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all order lines as one denormalized table, partitioned by year, for analytics tools."""
    wide_table = extracts.build_wide_table(open_tables(spark, folder))
    return save(
        wide_table, output_folder(spark, output), "sales_wide", partition_by="year"
    )
