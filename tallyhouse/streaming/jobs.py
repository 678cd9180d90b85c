"""Entry point for running a live table's streaming query on a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import open_tables
from tallyhouse.streaming.feed import FeedOrders, ProductCatalog
from tallyhouse.streaming.inbox import HourlyArrivals, OrderVersions, RegionDailySales
from tallyhouse.streaming.live import FILES_PER_BATCH, read_stream
from tallyhouse.streaming.orders import LongestGaps, QuarterlyTopCustomers

LIVE_TABLES = {
    "feed_orders": FeedOrders,
    "product_catalog": ProductCatalog,
    "order_versions": OrderVersions,
    "region_daily_sales": RegionDailySales,
    "hourly_arrivals": HourlyArrivals,
    "quarter_leaders": QuarterlyTopCustomers,
    "longest_gaps": LongestGaps,
}


def update_live_table(
    spark: SparkSession,
    folder: str,
    table: str,
    landing: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new files from ``landing`` into a live table; keep running if ``interval`` is set."""
    if table not in LIVE_TABLES:
        raise KeyError(
            f"unknown live table {table!r}; choose from {', '.join(LIVE_TABLES)}"
        )
    live_table = LIVE_TABLES[table](
        spark, open_tables(spark, folder), f"{output}/{table}"
    )
    stream = read_stream(spark, landing, live_table.source, files_per_batch)
    live_table.start(stream, interval).awaitTermination()
    return live_table.read()
