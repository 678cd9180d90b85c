"""Live tables built from the stream of feed lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse import keys
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.plans import feed_items
from tallyhouse.schema import FEED_LINES, PRICE_TYPE
from tallyhouse.sources.feed import parse_lines
from tallyhouse.streaming.live import KeyedLiveTable, LiveTable
from tallyhouse.workspace import stage


class FeedOrders(LiveTable):
    """Order items from the feed, with customer and product names resolved to existing ids.

    The table is append-only, so it is plain Parquet written by Spark's file sink. Names are
    resolved against a snapshot of the dimension tables taken when the query starts.
    """

    source = FEED_LINES
    ddl = (
        "line_id bigint, position bigint, customer_id bigint, product_id bigint, "
        "order_date date, quantity_ordered bigint"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        customer_lookup = stage(keys.build_customer_lookup(self.tables.customers))
        product_lookup = stage(keys.build_product_lookup(self.tables.products))
        return feed_items.get_loadable_items(
            parse_lines(stream), customer_lookup, product_lookup
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.output}/current")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.ddl).parquet(f"{self.output}/current")


class ProductCatalog(KeyedLiveTable):
    """The first valid price for each product in feed order, even if items arrive out of order."""

    source = FEED_LINES
    ddl = (
        f"product_name string, category string, product_unit_price {PRICE_TYPE}, "
        "first_line_id bigint, item_count bigint"
    )
    keys = ("product_name", "category")

    def prepare(self, stream: DataFrame) -> DataFrame:
        first_items = first_per_key(
            feed_items.extract_priced_items(parse_lines(stream)),
            feed_items.PRODUCT_KEY,
            feed_items.FEED_ORDER,
            count("*").alias("item_count"),
        )
        return first_items.select(
            "product_name",
            col("product_category").alias("category"),
            "product_unit_price",
            col("line_id").alias("first_line_id"),
            "item_count",
        )
