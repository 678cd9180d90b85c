"""Denormalize the six sales tables into feed lines or a single wide table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_format,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    translate,
    when,
)

from tallyhouse import sales
from tallyhouse.functions.dates import quarter_label, year_of
from tallyhouse.functions.money import line_amount, to_cents
from tallyhouse.functions.text import LIST_SEPARATOR, full_name
from tallyhouse.operators.frames import repartition_if_needed
from tallyhouse.operators.joins import join_parent
from tallyhouse.operators.ordering import Slices
from tallyhouse.schema import CATEGORY, COUNTRY, CUSTOMER, PRODUCT, REGION
from tallyhouse.sizing import fits_broadcast, limit_task_size
from tallyhouse.sources.feed import FIELD_SEPARATOR, LIST_FIELDS
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import checkpoint, shuffle_partitions, stage

ITEMS_PER_LINE = 10_000
# Range boundaries are sampled, so over-partition and let Spark coalesce by actual size.
_RANGES_PER_TASK = 4


def build_wide_table(tables: SalesTables) -> DataFrame:
    """Join order lines to all dimensions and add totals; unmatched foreign keys yield nulls."""
    # Run the joins that may shuffle first, while the rows are still narrow.
    detail_columns = (
        "first_name",
        "last_name",
        "city",
        "product_name",
        "product_unit_price",
    )
    orders = repartition_if_needed(tables.orders, "order_id")
    lines = sales.left_join_parents(
        orders, tables, CUSTOMER, PRODUCT, columns=detail_columns
    )
    return sales.left_join_parents(lines, tables, COUNTRY, REGION, CATEGORY).select(
        "order_id",
        "order_date",
        year_of().alias("year"),
        quarter_label().alias("quarter"),
        "customer_id",
        full_name().alias("name"),
        "city",
        "country_name",
        "region_name",
        "product_id",
        "product_name",
        "product_category",
        "product_unit_price",
        "quantity_ordered",
        to_cents(line_amount()).alias("total"),
    )


def feed_lines(tables: SalesTables, items_per_line: int = ITEMS_PER_LINE) -> DataFrame:
    """Serialize the tables to feed format, one ``line_text`` per ``customer_id`` and ``piece``.

    Each customer's orders are split into chunks of ``items_per_line``, which bounds both line
    length and the data collected per task. A customer without orders gets one line of empty lists.

    The serialized text is much larger than the order lines, so it is never shuffled: the order
    lines are range-partitioned in feed order, and each task serializes its own partition.
    """
    with limit_task_size(tables.orders):
        items, continuation_chunks = _split_into_chunks(tables, items_per_line)
    prefixes = _build_line_prefixes(tables, continuation_chunks)
    num_partitions = _RANGES_PER_TASK * shuffle_partitions(items.sparkSession)
    with limit_task_size(tables.orders, num_partitions):
        return checkpoint(_assemble_lines(items, prefixes, tables))


def sort_for_export(lines: DataFrame) -> DataFrame:
    """Sort the output of :func:`feed_lines` so each customer's chunks load in order.

    Continuation chunks follow all first chunks. The partitions are already in that order, so
    sorting within partitions is sufficient.
    """
    return lines.sortWithinPartitions(_is_continuation(), "customer_id", "piece")


def _is_continuation() -> Column:
    return col("piece") > 1


def _split_into_chunks(
    tables: SalesTables, items_per_line: int
) -> tuple[DataFrame, DataFrame]:
    """Return order lines with a chunk number (``piece``), and the keys of continuation chunks.

    Row numbering is only needed for customers with more than ``items_per_line`` order lines.
    """
    orders = tables.orders
    line_counts = orders.groupBy("customer_id").count()
    large_customers = stage(
        line_counts.filter(col("count") > items_per_line).select("customer_id")
    )
    single_chunk = orders.join(large_customers, "customer_id", "left_anti").withColumn(
        "piece", lit(1)
    )

    order_slices = Slices.of_table(orders, ["customer_id"], ["order_id"])
    large_customer_slices = order_slices.join(
        large_customers, "customer_id", "left_semi"
    )
    valid_slices = large_customer_slices.join(
        tables.products.select("product_id"), "product_id", "left_semi"
    )
    numbered = valid_slices.running_sums(lines=lit(1))
    chunk_number = expr(f"(running_lines - 1) div {items_per_line:d} + 1 AS piece")
    multi_chunk = stage(numbered.select(*orders.columns, chunk_number))
    continuation_chunks = (
        multi_chunk.filter(_is_continuation()).select("customer_id", "piece").distinct()
    )
    return single_chunk.unionByName(multi_chunk), stage(continuation_chunks)


def _build_line_prefixes(
    tables: SalesTables, continuation_chunks: DataFrame
) -> DataFrame:
    """Build the ``customer`` line prefix for each ``customer_id`` and ``piece``."""
    customer_fields = (full_name(), "address", "city", "country_name", "region_name")
    customers = sales.left_join_parents(
        tables.customers, tables, COUNTRY, REGION
    ).select(
        "customer_id",
        concat_ws(FIELD_SEPARATOR, *map(_sanitize_field, customer_fields)).alias(
            "customer"
        ),
    )
    first_chunks = customers.withColumn("piece", lit(1))
    return first_chunks.unionByName(customers.join(continuation_chunks, "customer_id"))


def _assemble_lines(
    items: DataFrame, prefixes: DataFrame, tables: SalesTables
) -> DataFrame:
    """Concatenate each prefix with its six item lists, range-partitioned in file order."""
    products = tables.products.select(
        PRODUCT.key,
        _sanitize_list_item("product_name").alias("product_names"),
        "product_unit_price",
        CATEGORY.key,
    )
    categories = tables.categories.select(
        CATEGORY.key,
        _sanitize_list_item("product_category").alias("categories"),
        _sanitize_list_item("product_category_description").alias("descriptions"),
    )
    # Join broadcastable dimensions after the shuffle. Text from the others must be shuffled.
    pre_shuffle_joins = [(products, PRODUCT.key), (categories, CATEGORY.key)]
    post_shuffle_joins = []
    while pre_shuffle_joins and fits_broadcast(pre_shuffle_joins[-1][0]):
        post_shuffle_joins.insert(0, pre_shuffle_joins.pop())
    for parent, join_key in pre_shuffle_joins:
        items = join_parent(items, parent, join_key, "left")

    # Spark writes a file for the first partition even if empty, so start at an existing customer.
    min_customer_id = tables.customers.select(F.min("customer_id")).first()[0]
    line_keys = ["is_further", "customer_id", "piece"]
    partitioned = (
        items.unionByName(prefixes, allowMissingColumns=True)
        .filter(col("customer_id") >= lit(min_customer_id))
        .withColumn("is_further", _is_continuation())
        .repartitionByRange(*line_keys)
    )
    for parent, join_key in post_shuffle_joins:
        partitioned = partitioned.join(broadcast(parent), join_key, "left")

    formatted = partitioned.fillna("", ["categories", "descriptions"]).withColumns(
        {
            "unit_prices": col("product_unit_price").cast("string"),
            "quantities": col("quantity_ordered").cast("string"),
            "order_dates": date_format("order_date", "yyyyMMdd"),
        }
    )
    # Exclude prefix rows and unknown products. Unknown customers have no prefix and are dropped.
    item = when(col("product_names").isNotNull(), struct("order_id", *LIST_FIELDS))
    chunks = formatted.groupBy(*line_keys).agg(
        collect_list("customer").alias("heads"),
        sort_array(collect_list(item)).alias("items"),
    )
    list_columns = (array_join(f"items.{name}", LIST_SEPARATOR) for name in LIST_FIELDS)
    return chunks.withColumn("customer", explode("heads")).select(
        "customer_id",
        "piece",
        concat_ws(FIELD_SEPARATOR, "customer", *list_columns).alias("line_text"),
    )


def _sanitize_field(value: Column | str) -> Column:
    """Replace field and line delimiters with spaces, and null with an empty string."""
    return translate(coalesce(value, lit("")), "\t\r\n", "   ")


def _sanitize_list_item(value: Column | str) -> Column:
    """Sanitize the value as a field and also replace list separators with commas."""
    return translate(_sanitize_field(value), LIST_SEPARATOR, ",")
