"""Validate and upsert inbox messages, each of which inserts or updates one order line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, when

from tallyhouse import sales
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.merging import Merge, plan_merge
from tallyhouse.schema import CUSTOMER, ORDER_DETAIL, ORDER_INBOX, PRODUCT
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import stage

# Sort key for the versions of an order line; the highest value is the latest version.
VERSION_ORDER = ("received_at", "delivery_id")
ACCEPTED = "accepted"


def is_incomplete() -> Column:
    """Return a predicate that is true when any order line column of a message is null."""
    return greatest(*(col(column).isNull() for column in ORDER_DETAIL.columns))


def validate_messages(inbox: DataFrame, tables: SalesTables) -> DataFrame:
    """Deduplicate messages, adding their count (``copies``) and validation status (``verdict``)."""
    messages = inbox.groupBy(*ORDER_INBOX.columns).agg(count("*").alias("copies"))
    status = (
        when(is_incomplete(), "null_value")
        .when(col("has_dim_customer").isNull(), "unknown_customer")
        .when(col("has_dim_product").isNull(), "unknown_product")
        .otherwise(ACCEPTED)
    )
    joined = sales.left_join_parents(messages, tables, CUSTOMER, PRODUCT, columns=[])
    return joined.select(*messages.columns, status.alias("verdict"))


def get_accepted_messages(inbox: DataFrame, tables: SalesTables) -> DataFrame:
    """Return the distinct, complete messages that reference an existing customer and product."""
    return _drop_orphans(inbox.filter(~is_incomplete()).distinct(), tables)


def get_latest_versions(messages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest message per ``order_id``, with any ``aggregates`` over all its versions."""
    return last_per_key(messages, ["order_id"], VERSION_ORDER, *aggregates)


def upsert_order_lines(inbox: DataFrame, tables: SalesTables) -> Merge:
    """Plan a merge that upserts the latest accepted version of each order line.

    Messages are validated first, so an invalid version never supersedes an earlier valid one.
    """
    latest = get_latest_versions(_drop_orphans(inbox.filter(~is_incomplete()), tables))
    return plan_merge(
        tables.orders, stage(latest.select(*ORDER_DETAIL.columns)), "order_id"
    )


def _drop_orphans(messages: DataFrame, tables: SalesTables) -> DataFrame:
    with_valid_customer = messages.join(tables.customers, "customer_id", "left_semi")
    return with_valid_customer.join(tables.products, "product_id", "left_semi")
