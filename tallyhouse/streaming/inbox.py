"""Live tables over the order inbox stream, which has duplicate and out-of-order messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, hour, inline, lit, struct, to_date, when

from tallyhouse import sales
from tallyhouse.functions.dates import days_between
from tallyhouse.functions.money import AMOUNT_TYPE, to_cents
from tallyhouse.plans.inbox import (
    get_accepted_messages,
    is_incomplete,
    get_latest_versions,
)
from tallyhouse.schema import COUNTRY, ORDER_DETAIL, ORDER_INBOX, REGION
from tallyhouse.streaming.live import KeyedLiveTable


class DeduplicatedLiveTable(KeyedLiveTable):
    """A live table that deduplicates messages, tracking seen IDs in the ``delivered`` table."""

    source = ORDER_INBOX

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's previously unseen messages and record their delivery IDs.

        Map-side deduplication keeps heavily duplicated messages from causing skew.
        """
        delivered = self.keyed("delivered", "delivery_id bigint", ("delivery_id",))
        seen_ids = delivered.read(
            batch_id, matching=batch.select("delivery_id").distinct()
        )
        messages = self.hold(
            batch.distinct().join(seen_ids, "delivery_id", "left_anti")
        )
        delivered.commit(batch_id, messages.select("delivery_id"))
        return messages


class OrderVersions(DeduplicatedLiveTable):
    """The latest accepted version and the version count of each order line."""

    ddl = f"{ORDER_INBOX.ddl}, version_count bigint"
    keys = ("order_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_incomplete())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        messages = self.first_deliveries(batch, batch_id)
        updates = get_accepted_messages(messages, self.tables).withColumn(
            "version_count", lit(1)
        )
        existing = self.current.read(
            batch_id, matching=messages.select("order_id").distinct()
        )
        version_count = F.sum("version_count").alias("versions")
        latest = get_latest_versions(
            existing.unionByName(updates), version_count
        ).select(*ORDER_INBOX.columns, col("versions").alias("version_count"))
        self.current.commit(batch_id, latest)

    def read(self) -> DataFrame:
        value_cols = ORDER_DETAIL.columns[1:]
        return self.current.read().select(
            "order_id", "delivery_id", *value_cols, "version_count"
        )


class RegionDailySales(KeyedLiveTable):
    """Line counts and sales per region and order date, using only each line's latest version.

    The ``bookings`` state table records each order line's contribution to the totals, so that
    a correction can retract it.
    """

    source = ORDER_INBOX
    ddl = f"region string, order_date date, line_count bigint, amount {AMOUNT_TYPE}"
    keys = ("order_date", "region")
    _BOOKING_DDL = (
        "order_id bigint, received_at timestamp_ntz, delivery_id bigint, "
        f"region string, order_date date, amount {AMOUNT_TYPE}"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(~is_incomplete())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        bookings = self.keyed("bookings", self._BOOKING_DDL, ("order_id",))
        previous = bookings.read(batch_id, matching=batch.select("order_id").distinct())
        incoming = self._book(batch.distinct()).select(*previous.columns)
        candidates = previous.withColumn("reversal", self._entry(-1)).unionByName(
            incoming, allowMissingColumns=True
        )
        latest = self.hold(
            get_latest_versions(candidates, F.max("reversal").alias("taken_back"))
        )
        bookings.commit(batch_id, latest.select(*previous.columns))

        # Drop nulls: a first version has no retraction, and lines without a region are not counted.
        deltas = latest.select(inline(array(self._entry(1), "taken_back"))).dropna()
        existing = self.current.read(
            batch_id, matching=deltas.select(*self.keys).distinct()
        )
        sums = (F.sum(column).alias(column) for column in ("line_count", "amount"))
        totals = existing.unionByName(deltas).groupBy(*self.keys).agg(*sums)
        self.current.commit(batch_id, totals, deleted="line_count = 0")

    def read(self) -> DataFrame:
        return (
            self.current.read().withColumn("total", to_cents("amount")).drop("amount")
        )

    def _entry(self, sign: int) -> Column:
        """Build a booking's delta to the totals; a ``sign`` of -1 gives its retraction."""
        amount = col("amount") * sign
        return struct(*self.keys, lit(sign).alias("line_count"), amount.alias("amount"))

    def _book(self, messages: DataFrame) -> DataFrame:
        """Return the accepted messages, enriched with ``amount`` and a nullable ``region``."""
        priced = sales.price_order_lines(messages, self.tables.products)
        with_customer = priced.join(self.tables.customers, "customer_id")
        with_region = sales.left_join_parents(
            with_customer, self.tables, COUNTRY, REGION
        )
        return with_region.withColumnRenamed("region_name", "region")


class HourlyArrivals(DeduplicatedLiveTable):
    """Counts of all, incomplete and late messages by date and hour received."""

    ddl = (
        "received_date date, received_hour bigint, message_count bigint, "
        "incomplete_count bigint, late_count bigint, max_days_late bigint"
    )
    keys = ("received_date", "received_hour")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        received_date = to_date("received_at")
        delay = days_between("order_date", received_date)
        days_late = when(delay > 0, delay)
        arrivals = self.first_deliveries(batch, batch_id).select(
            received_date.alias("received_date"),
            hour("received_at").cast("long").alias("received_hour"),
            lit(1).alias("message_count"),
            is_incomplete().cast("long").alias("incomplete_count"),
            days_late.isNotNull().cast("long").alias("late_count"),
            days_late.alias("max_days_late"),
        )
        existing = self.current.read(
            batch_id, matching=arrivals.select(*self.keys).distinct()
        )
        count_cols = ("message_count", "incomplete_count", "late_count")
        by_hour = existing.unionByName(arrivals).groupBy(*self.keys)
        max_delay = F.max("max_days_late").alias("max_days_late")
        totals = by_hour.agg(
            *(F.sum(column).alias(column) for column in count_cols), max_delay
        )
        self.current.commit(batch_id, totals)
