"""Streaming versions of two standard reports, over order lines that may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    collect_set,
    get,
    size,
    sort_array,
    transform,
)

from tallyhouse import sales
from tallyhouse.functions.dates import days_between
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.reports.periods import format_quarterly_sales, quarter_leaders
from tallyhouse.schema import ORDER_DETAIL
from tallyhouse.streaming.live import KeyedLiveTable


class QuarterlyTopCustomers(KeyedLiveTable):
    """The top five customers of each quarter, including ties.

    Returns can drop a customer out of the top five, so the ``totals`` state table keeps every
    customer's exact total. Each batch updates only the affected totals and re-ranks only the
    affected quarters.
    """

    source = ORDER_DETAIL
    _TOTAL_DDL = f"quarter_start date, customer_id bigint, amount {AMOUNT_TYPE}"
    ddl = f"{_TOTAL_DDL}, customer_rank bigint"
    keys = ("quarter_start", "customer_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.drop("order_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        totals = self.keyed("totals", self._TOTAL_DDL, self.keys)
        deltas = self.hold(sales.quarter_amounts(batch, self.tables.products))
        existing = totals.read(batch_id, matching=deltas.select(*self.keys))
        totals.commit(
            batch_id, sales.sum_amounts(existing.unionByName(deltas), *self.keys)
        )

        affected_quarters = deltas.select("quarter_start").distinct()
        top_customers = quarter_leaders(totals.read(matching=affected_quarters))
        previous_keys = self.current.read(batch_id, matching=affected_quarters).select(
            *self.keys
        )
        ranking = top_customers.join(previous_keys, list(self.keys), "full")
        self.current.commit(batch_id, ranking, deleted="customer_rank IS NULL")

    def read(self) -> DataFrame:
        return format_quarterly_sales(self.current.read(), "customer_rank")


class LongestGaps(KeyedLiveTable):
    """Each customer's longest gap between consecutive order dates, taking the earliest on ties.

    A late-arriving line can split the longest gap, so the state holds all of the customer's order
    dates. State size is bounded by the number of calendar days, regardless of the line count.
    """

    source = ORDER_DETAIL
    ddl = (
        "customer_id bigint, previous_order_date date, order_date date, "
        "max_days_without_order bigint, last_order_date date"
    )
    keys = ("customer_id",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        def days_to_next_order(order_date: Column, index: Column) -> Column:
            return days_between(order_date, get("dates", index + 1))

        customer_dates = stream.groupBy("customer_id").agg(
            sort_array(collect_set("order_date")).alias("dates")
        )
        with_gaps = customer_dates.filter(size("dates") > 1).withColumn(
            "pauses", transform("dates", days_to_next_order)
        )
        max_gap = array_max("pauses")
        end_index = array_position("pauses", max_gap).cast("int")
        return with_gaps.select(
            "customer_id",
            get("dates", end_index - 1).alias("previous_order_date"),
            get("dates", end_index).alias("order_date"),
            max_gap.alias("max_days_without_order"),
            array_max("dates").alias("last_order_date"),
        )
