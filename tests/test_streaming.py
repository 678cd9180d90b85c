"""Test live tables against reference implementations, with shuffled input and mid-batch failure."""

import os
import random
import time
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

import pytest

from tallyhouse.check_sql import FEED
from tallyhouse.plans.check_sql import ITEMS_WITH_STORED_IDS
from tallyhouse.reports.check_sql import TOP_CUSTOMERS_PER_QUARTER
from tallyhouse.streaming.jobs import LIVE_TABLES, update_live_table
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import rows_of, run_duckdb, sorted_rows, write_rows, write_tables


def column_by_id(table, index):
    return {row[0]: row[index] for row in EDGE_CASE_TABLES[table]}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def feed_orders(folder):
    return rows_of(run_duckdb(folder, ITEMS_WITH_STORED_IDS))


def quarter_leaders(folder):
    return rows_of(run_duckdb(folder, TOP_CUSTOMERS_PER_QUARTER))


def product_catalog(folder):
    columns = "product_name, category, line_id, position, unit_price"
    items = rows_of(
        run_duckdb(folder, f"WITH {FEED} SELECT {columns} FROM priced_items")
    )
    for product, occurrences in group_by_key((item[:2], item[2:]) for item in items):
        line_id, _, price = min(occurrences)
        yield *product, price, line_id, len(occurrences)


def order_versions(folder):
    customers = column_by_id("dim_customer", 0)
    products = column_by_id("dim_product", 0)
    complete = [
        message
        for message in set(EDGE_CASE_TABLES["order_inbox"])
        if None not in message
    ]
    accepted = [m for m in complete if m[3] in customers and m[4] in products]
    for order_id, versions in group_by_key(
        (message[2], message) for message in accepted
    ):
        latest = max(versions, key=lambda message: (message[1], message[0]))
        yield order_id, latest[0], *latest[3:], len(versions)


def region_daily_sales(folder):
    countries = column_by_id("dim_customer", 5)
    prices = column_by_id("dim_product", 2)
    regions = column_by_id("dim_country", 2)
    region_names = column_by_id("dim_region", 1)
    for (region, day), amounts in group_by_key(
        (
            (region_names.get(regions.get(countries[customer])), day),
            Decimal(prices[product]) * quantity,
        )
        for _, _, customer, product, day, quantity, _ in order_versions(folder)
    ):
        if region is not None:
            total = sum(amounts).quantize(Decimal("0.01"), ROUND_HALF_UP)
            yield region, day, len(amounts), float(total)


def hourly_arrivals(folder):
    messages = set(EDGE_CASE_TABLES["order_inbox"])
    for (day, hour), arrivals in group_by_key(
        ((m[1].date(), m[1].hour), m) for m in messages
    ):
        days_late = [
            (day - m[5]).days for m in arrivals if m[5] is not None and m[5] < day
        ]
        incomplete_count = sum(None in m for m in arrivals)
        yield day, hour, len(arrivals), incomplete_count, len(days_late), max(
            days_late, default=None
        )


def longest_gaps(folder):
    for customer, order_dates in group_by_key(
        {(line[1], line[3]) for line in EDGE_CASE_TABLES["order_detail"]}
    ):
        if len(order_dates) > 1:
            start, end = max(
                pairwise(sorted(order_dates)), key=lambda pair: pair[1] - pair[0]
            )
            yield customer, start, end, (end - start).days, max(order_dates)


REFERENCE_IMPLEMENTATIONS = {
    "feed_orders": feed_orders,
    "product_catalog": product_catalog,
    "order_versions": order_versions,
    "region_daily_sales": region_daily_sales,
    "hourly_arrivals": hourly_arrivals,
    "quarter_leaders": quarter_leaders,
    "longest_gaps": longest_gaps,
}


class StreamHarness:
    """Writes files to a landing folder and updates a live table until all are processed."""

    def __init__(self, spark, folder, table, base_path):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.landing = base_path / "landing"
        self.output = base_path / "out"
        self.files = 0

    def receive(self, *batches, days_old=0):
        for rows in batches:
            self.files += 1
            path = self.landing / f"{self.files}.parquet"
            mtime = time.time() - days_old * 86_400
            write_rows(path, LIVE_TABLES[self.table].source, rows)
            os.utime(path, (mtime, mtime))
        arguments = self.folder, self.table, str(self.landing), str(self.output)
        return sorted_rows(update_live_table(self.spark, *arguments, files_per_batch=1))

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self.output / self.table / "checkpoint" / "commits"
        (commits_dir / str(self.files - 1)).unlink()
        (commits_dir / f".{self.files - 1}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("table", LIVE_TABLES)
def test_restart_and_backfill_do_not_drop_or_duplicate_rows(
    spark, tmp_path, odd, table
):
    rows = list(EDGE_CASE_TABLES[LIVE_TABLES[table].source.name])
    random.Random(table).shuffle(rows)
    stream = StreamHarness(spark, odd, table, tmp_path)
    stream.receive(rows[0::3], rows[1::3])
    stream.forget_last_commit()
    assert stream.receive(rows[2::3], days_old=30) == sorted(
        REFERENCE_IMPLEMENTATIONS[table](odd)
    )


@pytest.fixture
def shop(tmp_path):
    return write_tables(
        tmp_path / "shop",
        dim_region=[(1, "North")],
        dim_country=[(1, "Arden", 1)],
        dim_customer=[(1, "Ann", "Lee", "", "", 1), (2, "No", "Country", "", "", 99)],
        dim_product=[(1, "Tea", "1", 1)],
    )


def test_correction_retracts_aggregate_when_group_becomes_empty(spark, tmp_path, shop):
    stream = StreamHarness(spark, shop, "region_daily_sales", tmp_path)
    original = (1, "2025-04-01 09:00", 7, 1, 1, "2025-03-01", 5)
    unknown_country_correction = (2, "2025-04-01 10:00", 7, 2, 1, "2025-03-01", 5)
    assert stream.receive([original]) == [("North", date(2025, 3, 1), 1, 5.0)]
    assert stream.receive([unknown_country_correction], [original]) == []


def test_product_return_removes_customer_from_quarterly_top_five(spark, tmp_path, shop):
    stream = StreamHarness(spark, shop, "quarter_leaders", tmp_path)
    top_customers = stream.receive(
        [(n, n, 1, "2024-02-01", 10 * n) for n in range(1, 7)]
    )
    assert [row[2] for row in top_customers] == [2, 3, 4, 5, 6]
    top_customers = stream.receive([(7, 6, 1, "2024-01-01", -55)])
    assert [row[2] for row in top_customers] == [1, 2, 3, 4, 5]


def test_late_arriving_order_line_reduces_longest_gap(spark, tmp_path, shop):
    stream = StreamHarness(spark, shop, "longest_gaps", tmp_path)
    first = date(2024, 1, 1)
    middle = date(2024, 1, 11)
    last = date(2024, 1, 21)
    assert stream.receive([(1, 1, 1, first, 1), (2, 1, 1, last, 1)]) == [
        (1, first, last, 20, last)
    ]
    assert stream.receive([], [(3, 1, 1, middle, 1)]) == [(1, first, middle, 10, last)]
