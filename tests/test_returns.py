"""Tests comparing FIFO matching of returns to purchases with a pure Python reference."""

import random
from collections import Counter, defaultdict, deque
from datetime import date

from tallyhouse.analytics import jobs
from tallyhouse.concurrency import map_concurrently
from tests.support import add_row_ids, rows_of, read_stored_rows, write_tables


def reference_match_returns(order_lines):
    open_lots = defaultdict(deque)
    for order_id, customer_id, product_id, order_date, quantity in sorted(
        order_lines, key=lambda r: (r[3], r[0])
    ):
        lots = open_lots[customer_id, product_id]
        unmatched_qty = -quantity
        if quantity > 0:
            lots.append((order_id, order_date, quantity))
        while unmatched_qty > 0 and lots:
            purchase_id, purchase_date, lot_qty = lots.popleft()
            yield order_id, purchase_id, customer_id, product_id, min(
                unmatched_qty, lot_qty
            ), (order_date - purchase_date).days
            if lot_qty > unmatched_qty:
                lots.appendleft((purchase_id, purchase_date, lot_qty - unmatched_qty))
            unmatched_qty -= lot_qty
        if unmatched_qty > 0:
            yield order_id, None, customer_id, product_id, unmatched_qty, None


def test_returns_match_purchases_in_fifo_order(
    spark, large_spark, tmp_path, sample, empty
):
    rng = random.Random(1)
    order_dates = [date(2024, 1, rng.randint(1, 9)) for _ in range(600)]
    order_lines = [
        (max(rng.randint(-9, 4), 0), 1, order_date, rng.randint(-5, 5))
        for order_date in order_dates
    ]
    order_lines += [
        (9, 9, date(2024, 1, 1), sign * (2**63 - 1)) for sign in (-1, 1, 1, -1, -1, -1)
    ]
    skewed_dir = write_tables(tmp_path, order_detail=add_row_ids(order_lines))

    def assert_matches_reference(case):
        session, input_dir = case
        actual = Counter(rows_of(jobs.match_returns(session, input_dir)))
        assert actual == Counter(
            reference_match_returns(read_stored_rows(input_dir, "order_detail"))
        )

    map_concurrently(
        spark,
        assert_matches_reference,
        [(spark, sample), (large_spark, skewed_dir), (spark, empty)],
    )
