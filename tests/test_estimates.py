"""Compare approximate and exact aggregates, including customer counts above sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tallyhouse.analytics import jobs
from tallyhouse.check_sql import PRICED_LINES, REGION_LINES
from tests.support import (
    add_row_ids,
    rows_of,
    run_duckdb,
    read_stored_rows,
    write_tables,
)

LARGE_ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    rng = random.Random(11)
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        dim_region=[(1, "North")],
        dim_country=[(1, "Arden", 1)],
        dim_customer=[(i, "Ann", "Lee", "", "", 1) for i in range(LARGE_ROW_COUNT)],
        dim_product=[(i, "Tea", "0.37", i) for i in (1, 2, 3)],
        order_detail=add_row_ids(
            (
                rng.randrange(LARGE_ROW_COUNT),
                rng.choice([1, 1, 2, 3]),
                rng.choice(["2024-01-31", "2024-02-01"]),
                rng.randrange(-100, 10**6),
            )
            for _ in range(2 * LARGE_ROW_COUNT)
        ),
    )


@pytest.fixture(params=["sample", "odd", "crowded", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_customers(spark, folder, tmp_path):
    sql = f"""
        SELECT product_category_id, coalesce(strftime(order_date, '%Y-%m'), 'all'),
               count(DISTINCT customer_id)
        FROM {PRICED_LINES}
        GROUP BY product_category_id, ROLLUP (strftime(order_date, '%Y-%m'))"""
    exact = {row[:2]: row[2] for row in rows_of(run_duckdb(folder, sql))}
    actual = rows_of(jobs.approx_active_customers(spark, folder, str(tmp_path)))
    assert len(actual) == len(exact)
    assert {row[:2]: row[2] for row in actual} == pytest.approx(exact, rel=0.05, abs=2)
    assert all(
        len(row[-1]) < 20_000 for row in read_stored_rows(tmp_path, "buyer_sketches")
    )


def test_amount_quantiles(large_spark, folder):
    sql = f"""
        SELECT region_name, year(order_date), list(amount ORDER BY amount)
        FROM {REGION_LINES}
        GROUP BY ALL"""
    exact = {
        row[:2]: list(map(float, row[2])) for row in rows_of(run_duckdb(folder, sql))
    }
    actual = rows_of(jobs.approx_amount_quantiles(large_spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for region, year, count, *estimates in actual:
        amounts = exact[region, year]
        tolerance = 0.002 * count + 1
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_category_buyer_overlap(spark, folder):
    sql = f"""
        SELECT product_category_id, list(DISTINCT customer_id)
        FROM {PRICED_LINES}
        WHERE quantity_ordered > 0
        GROUP BY ALL"""
    buyers = {category: set(ids) for category, ids in rows_of(run_duckdb(folder, sql))}
    actual = rows_of(jobs.approx_category_buyer_overlap(spark, folder))
    assert sorted(row[:2] for row in actual) == list(combinations(sorted(buyers), 2))
    for a, b, union_size, intersection_size in actual:
        exact = len(buyers[a] | buyers[b]), len(buyers[a] & buyers[b])
        assert 0 <= intersection_size <= union_size
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(0.04 * exact[0], 1)
        )
