"""Tests for the sales cube on tables with constraint violations."""

import pytest

from tallyhouse.analytics.jobs import sales_cube
from tests.support import add_row_ids, sorted_rows, write_tables

# Synthetic dimensions: two categories share a name, one has a null name and one is missing.
BASE_TABLES = {
    "dim_region": [(1, "North")],
    "dim_country": [(1, "Arden", 1)],
    "dim_customer": [(1, "Ann", "Lee", "", "", 1), (None, "No", "Key", "", "", 1)],
    "dim_category": [(1, "Drinks", ""), (2, "Drinks", ""), (3, None, "")],
    "dim_product": add_row_ids(
        [("Tea", "2", 1), ("Ale", "5", 2), ("Jam", None, 3), ("Fig", "1", 9)]
    ),
}


@pytest.fixture(params=["spark", "large_spark"])
def northern_cube(request, tmp_path):
    def build_cube(orders, **tables):
        folder = write_tables(
            tmp_path, order_detail=add_row_ids(orders), **BASE_TABLES | tables
        )
        rows = sorted_rows(sales_cube(request.getfixturevalue(request.param), folder))
        north_rows = [row[1:] for row in rows if row[0] == "North"]
        assert [row[1:] for row in rows if row[0] != "North"] == north_rows
        return north_rows

    return build_cube


def test_counts_distinct_buyers_per_category_name_and_drops_orphans(northern_cube):
    keys = [(1, 1), (1, 2), (1, 4), (1, None), (None, 1), (9, 1)]
    assert northern_cube((*key, "2024-01-05", 1) for key in keys) == [
        (category, year, 2, 1, 7)
        for category in (None, "Drinks")
        for year in (None, 2024)
    ]


def test_null_year_or_category_merges_into_matching_subtotal(northern_cube):
    assert northern_cube(
        [(1, 1, None, 1), (1, 2, None, 1), (1, 3, "2024-01-05", 1)]
    ) == [
        (None, None, 6, 3, 14),
        (None, 2024, 2, 2, None),
        ("Drinks", None, 4, 2, 14),
    ]


@pytest.mark.parametrize("table", BASE_TABLES)
def test_duplicate_dimension_rows_double_count_order_lines(northern_cube, table):
    expected_buyers = 1 if table in ("dim_product", "dim_category") else 2
    rows = northern_cube([(1, 1, "2024-01-05", 1)], **{table: BASE_TABLES[table] * 2})
    assert [row[2:] for row in rows] == [(2, expected_buyers, 4)] * 4
