"""Tests for key constraint validation on stored tables and its cost during a load."""

import pytest

from tallyhouse.plans import load
from tallyhouse.quality.constraints import count_violations
from tallyhouse.sources.tables import open_tables
from tests.support import (
    make_feed_line,
    make_feed_rows,
    recording_stages,
    sorted_rows,
    write_feed,
    write_tables,
)


def get_constraint_violations(spark, folder, dense_ids):
    violations = count_violations(open_tables(spark, folder), dense_ids=dense_ids)
    return sorted_rows(violations.filter("violations <> 0"))


@pytest.mark.parametrize("dense_ids", [False, True])
def test_violation_counts_are_exact_for_null_duplicate_and_sparse_ids(
    spark, tmp_path, empty, dense_ids
):
    # Synthetic IDs on both sides of zero, block boundaries and a block midpoint.
    distinct_ids = [
        -(2**63),
        -65,
        -64,
        -63,
        -1,
        0,
        1,
        31,
        32,
        33,
        63,
        64,
        65,
        2**40,
        2**63 - 1,
    ]
    duplicate_ids = [-(2**63), -1, 63, 63, 2**63 - 1]
    folder = write_tables(
        tmp_path,
        dim_region=[(1, "North")],
        dim_country=[(1, "Arden", 1), (2, "Brill", 2)],
        dim_customer=[
            *[(1, "Ann", "Lee", "", "", 1)] * 2,
            (None, "Bo", None, "", "", 3),
        ],
        dim_category=[(1, "Drinks", "")],
        dim_product=[(1, "Tea", "2", 1)],
        order_detail=[
            *(
                (order_id, 1, 1, "2024-01-05", 1)
                for order_id in distinct_ids + duplicate_ids
            ),
            *[(None, 2, None, "2024-01-05", 1)] * 2,
            (7, None, 65, "2024-01-05", 1),
        ],
    )
    assert get_constraint_violations(spark, folder, dense_ids) == [
        ("dim_country", "foreign_key", "region_id", 1),
        ("dim_customer", "foreign_key", "country_id", 1),
        ("dim_customer", "not_null", "customer_id", 1),
        ("dim_customer", "not_null", "last_name", 1),
        ("dim_customer", "primary_key", "customer_id", 1),
        ("order_detail", "foreign_key", "customer_id", 2),
        ("order_detail", "foreign_key", "product_id", 1),
        ("order_detail", "not_null", "customer_id", 1),
        ("order_detail", "not_null", "order_id", 2),
        ("order_detail", "not_null", "product_id", 2),
        ("order_detail", "primary_key", "order_id", len(duplicate_ids)),
    ]
    assert get_constraint_violations(spark, empty, dense_ids) == []


def test_load_validates_all_order_line_keys_in_one_scan(spark, tmp_path):
    item_count = 5_000
    item = {"product_names": "Tea", "quantities": "1", "order_dates": "20240105"}
    line = make_feed_line(
        **{field: ";".join([value] * item_count) for field, value in item.items()}
    )
    session = spark.newSession()
    feed_dir = write_feed(tmp_path / "feed", make_feed_rows([line]))
    output_dir = str(tmp_path / "out")
    load.load_feed(session, feed_dir, output_dir)

    # Rerunning a completed load only validates its tables.
    with recording_stages(session) as stages:
        load.load_feed(session, feed_dir, output_dir)
    assert (
        item_count <= sum(stage.inputRecords() for stage in stages) < 1.1 * item_count
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < item_count / 10
