"""Tests for the feed load: normalization rules and resuming after a failure."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import schema
from tallyhouse.operators.joins import UnresolvedKeyError
from tallyhouse.plans import check_sql, jobs, load
from tallyhouse.quality import jobs as quality
from tallyhouse.quality.constraints import ConstraintError
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_feed_line,
    make_feed_rows,
    rows_of,
    run_duckdb,
    sorted_rows,
    read_stored_rows,
    write_feed,
    write_rows,
    write_tables,
)

# A synthetic feed with one data quality issue per line.
DIRTY_FEED = make_feed_rows(
    [
        make_feed_line(unit_prices="abc", descriptions=""),
        make_feed_line(
            name="Ann  Lee", address="2 Quay", unit_prices="4.5", region="West"
        ),
        make_feed_line(
            name="Cher", product_names="Jam", categories="Jars", country="Brill"
        ),
        "",
        "Cut Short\t3 Quay\tOakton",
    ],
    [
        "Bo van Dam\t\t\tBrill",
        make_feed_line(
            name="Bo van Dam",
            product_names="Tea;Jam;Jam;Figs;Tea",
            unit_prices="9",
            quantities="0;3.0;-2;1",
            order_dates="20240229;20240229;00010101;20240229;20240229",
        ),
        make_feed_line(
            name="Cy Ro",
            product_names="Jam",
            categories="Drinks",
            order_dates="20230229",
        ),
    ],
)

DIRTY_FEED_TABLES = {
    "dim_region": [(1, "North"), (2, "West")],
    "dim_country": [(1, "Arden", 1), (2, "Arden", 2), (3, "Brill", 1)],
    "dim_customer": [
        (1, "Ann", "Lee", "1 Mill Lane", "Oakton", 2),
        (2, "Ann", "Lee", "2 Quay", "Oakton", 2),
        (3, "Bo", "van Dam", "", "", 3),
        (4, "Bo", "van Dam", "1 Mill Lane", "Oakton", 2),
        (5, "Cy", "Ro", "1 Mill Lane", "Oakton", 2),
    ],
    "dim_category": [(1, "Drinks", ""), (2, "Jars", "Hot")],
    "dim_product": [
        (1, "Jam", Decimal("2.5"), 2),
        (2, "Jam", Decimal("2.5"), 1),
        (3, "Tea", Decimal("4.5"), 1),
    ],
    "order_detail": [
        (1, 2, 3, date(2024, 1, 5), 1),
        (2, 2, 3, date(2024, 1, 5), 1),
        (3, 4, 3, date(2024, 2, 29), 0),
        (4, 4, 2, date(1, 1, 1), -2),
    ],
}


def read_stored_tables(output):
    return {
        table.name: read_stored_rows(output, table.name)
        for table in schema.SALES_TABLES
    }


def stop(*arguments):
    raise RuntimeError("stopped")


def test_interrupted_load_resumes_from_completed_tables(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    feed_path = write_feed(tmp_path / "feed", DIRTY_FEED)
    output = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(load.STEPS, schema.CUSTOMER, stop)
        load.load_feed(session, feed_path, output)
    for completed_table in (
        schema.REGION,
        schema.COUNTRY,
        schema.CATEGORY,
        schema.PRODUCT,
    ):
        monkeypatch.setitem(load.STEPS, completed_table, stop)

    order_lines_df = jobs.normalize_feed(session, feed_path, output)

    assert read_stored_tables(output) == DIRTY_FEED_TABLES
    enriched_df = order_lines_df.select(
        "order_id", "last_name", "region_name", "product_category"
    )
    assert sorted_rows(enriched_df) == [
        (1, "Lee", "West", "Drinks"),
        (2, "Lee", "West", "Drinks"),
        (3, "van Dam", "West", "Drinks"),
        (4, "van Dam", "West", "Drinks"),
    ]
    assert rows_of(session.sql("SELECT count(*) FROM dim_customer")) == [(5,)]

    # Rerunning a completed load rebuilds nothing, but still validates the stored tables.
    orphan_file = tmp_path / "out" / "order_detail.parquet" / "stray.parquet"
    write_rows(orphan_file, schema.ORDER_DETAIL, [(5, 99, 1, "2024-01-05", 1)])
    with pytest.raises(
        ConstraintError, match="order_detail.customer_id has 1 foreign_key"
    ):
        load.load_feed(session, feed_path, output)


def test_changed_feed_overwrites_previous_load(spark, tmp_path, odd):
    session = spark.newSession()
    output = str(tmp_path / "out")
    load.load_feed(session, write_feed(tmp_path / "feed", DIRTY_FEED), output)
    load.load_feed(
        session, write_feed(tmp_path / "feed", EDGE_CASE_TABLES["feed_lines"]), output
    )
    for table, sql in {
        "dim_region": check_sql.FEED_REGIONS,
        "dim_country": check_sql.FEED_COUNTRIES,
        "dim_customer": check_sql.FEED_CUSTOMERS,
        "dim_category": check_sql.FEED_CATEGORIES,
        "dim_product": check_sql.FEED_PRODUCTS,
        "order_detail": check_sql.FEED_ORDER_LINES,
    }.items():
        assert read_stored_rows(output, table) == sorted_rows(run_duckdb(odd, sql))


def test_strict_mode_reports_unresolved_country_and_writes_nothing(spark, tmp_path):
    feed_rows = make_feed_rows(
        [make_feed_line(), make_feed_line(country="Limbo", region="")]
    )
    output = tmp_path / "out"
    with pytest.raises(UnresolvedKeyError, match="Limbo"):
        jobs.normalize_feed(
            spark, write_feed(tmp_path / "feed", feed_rows), str(output), strict=True
        )
    input_dir = write_tables(tmp_path, feed_lines=feed_rows)
    with pytest.raises(UnresolvedKeyError, match="Limbo"):
        jobs.build_country(spark, input_dir, str(output), strict=True)
    assert not output.exists()


def test_strict_lookup_fails_only_on_unknown_region(spark, tmp_path):
    feed_rows = make_feed_rows(
        [make_feed_line(), make_feed_line(country="Brill", region="West")]
    )
    matched_dir = write_tables(
        tmp_path / "a", feed_lines=feed_rows, dim_region=[(1, "North"), (7, "West")]
    )
    resolved_df = quality.resolve_feed_regions(spark, matched_dir, strict=True)
    assert sorted_rows(resolved_df) == [
        ("Arden", "North", 1, 1, 2),
        ("Brill", "West", 7, 1, 3),
    ]
    unmatched_dir = write_tables(
        tmp_path / "b", feed_lines=feed_rows, dim_region=[(1, "North"), (7, "west")]
    )
    with pytest.raises(UnresolvedKeyError, match="Brill"):
        quality.resolve_feed_regions(spark, unmatched_dir, strict=True)


def test_reload_overwrites_only_target_table(spark, tmp_path):
    stale_tables = DIRTY_FEED_TABLES | {
        "order_detail": [(9, 9, 9, date(2020, 1, 1), 9)]
    }
    data_dir = write_tables(tmp_path, feed_lines=DIRTY_FEED, **stale_tables)
    jobs.reload_table(spark, data_dir, output=data_dir)
    assert read_stored_tables(data_dir) == DIRTY_FEED_TABLES


def test_export_and_load_round_trip_preserves_tables(spark, tmp_path):
    tables = {
        "dim_region": [(1, "North"), (2, "Øst")],
        "dim_country": [(1, "Arden", 2), (2, "Brill", 1)],
        "dim_customer": [
            (1, "Ann", "van Lee", '"1 Quay\\', "", 2),
            (2, "Bo", "Ro", "2 Quay; rear", "Oakton", 1),
            (3, "No", "Orders", "", "Oakton", 1),
        ],
        "dim_category": [(1, "Drinks", "Hot, cold"), (2, "Jars", "")],
        "dim_product": [(1, "Jam", Decimal("0.0001"), 2), (2, "Tea", Decimal(1200), 1)],
        "order_detail": [
            (1, 1, 2, date(2024, 5, 1), -2),
            (2, 1, 1, date(999, 1, 1), 2**63 - 1),
            (3, 2, 1, date(2024, 1, 1), 0),
        ],
    }
    jobs.export_feed(spark, write_tables(tmp_path / "before", **tables), str(tmp_path))
    load.load_feed(spark.newSession(), str(tmp_path / "feed"), str(tmp_path / "after"))
    assert read_stored_tables(tmp_path / "after") == tables
