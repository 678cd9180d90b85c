"""Tests for the stored output and rerun behavior of merges, report refreshes and extracts."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans import extracts, jobs
from tallyhouse.plans.refresh import read_quarterly_report
from tallyhouse.quality import jobs as quality
from tallyhouse.reports import jobs as reports
from tallyhouse.sources import files
from tallyhouse.sources.tables import open_tables
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    counting_rows_read,
    make_feed_line,
    make_feed_rows,
    add_row_ids,
    rows_of,
    sorted_rows,
    read_stored_rows,
    write_tables,
)

MERGES = {
    "dim_customer": jobs.merge_feed_customers,
    "dim_product": jobs.merge_feed_products,
    "order_detail": jobs.upsert_order_lines,
}

BASE_TABLES = {
    "dim_customer": [
        (customer_id, "Ann", "Lee", "", "", 1) for customer_id in (1, 2, 3)
    ],
    "dim_product": [(1, "Tea", "10", 1)],
    "order_detail": [(1, 1, 1, "2024-01-05", 1)],
}


@pytest.mark.parametrize("table", MERGES)
def test_merge_is_idempotent(spark, tmp_path, odd, table):
    output = str(tmp_path / "out")
    merged_rows = sorted_rows(MERGES[table](spark, odd, output))
    assert {row[-1] for row in merged_rows} == {"inserted", "updated", "unchanged"}
    stored_rows = read_stored_rows(output, table)
    assert stored_rows == [row[:-1] for row in merged_rows]

    merged_dir = write_tables(
        tmp_path / "merged", **EDGE_CASE_TABLES | {table: stored_rows}
    )
    assert sorted_rows(MERGES[table](spark, merged_dir, output)) == [
        (*r, "unchanged") for r in stored_rows
    ]
    assert read_stored_rows(output, table) == stored_rows


def test_append_output_is_readable_by_reports(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        feed_lines=make_feed_rows(
            [
                make_feed_line(quantities="2"),
                make_feed_line(name="Bo Ro", quantities="4"),
            ]
        ),
        dim_country=[(1, "Arden", 1)],
        dim_category=[(1, "Drinks", "")],
        **BASE_TABLES,
    )
    output = str(tmp_path / "out")
    for _ in range(2):
        appended_df = jobs.append_feed(spark, input_dir, output)
    assert sorted_rows(appended_df.select("order_id", "customer_id")) == [
        (2, 3),
        (3, 4),
    ]
    totals = rows_of(reports.sales_by_customer(spark, output))
    assert totals == [("Bo Ro", 10.0), ("Ann Lee", 5.0), ("Ann Lee", 2.5)]


def test_append_loads_each_full_feed_once_without_rewriting_files(spark, tmp_path):
    parent_tables = {"dim_region": [(7, "North")], "dim_country": [(1, "Arden", 7)]}
    existing_tables = (
        BASE_TABLES | parent_tables | {"dim_category": [(1, "Drinks", "Old")]}
    )
    lines = [
        make_feed_line(),
        make_feed_line(name="Bo Ro", country="Brill", region="South"),
        make_feed_line(product_names="Jam", categories="Food", descriptions="Sweet"),
    ]
    first_dir = write_tables(
        tmp_path / "first", feed_lines=make_feed_rows(lines), **existing_tables
    )
    second_dir = write_tables(
        tmp_path / "second", feed_lines=make_feed_rows(lines[1:2])
    )
    output = str(tmp_path / "out")
    orders_dir = tmp_path / "out" / "order_detail.parquet"
    assert jobs.append_feed(spark, first_dir, output).count() == 3
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in orders_dir.glob("part-*")
    }
    for input_dir in (second_dir, first_dir):
        jobs.append_feed(spark, input_dir, output)

    ids = [row[:3] for row in read_stored_rows(output, "order_detail")]
    assert ids == [(1, 1, 1), (2, 3, 1), (3, 4, 1), (4, 3, 2), (5, 4, 1)]
    assert read_stored_rows(output, "dim_region") == [(7, "North"), (8, "South")]
    assert read_stored_rows(output, "dim_country") == [(1, "Arden", 7), (2, "Brill", 8)]
    assert read_stored_rows(output, "dim_category") == [
        (1, "Drinks", "Old"),
        (2, "Food", "Sweet"),
    ]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_append_interrupted_before_commit_marker_completes_on_retry(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(
        tmp_path, feed_lines=make_feed_rows([make_feed_line()]), **BASE_TABLES
    )
    original_move = files.move
    output = str(tmp_path / "out")

    def fail_on_commit_marker(session, source, target):
        if "_APPENDED" in source:
            raise OSError("stopped")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", fail_on_commit_marker)
        jobs.append_feed(spark, input_dir, output)
    assert jobs.append_feed(spark, input_dir, output).count() == 1
    assert [row[0] for row in read_stored_rows(output, "order_detail")] == [1, 2]


def test_deduplicated_feed_loads_without_resent_orders(spark, tmp_path):
    line = make_feed_line(
        product_names="Tea;Tea", quantities="2;3", order_dates="20240105;20240106"
    )
    feed_rows = make_feed_rows([line, "", f" {line}\r"], ["", line.upper(), line])
    input_dir = write_tables(tmp_path / "in", feed_lines=feed_rows)
    deduped_dir = str(tmp_path / "cleaned")
    resent_rows = sorted_rows(quality.feed_resent_lines(spark, input_dir, deduped_dir))
    assert resent_rows == [(4, 1, 2, 1, 2, 12.5), (8, 2, 2, 1, 2, 12.5)]
    assert read_stored_rows(deduped_dir, "feed_lines") == [
        row for row in feed_rows if row[0] not in (4, 8)
    ]
    assert jobs.normalize_feed(spark.newSession(), deduped_dir).count() == 4


def test_merge_refuses_to_overwrite_input(spark, tmp_path):
    input_dir = write_tables(tmp_path, **BASE_TABLES)
    with pytest.raises(ValueError, match="must differ"):
        jobs.upsert_order_lines(spark, input_dir, f"file:{input_dir}/")
    assert len(read_stored_rows(input_dir, "order_detail")) == 1


def test_upsert_applies_latest_valid_version(spark, tmp_path):
    inbox = [
        (9, "2025-04-01 08:00", 1, 1, 1, "2024-01-05", 2),
        (5, "2025-04-01 09:00", 1, 1, 1, "2024-01-05", 3),
        (4, "2025-04-01 09:00", 1, 1, 1, "2024-01-05", 4),
        (6, "2025-04-01 10:00", 1, 99, 1, "2024-01-05", 5),
        (7, "2025-04-01 11:00", 1, 1, 1, None, 6),
    ]
    merged_df = jobs.upsert_order_lines(
        spark, write_tables(tmp_path, order_inbox=inbox, **BASE_TABLES)
    )
    assert rows_of(merged_df) == [(1, 1, 1, date(2024, 1, 5), 3, "updated")]


def test_incremental_refresh_matches_full_recompute(spark, tmp_path, odd):
    output = str(tmp_path / "out")
    assert rows_of(jobs.refresh_quarterly_sales(spark, odd, output))
    assert not rows_of(jobs.refresh_quarterly_sales(spark, odd, output))

    upserted_rows = rows_of(jobs.upsert_order_lines(spark, odd).drop("action"))
    updated_dir = write_tables(
        tmp_path / "changed", **EDGE_CASE_TABLES | {"order_detail": upserted_rows}
    )
    recomputed_df = reports.customer_sales_by_quarter(spark, updated_dir)
    assert sorted_rows(read_quarterly_report(spark, output)) == sorted_rows(
        recomputed_df
    )


def test_refresh_removes_stale_rows_when_order_line_changes_group_twice(
    spark, tmp_path
):
    inbox = [
        (1, "2025-04-01 08:00", 1, 2, 1, "2024-04-05", 2),
        (2, "2025-04-02 08:00", 1, 3, 1, "2024-07-05", 3),
    ]
    output = str(tmp_path / "out")
    first_dir = write_tables(tmp_path / "earlier", order_inbox=inbox[:1], **BASE_TABLES)
    jobs.refresh_quarterly_sales(spark, first_dir, output)
    second_dir = write_tables(tmp_path / "later", order_inbox=inbox, **BASE_TABLES)
    changes_df = jobs.refresh_quarterly_sales(spark, second_dir, output)
    assert sorted_rows(changes_df) == [
        ("Q2", 2024, 2, 20.0, None),
        ("Q3", 2024, 3, None, 30.0),
    ]
    assert rows_of(read_quarterly_report(spark, output)) == [("Q3", 2024, 3, 30.0)]


def test_refresh_detects_new_order_lines_and_price_changes(spark, tmp_path):
    tables = BASE_TABLES | {
        "order_inbox": [(1, "2025-04-01 08:00", 9, 2, 1, "2024-04-05", 2)]
    }
    new_line = {
        "order_detail": [*BASE_TABLES["order_detail"], (2, 1, 1, "2024-01-06", 4)]
    }
    new_price = {"dim_product": [(1, "Tea", "3", 1)]}
    for change, expected_totals in (
        ({}, [10, 20]),
        (new_line, [50, 20]),
        (new_price, [15, 6]),
    ):
        tables |= change
        jobs.refresh_quarterly_sales(
            spark, write_tables(tmp_path, **tables), str(tmp_path / "out")
        )
        report_rows = sorted_rows(read_quarterly_report(spark, str(tmp_path / "out")))
        assert [row[-1] for row in report_rows] == expected_totals


def test_incremental_refresh_scans_order_table_once(spark, tmp_path):
    inbox = [(1, "2025-04-01 08:00", 1, 2, 1, "2024-04-05", 2)]
    tables = BASE_TABLES | {
        "order_detail": add_row_ids([(1, 1, "2024-01-05", 1)] * 5000)
    }
    output = str(tmp_path / "out")
    jobs.refresh_quarterly_sales(spark, write_tables(tmp_path, **tables), output)
    with counting_rows_read(spark) as rows_read:
        input_dir = write_tables(tmp_path, order_inbox=inbox, **tables)
        assert jobs.refresh_quarterly_sales(spark, input_dir, output).count() == 2
    assert 5000 <= sum(rows_read) < 5100


def test_export_overwrites_previous_export_but_not_other_feeds(spark, tmp_path):
    data_dir = write_tables(tmp_path, **BASE_TABLES)
    for _ in range(2):
        jobs.export_feed(spark, data_dir, data_dir)
    assert (
        sum(path.read_text().count("Ann Lee") for path in tmp_path.glob("feed/part-*"))
        == 3
    )
    (tmp_path / "feed" / "original.tsv").write_text("header")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        jobs.export_feed(spark, data_dir, data_dir)


def test_export_splits_long_order_histories_into_consecutive_chunks(
    large_spark, tmp_path
):
    orders = add_row_ids((1, 99 if n == 2 else 1, "2024-01-05", n) for n in range(1, 9))
    input_dir = write_tables(tmp_path, **BASE_TABLES | {"order_detail": orders[::-1]})
    lines_df = extracts.feed_lines(
        open_tables(large_spark, input_dir), items_per_line=3
    )
    export_rows = rows_of(extracts.sort_for_export(lines_df))
    quantities = [(*row[:2], row[2].split("\t")[9]) for row in export_rows]
    assert quantities == [
        (1, 1, "1;3;4"),
        (2, 1, ""),
        (3, 1, ""),
        (1, 2, "5;6;7"),
        (1, 3, "8"),
    ]


def test_wide_table_overwrite_drops_stale_year_partitions(spark, tmp_path, odd):
    output = str(tmp_path / "out")
    jobs.sales_wide_table(spark, odd, output)
    wide_df = jobs.sales_wide_table(
        spark, write_tables(tmp_path / "shop", **BASE_TABLES), output
    )
    assert rows_of(wide_df.select("year", "name", "country_name", "total")) == [
        (2024, "Ann Lee", None, 10.0)
    ]
