"""Tests for the standard reports, using hand-calculated results, and for the report runner."""

from datetime import date

import pytest

from tallyhouse.reports import jobs
from tallyhouse.reports.runner import ReportsFailed
from tests.support import (
    add_row_ids,
    rows_of,
    sorted_rows,
    read_stored_rows,
    write_tables,
)


def write_sales_tables(data_dir, orders):
    """Write sales tables where customer n is in country n and the only product costs one cent."""
    return write_tables(
        data_dir,
        dim_region=[(1, "North")],
        dim_country=[(n, f"Land {n}", 1) for n in range(1, 9)],
        dim_customer=[
            (n, "Ann" if n < 3 else f"Bo{n}", "Lee", "", "", n) for n in range(1, 9)
        ],
        dim_product=[(1, "Tea", "0.01", 1)],
        order_detail=add_row_ids(
            (customer_id, 1, order_date, cents)
            for customer_id, order_date, cents in orders
        ),
    )


def test_only_month_ranking_rounds_before_summing(spark, tmp_path):
    input_dir = write_sales_tables(
        tmp_path, [(1, "2023-05-01", 50), (1, "2024-05-02", 50)]
    )
    assert rows_of(jobs.sales_by_country(spark, input_dir)) == [("Land 1", 1.0)]
    assert rows_of(jobs.month_sales_rank(spark, input_dir)) == [("May", 2.0, 1)]


def test_countries_rank_by_exact_totals_and_customers_by_rounded_totals(
    spark, tmp_path
):
    input_dir = write_sales_tables(
        tmp_path, [(1, "2024-05-01", 1010), (2, "2024-05-01", 1040)]
    )
    assert rows_of(jobs.country_rank_in_region(spark, input_dir)) == [
        ("North", "Land 2", 10.0, 1),
        ("North", "Land 1", 10.0, 2),
    ]
    assert rows_of(jobs.top_customers_per_quarter(spark, input_dir)) == [
        ("Q2", 2024, 1, 10.0, 1),
        ("Q2", 2024, 2, 10.0, 1),
    ]


def test_ranked_reports_keep_ties_and_top_customers_breaks_ties(spark, tmp_path):
    totals = [900, 900, 700, 600, 500, 500, 400]
    input_dir = write_sales_tables(
        tmp_path, [(n, "2024-05-01", cents) for n, cents in enumerate(totals, 1)]
    )
    top_customers_df = jobs.top_customers_per_quarter(spark, input_dir)
    assert [row[-1] for row in rows_of(top_customers_df)] == [1, 1, 3, 4, 5, 5]
    top_countries_df = jobs.top_country_per_region(spark, input_dir)
    assert [row[1] for row in rows_of(top_countries_df)] == ["Land 1", "Land 2"]
    assert rows_of(jobs.top_customers(spark, input_dir, k=1)) == [
        (1, 1, "Ann Lee", 9.0)
    ]


def test_longest_order_gap_handles_ties_single_and_same_day_orders(spark, tmp_path):
    tied_orders = [(1, f"2024-01-{day}", 1) for day in ("21", "01", "11", "11")]
    input_dir = write_sales_tables(
        tmp_path, tied_orders + [(2, "2024-01-01", 1)] + [(3, "2024-01-05", 1)] * 3
    )
    same_day_gap = (3, "Bo3", "Lee", "Land 3", date(2024, 1, 5), date(2024, 1, 5), 0.0)
    assert rows_of(jobs.longest_order_gap(spark, input_dir)) == [
        (1, "Ann", "Lee", "Land 1", date(2024, 1, 11), date(2024, 1, 1), 10.0),
        same_day_gap,
        same_day_gap,
    ]


def test_customer_name_resolves_to_highest_id(spark, tmp_path):
    input_dir = write_sales_tables(
        tmp_path, [(1, "2024-01-01", 100), (2, "2024-01-01", 250)]
    )
    assert rows_of(jobs.customer_total(spark, input_dir, "Ann Lee")) == [
        ("Ann Lee", 2.5)
    ]
    assert rows_of(jobs.customer_total(spark, input_dir, "Bo3 Lee")) == []
    for report in (jobs.customer_total, jobs.customer_order_lines):
        with pytest.raises(KeyError, match="ann lee"):
            report(spark, input_dir, "ann lee")


def test_quantities_near_int64_limit_do_not_overflow(spark, tmp_path):
    max_long = 2**63 - 1
    input_dir = write_sales_tables(
        tmp_path,
        [
            (1, "2024-01-01", cents)
            for cents in (max_long, max_long, 7, -max_long, -max_long)
        ],
    )
    assert rows_of(jobs.sales_by_region(spark, input_dir)) == [("North", 0.07)]


def test_runner_requires_exact_report_keys(spark, tmp_path, odd):
    with pytest.raises(KeyError, match="sales_by"):
        jobs.run_all_reports(
            spark, odd, str(tmp_path), keys=["sales_by_region", "sales_by"]
        )
    assert not list(tmp_path.iterdir())


def test_runner_writes_remaining_reports_when_one_fails(spark, tmp_path):
    input_dir = write_sales_tables(tmp_path, [(2, "2024-01-01", 250)])
    output = str(tmp_path / "out")
    keys = ["customer_total", "sales_by_region"]
    with pytest.raises(ReportsFailed, match="Nobody") as exc_info:
        jobs.run_all_reports(spark, input_dir, output, keys, name="Nobody")
    assert list(exc_info.value.failures) == ["customer_total"]
    assert exc_info.value.delivered == ["sales_by_region"]
    assert read_stored_rows(output, "sales_by_region") == [("North", 2.5)]

    summary_df = jobs.run_all_reports(spark, input_dir, output, keys, name="Bo3 Lee")
    assert sorted_rows(summary_df) == [
        ("customer_total", 0, None),
        ("sales_by_region", 1, 2.5),
    ]
