"""Run multiple reports in one job and save each result."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyhouse import sales
from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.frames import union_all
from tallyhouse.reports import customers, geography, periods
from tallyhouse.sources.tables import SalesTables, save

logger = logging.getLogger(__name__)

Rollup = Callable[[SalesTables], DataFrame]


@dataclass(frozen=True)
class Report:
    """A report definition: its builder, the column summed in the summary, and its base rollup."""

    build: Callable[..., DataFrame]
    value_column: str
    rollup: Rollup | None = None
    for_one_customer: bool = False


def _by_quarter(tables: SalesTables) -> DataFrame:
    return sales.quarter_amounts(tables.orders, tables.products)


_rollup_by_customer = sales.customer_amounts

REPORTS = {
    report.build.__name__: report
    for report in (
        Report(customers.customer_order_lines, "total", for_one_customer=True),
        Report(customers.customer_total, "total", for_one_customer=True),
        Report(customers.sales_by_customer, "total", _rollup_by_customer),
        Report(geography.sales_by_region, "total", _rollup_by_customer),
        Report(geography.sales_by_country, "total", _rollup_by_customer),
        Report(geography.country_rank_in_region, "country_total", _rollup_by_customer),
        Report(geography.top_country_per_region, "country_total", _rollup_by_customer),
        Report(periods.customer_sales_by_quarter, "total", _by_quarter),
        Report(periods.top_customers_per_quarter, "total", _by_quarter),
        Report(periods.month_sales_rank, "total"),
        Report(customers.longest_order_gap, "max_days_without_order"),
    )
}


class ReportsFailed(RuntimeError):
    """One or more reports failed. The rest were saved and are listed in ``delivered``."""

    def __init__(self, failures: dict[str, Exception], delivered: list[str]):
        super().__init__(
            "; ".join(f"{key} failed: {error}" for key, error in failures.items())
        )
        self.failures = failures
        self.delivered = delivered


def run_reports(
    spark: SparkSession,
    tables: SalesTables,
    output: str,
    keys: Sequence[str] | None = None,
    customer_name: str | None = None,
) -> DataFrame:
    """Run the reports named by ``keys`` (default: all) and save each as a table in ``output``.

    Returns each saved report's ``row_count`` and ``value_sum``. An unknown key raises ``KeyError``
    before any report runs. A failed report does not stop the others; :class:`ReportsFailed`
    is raised after they have been saved.
    """
    selected_reports = _select_reports(keys or REPORTS)

    def run_report(key: str) -> DataFrame | Exception:
        report = selected_reports[key]
        args = [customer_name] if report.for_one_customer else []
        try:
            return save(report.build(tables, *args), output, key)
        except Exception as error:
            logger.exception("report %s failed", key)
            return error

    with _cache_shared_rollups(
        tables, [report.rollup for report in selected_reports.values()]
    ):
        results = dict(
            zip(selected_reports, map_concurrently(spark, run_report, selected_reports))
        )
    failures = {
        key: result for key, result in results.items() if isinstance(result, Exception)
    }
    if failures:
        raise ReportsFailed(failures, [key for key in results if key not in failures])
    return union_all(_summarize(key, report_df) for key, report_df in results.items())


def _select_reports(keys: Sequence[str]) -> dict[str, Report]:
    unknown_keys = [key for key in keys if key not in REPORTS]
    if unknown_keys:
        raise KeyError(
            f"unknown reports {unknown_keys}; choose from {', '.join(REPORTS)}"
        )
    return {key: REPORTS[key] for key in keys}


@contextmanager
def _cache_shared_rollups(
    tables: SalesTables, rollups: list[Rollup | None]
) -> Iterator[None]:
    """Cache rollups used by multiple reports; Spark reuses them by matching query plans."""
    shared_rollups = {
        rollup for rollup in rollups if rollup and rollups.count(rollup) > 1
    }
    cached_dfs = [rollup(tables).persist() for rollup in shared_rollups]
    try:
        yield
    finally:
        for df in cached_dfs:
            df.unpersist()


def _summarize(key: str, report_df: DataFrame) -> DataFrame:
    value = col(REPORTS[key].value_column).cast("decimal(38,2)")
    return report_df.select(
        lit(key).alias("report"),
        count("*").alias("row_count"),
        F.sum(value).cast("double").alias("value_sum"),
    )
