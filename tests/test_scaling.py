"""Tests for the physical plan properties that jobs rely on with large tables and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id

from tallyhouse.analytics import customer_value
from tallyhouse.operators.itemsets import LARGE_BASKET_THRESHOLD, distribute_prefixes
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import Slices, number_rows
from tallyhouse.operators.ranges import explode_range
from tallyhouse.plans import extracts, inbox
from tallyhouse.plans import jobs as plans
from tallyhouse.reports import customers, geography
from tallyhouse.reports import jobs as reports
from tallyhouse.reports.runner import REPORTS
from tallyhouse.schema import ORDER_DETAIL, ORDER_INBOX
from tallyhouse.sources.tables import SalesTables, open_tables, read_table
from tests.support import LARGE_DATA_SETTINGS, rows_of, session_with

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return order lines where one customer and one product each account for half of the rows."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    ids_df = session_with(spark, LARGE_DATA_SETTINGS | skew_conf).range(
        0, ROW_COUNT, 1, 8
    )
    return ids_df.selectExpr(
        "id AS order_id",
        "if(id % 2 = 0, 1, pmod(xxhash64(id), 900)) AS customer_id",
        "if(id % 4 < 2, 1, pmod(xxhash64(id), 599)) AS product_id",
        "DATE '2024-01-01' AS order_date",
        "xxhash64(id) % 1000 AS quantity_ordered",
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, run=False):
        if run:
            df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def with_orders(orders_df, input_dir):
    stored_tables = open_tables(orders_df.sparkSession, input_dir)
    return SalesTables(
        lambda table: orders_df if table is ORDER_DETAIL else stored_tables[table]
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_lookup_against_aggregate_uses_skew_join(skewed, plan_of):
    latest_df = skewed.groupBy("customer_id").agg(F.max("order_id").alias("latest"))
    assert "skew=true" not in plan_of(skewed.join(latest_df, "customer_id"), run=True)
    assert "skew=true" in plan_of(
        join_lookup(skewed, latest_df, "customer_id"), run=True
    )


def test_report_uses_skew_join_when_broadcast_is_disabled(skewed, sample, plan_of):
    plan = plan_of(geography.sales_by_region(with_orders(skewed, sample)), run=True)
    assert "skew=true" in plan and "Broadcast" not in plan


def test_export_distributes_skewed_customer_across_partitions(skewed, sample):
    lines_df = extracts.feed_lines(with_orders(skewed, sample), items_per_line=100)
    assert largest_task_share(lines_df) < 0.1


def test_gap_report_distributes_same_day_ties_across_partitions(skewed, sample):
    gaps_df = customers.longest_order_gap(with_orders(skewed, sample))
    assert largest_task_share(gaps_df) < 0.1


def test_ordering_operators_distribute_skewed_customer_across_partitions(skewed):
    keys = ["customer_id"]
    order_by = ["order_date", "order_id"]
    for result_df in (
        Slices.of_table(skewed, keys, order_by).running_sums(
            units=col("quantity_ordered")
        ),
        Slices.of_result(skewed, keys, order_by).with_previous(
            "product_id", "previous"
        ),
        number_rows(skewed, keys + order_by, "number"),
    ):
        assert largest_task_share(result_df) < 0.2


def test_slice_summary_pushes_down_filter_for_split_customers(spark, sample, plan_of):
    plan = plan_of(customer_value.build_customer_statements(open_tables(spark, sample)))
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(customer_id,", plan)


def test_slice_summary_is_skipped_without_large_groups(spark, sample, plan_of):
    slices = Slices.of_table(
        open_tables(spark, sample).orders, ["order_id"], ["order_date"]
    )
    plan = plan_of(slices.running_sums(units=col("quantity_ordered")))
    assert plan.count("order_detail.parquet") == 1


def test_long_range_is_distributed_across_partitions(spark):
    exploded_df = explode_range(
        spark.range(1), lit(1), lit(ROW_COUNT), "number", run_length=1_000
    )
    assert largest_task_share(exploded_df) < 0.2


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    baskets_df = spark.range(60, numPartitions=1).selectExpr(
        "sequence(1, 1000) AS rest"
    )
    prefixes_df = distribute_prefixes(baskets_df, "item", LARGE_BASKET_THRESHOLD**2)
    workload_df = prefixes_df.select(
        spark_partition_id().alias("task"), size("rest").alias("pairs")
    )
    pair_counts = [
        count for _, count in rows_of(workload_df.groupBy("task").sum("pairs"))
    ]
    assert sum(pair_counts) == 60 * 1000 * 999 // 2
    assert max(pair_counts) < 0.15 * sum(pair_counts)


def test_small_inbox_is_merged_once_without_shuffling_order_table(
    spark, sample, plan_of
):
    messages_df = read_table(spark, sample, ORDER_INBOX)
    merge = inbox.upsert_order_lines(messages_df, open_tables(spark, sample))
    assert "hashpartitioning" not in plan_of(merge.rows())
    result_plan = plan_of(plans.upsert_order_lines(spark, sample))
    assert "hashpartitioning" not in result_plan and sample not in result_plan


def test_number_rows_does_not_reread_input(large_spark, tmp_path):
    path = str(tmp_path / "input")
    large_spark.range(100, 200).write.parquet(path)
    numbered_df = number_rows(large_spark.read.parquet(path), ["id"], "number")
    large_spark.range(0).write.parquet(path, mode="overwrite")
    assert rows_of(numbered_df) == list(enumerate(range(100, 200), 1))


@pytest.mark.parametrize("key", REPORTS)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    large_spark, sample, plan_of, key
):
    plan = plan_of(REPORTS[key].build(open_tables(large_spark, sample)))
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_customer_id_filter_is_pushed_down_to_order_scan(spark, sample, plan_of):
    plan = plan_of(reports.customer_total(spark, sample))
    assert re.search(r"PushedFilters: .*EqualTo\(customer_id,", plan)
    assert (
        "struct<customer_id:bigint,product_id:bigint,quantity_ordered:bigint>" in plan
    )


def test_top_customers_per_quarter_applies_rank_limit_before_shuffle(
    spark, sample, plan_of
):
    plan = plan_of(reports.top_customers_per_quarter(spark, sample))
    assert re.search(r"rank\(.*\), 5, Partial", plan)


def test_wide_table_avoids_sort_merge_join_with_small_dimensions(
    spark, sample, plan_of
):
    assert "SortMergeJoin" not in plan_of(
        extracts.build_wide_table(open_tables(spark, sample))
    )
