"""Tests for shuffle volume and per-task data size."""

import re
from contextlib import ExitStack

import pytest

from tallyhouse import sizing
from tallyhouse.analytics import check_sql as analytics_sql
from tallyhouse.analytics import jobs as analytics
from tallyhouse.analytics.baskets import compute_product_pagerank
from tallyhouse.explore import check_sql as explore_sql
from tallyhouse.explore.lines import located_lines
from tallyhouse.operators import ordering, pagerank
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.plans import check_sql as plan_sql
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import check_sql as quality_sql
from tallyhouse.quality import jobs as quality
from tallyhouse.sources.feed import FIELDS
from tallyhouse.sources.tables import open_tables
from tests.support import (
    assert_matches_sql,
    add_row_ids,
    recording_stages,
    session_with,
    write_tables,
)

LINES, CUSTOMERS, PRODUCTS = 60_000, 2_000, 1_500


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write skewed test data: customer 1 has 20% of order lines; customer and product 0 don't exist."""
    orders = add_row_ids(
        (n % 1999 if n % 5 else 1, n * n % 1499, f"{2021 + n % 4}-01-05", n % 7)
        for n in range(LINES)
    )
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        dim_region=[(1, "North")],
        dim_country=[(1, "Arden", 1), (2, "Brill", 9)],
        dim_category=[(1, "Drinks", "Hot; cold")],
        dim_customer=add_row_ids(
            (f"Ann{n}", f"Lee{n}", f"{n} Quay", f"Oakton {n}", n % 3)
            for n in range(CUSTOMERS)
        ),
        dim_product=add_row_ids(
            (f"Tea {n}", f"{n}.25", n % 2) for n in range(PRODUCTS)
        ),
        order_detail=orders + [(-order_id, *line) for order_id, *line in orders[:50]],
        order_inbox=add_row_ids(
            ("2025-04-01 08:00", n * 21, 2, 1, "2024-01-05", n) for n in range(1, 3_001)
        ),
    )


@pytest.fixture(scope="module")
def grown_spark(spark):
    """Return a session whose auto-broadcast threshold is below the customer and product table sizes."""
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"})


@pytest.fixture
def crowded_spark(spark, monkeypatch):
    """Return a session with far too few shuffle partitions for the order lines in `shop`."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", LINES // 20)
    monkeypatch.setattr(sizing, "COMPRESSED_BYTES_PER_TASK", 32 << 10)
    partition_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return session_with(spark, partition_conf)


def max_mean_rows_per_task(stages):
    """Return the highest per-stage mean of shuffle records read per task."""
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def rows_shuffled(stages):
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_restores_session_config_after_error(spark):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "1GB"})
    original_conf = session.conf.getAll
    with pytest.raises(KeyError), sizing.limit_task_size(
        session.range(20 * sizing.ROWS_PER_TASK)
    ):
        assert session.conf.get("spark.sql.shuffle.partitions") == "20"
        raise KeyError
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("earlier", [None, "2"])
def test_config_override_lasts_until_all_overlapping_writes_finish(spark, earlier):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    session = session_with(spark, {key: earlier} if earlier else {})
    with ExitStack() as first_write:
        first_write.enter_context(sizing.settings(session, {key: 16}))
        with sizing.settings(session, {key: 16}):
            first_write.close()
            assert session.conf.get(key) == "16"
    assert session.conf.get(key, None) == earlier


def test_broadcast_check_uses_uncompressed_string_size(grown_spark, large_spark):
    assert sizing.fits_broadcast(
        create_dataframe(grown_spark, [("a",), (None,)], "name string")
    )
    assert not sizing.fits_broadcast(
        create_dataframe(grown_spark, [("a" * 300_000,)], "name string")
    )
    assert not sizing.fits_broadcast(
        create_dataframe(large_spark, [("a",)], "name string")
    )


def test_export_shuffles_typical_order_lines_once(grown_spark, shop):
    with recording_stages(grown_spark) as stages:
        assert_matches_sql(
            plans.export_feed(grown_spark, shop), shop, plan_sql.EXPORTED_FEED
        )
    assert rows_shuffled(stages) < 1.4 * LINES


def test_exported_files_are_sorted_and_have_headers(large_spark, shop, tmp_path):
    lines = plans.export_feed(large_spark, shop, str(tmp_path)).collect()
    files = [
        path.read_text().splitlines() for path in sorted(tmp_path.glob("feed/part-*"))
    ]
    assert len(files) > 1 and all(file[:1] == ["\t".join(FIELDS)] for file in files)
    lines.sort(key=lambda line: (line.piece > 1, line.customer_id, line.piece))
    assert [text for file in files for text in file[1:]] == [
        line.line_text for line in lines
    ]


def test_large_upsert_does_not_shuffle_unaffected_rows(large_spark, shop):
    with recording_stages(large_spark) as stages:
        merged_df = plans.upsert_order_lines(large_spark, shop)
        assert_matches_sql(merged_df, shop, plan_sql.UPSERTED_ORDER_LINES)
    assert rows_shuffled(stages) < LINES


def test_wide_table_write_avoids_sorts_and_extra_shuffles(grown_spark, shop):
    with recording_stages(grown_spark) as stages:
        assert_matches_sql(
            plans.sales_wide_table(grown_spark, shop), shop, plan_sql.WIDE_TABLE
        )
    # Allow one shuffle to repartition the single input file across the cores.
    assert rows_shuffled(stages) < 1.1 * LINES
    assert (
        max(stage.peakExecutionMemory() / stage.numTasks() for stage in stages)
        < 12 << 20
    )


@pytest.mark.parametrize("memory", [1_000, 1_000_000])
def test_joins_large_dimensions_without_sorting(
    grown_spark, shop, memory, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "broadcast_memory", lambda spark: memory)
    lines_df = located_lines(grown_spark, shop)
    assert_matches_sql(lines_df, shop, explore_sql.LOCATED_LINES)
    lines_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert ("ShuffledHashJoin" in plan) == (memory == 1_000)


def test_duplicate_detection_limits_rows_per_task(crowded_spark, shop):
    with recording_stages(crowded_spark) as stages:
        duplicates_df = quality.find_duplicate_order_lines(crowded_spark, shop)
        assert_matches_sql(duplicates_df, shop, quality_sql.REPEATED_ORDER_LINES)
    assert max_mean_rows_per_task(stages) < LINES / 8


def test_product_pagerank_limits_rows_per_task(crowded_spark, shop, monkeypatch):
    monkeypatch.setattr(pagerank, "ROUTES_PER_TASK", LINES // 20)
    with recording_stages(crowded_spark) as stages:
        scores = compute_product_pagerank(
            open_tables(crowded_spark, shop).orders, iterations=1
        ).collect()
    assert sum(row.score for row in scores) == pytest.approx(1)
    assert max_mean_rows_per_task(stages) < LINES / 6


def test_cube_does_not_shuffle_per_customer_subtotals(grown_spark, shop):
    with recording_stages(grown_spark) as stages:
        assert_matches_sql(
            analytics.sales_cube(grown_spark, shop), shop, analytics_sql.SALES_CUBE
        )
    # The dataset has two product category IDs and four years of order lines.
    max_groups = CUSTOMERS * 2 * 4
    assert max(stage.shuffleWriteRecords() for stage in stages) <= max_groups
    assert rows_shuffled(stages) < 2 * max_groups + 2 * CUSTOMERS
