"""Tests for table overwrites, keyed and quarantine tables, databases and the shared directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse import schema, workspace
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.plans import jobs as plans
from tallyhouse.quality import jobs as quality
from tallyhouse.sources import files
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import save
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    counting_rows_read,
    rows_of,
    sorted_rows,
    read_stored_rows,
)


def test_keyed_table_applies_each_version_once(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], max_parts=3
    )

    def commit(version, *rows):
        table.commit(
            version, create_dataframe(spark, rows, table.ddl), deleted="value IS NULL"
        )

    assert rows_of(table.read()) == []
    commit(0, (1, 10), (2, 20), (9, None))
    commit(1, (2, None), (3, 30))
    commit(2, (3, 31), (7, 70))
    (tmp_path / "versions-2-2" / "_COMPLETE").unlink()
    assert sorted_rows(table.read()) == [(1, 10), (3, 30)]

    commit(2, (3, 32))
    for _ in range(2):
        commit(3, (1, None), (2, 21))
    assert f"{tmp_path}/versions-2-2" in table.superseded()
    assert sorted_rows(table.read()) == [(2, 21), (3, 32)]
    assert rows_of(table.read(before=3, matching=spark.range(2, 4))) == [(3, 32)]
    with pytest.raises(ValueError, match="at version 3"):
        commit(1, (5, 50))


def test_small_batches_avoid_full_scan_and_rewrite_of_keyed_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], max_parts=3
    )
    table.commit(0, spark.range(1_000_000).selectExpr("id", "xxhash64(id) AS value"))
    (untracked_dir := tmp_path / "versions-1-99").mkdir()
    for version in range(1, 9):
        batch_df = create_dataframe(
            spark, [(500_000, version), (version, None)], table.ddl
        )
        table.commit(version, batch_df, deleted="value IS NULL")
    with counting_rows_read(spark) as rows_read:
        lookup_keys_df = create_dataframe(spark, [(1,), (500_000,)], "id bigint")
        assert rows_of(table.read(matching=lookup_keys_df)) == [(500_000, 8)]
    assert 0 < sum(rows_read) < 50_000
    assert (tmp_path / "versions-0-0").exists() and untracked_dir.exists()
    assert not (tmp_path / "versions-1-1").exists()


def test_quarantine_tables_match_job_results(spark, tmp_path, odd):
    rejected_lines_df = quality.feed_rejected_lines(spark, odd, str(tmp_path))
    assert read_stored_rows(tmp_path, "rejected_lines") == sorted_rows(
        rejected_lines_df
    )
    assert len({row[3] for row in rows_of(rejected_lines_df)}) == 5
    rejected_items_df = quality.feed_rejected_items(spark, odd, str(tmp_path))
    assert read_stored_rows(tmp_path, "rejected_items") == sorted_rows(
        rejected_items_df
    )
    assert len({row[-1] for row in rows_of(rejected_items_df)}) == 4


def test_every_message_is_stored_once_as_accepted_or_quarantined(spark, tmp_path, odd):
    validation_rows = sorted_rows(
        quality.validate_order_inbox(spark, odd, str(tmp_path))
    )
    assert sum(row[2] for row in validation_rows) == len(
        EDGE_CASE_TABLES["order_inbox"]
    )
    accepted = [
        (row[0], "accepted") for row in read_stored_rows(tmp_path, "accepted_messages")
    ]
    quarantined = [
        (row[0], row[-1]) for row in read_stored_rows(tmp_path, "quarantined_messages")
    ]
    assert sorted(accepted + quarantined) == [
        (row[0], row[-1]) for row in validation_rows
    ]
    assert len({reason for _, reason in quarantined}) == 3


def test_temporary_scratch_removes_only_directories_staged_in_context(spark, tmp_path):
    outer_df = workspace.stage(spark.range(1))
    with workspace.temporary_scratch(spark):
        inner_df = workspace.stage(spark.range(1))
        saved_df = save(inner_df, workspace.output_folder(spark, str(tmp_path)), "kept")
    assert not files.exists(spark, inner_df.inputFiles()[0])
    assert rows_of(outer_df) == rows_of(saved_df) == [(0,)]


def test_load_cleans_up_staged_feed(spark, odd, tmp_path):
    staged_before = files.list_names(spark, workspace.shared_folder(spark), "stage-*")
    assert rows_of(plans.feed_to_country_ranking(spark, odd, str(tmp_path)))
    assert (
        files.list_names(spark, workspace.shared_folder(spark), "stage-*")
        == staged_before
    )


def make_session(master, configured_dir=None):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = configured_dir
    return session


def test_shared_folder_prefers_configured_path_over_temp_directory():
    configured_session = make_session("local[2]", "hdfs:///shared")
    default_session = make_session("local[2]")
    workspace.shared_folder(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    workspace.shared_folder(default_session)
    assert Path(*default_session.sparkContext.setCheckpointDir.call_args.args).is_dir()
