"""Tests for reading and writing feed text files. Malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.sources.feed import (
    FIELDS,
    feed_fingerprint,
    read_feed_files,
    write_feed_files,
)
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import make_feed_line, session_with, sorted_rows, write_feed


def expected_parsed_row(line_id, file_id, line_no, text):
    fields = [field.strip(WHITE_SPACE) for field in text.strip(WHITE_SPACE).split("\t")]
    return (line_id, file_id, line_no, len(fields), *(fields + [None] * 11)[:11])


@pytest.mark.parametrize("block_bytes", ["211", "5000", "128m"])
def test_line_positions_are_independent_of_input_splits(spark, tmp_path, block_bytes):
    lines = EDGE_CASE_TABLES["feed_lines"]
    session = session_with(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": "0",
        },
    )
    actual = read_feed_files(session, write_feed(tmp_path, lines))
    assert sorted_rows(actual) == [
        expected_parsed_row(*line) for line in lines if line[2] != 1
    ]


def test_skips_first_line_regardless_of_content(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(b"\nfirst\r\r\n\nno final break")
    (tmp_path / "b.tsv").write_text(
        "\N{ZERO WIDTH NO-BREAK SPACE}header\nheader\n", "utf-8"
    )
    (tmp_path / "c.tsv.gz").write_bytes(gzip.compress(b"header\npacked\n"))
    lines_df = read_feed_files(spark, str(tmp_path))
    assert sorted_rows(lines_df.select("file_id", "line_no", "name")) == [
        (1, 2, "first"),
        (1, 3, ""),
        (1, 4, "no final break"),
        (2, 2, "header"),
        (3, 2, "packed"),
    ]


def test_ids_in_file_names_determine_feed_order(spark, tmp_path):
    for file_id in (9, 10):
        (tmp_path / f"feed-{file_id}.tsv").write_text(f"header\nfrom {file_id}\n")
    lines_df = read_feed_files(spark, str(tmp_path), r"feed-(\d+)")
    actual = sorted_rows(lines_df.select("line_id", "file_id", "name"))
    assert actual == [(2, 9, "from 9"), (4, 10, "from 10")]
    with pytest.raises(Exception, match="no file id in"):
        read_feed_files(spark, str(tmp_path), r"batch-(\d+)")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("header\n")
    original_fingerprint = feed_fingerprint(spark, str(tmp_path))
    assert feed_fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "a.tsv").write_text("header\nmore\n")
    assert feed_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_writes_one_header_per_file_and_rejects_overwrite(spark, tmp_path):
    lines = [make_feed_line(name=f'#"{i}\\') for i in range(9)]
    lines_df = create_dataframe(spark, [(line,) for line in lines], "line_text string")
    write_feed_files(lines_df.repartition(3), str(tmp_path / "feed"))
    files = [
        path.read_text().splitlines() for path in (tmp_path / "feed").glob("part-*")
    ]
    assert [file[0] for file in files] == ["\t".join(FIELDS)] * 3
    assert sorted(line for file in files for line in file[1:]) == lines
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_feed_files(lines_df, str(tmp_path / "feed"))
