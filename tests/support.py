"""Helpers for building small test tables and comparing Spark results with expected rows."""

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schema

TABLES = {
    table.name: table
    for table in (
        *schema.SALES_TABLES,
        schema.FEED_LINES,
        schema.ORDER_INBOX,
        schema.SQL_REQUESTS,
    )
}

# Maps each Spark SQL type to its Arrow type and string parser.
_TYPES = {
    "bigint": (pa.int64(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    schema.PRICE_TYPE: (pa.decimal128(18, 4), Decimal),
}

# Disable partition coalescing and auto-broadcast joins so small tables behave like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: schema.Table, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to one Parquet file. Dates, timestamps and prices may be strings."""
    columns = {}
    for index, (column, data_type) in enumerate(table.types.items()):
        arrow_type, parse = _TYPES[data_type]
        values = [
            None if row[index] is None else parse(str(row[index])) for row in rows
        ]
        columns[column] = pa.array(values, arrow_type)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **rows: Sequence[tuple]) -> str:
    """Write all tables to ``folder``. Tables not provided are written empty."""
    assert rows.keys() <= TABLES.keys()
    for name, table in TABLES.items():
        write_rows(folder / f"{name}.parquet", table, rows.get(name, []))
    return str(folder)


def add_row_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential ID, starting at 1, to each row."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def make_feed_line(**overrides: str) -> str:
    """Build a feed line by applying ``overrides`` to a valid single-item order."""
    defaults = {
        "name": "Ann Lee",
        "address": "1 Mill Lane",
        "city": "Oakton",
        "country": "Arden",
        "region": "North",
        "product_names": "Tea",
        "categories": "Drinks",
        "descriptions": "Hot",
        "unit_prices": "2.5",
        "quantities": "1",
        "order_dates": "20240105",
    }
    assert overrides.keys() <= defaults.keys()
    return "\t".join((defaults | overrides).values())


def make_feed_rows(*files: Sequence[str]) -> list[tuple]:
    """Build ``feed_lines`` rows from each file's data lines, prepending a header per file."""
    return add_row_ids(
        (file_id, line_no, text)
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(
            [make_feed_line(name="Header Line", region="Header"), *lines], 1
        )
    )


def write_feed(folder: Path, lines: Sequence[tuple]) -> str:
    """Write ``feed_lines`` rows to one TSV file per file ID."""
    folder.mkdir(exist_ok=True)
    for file_id, rows in groupby(lines, lambda line: line[1]):
        text = "".join(f"{row[3]}\n" for row in rows)
        (folder / f"{file_id:03}.tsv").write_bytes(text.encode())
    return str(folder)


def rows_of(frame: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    table = frame.toArrow() if isinstance(frame, DataFrame) else frame
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(frame: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        rows_of(frame), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def read_stored_rows(folder: Path | str, table_name: str) -> list[tuple]:
    """Read a job's output table without Spark and return its sorted rows."""
    return sorted_rows(pq.read_table(f"{folder}/{table_name}.parquet"))


def run_duckdb(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    frame: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the schema, rows and optionally row order match the DuckDB result."""
    actual = frame.toArrow()
    expected = run_duckdb(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows, folder
    collect_rows = rows_of if ordered else sorted_rows
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert actual_row == expected_row or all(
            map(_cells_equal, actual_row, expected_row)
        ), folder


def _cells_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted


@contextmanager
def recording_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stage_metrics.extend(map(store.lastStageAttempt, stage_ids))


@contextmanager
def counting_rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage read from files."""
    counts = []
    with recording_stages(spark) as stages:
        yield counts
    counts.extend(stage.inputRecords() for stage in stages)


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a separate Spark session with ``settings`` applied."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
