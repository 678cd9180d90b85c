"""Process queued SQL requests independently of one another."""

import re
from itertools import islice
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StructType,
)

from tallyhouse.concurrency import map_concurrently
from tallyhouse.console.assistant import unwrap_sql
from tallyhouse.console.queries import QueryRefused, SqlConsole, summarize_error
from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.sources import files
from tallyhouse.sources.tables import save, table_path
from tallyhouse.workspace import scratch_folder

_MAX_REQUESTS_IN_MEMORY = 1_000
_OUTCOME_DDL = (
    "request_id bigint, sql_text string, status string, "
    "column_count bigint, row_count bigint, message string"
)
# SQLSTATE classes that indicate a query error: unsupported feature, cardinality violation, data
# exception, syntax or name error, program limit exceeded, and user-raised error.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "54", "P0")


class RequestsFailed(RuntimeError):
    """Possibly valid requests hit storage or cluster errors. All other requests were processed."""


class RequestOutcome(NamedTuple):
    """A request's outcome: ``ok``, ``blank``, or ``rejected``/``failed`` with an error message."""

    request_id: int
    sql_text: str
    status: str
    column_count: int | None = None
    row_count: int | None = None
    message: str | None = None


def process_requests(
    console: SqlConsole, requests_df: DataFrame, output: str
) -> DataFrame:
    """Run each ``sql_requests`` row and return one :class:`RequestOutcome` row per request.

    Model responses are unwrapped first; user-written SQL is used as is. The full result of each
    accepted query is saved under ``output`` as ``result_<request id>``, along with an ``outcomes``
    table. If a request no longer produces a result, its stale result table is emptied. If a request
    fails for a reason unrelated to its SQL, :class:`RequestsFailed` is raised after all other
    requests have been processed.

    Executor tasks cannot submit queries, so the requests are fetched to the driver in bounded
    batches. Query results are never collected.
    """
    spark = requests_df.sparkSession
    staging_path = scratch_folder(spark, "outcomes")
    pending_requests = requests_df.toLocalIterator()
    while True:
        batch = list(islice(pending_requests, _MAX_REQUESTS_IN_MEMORY))
        outcomes = map_concurrently(
            spark, lambda row: _process_request(console, row, output), batch
        )
        create_dataframe(spark, outcomes, _OUTCOME_DDL).write.parquet(
            staging_path, mode="append"
        )
        if len(batch) < _MAX_REQUESTS_IN_MEMORY:
            break
    outcomes_df = save(
        spark.read.schema(_OUTCOME_DDL).parquet(staging_path), output, "outcomes"
    )
    if (
        failure := outcomes_df.filter(col("status") == "failed")
        .orderBy("request_id")
        .first()
    ):
        raise RequestsFailed(f"request {failure.request_id} failed: {failure.message}")
    return outcomes_df


def _process_request(console: SqlConsole, request: Row, output: str) -> RequestOutcome:
    table_name = f"result_{request.request_id}"
    outcome = _execute_request(console, request, output, table_name)
    if outcome.status != "ok" and files.exists(
        console.session, table_path(output, table_name)
    ):
        save(
            create_dataframe(console.session, [], "no_result string"),
            output,
            table_name,
        )
    return outcome


def _execute_request(
    console: SqlConsole, request: Row, output: str, table_name: str
) -> RequestOutcome:
    sql = request.request_text or ""
    if request.origin == "model":
        sql = unwrap_sql(sql)
    if not sql.strip(WHITE_SPACE):
        return RequestOutcome(request.request_id, sql, "blank")
    try:
        df = save(_make_parquet_compatible(console.query(sql)), output, table_name)
        return RequestOutcome(
            request.request_id, sql, "ok", len(df.columns), df.count()
        )
    except QueryRefused as error:
        return RequestOutcome(
            request.request_id, sql, "rejected", message=summarize_error(error)
        )
    except (PySparkException, Py4JJavaError) as error:
        cause = getattr(error, "java_exception", error)
        status = "rejected" if _is_query_error(error) else "failed"
        return RequestOutcome(
            request.request_id, sql, status, message=summarize_error(cause)
        )


def _is_query_error(error: Exception) -> bool:
    """Return whether the error's trace has a query-error SQLSTATE and no file read failure."""
    trace = str(error)
    sql_states = re.findall(r"SQLSTATE: (\w{5})", trace)
    return "[FAILED_READ_FILE" not in trace and any(
        s.startswith(_QUERY_ERROR_SQLSTATE_CLASSES) for s in sql_states
    )


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Suffix duplicate column names and cast types that Parquet does not support to string."""
    names: list[str] = []
    for name in df.columns:
        while name.lower() in map(str.lower, names):
            name += "_"
        names.append(name)
    positional_df = df.toDF(*(f"c{index}" for index in range(len(names))))
    unsupported_cols = [
        field.name
        for field in positional_df.schema
        if not _is_parquet_compatible(field.dataType)
    ]
    return positional_df.withColumns(
        {name: col(name).cast("string") for name in unsupported_cols}
    ).toDF(*names)


def _is_parquet_compatible(dtype: DataType) -> bool:
    if isinstance(dtype, ArrayType):
        return _is_parquet_compatible(dtype.elementType)
    if isinstance(dtype, MapType):
        return _is_parquet_compatible(dtype.keyType) and _is_parquet_compatible(
            dtype.valueType
        )
    if isinstance(dtype, StructType):
        has_unique_fields = (
            0 < len(dtype) == len({name.lower() for name in dtype.names})
        )
        return has_unique_fields and all(
            _is_parquet_compatible(field.dataType) for field in dtype
        )
    return not isinstance(dtype, NullType | CalendarIntervalType)
