"""Tune task sizes and broadcasts to the data volume. This tuning does not affect results."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

from tallyhouse.workspace import runs_locally, shuffle_partitions

ROWS_PER_TASK = 500_000
COMPRESSED_BYTES_PER_TASK = 8 << 20
# Building a broadcast keeps several copies in memory, and a plan can have multiple broadcasts.
_BROADCASTS_PER_HEAP = 16
# Caps broadcasts at a multiple of Spark's threshold, so lowering or disabling it still applies.
_THRESHOLDS_PER_BROADCAST = 32
# Maps (session, config key) to its active overrides, newest first, followed by the original value.
_setting_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_settings_lock = Lock()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit.

    Threads share a session's settings, so when contexts overlap, the original value is restored
    only after the last one exits. A write planned under a setting can fail if it is reverted.
    """
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_override_setting(spark, key, str(value)))
        yield


def limit_task_size(
    rows: DataFrame, min_partitions: int = 1
) -> AbstractContextManager[None]:
    """Return a context manager that caps task size by scaling the task count with ``rows``.

    Spark sizes tasks by compressed bytes, but narrow numeric rows take about 20 times that space
    in a sort or hash table. This triggers a count, so ``rows`` should be materialized.
    """
    spark = rows.sparkSession
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    overrides = {
        key: min(_parse_bytes(spark.conf.get(key)), COMPRESSED_BYTES_PER_TASK)
        for key in size_keys
    }
    num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    overrides["spark.sql.shuffle.partitions"] = max(
        num_tasks, min_partitions, shuffle_partitions(spark)
    )
    return settings(spark, overrides)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``; for a stored table, its compressed size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within Spark's auto-broadcast join threshold."""
    return estimate_size_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def broadcast_memory(spark: SparkSession) -> int:
    """Return the memory budget in bytes for one broadcast on the driver and each executor."""
    conf = spark.sparkContext.getConf()
    roles = ["driver"] if runs_locally(spark) else ["driver", "executor"]
    heap_sizes = (
        _parse_bytes(conf.get(f"spark.{role}.memory", "1g"), default_unit="m")
        for role in roles
    )
    return min(heap_sizes) // _BROADCASTS_PER_HEAP


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether a stored table of numbers and strings fits in :func:`broadcast_memory`."""
    spark = df.sparkSession
    limit = min(
        broadcast_memory(spark), _THRESHOLDS_PER_BROADCAST * _broadcast_threshold(spark)
    )
    if estimate_size_bytes(df) > limit:
        return False
    string_sizes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    row_bytes = sum(string_sizes, lit(8 * (len(df.columns) + 3)))
    return (df.select(F.sum(row_bytes)).first()[0] or 0) <= limit


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _settings_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        value_stack = _setting_overrides.setdefault((spark, key), [previous_value])
        value_stack.insert(0, value)
    try:
        yield
    finally:
        with _settings_lock:
            value_stack.remove(value)
            if len(value_stack) == 1:
                del _setting_overrides[spark, key]
            if value_stack[0] is None:
                spark.conf.unset(key)
            elif value_stack[0] != value:
                spark.conf.set(key, value_stack[0])


def _broadcast_threshold(spark: SparkSession) -> int:
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _parse_bytes(size: str, default_unit: str = "b") -> int:
    """Parse a size string such as ``64m`` into a number of bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([bkmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)
