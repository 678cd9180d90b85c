"""Storage for intermediate results that survives executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

# Scratch directories created in the innermost temporary_scratch block, each with a unique name.
_scratch_folders: ContextVar[list[str]] = ContextVar("own_folders")
_ship_library_lock = Lock()
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def runs_locally(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory. On a cluster the setting is required,
    because executors cannot access each other's local disks.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not runs_locally(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path in shared storage."""
    path = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, leaving those of other threads intact.

    DataFrames built in the block must be written out before it exits.
    """
    created_dirs: list[str] = []
    token = _scratch_folders.set(created_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in created_dirs:
            files.remove(spark, path)


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch directory path."""
    return output or scratch_folder(spark, "output")


def separate_output_folder(
    spark: SparkSession, input_dir: str, output: str | None
) -> str:
    """Like :func:`output_folder`, but reject ``input_dir``: overwriting it would break reruns."""
    if output and files.same_location(spark, input_dir, output):
        raise ValueError(
            f"the output folder must differ from the input folder {input_dir}"
        )
    return output_folder(spark, output)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating lineage and preserving partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` as a scratch table, using the session's compression codec by default.

    Unlike a checkpoint, a table supports column pruning and has accurate size statistics,
    so Spark broadcasts it in joins only when it is small.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, "stage"), compression)


def stage_and_release(rows: DataFrame) -> DataFrame:
    """Like :func:`stage`, but delete the shuffle files of ``rows`` once the table is written.

    Spark otherwise keeps them until garbage collection runs, so large shuffles from successive
    steps would accumulate on the executors' disks.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return stage(rows.select("*"))


def stage_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Like :func:`stage_and_release`, but also delete scratch tables created by ``build_df``."""
    path = scratch_folder(spark, "stage")
    with temporary_scratch(spark):
        rows = build_df()
        with _enable_shuffle_cleanup(spark):
            return _materialize(rows.select("*"), path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without installing it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    zip_name = f"/{package_dir.name}-code.zip"
    with _ship_library_lock:
        # A package loaded from an archive was already distributed with the application.
        if not package_dir.is_dir() or any(
            file.endswith(zip_name) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        files.write_bytes(spark, shared_folder(spark) + zip_name, buffer.getvalue())
        sc.addPyFile(shared_folder(spark) + zip_name)


def _materialize(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make queries planned in the block delete their shuffle files on completion."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")
