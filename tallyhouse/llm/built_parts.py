"""Build large Python objects in Spark tasks and persist them for tasks in later scans to load."""

import pickle
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tallyhouse.workspace import shared_folder, ship_library

# Objects are stored in chunks because Spark holds several copies of each row it writes.
_CHUNK_BYTES = 1 << 16
_CHUNK_DDL = "part bigint, start bigint, piece binary"


@dataclass
class BuiltPart[T]:
    """Handle to a persisted object. ``value`` is loaded on first access in a task, then cached."""

    part: int
    file_name: str

    @cached_property
    def value(self) -> T:
        chunks = pq.read_table(
            SparkFiles.get(self.file_name), filters=[("part", "=", self.part)]
        )
        return pickle.loads(b"".join(chunks.sort_by("start")["piece"].to_pylist()))


def build_parts[T](
    df: DataFrame, build_fn: Callable[[pa.Table], T]
) -> list[BuiltPart[T]]:
    """Apply ``build_fn`` to each ``part`` group, persist the results and return handles in order.

    Spark distributes the files to every executor, including any added later. They must therefore
    exist for the lifetime of the application and cannot be scratch tables.
    """
    spark = df.sparkSession
    ship_library(spark)

    def build_and_serialize(table: pa.Table) -> pa.Table:
        payload = pickle.dumps(build_fn(table), pickle.HIGHEST_PROTOCOL)
        offsets = list(range(0, len(payload), _CHUNK_BYTES))
        chunks = [payload[offset : offset + _CHUNK_BYTES] for offset in offsets]
        part_ids = pa.repeat(table["part"][0], len(offsets))
        return pa.table({"part": part_ids, "start": offsets, "piece": chunks})

    output_dir = f"{shared_folder(spark)}/built-{uuid.uuid4().hex}"
    chunks_df = df.groupBy("part").applyInArrow(build_and_serialize, _CHUNK_DDL)
    chunks_df.write.option("maxRecordsPerFile", 0).parquet(
        output_dir, compression="zstd"
    )
    files_df = (
        spark.read.schema(_CHUNK_DDL)
        .parquet(output_dir)
        .select("part", "_metadata.file_name")
    )
    parts = [BuiltPart(*row) for row in sorted(files_df.distinct().collect())]
    for file_name in {part.file_name for part in parts}:
        spark.sparkContext.addFile(f"{output_dir}/{file_name}")
    return parts
