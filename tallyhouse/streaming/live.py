"""Shared live table components: the file source, checkpointing and micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.schema import Table
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import SalesTables

FILES_PER_BATCH = 1_000
# By default, Spark skips files over a week older than the newest one, such as copied backfills.
_MAX_FILE_AGE = "10000000d"


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of ``table``."""
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


class LiveTable(ABC):
    """A table in ``output``, maintained from a stream of ``source`` rows joined to ``tables``.

    The result is independent of arrival order, batch sizes and restarts. Late data is never
    dropped, so there are no watermarks.
    """

    source: Table
    ddl: str

    def __init__(self, spark: SparkSession, tables: SalesTables, output: str):
        self.spark = spark
        self.tables = tables
        self.output = output

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in ``output``.

        By default, the query processes all available data and stops. With an ``interval`` such as
        ``"1 minute"``, it keeps running on a processing-time trigger.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.sink(self.prepare(stream).writeStream).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.output}/checkpoint").start()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the source."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the query's output sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""


class KeyedLiveTable(LiveTable):
    """A live table whose rows are upserted by key.

    Each micro-batch writes only its changed rows, versioned by batch ID. A batch that Spark
    replays after a restart overwrites its own version, so writes are idempotent.
    """

    keys: tuple[str, ...]

    @property
    def current(self) -> KeyedTable:
        """The keyed table backing :meth:`read`."""
        return self.keyed("current", self.ddl, self.keys)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self.store)

    def read(self) -> DataFrame:
        return self.current.read()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, relying only on state from versions before ``batch_id``."""
        self.current.commit(batch_id, batch)

    def keyed(self, name: str, ddl: str, keys: tuple[str, ...]) -> KeyedTable:
        """Return the keyed table ``name`` under this live table's output directory."""
        return KeyedTable(self.spark, f"{self.output}/{name}", ddl, keys)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, overwriting the previous batch's staged data.

        The data is read back in the caller's session because a stateful stream's session disables
        adaptive query execution, and with it skew join handling.
        """
        path = f"{self.output}/batch"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)
