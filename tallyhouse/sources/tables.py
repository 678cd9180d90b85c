"""Read and write Parquet tables stored at ``<folder>/<table name>.parquet``."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse import schema
from tallyhouse.schema import Table
from tallyhouse.sizing import settings

# A task writes up to this many partitions concurrently before falling back to a sort-based write.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": 16}


class SalesTables:
    """The six sales tables, each loaded lazily on first access.

    ``open_table`` loads a single table. Use :func:`open_tables` for a folder; for a catalog use
    ``SalesTables(lambda table: spark.table(f"sales.{table.name}"))``.
    """

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self._open = cache(open_table)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._open(table)

    @property
    def regions(self) -> DataFrame:
        return self[schema.REGION]

    @property
    def countries(self) -> DataFrame:
        return self[schema.COUNTRY]

    @property
    def customers(self) -> DataFrame:
        return self[schema.CUSTOMER]

    @property
    def categories(self) -> DataFrame:
        return self[schema.CATEGORY]

    @property
    def products(self) -> DataFrame:
        return self[schema.PRODUCT]

    @property
    def orders(self) -> DataFrame:
        return self[schema.ORDER_DETAIL]

    def register_views(self) -> None:
        """Register each of the six tables as a temporary view under its table name."""
        for table in schema.SALES_TABLES:
            self[table].createOrReplaceTempView(table.name)


def open_tables(spark: SparkSession, folder: str) -> SalesTables:
    """Return the sales tables stored in ``folder``."""
    return SalesTables(partial(read_table, spark, folder))


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a stored table using its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table.name))


def write_table(df: DataFrame, folder: str, table: Table) -> DataFrame:
    """Conform ``df`` to the declared schema, overwrite the table, and read it back."""
    typed_df = df.select(
        *(col(column).cast(dtype) for column, dtype in table.types.items())
    )
    return save(typed_df, folder, table.name)


def save(
    df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table ``name`` in ``folder`` with ``df``, and read it back."""
    path = table_path(folder, name)
    writer = df.write.option("partitionOverwriteMode", "static")
    with settings(df.sparkSession, _UNSORTED_WRITE if partition_by else {}):
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df
