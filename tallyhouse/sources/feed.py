"""Read and write the sales feed: tab-separated UTF-8 text files, each with one header line.

The readers return *parsed lines*: one row per data line, with its position in the feed
(``line_id``, ``file_id``, ``line_no``), its ``field_count`` and the stripped :data:`FIELDS`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    raise_error,
    regexp_extract,
    split,
    when,
    xxhash64,
)

from tallyhouse.functions.text import strip
from tallyhouse.operators.frames import repartition_if_needed, with_expensive_columns
from tallyhouse.operators.ordering import Slices, row_in_partition
from tallyhouse.schema import FEED_LINES
from tallyhouse.sources import files
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.workspace import stage

# The fields of a line, in order. The last six are parallel semicolon-delimited lists.
CUSTOMER_FIELDS = ("name", "address", "city", "country", "region")
LIST_FIELDS = (
    "product_names",
    "categories",
    "descriptions",
    "unit_prices",
    "quantities",
    "order_dates",
)
FIELDS = CUSTOMER_FIELDS + LIST_FIELDS
FIELD_SEPARATOR = "\t"

_BLOCK = ["_path", "_block_start"]


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into field columns and add ``field_count``; missing fields are null.

    The line is stripped before splitting, so trailing empty fields are dropped and an empty first
    field shifts the others left. Quoting is not supported.
    """
    split_df = with_expensive_columns(
        lines, _fields=split(strip("line_text"), FIELD_SEPARATOR)
    )
    return split_df.select(
        *lines.columns,
        array_size("_fields").cast("long").alias("field_count"),
        *(
            strip(f"get(_fields, {index})").alias(name)
            for index, name in enumerate(FIELDS)
        ),
    )


def parse_lines(feed_lines: DataFrame) -> DataFrame:
    """Parse batch or streaming ``feed_lines`` rows, skipping headers and keeping ``line_text``."""
    return split_fields(feed_lines.filter(col("line_no") != 1))


def filter_lines_with_field(lines: DataFrame, field: str) -> DataFrame:
    """Keep the parsed lines that have enough fields to include ``field``."""
    return lines.filter(col("field_count") > FIELDS.index(field))


def open_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the ``feed_lines`` table in ``folder``."""
    return parse_lines(
        repartition_if_needed(read_table(spark, folder, FEED_LINES), "line_id")
    )


def stage_feed(
    spark: SparkSession, folder: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Stage the result of :func:`open_feed` for jobs that scan the lines repeatedly.

    Lines are parsed once and ``fields`` are materialized, so each scan reads only those it needs.
    """
    lines = open_feed(spark, folder)
    return stage(lines.select("line_id", "file_id", "line_no", "field_count", *fields))


def read_feed(
    spark: SparkSession, folder: str, id_pattern: str | None = None
) -> DataFrame:
    """Return staged lines from a folder's ``feed_lines`` table, falling back to its text files."""
    if files.exists(spark, table_path(folder, FEED_LINES.name)):
        return stage_feed(spark, folder)
    return read_feed_files(spark, folder, id_pattern)


def read_feed_files(
    spark: SparkSession, folder: str, id_pattern: str | None = None
) -> DataFrame:
    """Recursively read and parse the text files under ``folder``.

    Files are numbered from 1 in path order, unless ``id_pattern`` is given: a regular expression
    whose first capture group extracts the file id from the path.

    Large files are read as parallel blocks. Each line is staged with its row index in the block,
    and the per-block line counts then determine its position in the file and in the feed.
    """
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_block_start"),
        row_in_partition().alias("_row"),
    )
    lines = stage(split_fields(raw_df).drop("line_text"))
    numbered_df = lines.join(stage(_block_offsets(lines, id_pattern)), _BLOCK).select(
        (col("_row") + col("_feed_offset")).alias("line_id"),
        "file_id",
        (col("_row") + col("_file_offset")).alias("line_no"),
        "field_count",
        *FIELDS,
    )
    return numbered_df.filter(col("line_no") != 1)


def _block_offsets(lines: DataFrame, id_pattern: str | None) -> DataFrame:
    """Compute each block's file id and the offsets from ``_row`` to ``line_no`` and ``line_id``."""
    if id_pattern is None:
        file_id = col("running_files")
        sort_keys = _BLOCK
    else:
        id_error = raise_error(concat(lit("no file id in "), "_path"))
        file_id = coalesce(
            regexp_extract("_path", id_pattern, 1).try_cast("long"), id_error
        )
        sort_keys = [file_id, *_BLOCK]
    blocks = lines.groupBy(*_BLOCK).agg(
        count("*").alias("size"), F.max("_row").alias("last")
    )
    is_first_block = (col("_block_start") == 0).cast("long")
    cumulative_df = Slices.of_result(blocks, [], sort_keys).running_sums(
        size=col("size"), files=is_first_block
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("_path").orderBy("_block_start")
    )
    return cumulative_df.select(
        *_BLOCK,
        file_id.alias("file_id"),
        (last_line_no - col("last")).alias("_file_offset"),
        (col("running_size") - col("last")).alias("_feed_offset"),
    )


def feed_fingerprint(
    spark: SparkSession, folder: str, id_pattern: str | None = None
) -> str:
    """Return a hash that changes when feed files are added, removed, modified or reordered."""
    listing = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    digest = bit_xor(
        xxhash64("path", "length", "modificationTime", lit(id_pattern or ""))
    )
    return listing.select(F.hex(coalesce(digest, lit(0)))).first()[0]


def write_feed_files(lines: DataFrame, folder: str, replace: bool = False) -> None:
    """Write one text file per partition: a header followed by each ``line_text``.

    ``folder`` must not exist unless ``replace`` is set, to avoid overwriting a source feed.
    """
    header = when(row_in_partition() == 0, FIELD_SEPARATOR.join(FIELDS))
    text_df = lines.select(concat_ws("\n", header, "line_text"))
    writer = text_df.write.mode("overwrite" if replace else "error").option(
        "maxRecordsPerFile", 0
    )
    writer.text(folder, lineSep="\n")


def export_feed_files(lines: DataFrame, output: str) -> None:
    """Write feed files to ``<output>/feed``, overwriting it only if it is a previous export."""
    spark = lines.sparkSession
    folder = f"{output}/feed"
    marker = f"{output}/_FEED_IS_AN_EXPORT"
    if not files.exists(spark, folder):
        files.touch(spark, marker)
    has_only_part_files = set(files.list_names(spark, folder, "[!_]*")) <= set(
        files.list_names(spark, folder, "part-*")
    )
    write_feed_files(
        lines, folder, replace=has_only_part_files and files.exists(spark, marker)
    )
