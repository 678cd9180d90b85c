"""Summaries and previews of the stored tables, for exploring the data and writing SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.schema import SALES_TABLES, Table
from tallyhouse.sources.tables import SalesTables

PREVIEW_ROWS = 10


def summarize(tables: SalesTables) -> DataFrame:
    """Return one row per table with its columns and row count, ordered by table name."""

    def summarize_table(table: Table) -> DataFrame:
        df = tables[table]
        return df.select(
            lit(table.name).alias("table_name"),
            lit(", ".join(df.columns)).alias("column_names"),
            lit(len(df.columns)).cast("long").alias("column_count"),
            count("*").alias("row_count"),
        )

    return union_all(map(summarize_table, SALES_TABLES)).orderBy("table_name")


def preview(tables: SalesTables, table: Table, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows of a table, ordered by primary key."""
    return tables[table].orderBy(table.key).limit(n)


def preview_cells(tables: SalesTables, n: int = PREVIEW_ROWS) -> DataFrame:
    """Unpivot the previews of all six tables to one row per cell, with values cast to string."""

    def unpivot_preview(table: Table) -> DataFrame:
        wide_df = preview(tables, table, n).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            *(col(column).cast("string") for column in table.columns),
        )
        return wide_df.unpivot(
            ["table_name", "row_id"], table.columns, "column_name", "cell_text"
        )

    return union_all(map(unpivot_preview, SALES_TABLES))
