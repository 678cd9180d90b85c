"""Diff two sets of sales tables by name to show the impact of replacing one with the other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from tallyhouse import sales
from tallyhouse.concurrency import map_concurrently
from tallyhouse.functions.money import to_cents
from tallyhouse.functions.text import name_key
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.frames import union_all
from tallyhouse.schema import CATEGORY, COUNTRY, CUSTOMER, PRODUCT, REGION, Table
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import stage

_KEY = ["table_name", "name"]


def compare_tables(old_tables: SalesTables, new_tables: SalesTables) -> DataFrame:
    """Return the old and new id and sales total for each name in the five dimension tables.

    ``status`` is ``added``, ``dropped``, ``same``, or ``changed`` if the name's highest-id rows
    differ in an attribute or in their parent's name. Totals cover all rows with that name.
    """
    old_df, new_df = map_concurrently(
        old_tables.orders.sparkSession, _summarize_by_name, (old_tables, new_tables)
    )
    joined_df = old_df.alias("old").join(new_df.alias("new"), _KEY, "full")
    status = (
        when(col("old.id").isNull(), "added")
        .when(col("new.id").isNull(), "dropped")
        .when(col("old.details") == col("new.details"), "same")
        .otherwise("changed")
    )
    return joined_df.select(
        *_KEY,
        *(col(f"{side}.id").alias(f"{side}_id") for side in ("old", "new")),
        status.alias("status"),
        *(to_cents(f"{side}.sales").alias(f"{side}_total") for side in ("old", "new")),
    )


def _summarize_by_name(tables: SalesTables) -> DataFrame:
    """Return the highest ``id``, its ``details`` and the unrounded ``sales`` per table and name."""
    id_cols = ["customer_id", "product_id"]
    grouped_sales = sales.price_order_lines(
        tables.orders, tables.products
    ).groupingSets([id_cols[:1], id_cols[1:]], *id_cols)
    totals_df = stage(grouped_sales.agg(F.sum("amount").alias("amount")))
    totals_by_table = {
        table: totals_df.select(table.key, "amount").dropna()
        for table in (CUSTOMER, PRODUCT)
    }
    for child, parent in ((CUSTOMER, COUNTRY), (COUNTRY, REGION), (PRODUCT, CATEGORY)):
        child_totals_df = totals_by_table[child].join(tables[child], child.key)
        totals_by_table[parent] = sales.sum_amounts(child_totals_df, parent.key)

    def summarize_dimension(
        table: Table, name_expr: Column, *detail_cols: str
    ) -> DataFrame:
        dimension_df = sales.left_join_parents(tables[table], tables, *table.parents)
        return dimension_df.join(totals_by_table[table], table.key, "left").select(
            lit(table.name).alias("table_name"),
            name_expr.alias("name"),
            col(table.key).alias("id"),
            array(
                *(col(detail_col).cast("string") for detail_col in detail_cols)
            ).alias("details"),
            "amount",
        )

    summary_df = union_all(
        [
            summarize_dimension(REGION, col("region_name")),
            summarize_dimension(COUNTRY, col("country_name"), "region_name"),
            summarize_dimension(
                CUSTOMER, name_key(), "address", "city", "country_name"
            ),
            summarize_dimension(
                CATEGORY, col("product_category"), "product_category_description"
            ),
            summarize_dimension(
                PRODUCT, col("product_name"), "product_unit_price", "product_category"
            ),
        ]
    )
    return last_per_key(summary_df, _KEY, ["id"], F.sum("amount").alias("sales"))
