"""Audit stored tables for rows that distort reports or are excluded from reports and lookups."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyhouse import sales
from tallyhouse.functions.money import line_amount, to_cents
from tallyhouse.functions.text import name_key
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import quantile, compute_rank_counts
from tallyhouse.schema import COUNTRY, CUSTOMER, PRODUCT, REGION, Table
from tallyhouse.sizing import limit_task_size
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import stage

OUTLIER_FACTOR = 10


def shadowed_names(tables: SalesTables) -> DataFrame:
    """Return customers, products and countries whose name resolves to a row with a higher id."""

    def find_shadowed_rows(
        table: Table, name_col: Column, child_df: DataFrame
    ) -> DataFrame:
        names = tables[table].select(
            col(table.key).alias("shadowed_id"), name_col.alias("name")
        )
        name_stats = names.groupBy("name").agg(
            F.max("shadowed_id").alias("winning_id"), count("*").alias("namesakes")
        )
        duplicates = join_lookup(names, name_stats.filter(col("namesakes") > 1), "name")
        reference_counts = child_df.groupBy(col(table.key).alias("shadowed_id")).count()
        shadowed = duplicates.filter(col("shadowed_id") < col("winning_id"))
        return shadowed.join(reference_counts, "shadowed_id", "left").select(
            lit(table.name).alias("table_name"),
            "shadowed_id",
            "name",
            "winning_id",
            coalesce("count", lit(0)).alias("referring_rows"),
        )

    return union_all(
        [
            find_shadowed_rows(CUSTOMER, name_key(), tables.orders),
            find_shadowed_rows(PRODUCT, col("product_name"), tables.orders),
            find_shadowed_rows(COUNTRY, col("country_name"), tables.customers),
        ]
    )


def orphan_order_lines(tables: SalesTables) -> DataFrame:
    """Return order lines excluded from regional reports, labeled by their first missing parent."""
    reasons = {
        PRODUCT: "no_product",
        CUSTOMER: "no_customer",
        COUNTRY: "no_country",
        REGION: "no_region",
    }
    reason = coalesce(
        *(
            when(col(f"has_{parent.name}").isNull(), label)
            for parent, label in reasons.items()
        )
    )
    lines = sales.left_join_parents(
        tables.orders, tables, *reasons, columns=["product_unit_price"]
    )
    total = to_cents(line_amount()).alias("total")
    validated = lines.select(
        "order_id", "customer_id", "product_id", reason.alias("reason"), total
    )
    return validated.filter(col("reason").isNotNull())


def repeated_order_lines(orders: DataFrame) -> DataFrame:
    """Return groups of duplicate order lines that differ only in ``order_id``."""
    groups = orders.groupBy(
        "customer_id", "product_id", "order_date", "quantity_ordered"
    ).agg(
        count("*").alias("line_count"),
        F.min("order_id").alias("first_order_id"),
        F.max("order_id").alias("last_order_id"),
    )
    # The grouping key is nearly unique, so each task's hash table holds its entire input.
    with limit_task_size(orders):
        return stage(groups.filter(col("line_count") > 1))


def quantity_outliers(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return purchases whose quantity exceeds ``factor`` times the product's exact median."""
    purchases = sales.filter_purchases(orders)
    medians = (
        compute_rank_counts(purchases, ["product_id"], "quantity_ordered")
        .groupBy("product_id")
        .agg(quantile("quantity_ordered", Fraction(1, 2)).alias("median_quantity"))
    )
    threshold = col("median_quantity").cast("decimal(20,0)") * factor
    outliers = purchases.join(stage(medians), "product_id").filter(
        col("quantity_ordered") > threshold
    )
    return outliers.select(
        "order_id", "product_id", "quantity_ordered", "median_quantity"
    )
