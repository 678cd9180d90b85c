"""Incrementally refresh the stored quarterly customer report from the order inbox.

Each row stores the exact amount and line count twice: base values from the order table alone, and
current values with the inbox applied. A refresh sets the current values to the base values plus
the inbox's signed deltas, which makes it idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, struct, when, xxhash64

from tallyhouse import sales
from tallyhouse.functions.dates import quarter_start
from tallyhouse.functions.money import AMOUNT_TYPE, to_whole
from tallyhouse.operators.frames import union_all
from tallyhouse.plans.inbox import get_accepted_messages, get_latest_versions
from tallyhouse.reports.periods import format_quarterly_sales
from tallyhouse.schema import ORDER_DETAIL
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.tables import SalesTables
from tallyhouse.workspace import stage

_GROUP_KEYS = ["quarter_start", "customer_id"]
_SUM_COLUMNS = ["base_amount", "base_lines", "amount", "lines"]
_DDL = (
    f"quarter_start date, customer_id bigint, base_amount {AMOUNT_TYPE}, base_lines bigint, "
    f"amount {AMOUNT_TYPE}, lines bigint"
)


def read_quarterly_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the report that :func:`refresh_quarterly_sales` maintains in ``output``."""
    return format_quarterly_sales(
        _open_aggregate_table(spark, output).read().filter(col("lines") > 0)
    )


def refresh_quarterly_sales(
    inbox: DataFrame, tables: SalesTables, output: str
) -> DataFrame:
    """Apply the inbox to the report in ``output`` and return the changed rows.

    The inbox must contain all messages not yet merged into the order table. That table is scanned
    once, to fetch the replaced lines and compute its fingerprint. The report is fully rebuilt
    beforehand only on the first run or after order lines, prices or customers have changed.
    """
    report = _open_aggregate_table(inbox.sparkSession, output)
    messages = stage(get_accepted_messages(inbox, tables))
    replaced, fingerprint = _find_replaced_lines(messages, tables)
    if report.label() != fingerprint:
        sums = _compute_signed_sums(tables, (tables.orders, 1))
        base = sums.withColumns(
            {"base_amount": col("amount"), "base_lines": col("lines")}
        )
        report.commit(
            _get_next_version(report), base, label=fingerprint, replace_all=True
        )

    # Include the groups of superseded versions, since an earlier run may have applied them.
    deltas = _compute_signed_sums(
        tables, (replaced, -1), (get_latest_versions(messages), 1), (messages, 0)
    )
    updates = stage(_apply_deltas(stage(deltas), report))
    if not updates.isEmpty():
        delete_condition = "lines = 0 AND base_lines = 0"
        report.commit(
            _get_next_version(report),
            updates.select(*_GROUP_KEYS, *_SUM_COLUMNS),
            delete_condition,
            fingerprint,
        )
    changed_totals = updates.filter(~col("old_total").eqNullSafe(col("new_total")))
    return format_quarterly_sales(changed_totals, "old_total", "new_total").drop(
        "total"
    )


def _open_aggregate_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/customer_sales_by_quarter", _DDL, _GROUP_KEYS)


def _get_next_version(report: KeyedTable) -> int:
    return (report.latest_version() or 0) + 1


def _find_replaced_lines(
    messages: DataFrame, tables: SalesTables
) -> tuple[DataFrame, str]:
    """Return the order lines replaced by ``messages`` and a fingerprint of the report's sources."""
    line_struct = struct(*ORDER_DETAIL.columns)
    changed_ids = stage(
        messages.select("order_id", lit(True).alias("changed")).distinct()
    )
    # Unchanged lines share a null key, which partial aggregation reduces to one row per task.
    line_hashes = stage(
        tables.orders.join(changed_ids, "order_id", "left")
        .groupBy(when(col("changed"), line_struct).alias("line"))
        .agg(bit_xor(xxhash64(line_struct)).alias("hash"))
    )
    hashes = (
        line_hashes.select("hash")
        .union(tables.products.select(xxhash64("product_id", "product_unit_price")))
        .union(tables.customers.select(xxhash64("customer_id")))
    )
    fingerprint = hashes.select(F.hex(coalesce(bit_xor("hash"), lit(0)))).first()[0]
    return line_hashes.filter(col("line").isNotNull()).select("line.*"), fingerprint


def _compute_signed_sums(
    tables: SalesTables, *signed_inputs: tuple[DataFrame, int]
) -> DataFrame:
    """Sum ``amount`` and ``lines`` per group, weighting each input by its sign (-1, 0 or 1)."""
    lines = union_all(
        df.select(*ORDER_DETAIL.columns, lit(sign).alias("sign"))
        for df, sign in signed_inputs
    )
    sign, amount = col("sign"), col("amount")
    signed_amount = when(sign > 0, amount).when(sign < 0, -amount).otherwise(0)
    return (
        sales.price_order_lines(lines, tables.products)
        .groupBy(quarter_start().alias("quarter_start"), "customer_id")
        .agg(F.sum(signed_amount).alias("amount"), F.sum(sign).alias("lines"))
    )


def _apply_deltas(deltas: DataFrame, report: KeyedTable) -> DataFrame:
    """Return the new sums, ``old_total`` and ``new_total`` for groups changed by ``deltas``."""

    def compute_total(amount: Column, line_count: Column) -> Column:
        return when(line_count > 0, to_whole(amount))

    existing = report.read(matching=deltas.select(*_GROUP_KEYS))
    renamed_deltas = deltas.withColumnsRenamed(
        {"amount": "moved_amount", "lines": "moved_lines"}
    )
    joined = renamed_deltas.join(existing, _GROUP_KEYS, "left").fillna(0, _SUM_COLUMNS)
    old_amount = col("amount")
    old_line_count = col("lines")
    new_amount = col("base_amount") + col("moved_amount")
    new_line_count = col("base_lines") + col("moved_lines")
    return joined.filter(
        (new_amount != old_amount) | (new_line_count != old_line_count)
    ).withColumns(
        {
            "amount": new_amount,
            "lines": new_line_count,
            "old_total": compute_total(old_amount, old_line_count),
            "new_total": compute_total(new_amount, new_line_count),
        }
    )
