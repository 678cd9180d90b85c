"""Validate primary key, foreign key and not-null constraints, which Parquet does not enforce.

Keys from all tables are unioned and aggregated together, so the number of shuffles does not grow
with the number of constraints.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tallyhouse.operators.frames import create_dataframe, union_all
from tallyhouse.schema import ORDER_DETAIL, ORDER_INBOX, SALES_TABLES, Table
from tallyhouse.sources.tables import SalesTables

# Pending order lines in the inbox are validated against their target table's constraints.
_INBOX_RULES = Table(ORDER_INBOX.name, ORDER_DETAIL.types, ORDER_DETAIL.parents)
_RULE = ("table_name", "rule", "column_name")
# Group ids into blocks of 64 consecutive values and count distinct ids per block with a bitmap.
_BLOCK_ID_EXPR = "shiftright({}, 6)"
_BLOCK_DISTINCT_COUNT_EXPR = "bit_count(bit_or(shiftleft(1L, int(id & 63))))"


class ConstraintError(ValueError):
    """Raised when rows violate their table's schema or constraints."""


def count_violations(
    tables: SalesTables, inbox: DataFrame | None = None, dense_ids: bool = False
) -> DataFrame:
    """Count ``violations`` per constraint for the six sales tables and the optional inbox.

    ``dense_ids`` is faster when ids have few gaps, e.g. after a load. It does not affect results.
    """
    table_dfs = {table: tables[table] for table in SALES_TABLES}
    if inbox is not None:
        table_dfs[_INBOX_RULES] = inbox
    return _count_violations(table_dfs, dense_ids)


def require_consistent(tables: SalesTables, dense_ids: bool = False) -> None:
    """Raise :class:`ConstraintError` if any of the six sales tables violates a constraint."""
    _raise_on_violations(count_violations(tables, dense_ids=dense_ids))


def require_valid_rows(df: DataFrame, table: Table) -> None:
    """Raise :class:`ConstraintError` on a schema mismatch, nulls or duplicate primary keys."""
    if sorted(df.dtypes) != sorted(table.types.items()):
        raise ConstraintError(
            f"{table.name} needs {table.ddl}, not {df.schema.simpleString()}"
        )
    _raise_on_violations(_count_violations({table: df}))


def _count_violations(
    table_dfs: Mapping[Table, DataFrame], dense_ids: bool = False
) -> DataFrame:
    """Count constraint violations, skipping foreign keys whose parent is not in ``table_dfs``."""
    foreign_keys = [
        (table, parent)
        for table in table_dfs
        for parent in table.parents
        if parent in table_dfs
    ]
    zero_counts = [
        *((table.name, "primary_key", table.key, 0) for table in table_dfs),
        *(
            (table.name, "not_null", column, 0)
            for table in table_dfs
            for column in table.columns
        ),
        *((table.name, "foreign_key", parent.key, 0) for table, parent in foreign_keys),
    ]
    violation_dfs = [
        _find_null_violations(df, table) for table, df in table_dfs.items()
    ]
    violation_dfs.append(
        _count_duplicates_and_orphans(table_dfs, foreign_keys, dense_ids)
    )
    ddl = "table_name string, rule string, column_name string, violations bigint"
    counts = union_all(
        [
            create_dataframe(violation_dfs[0].sparkSession, zero_counts, ddl),
            *violation_dfs,
        ]
    )
    return counts.groupBy(*_RULE).agg(F.sum("violations").alias("violations"))


def _find_null_violations(df: DataFrame, table: Table) -> DataFrame:
    # Predicate pushdown skips Parquet row groups with no nulls, which avoids most of the scan.
    rows_with_nulls = df.filter(
        " OR ".join(f"{column} IS NULL" for column in table.columns)
    )
    null_flags = ", ".join(
        f"'{column}', bigint({column} IS NULL)" for column in table.columns
    )
    return rows_with_nulls.selectExpr(
        f"'{table.name}' AS table_name",
        "'not_null' AS rule",
        f"explode(map({null_flags})) AS (column_name, violations)",
    )


def _count_duplicates_and_orphans(
    table_dfs: Mapping[Table, DataFrame],
    foreign_keys: list[tuple[Table, Table]],
    dense_ids: bool,
) -> DataFrame:
    """Count duplicate primary keys (role 0) and orphaned foreign keys in a single aggregation.

    Dense ids that no child table references are aggregated per block. This saves enough task
    memory to count all of a table's key columns in one scan; otherwise each is scanned separately.
    """
    key_exprs = {table: [] for table in table_dfs}
    violation_exprs = []
    roles = set()
    for owner_index, owner in enumerate(table_dfs):
        children = [table for table, parent in foreign_keys if parent is owner]
        block_expr = (
            _BLOCK_ID_EXPR.format(owner.key)
            if dense_ids and not children
            else owner.key
        )
        for role, table in enumerate([owner, *children]):
            key_exprs[table].append(
                f"({owner_index} owner, {role} role, {owner.key} id, {block_expr} block)"
            )
            roles.add(role)
            rule = "primary_key"
            count_expr = "greatest(uses_0 - ids, 0)"
            if role:
                rule = "foreign_key"
                count_expr = f"if(uses_0 = 0, uses_{role}, 0)"
            owner_count_expr = f"if(owner = {owner_index}, {count_expr}, 0)"
            violation_exprs.append(
                f"('{table.name}', '{rule}', '{owner.key}', {owner_count_expr})"
            )
    key_values = union_all(
        table_dfs[table]
        .selectExpr(f"inline(array({scan_expr}))")
        .filter("id IS NOT NULL")
        for table, table_key_exprs in key_exprs.items()
        for scan_expr in (
            [", ".join(table_key_exprs)] if dense_ids else table_key_exprs
        )
    )
    role_counts = (
        count_if(col("role") == role).alias(f"uses_{role}") for role in roles
    )
    id_count = expr(_BLOCK_DISTINCT_COUNT_EXPR if dense_ids else "1").alias("ids")
    invalid_keys = (
        key_values.groupBy("owner", "block")
        .agg(*role_counts, id_count)
        .filter("uses_0 <> ids")
    )
    return invalid_keys.selectExpr(f"inline(array({', '.join(violation_exprs)}))").toDF(
        *_RULE, "violations"
    )


def _raise_on_violations(violations: DataFrame) -> None:
    failed_constraints = violations.filter(col("violations") > 0).collect()
    if failed_constraints:
        raise ConstraintError(
            "; ".join(
                f"{table}.{column} has {count} {rule} violations"
                for table, rule, column, count in sorted(failed_constraints)
            )
        )
