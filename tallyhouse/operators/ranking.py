"""Ranking, top-k selection and exact quantiles."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import Slices


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, numbered from 1 in a leading ``rank_col``.

    Each task keeps only its local top ``k``, which avoids a global sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def top_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group by descending ``value_col``, including ties.

    Spark applies the limit in every task before the shuffle, so only each task's top rows are
    shuffled for a large group.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(value_col)))
    top_df = df.withColumn(rank_col, rank).filter(col(rank_col) <= k)
    return top_df.withColumn(rank_col, col(rank_col).cast("long"))


def compute_rank_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows ``below``, ``equal`` to and ``above`` each distinct value in each group.

    Pre-aggregating by ``value_col`` reduces even a heavily skewed value to a single row.
    """
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("equal"))
    return (
        Slices.of_result(counts_df, keys, [value_col])
        .running_sums(equal=col("equal"))
        .select(
            *keys,
            value_col,
            (col("running_equal") - col("equal")).alias("below"),
            "equal",
            (col("overall_equal") - col("running_equal")).alias("above"),
        )
    )


def rank_all(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank all rows within groups of any size by descending ``value_col``; ties share a rank.

    ``df`` is read twice, so an expensive input should be materialized first.
    """
    ranks_df = compute_rank_counts(df, keys, value_col).withColumn(
        rank_col, col("above") + 1
    )
    return join_lookup(
        df, ranks_df.select(*keys, value_col, rank_col), [*keys, value_col]
    )


def quantile(value_col: str, q: Fraction) -> Column:
    """Build an exact quantile aggregate over a group's :func:`compute_rank_counts` output.

    For n rows in ascending order, the quantile is the value at position ceil(q * n).
    """
    cumulative_count = col("below") + col("equal")
    total_count = cumulative_count + col("above")
    return F.min(
        when(
            cumulative_count * q.denominator >= total_count * q.numerator,
            col(value_col),
        )
    )
