"""Skew-tolerant row numbering, running aggregates and lag.

A SQL window sends each group to a single task. These operators instead split a large group into
*slices* of consecutive rows. Each slice is processed independently, and a one-row summary per slice
propagates results across slice boundaries. Group keys and sort columns must not be null.

Results do not depend on the boundaries, but the summary and the final pass must use the same ones,
even after executor loss. The boundaries, or the sliced rows, are therefore checkpointed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    get,
    greatest,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.frames import with_expensive_columns
from tallyhouse.operators.joins import join_parent
from tallyhouse.workspace import checkpoint, shuffle_partitions, stage

_SLICE = "_slice"
_ROW_BITS = 33
_MASK_BITS = 63
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 25


def row_in_partition() -> Column:
    """Return the zero-based row index within the partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    ``order_by`` must be unique per row for the numbering to be deterministic. Only one count per
    partition is collected to the driver.
    """
    indexed_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {_SLICE: spark_partition_id(), output_col: row_in_partition()}
        )
    )
    num_boundaries = indexed_df.rdd.getNumPartitions() - 1
    slice_sizes = (
        dict(indexed_df.groupBy(_SLICE).count().collect()) if num_boundaries else {}
    )
    ordered_sizes = (slice_sizes.get(index, 0) for index in range(num_boundaries))
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=start)
    )
    row_number = F.expr(f"array({offsets_sql})")[col(_SLICE)] + col(output_col)
    return indexed_df.select(row_number.alias(output_col), *df.columns)


def number_items(
    items_df: DataFrame,
    line_col: str,
    position_col: str,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Like :func:`number_rows`, for materialized rows unique on ``line_col`` and ``position_col``.

    Avoids sorting the items. Each line's positions are bucketed and aggregated into bitmasks, and a
    prefix sum of the bit counts gives each bucket's offset. An item's row number is that offset
    plus the number of set bits below its own.
    """
    bucket_keys = [line_col, "_stretch"]
    bucketed_df = items_df.withColumn(
        "_stretch", F.expr(f"{position_col} DIV {_MASK_BITS}")
    )
    bit = F.expr(f"shiftleft(1L, int({position_col} % {_MASK_BITS}))")
    masks_df = bucketed_df.groupBy(*bucket_keys).agg(bit_or(bit).alias("_mask"))
    size = bit_count("_mask")
    prefix_sums_df = Slices.of_result(masks_df, [], bucket_keys).running_sums(size=size)
    offsets_df = prefix_sums_df.select(
        *masks_df.columns, (col("running_size") - size + start).alias(output_col)
    )
    row_number = col(output_col) + bit_count(col("_mask").bitwiseAND(bit - 1))
    return bucketed_df.join(stage(offsets_df), bucket_keys).select(
        row_number.alias(output_col), *items_df.columns
    )


@dataclass(frozen=True)
class Slices:
    """Rows grouped by ``keys`` and ordered by ``order``, with large groups split into slices.

    Slice ids increase with the sort order and may be null in a group that is not split.
    ``cut_keys``, when known, maps each key column to its values in the split groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    cut_keys: Mapping[str, list] = field(default_factory=dict)

    @classmethod
    def of_result(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Self:
        """Slice an expensive intermediate result by range-partitioning and checkpointing it."""
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        sliced_df = checkpoint(partitioned_df.withColumn(_SLICE, spark_partition_id()))
        if sliced_df.rdd.getNumPartitions() <= 1:
            # No group is split. A null literal lets Spark prune the summary from the plan.
            sliced_df = sliced_df.withColumn(_SLICE, lit(None).cast("int"))
        return cls(sliced_df, keys, order_by)

    @classmethod
    def of_table(cls, df: DataFrame, keys: list[str], order_by: Sequence[str]) -> Self:
        """Slice a stored table by ascending sort columns, without shuffling or copying it.

        As in Spark's own sort, range boundaries come from a fixed-size random sample, and each row
        is then assigned to a range. There are only a few boundaries per task, so they can be
        broadcast, and their keys can be pushed down as a filter on the summary's scan.
        """
        num_slices = _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
        sort_key = struct(*order_by)
        sample_fraction = min(num_slices * _SAMPLES_PER_SLICE / max(df.count(), 1), 1.0)
        sample_df = df.select(*keys, sort_key.alias("place")).sample(
            sample_fraction, seed=0
        )
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("place"))
        boundaries_df = checkpoint(
            sample_df.withColumn(_SLICE, floor(rank / _SAMPLES_PER_SLICE))
            .filter(col(_SLICE) > 0)
            .groupBy(*keys, _SLICE)
            .agg(F.min("place").alias("cut"))
            .groupBy(*keys)
            .agg(
                sort_array(collect_list("cut")).alias("_cuts"), lit(0).alias("_passed")
            )
        )

        # Count boundaries at or before the row by binary search, shielded from filter pushdown.
        search_df = df.join(broadcast(boundaries_df), keys, "left")
        slice_id = col("_passed")
        for bit in range(num_slices.bit_length(), -1, -1):
            candidate_id = slice_id + 2**bit
            reaches_boundary = get("_cuts", candidate_id - 1) <= sort_key
            search_df = search_df.withColumn(
                "_passed", when(reaches_boundary, candidate_id).otherwise(slice_id)
            )
        sliced_df = with_expensive_columns(
            search_df.drop("_cuts"), **{_SLICE: slice_id}
        )
        split_keys = (
            boundaries_df.agg(*(collect_set(key).alias(key) for key in keys))
            .first()
            .asDict()
        )
        return cls(sliced_df.select(*df.columns, _SLICE), keys, order_by, split_keys)

    def join(self, parent_df: DataFrame, on: str, how: str = "inner") -> Self:
        """Apply a many-to-one join, preserving slice assignments. The join may drop rows."""
        return replace(self, rows=join_parent(self.rows, parent_df, on, how))

    def running_sums(self, **exprs: Column) -> DataFrame:
        """Add a running sum and a group total for each named expression, which must not be null.

        ``running_<name>`` is the sum within the group up to and including the current row, and
        ``overall_<name>`` is the sum over the whole group.
        """
        group_window = Window.partitionBy(*self.keys)
        prior_slices_window = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        cross_slice_exprs, sum_exprs = {}, {}
        for name, expr in exprs.items():
            offset_col = f"_before_{name}"
            total_col = f"_overall_{name}"
            cross_slice_exprs[offset_col] = F.sum(name).over(prior_slices_window)
            cross_slice_exprs[total_col] = F.sum(name).over(group_window)
            sum_exprs[f"running_{name}"] = F.sum(expr).over(running_window) + coalesce(
                offset_col, lit(0)
            )
            sum_exprs[f"overall_{name}"] = coalesce(
                total_col, F.sum(expr).over(full_window)
            )
        slice_aggs = [F.sum(expr).alias(name) for name, expr in exprs.items()]
        return (
            self._with_carried(slice_aggs, cross_slice_exprs)
            .withColumns(sum_exprs)
            .drop(_SLICE, *cross_slice_exprs)
        )

    def running_maxima(self, **exprs: Column) -> DataFrame:
        """Add each named expression's running maximum in the group, including the current row."""
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        prior_slices_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        slice_aggs = [F.max(expr).alias(name) for name, expr in exprs.items()]
        cross_slice_exprs = {
            name: F.max(name).over(prior_slices_window) for name in exprs
        }
        max_exprs = {
            name: greatest(F.max(exprs[name]).over(running_window), name)
            for name in exprs
        }
        return (
            self._with_carried(slice_aggs, cross_slice_exprs)
            .withColumns(max_exprs)
            .drop(_SLICE)
        )

    def with_previous(self, value_col: str, output_col: str) -> DataFrame:
        """Add the previous row's ``value_col`` as ``output_col``, or null for a group's first row.

        ``value_col`` must not be null, and the sort order must be ascending.
        """
        last_value = max_by(value_col, struct(*self.order)).alias(value_col)
        cross_slice_exprs = {
            output_col: lag(value_col).over(
                Window.partitionBy(*self.keys).orderBy(_SLICE)
            )
        }
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        previous_value = coalesce(lag(value_col).over(slice_window), output_col)
        return (
            self._with_carried([last_value], cross_slice_exprs)
            .withColumn(output_col, previous_value)
            .drop(_SLICE)
        )

    def _with_carried(
        self, slice_aggs: list[Column], cross_slice_exprs: dict[str, Column]
    ) -> DataFrame:
        """Evaluate ``cross_slice_exprs`` over per-slice aggregates and join them to split groups.

        Each boundary splits one group, so at most two rows per boundary are broadcast.
        """
        slice_keys = [*self.keys, _SLICE]
        sliced_df = self.rows.filter(col(_SLICE).isNotNull())
        for key, values in self.cut_keys.items():
            sliced_df = sliced_df.filter(col(key).isin(values))
        summary_df = sliced_df.groupBy(*slice_keys).agg(*slice_aggs)
        is_split = count("*").over(Window.partitionBy(*self.keys)) > 1
        split_groups_df = summary_df.withColumns(
            {**cross_slice_exprs, "_is_cut": is_split}
        ).filter("_is_cut")
        joined_df = self.rows.join(
            broadcast(split_groups_df.select(*slice_keys, *cross_slice_exprs)),
            slice_keys,
            "left",
        )
        return joined_df.select(*self.rows.columns, *cross_slice_exprs)
