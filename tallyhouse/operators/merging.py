"""Upserting rows by key."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tallyhouse.operators.key_filter import BloomFilter
from tallyhouse.workspace import stage


class Merge(NamedTuple):
    """A planned upsert: the ``stored`` target and the staged ``changes``, each with an ``action``.

    A small change set is broadcast. For a large one, only the target rows that pass the
    ``offered_keys`` Bloom filter are shuffled for the join; the rest are copied without a shuffle.
    """

    stored: DataFrame
    changes: DataFrame
    key: str
    offered_keys: BloomFilter

    def rows(self) -> DataFrame:
        """Return the target table with the changes applied."""
        candidates, unmatched = self.offered_keys.split(self.stored)
        unchanged = candidates.join(self.changes, self.key, "left_anti").unionByName(
            unmatched
        )
        return unchanged.unionByName(self.changes.drop("action"))

    def with_actions(self, merged: DataFrame) -> DataFrame:
        """Add an ``action`` column to ``merged``: ``inserted``, ``updated`` or ``unchanged``."""
        actions = self.changes.select(self.key, "action")
        candidates, unmatched = self.offered_keys.split(merged)
        joined = candidates.join(actions, self.key, "left")
        return joined.unionByName(unmatched, allowMissingColumns=True).fillna(
            {"action": "unchanged"}
        )


def plan_merge(target: DataFrame, source: DataFrame, key: str) -> Merge:
    """Plan an upsert by finding the ``source`` rows that are new or differ from ``target``.

    Both sides have at most one row per key, so no join can be skewed. ``source`` is read several
    times, and should be staged so that its size is known.
    """
    values = struct(*(column for column in target.columns if column != key))
    # Cast to the target's key type, because equal numbers of different types hash differently.
    key_filter = BloomFilter.of(source, col(key).cast(target.schema[key].dataType))
    candidates, _ = key_filter.split(target)
    matched = candidates.join(source, key, "left_semi").select(
        key, values.alias("_old")
    )
    joined = source.select(*target.columns).join(matched, key, "left")
    action = when(col("_old").isNull(), "inserted").otherwise("updated").alias("action")
    changes = joined.filter(~values.eqNullSafe(col("_old"))).select(
        *target.columns, action
    )
    return Merge(target, stage(changes), key, key_filter)
