"""A Parquet table with upserts and deletes by key, at a cost that scales with the change size."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, unix_date

from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.sources import files

_COMPLETE = "_COMPLETE"
# Maximum number of key ranges pushed down to Parquet, if the table is large enough to benefit.
_KEY_RANGES = 64
_MIN_PRUNING_BYTES = 1 << 22

# Part folders created by this process. Cleanup never deletes any others.
_own_parts: set[str] = set()


class _Part(NamedTuple):
    """A folder holding the latest change per key across versions ``first`` through ``last``."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table that returns the latest row for each key.

    Files are sorted by key, so a lookup reads only the pages that may contain its keys; the first
    key column must be numeric or a date. Once ``max_parts`` folders accumulate, the newest are
    compacted, along with older ones that are not much larger. Each row is therefore rewritten only
    about once each time its part doubles in size.

    A version becomes visible once its folder has a completion marker, and depends only on earlier
    versions. Retrying a commit after an interruption is therefore idempotent.
    """

    spark: SparkSession
    path: str
    ddl: str
    keys: Sequence[str]
    max_parts: int = 20

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        return max((part.last for part in self._live_parts()), default=None)

    def label(self) -> str | None:
        """Return the label of the latest committed version."""
        live_parts = self._live_parts()
        return self._label(live_parts[0]) if live_parts else None

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the latest version, given as ``before``.

        ``matching`` limits the read to its keys; it holds the first key column or all key columns.
        """
        return self._rows(self._live_parts(before), matching).drop(
            "_version", "_deleted"
        )

    def commit(
        self,
        version: int,
        df: DataFrame,
        deleted: str = "false",
        label: str = "",
        replace_all: bool = False,
    ) -> None:
        """Commit ``df``, which must have at most one row per key, as version ``version``.

        Each row is upserted, or deletes its key if it satisfies the SQL predicate ``deleted``.
        With ``replace_all``, all existing rows are discarded.
        """
        latest = self.latest_version()
        if latest is not None and version < latest:
            raise ValueError(
                f"{self.path} is at version {latest}, past version {version}"
            )
        previous_parts = [] if replace_all else self._live_parts(before=version)
        version_col = lit(version).cast("long")
        changes = df.withColumns({"_version": version_col, "_deleted": expr(deleted)})
        part = _Part(version if previous_parts else 0, version)
        self._write(part, changes.sortWithinPartitions(*self.keys), label)
        if len(previous_parts) >= self.max_parts:
            self._merge_newest(previous_parts)

    def superseded(self) -> list[str]:
        """Return the obsolete part folders, which new reads no longer use.

        Each compaction deletes those created by this process, so in-flight readers have until the
        next compaction to finish. Folders from previous runs are left to a retention policy.
        """
        required_parts = {
            *self._live_parts(),
            *self._live_parts(before=self.latest_version()),
        }
        return [
            self._folder(part)
            for part in self._stored_parts()
            if part not in required_parts
        ]

    def _rows(self, parts: list[_Part], matching: DataFrame | None = None) -> DataFrame:
        """Merge ``parts`` into a snapshot without shuffling the oldest and largest part."""
        should_prune = (
            matching is not None and sum(map(self._size, parts)) >= _MIN_PRUNING_BYTES
        )
        key_filter = (
            _build_key_range_filter(matching, self.keys[0])
            if should_prune
            else lit(True)
        )

        def scan(selected_parts: list[_Part]) -> DataFrame:
            df = self._scan(selected_parts).filter(key_filter)
            if matching is None:
                return df
            return df.join(matching, matching.columns, "left_semi").select(*df.columns)

        df = scan(parts[-1:])
        if len(parts) > 1:
            changes = scan(parts[:-1])
            latest_changes = last_per_key(changes, self.keys, ["_version"]).select(
                *df.columns
            )
            df = latest_changes.unionByName(
                df.join(changes, list(self.keys), "left_anti")
            )
        return df.filter("NOT _deleted")

    def _merge_newest(self, parts: list[_Part]) -> None:
        for folder in _own_parts.intersection(self.superseded()):
            files.remove(self.spark, folder)
            _own_parts.discard(folder)
        sizes = [self._size(part) for part in parts]
        eligible_indices = [
            i for i in range(2, len(parts)) if sizes[i] <= sum(sizes[:i])
        ]
        parts_to_merge = parts[: max(eligible_indices, default=1) + 1]
        if parts_to_merge == parts:
            df = self._rows(parts)
        else:
            # Keep tombstones as long as an older part may still contain their keys.
            df = last_per_key(self._scan(parts_to_merge), self.keys, ["_version"])
        part = _Part(parts_to_merge[-1].first, parts_to_merge[0].last)
        self._write(part, df.orderBy(*self.keys), self._label(parts_to_merge[0]))

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        """Return the minimal set of committed parts that covers all versions, newest first."""
        live_parts = []
        for part in sorted(
            self._stored_parts(), key=lambda part: (-part.last, part.first)
        ):
            if (before is None or part.last < before) and self._label(part) is not None:
                live_parts.append(part)
                before = part.first
        return live_parts

    def _stored_parts(self) -> list[_Part]:
        names = files.list_names(self.spark, self.path)
        matches = (re.fullmatch(r"versions-(\d+)-(\d+)", name) for name in names)
        return [_Part(*map(int, match.groups())) for match in matches if match]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.ddl}, _version bigint, _deleted boolean"
        )
        return reader.parquet(*map(self._folder, parts))

    def _write(self, part: _Part, df: DataFrame, label: str) -> None:
        folder = self._folder(part)
        if not files.exists(self.spark, folder):
            _own_parts.add(folder)
        df.write.parquet(folder, mode="overwrite")
        files.touch(self.spark, f"{folder}/{_COMPLETE}{label}")

    def _label(self, part: _Part) -> str | None:
        """Return a part's label (possibly empty), or ``None`` if the part is uncommitted."""
        markers = files.list_names(self.spark, self._folder(part), f"{_COMPLETE}*")
        return markers[-1].removeprefix(_COMPLETE) if markers else None

    def _size(self, part: _Part) -> int:
        return files.size(self.spark, self._folder(part))

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/versions-{part.first}-{part.last}"


def _build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate of a few narrow ranges that cover every value of ``key`` in ``keys_df``."""
    is_date = dict(keys_df.dtypes)[key] == "date"
    numeric_key = (unix_date(key) if is_date else col(key)).cast("double")
    min_key, max_key = keys_df.select(F.min(numeric_key), F.max(numeric_key)).first()
    if min_key is None:
        return lit(False)
    bucket = floor((numeric_key - min_key) / (max_key - min_key + 1) * _KEY_RANGES)
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (col(key).between(low, high) for _, low, high in ranges))
