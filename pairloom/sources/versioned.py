"""A versioned Parquet table with atomic commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.model import order_keys_for_sort
from pairloom.plans.buckets import write_bucketed_copies, scan_buckets
from pairloom.plans.folders import list_dir, get_path_size, touch
from pairloom.plans.groups import join_groups, semi_join_any, union_by_name

# Version kinds: a full snapshot, all deltas since the last snapshot compacted together, or a single commit's delta.
_FULL = "full"
_GATHERED = "gathered"
_CHANGES = "changes"

# Compaction rewrites the snapshot only once the deltas reach this fraction of its size.
_REWRITE_AT = 0.1


class VersionedTable:
    """A directory with one Parquet subdirectory per version, each holding a full snapshot or a delta.

    A version is committed by creating an empty marker file, so readers never see partial writes. Rewriting
    a committed version is a no-op, so micro-batch retries are idempotent. Each commit writes only changed rows.
    Every ``compact_after`` commits the deltas are compacted into one or, if they have grown large, merged
    into a new snapshot. Files are never overwritten or deleted. Concurrent writers are not supported.

    With ``keys`` the table has one row per key and supports ``upsert``; without, it supports ``append``. The
    latest row per key wins, unless ``combine`` is given to aggregate a key's rows across versions. Large versions
    also get a bucketed copy for each column in ``looked_up_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 16,
        looked_up_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._looked_up_by = looked_up_by
        self._combine = combine
        self._compact_after = compact_after
        self._schema = None

    def version(self) -> int | None:
        """Return the latest committed version number, or None if nothing has been committed."""
        names = self._current()
        return int(names[-1].split("-")[0]) if names else None

    def read(self, *key_dfs: DataFrame) -> DataFrame:
        """Return the current rows, optionally filtered to those matching any of ``key_dfs``, as in ``semi_join_any``.

        A large snapshot is not shuffled as long as its deltas or ``key_dfs`` are small. If a key DataFrame
        contains a ``looked_up_by`` column, only the matching buckets are read.
        """
        names = self._current()
        if not names:
            raise FileNotFoundError(f"no complete version in {self._folder}")
        if key_dfs:
            df = self._look_up(names, key_dfs)
            df = self._latest(df) if names[1:] else df
        else:
            df = (
                self._merged(self._scan(names[:1]), self._scan(names[1:]))
                if names[1:]
                else self._scan(names)
            )
        return df.drop("_version", "_removed")

    def uncombined(self) -> DataFrame:
        """Return the raw rows of the active versions, including superseded ones, for callers to merge themselves."""
        return self._scan(self._current()).drop("_version", "_removed")

    def stored_rows(self) -> int:
        """Count the rows in the active versions, including superseded ones, using the Parquet footers."""
        return self.uncombined().count()

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(version, _FULL, self._stamped(df, version))

    def append(self, version: int, df: DataFrame) -> None:
        """Append rows to a table without keys."""
        self._change(version, self._stamped(df, version))

    def upsert(
        self, version: int, df: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed``, then insert or update the rows in ``df``."""
        delta_df = self._stamped(df, version)
        if removed is not None:
            tombstones_df = self._stamped(
                removed.select(*self._keys), version, removed=True
            )
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._change(version, delta_df)

    def replace_among(self, version: int, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the rows that match ``keys_df`` with ``df``."""
        self.upsert(version, df, self.read(keys_df) if self._current() else None)

    def obsolete(self) -> list[str]:
        """List the markers and directories of superseded or aborted versions, safe to delete while no writer runs."""
        active = {"_commits", *self._current()}
        folders = (f"{self._folder}/_commits", self._folder)
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in set(list_dir(self._spark, folder)) - active
        ]

    def _current(self) -> list[str]:
        """Return the names of the active versions: the latest snapshot and the deltas on top of it."""
        active = []
        for name in sorted(list_dir(self._spark, f"{self._folder}/_commits")):
            num_retained = {_FULL: 0, _GATHERED: 1, _CHANGES: len(active)}[
                name.split("-")[1]
            ]
            active[num_retained:] = [name]
        return active

    def _scan(self, names: Sequence[str]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*[f"{self._folder}/{name}" for name in names])
        self._schema = df.schema
        return df

    def _look_up(self, names: Sequence[str], key_dfs: Sequence[DataFrame]) -> DataFrame:
        """Return the stored rows that match any of ``key_dfs``, without duplicating rows that match several."""
        all_df = self._scan(names)
        paths = [f"{self._folder}/{name}" for name in names]
        matched_dfs = []
        for i, keys_df in enumerate(key_dfs):
            key = next(
                (key for key in self._looked_up_by if key in keys_df.columns), None
            )
            df = semi_join_any(
                scan_buckets(paths, self._schema, key, keys_df) if key else all_df,
                keys_df,
            )
            for prev_keys_df in key_dfs[:i]:
                df = join_groups(
                    df, prev_keys_df.distinct(), prev_keys_df.columns, "anti"
                )
            matched_dfs.append(df)
        return union_by_name(*matched_dfs)

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self._keys:
            return df
        if self._combine:
            return self._stamped(self._combine(df), version=0)
        latest = F.max_by(
            F.struct(*df.columns), F.expr("struct(_version, NOT _removed)")
        )
        return (
            df.groupBy(*order_keys_for_sort(self._keys))
            .agg(latest.alias("row"))
            .select("row.*")
            .filter("NOT _removed")
        )

    def _merged(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        if not self._keys:
            return base_df.unionByName(delta_df)
        prev_df = (
            base_df.join(delta_df, self._keys, "semi")
            if self._combine
            else base_df.limit(0)
        )
        return self._latest(delta_df.unionByName(prev_df)).unionByName(
            base_df.join(delta_df, self._keys, "anti")
        )

    @staticmethod
    def _stamped(df: DataFrame, version: int, removed: bool = False) -> DataFrame:
        return df.withColumns(
            {"_version": F.lit(version).cast("long"), "_removed": F.lit(removed)}
        )

    def _change(self, version: int, delta_df: DataFrame) -> None:
        names = self._current()
        if not names:
            self._commit(version, _FULL, delta_df.filter("NOT _removed"))
        elif len(names) <= self._compact_after:
            self._commit(version, _CHANGES, delta_df)
        else:
            base_size, *delta_sizes = (
                get_path_size(self._spark, f"{self._folder}/{name}") for name in names
            )
            compacted_df = self._scan(names[1:]).unionByName(delta_df)
            if sum(delta_sizes) < _REWRITE_AT * base_size:
                self._commit(version, _GATHERED, compacted_df)
            else:
                self._commit(
                    version, _FULL, self._merged(self._scan(names[:1]), compacted_df)
                )

    def _commit(self, version: int, kind: str, df: DataFrame) -> None:
        latest_version = self.version()
        if latest_version is not None and version <= latest_version:
            return
        name = f"{version:019d}-{kind}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{name}")
        write_bucketed_copies(self._spark, f"{self._folder}/{name}", self._looked_up_by)
        touch(self._spark, f"{self._folder}/_commits/{name}")
        self._schema = self._schema or df.schema
