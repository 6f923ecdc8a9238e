"""Skew-aware grouped operations that stay distributed even when one group holds much of the data."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from pairloom.model import order_keys_for_sort
from pairloom.plans.bundles import SHARE, repartition_in_bundles, should_bundle
from pairloom.plans.scratch import ScratchTables
from pairloom.plans.settings import (
    get_max_group_rows,
    get_max_unbundled_rows,
    get_shuffle_partitions,
    estimate_partition_count,
)

SortOrder = Sequence[Column | str]
AggregateFn = Callable[[Column], Column]
CombineFn = Callable[[Column, Column], Column]
GroupTransform = Callable[[DataFrame, "Groups"], DataFrame]

# Expected sample size for a group at the size limit, enough to estimate its size to within a few percent.
_SAMPLES_AT_LIMIT = 1000
# Maximum number of hot keys to handle separately; above this, every group is treated as skewed.
_MAX_HOT_KEYS = 1000
_CHUNK_ROWS = 1 << 12


@dataclass(frozen=True, eq=False)
class Groups:
    """Window operations over rows grouped by ``keys``.

    This base class processes each group as one window partition. ``of`` and ``sized`` return it only if no group
    is too large, and otherwise return a subclass that distributes skewed groups across tasks with identical results.
    ``size`` is the total row count, if known, and determines the number of partitions.
    """

    keys: Sequence[str]
    size: int = field(default=0, kw_only=True)
    may_bundle: bool = field(default=False, kw_only=True)
    hot: ClassVar[bool] = False

    @staticmethod
    def of(df: DataFrame, keys: Sequence[str]) -> Groups:
        """Choose a strategy by sampling ``df`` for skew. It can be reused for any DataFrame whose groups are no larger."""
        _, [groups] = detect_skew(df, [keys], ScratchTables())
        return groups

    @staticmethod
    def sized(spark: SparkSession, keys: Sequence[str], max_rows: int) -> Groups:
        """Choose a strategy given that no group has more than ``max_rows`` rows."""
        return (
            _SkewedGroups(keys)
            if max_rows > get_max_group_rows(spark)
            else Groups(keys)
        )

    def within(self, *columns: str) -> Groups:
        """Return a copy with ``columns`` appended to the grouping keys."""
        return replace(self, keys=[*self.keys, *columns])

    def bundled(self) -> Groups:
        """Return a copy that lets ``each`` use a bundled shuffle, which greatly reduces shuffle size for large tables.

        The transform may then receive groups with an extra key, which it must preserve: see ``with_keys``.
        """
        return replace(self, may_bundle=True)

    def with_keys(self, *columns: str) -> list[str]:
        """Return ``columns`` followed by any grouping keys not already included."""
        return list(dict.fromkeys([*columns, *self.keys]))

    def each(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        """Apply a multi-step transform whose steps all operate within a group, such as finer-grained aggregations.

        Non-skewed groups are shuffled once for all steps, and skewed groups are split off only once.
        """
        # Exclude ``side``: it is often a literal, which Spark prunes from grouping keys, so the partitioning would not match.
        keys = [key for key in self.keys if key != "side"]
        num_partitions = estimate_partition_count(df.sparkSession, self.size)
        if self.may_bundle and self.size > get_max_unbundled_rows(df.sparkSession):
            num_bundle_partitions = num_partitions or get_shuffle_partitions(
                df.sparkSession
            )
            if should_bundle(df, num_bundle_partitions):
                return transform(
                    repartition_in_bundles(
                        df, num_bundle_partitions, order_keys_for_sort(keys)
                    ),
                    self.within(SHARE),
                ).drop(SHARE)
        return transform(
            (
                df.repartition(num_partitions, *keys)
                if num_partitions
                else df.repartition(*keys)
            ),
            self,
        )

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to every row as new columns."""
        window = self._window()
        return df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def running(
        self,
        df: DataFrame,
        order_by: SortOrder,
        values: dict[str, Column],
        agg_fn: AggregateFn = F.sum,
        combine_fn: CombineFn = operator.add,
    ) -> DataFrame:
        """Add running totals of non-null ``values``, ordered by ``order_by`` and including the current row.

        ``agg_fn`` aggregates values and ``combine_fn`` merges two partial results, so sketches work as well as numbers.
        """
        running_window = (
            self._window().orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {name: agg_fn(value).over(running_window) for name, value in values.items()}
        )

    def number(
        self,
        df: DataFrame,
        order_by: SortOrder,
        output_col: str = "pos",
        start: int = 0,
    ) -> DataFrame:
        """Add a row number within each group, ordered by ``order_by`` and beginning at ``start``."""
        return self.running(df, order_by, {output_col: F.lit(1)}).withColumn(
            output_col, F.col(output_col) + (start - 1)
        )

    def rank(self, df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
        """Add ``choice_no``, the one-based dense rank of ``value_col``, and ``pos``, the zero-based row number.

        Nulls sort last. ``tiebreak_col`` orders equal values and must be unique within a group.
        """
        choice_no = F.dense_rank().over(
            self._window().orderBy(F.asc_nulls_last(value_col))
        )
        return self.number(df, [F.asc_nulls_last(value_col), tiebreak_col]).withColumn(
            "choice_no", choice_no.cast("long")
        )

    def place(self, df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
        """Add the zero-based ``pos``, the group's ``length``, and the position range of each tie.

        ``tie_pos`` and ``tie_end`` are the first and last positions of the rows with the same ``value_col``.
        """
        ordered_window = self._window().orderBy(value_col)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        span_cols = {
            "length": F.count("*").over(full_window),
            "tie_pos": F.rank().over(ordered_window).cast("long") - 1,
            "tie_end": F.max("pos").over(ordered_window),
        }
        return self.number(df, [value_col, tiebreak_col]).withColumns(span_cols)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*order_keys_for_sort(self.keys))


@dataclass(frozen=True, eq=False)
class _SkewedGroups(Groups):
    """Skew-safe strategy for groups of any size.

    Aggregates are combined map-side and joined back, and ordered operations run on range partitions.
    A DataFrame that must be read twice is materialised first, unless it is the ``source`` that was
    passed to the transform.
    """

    scratch: ScratchTables = field(default_factory=ScratchTables)
    source: DataFrame | None = None
    hot: ClassVar[bool] = True

    def each(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        return transform(df, replace(self, source=df))

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        df = df if df is self.source else self.scratch.write(df)
        agg_df = df.groupBy(*self.keys).agg(
            *[value.alias(name) for name, value in aggregates.items()]
        )
        agg_df = self._named(self.scratch.write(agg_df)).drop(*self.keys)
        return join_groups(self._named(df), agg_df, ["_group"]).drop("_group")

    def running(
        self,
        df: DataFrame,
        order_by: SortOrder,
        values: dict[str, Column],
        agg_fn: AggregateFn = F.sum,
        combine_fn: CombineFn = operator.add,
    ) -> DataFrame:
        # Range boundaries are sampled and may change on recomputation, so materialise the partition IDs before reusing them.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionByRange(num_partitions, *self.keys, *order_by)
        materialized_df = self.scratch.write(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
        partition_keys = [*self.keys, "_slice"]
        carry_cols = {name: f"_carry_{name}" for name in values}
        preceding_window = (
            self._window().orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            materialized_df.groupBy(*partition_keys)
            .agg(
                *[
                    agg_fn(value).alias(carry_cols[name])
                    for name, value in values.items()
                ]
            )
            .withColumns(
                {
                    name: agg_fn(F.col(name)).over(preceding_window)
                    for name in carry_cols.values()
                }
            )
            .withColumn("_continued", F.count("*").over(preceding_window) > 0)
            .filter("_continued")
        )
        partial_totals_df = Groups(partition_keys).running(
            materialized_df.repartitionById(num_partitions, "_slice"),
            order_by,
            values,
            agg_fn,
        )
        # Safe to broadcast: at most one group continues into each partition, so there are fewer rows than partitions.
        carry_df = F.broadcast(self._named(carry_df).drop(*self.keys))
        joined_df = self._named(partial_totals_df).join(
            carry_df, ["_group", "_slice"], "left"
        )
        total_cols = {
            name: F.when(
                F.col("_continued"), combine_fn(F.col(carry_cols[name]), F.col(name))
            ).otherwise(F.col(name))
            for name in values
        }
        return joined_df.withColumns(total_cols).drop(
            "_group", "_slice", "_continued", *carry_cols.values()
        )

    def rank(self, df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
        min_tiebreak_df = self.within(value_col).attach(df, _head=F.min(tiebreak_col))
        increments = {
            "pos": F.lit(1),
            "choice_no": F.equal_null(tiebreak_col, "_head").cast("long"),
        }
        ranked_df = self.running(
            min_tiebreak_df, [F.asc_nulls_last(value_col), tiebreak_col], increments
        )
        return ranked_df.withColumn("pos", F.col("pos") - 1).drop("_head")

    def place(self, df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
        numbered_df = self.attach(
            self.number(df, [value_col, tiebreak_col]), length=F.count("*")
        )
        return self.within(value_col).attach(
            numbered_df, tie_pos=F.min("pos"), tie_end=F.max("pos")
        )

    def _named(self, df: DataFrame) -> DataFrame:
        """Add the keys as a ``_group`` struct, a null-safe join key that groups nulls as a window would."""
        return df.withColumn("_group", F.struct(*self.keys))


@dataclass(frozen=True, eq=False)
class _MixedGroups(Groups):
    """Hybrid strategy: skew handling for the few groups that match ``is_hot``, and plain windows for the rest.

    The input is read once per branch. ``is_hot`` depends only on the keys, so the filter is pushed down to the scans.
    """

    is_hot: Column
    scratch: ScratchTables
    hot: ClassVar[bool] = True

    def each(self, df: DataFrame, transform: GroupTransform) -> DataFrame:
        non_skewed_groups = Groups(
            self.keys, size=self.size, may_bundle=self.may_bundle
        )
        non_skewed_df = non_skewed_groups.each(df.filter(~self.is_hot), transform)
        return non_skewed_df.unionByName(
            _SkewedGroups(self.keys, self.scratch).each(
                df.filter(self.is_hot), transform
            )
        )

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        return self.each(
            df, lambda subset_df, groups: groups.attach(subset_df, **aggregates)
        )

    def running(
        self,
        df: DataFrame,
        order_by: SortOrder,
        values: dict[str, Column],
        agg_fn: AggregateFn = F.sum,
        combine_fn: CombineFn = operator.add,
    ) -> DataFrame:
        return self.each(
            df,
            lambda subset_df, groups: groups.running(
                subset_df, order_by, values, agg_fn, combine_fn
            ),
        )

    def rank(self, df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
        return self.each(
            df,
            lambda subset_df, groups: groups.rank(subset_df, value_col, tiebreak_col),
        )

    def place(self, df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
        return self.each(
            df,
            lambda subset_df, groups: groups.place(subset_df, value_col, tiebreak_col),
        )


def detect_skew(
    df: DataFrame, groupings: Sequence[Sequence[str]], scratch: ScratchTables
) -> tuple[int, list[Groups]]:
    """Estimate the row count and choose a strategy for each list of grouping keys based on its hot keys.

    Counts a small sample in a single pass. Sampling error affects only the choice of plan, never the result.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_AT_LIMIT / max(1, max_group_rows))
    # Grouping 0 counts the whole table.
    key_hashes = F.posexplode(
        F.array(F.lit(0), *[F.xxhash64(*keys) for keys in groupings])
    ).alias("grouping", "mark")
    sizes_df = (
        df.sample(fraction, seed=0)
        .select(key_hashes)
        .groupBy("grouping", "mark")
        .agg(F.count("*").alias("size"))
    )
    size_rows = (
        sizes_df.filter(f"grouping = 0 OR size > {max_group_rows * fraction}")
        .orderBy("grouping")
        .limit(_MAX_HOT_KEYS + 2)
        .collect()
    )
    estimated_rows = round(size_rows[0].size / fraction) if size_rows else 0

    def choose_strategy(grouping_id: int, keys: Sequence[str]) -> Groups:
        if len(size_rows) > _MAX_HOT_KEYS + 1:
            return _SkewedGroups(keys, scratch)
        hot_hashes = [row.mark for row in size_rows if row.grouping == grouping_id]
        return (
            _MixedGroups(
                keys, F.xxhash64(*keys).isin(hot_hashes), scratch, size=estimated_rows
            )
            if hot_hashes
            else Groups(keys, size=estimated_rows)
        )

    return estimated_rows, [
        choose_strategy(grouping_id, keys)
        for grouping_id, keys in enumerate(groupings, start=1)
    ]


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 for an empty DataFrame."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def join_groups(
    df: DataFrame, per_group_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one with few rows per key.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An aggregation on the same keys just before or after
    the join prevents this. Adding a derived join key forces the join to use its own shuffles. The derived key
    is nearly constant, so it adds almost nothing to the compressed shuffle size.
    """
    derived_key = F.xxhash64(*keys) == 0
    joined_df = df.withColumn("_route", derived_key).join(
        per_group_df.withColumn("_route", derived_key), [*keys, "_route"], how
    )
    return joined_df.drop("_route")


def semi_join_any(df: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
    """Return the rows that have a match in any of ``lookup_dfs``, joining on all columns of each lookup."""
    if len(lookup_dfs) == 1:
        return join_groups(
            df, lookup_dfs[0].distinct(), lookup_dfs[0].columns, "semi"
        ).select(*df.columns)
    flagged_df = df
    flag_cols = [f"_wanted_{index}" for index in range(len(lookup_dfs))]
    for flag_col, lookup_df in zip(flag_cols, lookup_dfs):
        flagged_df = join_groups(
            flagged_df,
            lookup_df.distinct().withColumn(flag_col, F.lit(True)),
            lookup_df.columns,
            "left",
        )
    return flagged_df.filter(F.coalesce(*flag_cols)).select(*df.columns)


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals, with integers typed as bigint."""
    literals = {
        name: F.expr(f"{value}L") if type(value) is int else F.lit(value)
        for name, value in values.items()
    }
    return spark.range(0, 1, 1, 1).withColumns(literals).drop("id")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union by key can replace an outer join, and combines hot keys map-side before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_range(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Repeat each row ``count`` times, which must be at least 1, with a zero-based index in ``output_col``.

    Each range is first split into chunks and spread across the shuffle partitions, so ``count`` can be arbitrarily large.
    """
    chunks_df = df.withColumn("_last", count - 1).withColumn(
        "_first", F.expr(f"explode(sequence(0, _last, {_CHUNK_ROWS}))")
    )
    indices = F.expr(
        f"explode(sequence(_first, least(_last, _first + {_CHUNK_ROWS - 1})))"
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn(output_col, indices).drop("_first", "_last")
