"""Persistent preference lists, updated from a change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.model import ENTRY_KEYS, PAIR_KEYS, PROPOSER, RANK_COLUMNS, SIDES, on_side
from pairloom.operators.audit import PLACED_COLUMN
from pairloom.operators.preferences import pairs_to_entries, listed_pairs
from pairloom.plans.groups import GroupTransform, Groups, union_by_name
from pairloom.sources.versioned import VersionedTable


class PreferenceStore:
    """Preference lists that support idempotent, order-independent merges of change batches.

    Each row is one pair, with each side's rank and the (changed_at, change_id) stamp of the change that set
    it. The version of an entry with the latest stamp wins, regardless of write order. A deleted entry keeps
    its stamp as a tombstone, so that a late-arriving older change cannot restore it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_after: int = 16
    ) -> None:
        self._table = VersionedTable(
            spark,
            folder,
            PAIR_KEYS,
            _get_latest_ranks,
            compact_after,
            looked_up_by=PAIR_KEYS,
        )

    def initialize(self, prefs: DataFrame) -> None:
        """Write the initial snapshot of the lists, unless the store is already initialized."""
        if self._table.version() is not None:
            return
        null_stamp = F.lit(None).cast("struct<changed_at: timestamp, change_id: long>")
        edges = listed_pairs(prefs, clustered=True).select(
            *[F.col(name).cast("long") for name in PAIR_KEYS + RANK_COLUMNS]
        )
        self._table.replace(
            0, edges.withColumns({f"{side}_stamp": null_stamp for side in SIDES})
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes as one new version. Existing data is read only when compaction is due."""
        updates = {}
        for side in SIDES:
            matches_side = F.col("is_proposer") == (side == PROPOSER)
            updates[f"{side}_rank"] = F.when(matches_side, F.col("new_rank"))
            updates[f"{side}_stamp"] = F.when(
                matches_side, F.struct("changed_at", "change_id")
            )
        self._table.upsert(
            self._table.version() + 1, _get_latest_ranks(changes.withColumns(updates))
        )

    def edges(self, *id_filters: DataFrame) -> DataFrame:
        """Return the current ``edges``, optionally only those matching a row in any of ``id_filters``."""
        return self._table.read(*id_filters).select(*PAIR_KEYS, *RANK_COLUMNS)

    def per_proposer(
        self, transform: GroupTransform, placements: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``transform`` to each proposer's current ``edges``, shuffling the store only once.

        Each pair in ``placements`` gets an edge flagged in ``PLACED_COLUMN``, even if neither agent lists it.
        """
        rows, flag_aggs = self._table.uncombined(), {}
        if placements is not None:
            rows = union_by_name(
                rows,
                placements.select(*PAIR_KEYS)
                .dropna()
                .withColumn(PLACED_COLUMN, F.lit(True)),
            )
            flag_aggs = {PLACED_COLUMN: F.count(PLACED_COLUMN) > 0}

        def transform_latest(df: DataFrame, proposer_groups: Groups) -> DataFrame:
            return transform(
                _get_latest_ranks(df, **flag_aggs).select(
                    *PAIR_KEYS, *RANK_COLUMNS, *flag_aggs
                ),
                proposer_groups,
            )

        return Groups.of(rows, ["proposer_id"]).each(rows, transform_latest)

    def stored_rows(self) -> int:
        """Return the physical row count: one per pair, plus one for each uncompacted batch that updates it."""
        return self._table.stored_rows()

    def entries(self) -> DataFrame:
        """Return the current entries as ``prefs``, each with the ``change_id`` that set it, if any."""
        stamp = F.when(on_side(PROPOSER), F.col("proposer_stamp")).otherwise(
            F.col("acceptor_stamp")
        )
        active_entries = pairs_to_entries(self._table.read()).filter(
            "pref_rank IS NOT NULL"
        )
        return active_entries.select(
            *ENTRY_KEYS, "pref_rank", stamp["change_id"].alias("change_id")
        )


def _get_latest_ranks(rows: DataFrame, **aggregates: Column) -> DataFrame:
    latest = [
        F.max(F.struct(f"{side}_stamp", f"{side}_rank")).alias(side) for side in SIDES
    ]
    per_pair = rows.groupBy(*PAIR_KEYS).agg(
        *latest, *[value.alias(name) for name, value in aggregates.items()]
    )
    return per_pair.select(*PAIR_KEYS, *[f"{side}.*" for side in SIDES], *aggregates)
