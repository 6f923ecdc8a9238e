"""A published matching that is updated incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairloom.model import PAIR_KEYS
from pairloom.operators.outcomes import diff_matchings
from pairloom.plans.scratch import materialize
from pairloom.sources.versioned import VersionedTable


class MatchingStore:
    """Matched pairs stored in a versioned table, so that readers always see a consistent snapshot."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = VersionedTable(spark, folder, PAIR_KEYS, looked_up_by=PAIR_KEYS)

    def exists(self) -> bool:
        """Return whether any matching has been published."""
        return self._table.version() is not None

    def pairs(self, *id_filters: DataFrame) -> DataFrame:
        """Return the current pairs, optionally only those matching a row in any of ``id_filters``."""
        return self._table.read(*id_filters)

    def initialize(self, pairs: DataFrame) -> None:
        """Publish the initial matching, unless the store is already initialized."""
        self._table.replace(0, pairs.select(*PAIR_KEYS))

    def change_to(
        self, pairs: DataFrame, instead_of: DataFrame | None = None
    ) -> DataFrame:
        """Replace ``instead_of`` (default: all pairs) with ``pairs`` via inserts and deletes. Return the changed outcomes."""
        diff = materialize(
            diff_matchings(self.pairs() if instead_of is None else instead_of, pairs)
        )
        inserts, deletes = (
            diff.select("proposer_id", f"{prefix}_acceptor_id")
            .toDF(*PAIR_KEYS)
            .dropna()
            for prefix in ("new", "old")
        )
        self._table.upsert(self._table.version() + 1, inserts, removed=deletes)
        return diff
