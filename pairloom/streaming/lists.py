"""Streaming jobs that apply the edit stream to stored preference lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pairloom.model import (
    AGENT_KEYS,
    PAIR_KEYS,
    PROPOSER,
    RANK_COLUMNS,
    SIDES,
    is_mutual,
)
from pairloom.operators.audit import blocking_against, find_blocking_claims, claims
from pairloom.operators.changes import changes_to_edits
from pairloom.operators.outcomes import get_proposer_outcomes
from pairloom.operators.preferences import (
    split_ids_by_side,
    to_side_prefs,
    summarize_entries,
)
from pairloom.plans.groups import Groups, union_by_name
from pairloom.plans.scratch import materialize
from pairloom.solvers.repair import repair_matching
from pairloom.solvers.shortlists import optimal_matching
from pairloom.sources.stored_lists import PreferenceStore
from pairloom.sources.stored_matching import MatchingStore
from pairloom.streaming.activity import deduplicate_stream
from pairloom.streaming.base import StreamJob

# When a batch edits more than this fraction of the stored pairs, one full scan is cheaper than several key lookups.
_WIDE = 0.01


class ListUpdateJob(StreamJob):
    """Maintains the current preference lists in ``store``, initialized from ``prefs`` on the first run."""

    def __init__(self, spark: SparkSession, folder: str, prefs: DataFrame) -> None:
        super().__init__(spark, folder)
        self.store = PreferenceStore(spark, f"{folder}/lists")
        self.store.initialize(prefs)


class ListSummaryJob(ListUpdateJob):
    """Summarizes every edited preference list. Each batch looks up only the lists of the agents it contains."""

    def __init__(self, spark: SparkSession, folder: str, prefs: DataFrame) -> None:
        super().__init__(spark, folder, prefs)
        self._summaries = self.table("summaries", AGENT_KEYS, looked_up_by=["agent_id"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return super().writers(deduplicate_stream(stream_df.drop("received_at")))

    def update(self, batch_df: DataFrame, version: int) -> None:
        self.store.merge(batch_df)
        counts_df = materialize(
            changes_to_edits(batch_df)
            .groupBy(*AGENT_KEYS)
            .agg(F.count("*").alias("changes"))
        )
        editors_df = counts_df.select(*AGENT_KEYS)
        if self._summaries.version() is not None:
            counts_df = counts_df.unionByName(
                self._summaries.read(editors_df).select(*counts_df.columns)
            )
        side_prefs_dfs = [
            to_side_prefs(
                self.store.edges(ids).withColumnRenamed(f"{side}_rank", "pref_rank"),
                side,
            )
            for side, ids in zip(SIDES, split_ids_by_side(editors_df))
        ]
        entries_df = union_by_name(
            union_by_name(*side_prefs_dfs).filter("pref_rank IS NOT NULL"), editors_df
        )
        totals_df = counts_df.groupBy(*AGENT_KEYS).agg(
            F.sum("changes").alias("changes")
        )
        self._summaries.upsert(
            version, totals_df.join(summarize_entries(entries_df), AGENT_KEYS)
        )

    def result(self) -> DataFrame:
        """Return the ``changes``, ``entries`` and ``ties`` counts and ``first_choice_id`` of each agent with edits."""
        return self._summaries.read()


class BlockingAlertJob(ListUpdateJob):
    """Maintains an open alert for each pair that currently blocks the ``placed`` matching but did not initially.

    The ``alerts`` table holds every pair that has ever blocked. Initial blocking pairs (``at_first``) are never open.
    """

    def __init__(
        self, spark: SparkSession, folder: str, prefs: DataFrame, placed: DataFrame
    ) -> None:
        super().__init__(spark, folder, prefs)
        self._placed = self.table("placed", looked_up_by=PAIR_KEYS)
        self._alerts = self.table("alerts", PAIR_KEYS, looked_up_by=["proposer_id"])
        self._rows_at_start = self.store.stored_rows()
        self._placed.replace(0, placed.select(*PAIR_KEYS))
        if self._alerts.version() is None:
            self._alerts.replace(
                0,
                self._all_blocking().selectExpr(
                    "*", "true AS at_first", "false AS open"
                ),
            )

    def update(self, batch_df: DataFrame, version: int) -> None:
        self.store.merge(batch_df)
        if batch_df.count() > _WIDE * self._rows_at_start:
            blocking_df = self._all_blocking()
            existing_df = self._alerts.read()
        else:
            affected_df = self._affected_by(batch_df)
            matched_df = materialize(
                self._placed.read(*[affected_df.select(key) for key in PAIR_KEYS])
            )
            blocking_df = blocking_against(
                affected_df, materialize(self.store.edges(matched_df))
            )
            existing_df = self._alerts.read(affected_df.select(*PAIR_KEYS))

        # ``at_first`` is non-null only for existing alerts, which are rewritten only if their ranks have changed.
        new_ranks = [
            F.expr(f"max(IF(at_first IS NULL, {rank}, NULL)) AS {rank}")
            for rank in RANK_COLUMNS
        ]
        old_ranks = [
            F.expr(f"max(IF(at_first IS NULL, NULL, {rank})) AS old_{rank}")
            for rank in RANK_COLUMNS
        ]
        at_first = F.expr("count_if(at_first) > 0 AS at_first")
        merged_df = (
            union_by_name(blocking_df, existing_df)
            .groupBy(*PAIR_KEYS)
            .agg(*new_ranks, *old_ranks, at_first)
        )
        changed_df = merged_df.filter(
            " OR ".join(f"NOT {rank} <=> old_{rank}" for rank in RANK_COLUMNS)
        )
        is_open = is_mutual() & ~F.col("at_first")
        self._alerts.upsert(
            version,
            changed_df.select(
                *PAIR_KEYS, *RANK_COLUMNS, "at_first", is_open.alias("open")
            ),
        )

    def result(self) -> DataFrame:
        """Return the pairs with an open alert and their current ranks."""
        return self._alerts.read().filter("open").select(*PAIR_KEYS, *RANK_COLUMNS)

    def _all_blocking(self) -> DataFrame:
        return find_blocking_claims(
            materialize(self.store.per_proposer(claims, self._placed.read()))
        )

    def _affected_by(self, batch_df: DataFrame) -> DataFrame:
        """Return the edges of the edited pairs, plus all edges of any agent that edited its entry for its partner."""
        edits_df = batch_df.select(*PAIR_KEYS, "is_proposer").distinct()
        partner_edits_df = materialize(
            self._placed.read(batch_df.select(*PAIR_KEYS)).join(edits_df, PAIR_KEYS)
        )
        proposers_df = partner_edits_df.filter("is_proposer").select("proposer_id")
        acceptors_df = partner_edits_df.filter("NOT is_proposer").select("acceptor_id")
        return materialize(
            self.store.edges(batch_df.select(*PAIR_KEYS), proposers_df, acceptors_df)
        )


class LiveMatchingJob(ListUpdateJob):
    """Publishes a stable matching for the current preference lists after each batch.

    The first batch solves the whole market. Later batches update the matching incrementally with
    ``repair_matching`` and write only the pairs that change.
    """

    def __init__(self, spark: SparkSession, folder: str, prefs: DataFrame) -> None:
        super().__init__(spark, folder, prefs)
        self.matching = MatchingStore(spark, f"{folder}/matching")

    def update(self, batch_df: DataFrame, version: int) -> None:
        self.store.merge(batch_df)
        if self.matching.exists():
            repair_matching(self.matching, self.store, batch_df)
        else:
            mutual_df = materialize(
                self.store.per_proposer(
                    lambda edges_df, _: edges_df.filter(is_mutual())
                )
            )
            self.matching.initialize(optimal_matching(mutual_df))

    def result(self) -> DataFrame:
        """Return every proposer with a non-empty preference list and its partner, or null if unmatched."""

        def select_proposer_ids(edges_df: DataFrame, _: Groups) -> DataFrame:
            return (
                edges_df.filter("proposer_rank IS NOT NULL")
                .selectExpr("proposer_id AS agent_id")
                .distinct()
            )

        proposers_df = self.store.per_proposer(select_proposer_ids).withColumn(
            "side", F.lit(PROPOSER)
        )
        return get_proposer_outcomes(self.matching.pairs(), proposers_df)
