"""Change-processing queries: batch merges, and streaming jobs that replay a stored table.

A replay splits the table into ``batches`` batches, and stops and restarts the job for each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.tokens import format_tokens
from pairloom.jobs.matching import rematch
from pairloom.model import PROPOSER, on_side
from pairloom.operators.changes import split_by_arrival
from pairloom.plans.folders import resolve_output_dir
from pairloom.solvers.shortlists import optimal_matching
from pairloom.sources.stored_lists import PreferenceStore
from pairloom.sources.stored_matching import MatchingStore
from pairloom.sources.tables import (
    load,
    load_changes,
    load_edges,
    load_list_lines,
    load_pairs,
    load_prefs,
)
from pairloom.streaming.activity import ChangeActivityJob, MutualInterestJob
from pairloom.streaming.instances import InstanceMatchingJob
from pairloom.streaming.list_ingest import ListIngestJob
from pairloom.streaming.lists import BlockingAlertJob, ListSummaryJob, LiveMatchingJob


def merge_preference_changes(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Merge ``pref_changes`` into the stored entries and return each entry with its latest applied change."""
    store = PreferenceStore(spark, resolve_output_dir(spark, out, "lists"))
    store.initialize(load_prefs(spark, tables))
    for batch in _load_change_batches(spark, tables, batches):
        store.merge(batch)
    return store.entries()


def rematch_after_changes(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Update the matching stored in ``out`` for ``pref_changes`` and return the proposers whose outcome changed."""
    store = MatchingStore(spark, resolve_output_dir(spark, out, "matching"))
    store.initialize(optimal_matching(load_edges(spark, tables)))
    return rematch(store, load_prefs(spark, tables), load_changes(spark, tables))


def stream_list_ingest(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Ingest the files stored in ``list_lines`` as a stream and return each agent's current preference list."""
    job = ListIngestJob(spark, resolve_output_dir(spark, out, "list-ingest"))
    lists = job.replay(
        split_by_arrival(load_list_lines(spark, tables), F.col("line_id"), batches)
    )
    tokens_col = format_tokens(F.col("tokens")).alias("tokens")
    return lists.select(
        on_side(PROPOSER).alias("is_proposer"),
        "agent_id",
        "line_count",
        "conflicting",
        tokens_col,
    )


def stream_instance_match(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Stream all instance files concurrently and return the size and rank sums of each valid instance's matching."""
    job = InstanceMatchingJob(spark, resolve_output_dir(spark, out, "instance-matches"))
    return job.replay(
        split_by_arrival(
            load(spark, tables, "instance_lines"), F.col("line_no"), batches
        )
    )


def stream_preference_state(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Return the length, tie count and first choice of each preference list modified by ``pref_changes``."""
    job = ListSummaryJob(
        spark,
        resolve_output_dir(spark, out, "list-summaries"),
        load_prefs(spark, tables),
    )
    summaries = job.replay(_load_change_batches(spark, tables, batches))
    return summaries.select(on_side(PROPOSER).alias("is_proposer"), "*").drop("side")


def stream_change_activity(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Return hourly counts of changes, withdrawals and late-arriving changes for each side."""
    return ChangeActivityJob(spark, resolve_output_dir(spark, out, "activity")).replay(
        _load_change_batches(spark, tables, batches)
    )


def stream_mutual_interest(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Return the pairs of agents that ranked each other within a 24-hour interval."""
    return MutualInterestJob(spark, resolve_output_dir(spark, out, "interest")).replay(
        _load_change_batches(spark, tables, batches)
    )


def stream_blocking_alerts(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Return the new blocking pairs that ``pref_changes`` introduces for the placements."""
    out = resolve_output_dir(spark, out, "alerts")
    job = BlockingAlertJob(
        spark, out, load_prefs(spark, tables), load_pairs(spark, tables, "placements")
    )
    return job.replay(_load_change_batches(spark, tables, batches))


def stream_live_matching(
    spark: SparkSession, tables: str, batches: int = 3, out: str | None = None
) -> DataFrame:
    """Maintain a stable matching while streaming ``pref_changes`` and return each proposer's partner."""
    job = LiveMatchingJob(
        spark,
        resolve_output_dir(spark, out, "live-matching"),
        load_prefs(spark, tables),
    )
    return job.replay(_load_change_batches(spark, tables, batches))


def _load_change_batches(
    spark: SparkSession, tables: str, batches: int
) -> list[DataFrame]:
    return split_by_arrival(
        load_changes(spark, tables), F.unix_micros("received_at"), batches
    )
