"""Clean, reshape and summarise preference tables.

Every function takes raw ``prefs``: rows containing a null do not count as entries, and duplicate pairs keep
their best rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairloom.functions.draws import uniform
from pairloom.model import (
    ACCEPTOR,
    AGENT_KEYS,
    ENTRY_KEYS,
    OPPOSITE_SIDE,
    PAIR_KEYS,
    PROPOSER,
    RANK_COLUMNS,
    SIDES,
    entry_pair_columns,
    order_keys_for_sort,
    is_entry,
    is_mutual,
    market_keys,
    on_side,
    side_name,
)
from pairloom.plans.groups import (
    GroupTransform,
    Groups,
    join_groups,
    single_row_df,
    union_by_name,
)


def to_side_prefs(df: DataFrame, side: str) -> DataFrame:
    """Convert a (proposer_id, acceptor_id, pref_rank) table to the ``prefs`` schema for the given side."""
    return df.select(
        *market_keys(df),
        F.lit(side).alias("side"),
        F.col(f"{side}_id").cast("long").alias("agent_id"),
        F.col(f"{OPPOSITE_SIDE[side]}_id").cast("long").alias("candidate_id"),
        "pref_rank",
    )


def both_sides(proposer_prefs: DataFrame, acceptor_prefs: DataFrame) -> DataFrame:
    """Union both sides' (proposer_id, acceptor_id, pref_rank) tables into ``prefs``."""
    return to_side_prefs(proposer_prefs, PROPOSER).unionByName(
        to_side_prefs(acceptor_prefs, ACCEPTOR)
    )


def agents(prefs: DataFrame) -> DataFrame:
    """Return the distinct list owners, including those with empty lists."""
    return prefs.select(*market_keys(prefs, *AGENT_KEYS)).distinct()


def split_ids_by_side(agents_df: DataFrame) -> list[DataFrame]:
    """Split (side, agent_id) rows into a ``proposer_id`` DataFrame and an ``acceptor_id`` DataFrame."""
    return [
        agents_df.filter(on_side(side)).selectExpr(f"agent_id AS {side}_id")
        for side in SIDES
    ]


def entries(prefs: DataFrame) -> DataFrame:
    """Deduplicate entries to one row per owner and candidate, keeping the best rank."""
    return (
        prefs.filter(is_entry())
        .groupBy(*market_keys(prefs, *ENTRY_KEYS))
        .agg(F.min("pref_rank").alias("pref_rank"))
    )


def entries_and_owners(prefs: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the deduplicated entries, plus one null placeholder row for each owner with any non-entry row.

    The placeholders let aggregations include agents with empty lists without a second scan and a join.
    ``extra_keys`` are added to the deduplication key.
    """
    masked_df = prefs.withColumns(
        {
            name: F.when(is_entry(), F.col(name))
            for name in ("candidate_id", "pref_rank")
        }
    )
    return masked_df.groupBy(*market_keys(prefs, *ENTRY_KEYS), *extra_keys).agg(
        F.min("pref_rank").alias("pref_rank")
    )


def filter_entries_by_pairs(prefs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``prefs`` rows that match one of the given pairs, in either direction."""
    keys = market_keys(prefs, *PAIR_KEYS)
    return join_groups(
        prefs.withColumns(entry_pair_columns()), pairs.select(*keys), keys, "semi"
    ).select(*prefs.columns)


def find_incomplete_entries(prefs: DataFrame) -> DataFrame:
    """Return the rows that have a candidate but no rank, or vice versa, with a ``reason`` column."""
    is_rank_null = F.col("pref_rank").isNull()
    reason = F.when(is_rank_null, "no_rank").otherwise("no_candidate")
    return prefs.filter(F.col("candidate_id").isNull() != is_rank_null).withColumn(
        "reason", reason
    )


def listed_pairs(prefs: DataFrame, clustered: bool = False) -> DataFrame:
    """Build a market's ``edges``: every pair listed by either side, with both ranks.

    A single aggregation on the pair key deduplicates entries and merges the two sides, and that key is not
    skewed by popular agents. If there is a ``pos`` column, it is taken from the proposer's entry.

    With ``clustered``, edges are clustered by proposer and sorted by rank, which makes them much smaller to store
    and to reshuffle by proposer. This costs an extra pass over the input to detect skewed proposers.
    """
    rank_cols = {
        f"{side}_rank": F.when(on_side(side), F.col("pref_rank")) for side in SIDES
    }
    if "pos" in prefs.columns:
        rank_cols["pos"] = F.when(on_side(PROPOSER), F.col("pos"))
    pair_keys = market_keys(prefs, *PAIR_KEYS)
    proposer_keys = market_keys(prefs, "proposer_id")
    directed_edges = (
        prefs.filter(is_entry())
        .withColumns(entry_pair_columns() | rank_cols)
        .select(*pair_keys, *rank_cols)
    )

    def merge_sides(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.min(name).alias(name) for name in rank_cols])

    def merge_and_sort(df: DataFrame, groups: Groups) -> DataFrame:
        return merge_sides(df, groups.with_keys(*pair_keys)).sortWithinPartitions(
            *order_keys_for_sort(proposer_keys), "proposer_rank"
        )

    return (
        Groups.of(directed_edges, proposer_keys)
        .bundled()
        .each(directed_edges, merge_and_sort)
        if clustered
        else merge_sides(directed_edges, pair_keys)
    )


def mutual_pairs(prefs: DataFrame, clustered: bool = False) -> DataFrame:
    """Return the ``edges`` where both agents list each other."""
    return listed_pairs(prefs, clustered).filter(is_mutual())


def pairs_to_entries(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one (side, agent_id, candidate_id) row per side, keeping its other columns.

    The rank columns become ``pref_rank``, given by the agent, and ``rank_received``, given by the candidate.
    """

    def build_entry_struct(side: str) -> Column:
        other_side = OPPOSITE_SIDE[side]
        column_mapping = {
            f"{side}_id": "agent_id",
            f"{other_side}_id": "candidate_id",
            f"{side}_rank": "pref_rank",
            f"{other_side}_rank": "rank_received",
        }
        fields = [
            F.col(old).alias(new)
            for old, new in column_mapping.items()
            if old in pairs.columns
        ]
        return F.struct(F.lit(side).alias("side"), *fields)

    passthrough_cols = [
        name for name in pairs.columns if name not in PAIR_KEYS + RANK_COLUMNS
    ]
    return pairs.select(
        *passthrough_cols, F.inline(F.array(*map(build_entry_struct, SIDES)))
    )


def swap_sides(edges: DataFrame) -> DataFrame:
    """Swap the proposer and acceptor columns of a pair table, so that the acceptors propose."""

    def swap_prefix(name: str) -> str:
        side, _, suffix = name.partition("_")
        return f"{OPPOSITE_SIDE[side]}_{suffix}" if side in SIDES else name

    return edges.toDF(*map(swap_prefix, edges.columns))


def apply_per_list(prefs: DataFrame, transform: GroupTransform) -> DataFrame:
    """Apply a transform to each owner's rows, using a single shuffle for all but the skewed owners."""
    return Groups.of(prefs, market_keys(prefs, *AGENT_KEYS)).each(prefs, transform)


def normalize(prefs: DataFrame) -> DataFrame:
    """Normalise ``prefs`` to one row per entry, with dense ranks and positions, and one null row per empty list."""
    ranked_df = apply_per_list(
        prefs,
        lambda df, groups: groups.rank(
            entries_and_owners(df), "pref_rank", "candidate_id"
        ),
    )
    return ranked_df.filter(is_entry() | (F.col("pos") == 0)).select(
        *market_keys(prefs, *ENTRY_KEYS),
        F.when(is_entry(), F.col("choice_no")).alias("pref_rank"),
        F.when(is_entry(), F.col("pos")).alias("pos"),
    )


def empty_lists(prefs: DataFrame) -> DataFrame:
    """Return the owners whose preference lists are empty."""
    return _get_owners(prefs).filter(~F.col("has_entries")).drop("has_entries")


def _get_owners(prefs: DataFrame) -> DataFrame:
    return prefs.groupBy(*market_keys(prefs, *AGENT_KEYS)).agg(
        F.bool_or(is_entry()).alias("has_entries")
    )


def transpose(prefs: DataFrame) -> DataFrame:
    """Return the entries with ``pos``, a zero-based row number per candidate ordered by agent ID."""
    entries_df = prefs.filter(is_entry())
    candidate_groups = Groups.of(entries_df, market_keys(prefs, "side", "candidate_id"))
    return candidate_groups.each(
        entries_df, lambda df, groups: groups.number(entries(df), ["agent_id"])
    )


def assign_ties(prefs: DataFrame, p_tie: float, seed: int = 0) -> DataFrame:
    """Randomly reassign ties, preserving each list's order: ``new_rank`` repeats with probability ``p_tie``."""
    if not 0 <= p_tie <= 1:
        raise ValueError(f"p_tie must be between 0 and 1, not {p_tie}")
    ends_tie = (
        uniform(F.lit(seed), "tie", *market_keys(prefs, *ENTRY_KEYS)) >= p_tie
    ).cast("long")
    increments = {"pos": F.lit(1), "new_rank": ends_tie}
    cumulative_df = apply_per_list(
        prefs,
        lambda df, groups: groups.running(
            entries(df), ["pref_rank", "candidate_id"], increments
        ),
    )
    return cumulative_df.withColumns(
        {"pos": F.col("pos") - 1, "new_rank": F.col("new_rank") - ends_tie + 1}
    )


def tie_groups(prefs: DataFrame) -> DataFrame:
    """Return one row per owner and rank, with the sorted ``candidates`` at that rank and their count."""
    tie_keys = market_keys(prefs, *AGENT_KEYS, "pref_rank")
    candidate_ids = F.collect_list("candidate_id").alias("ids")
    grouped_df = apply_per_list(
        prefs,
        lambda df, _: entries(df)
        .groupBy(*order_keys_for_sort(tie_keys))
        .agg(candidate_ids),
    )
    return grouped_df.selectExpr(
        *tie_keys, "bigint(size(ids)) AS group_size", "sort_array(ids) AS candidates"
    )


def summarize_entries(deduped_prefs: DataFrame) -> DataFrame:
    """Compute each owner's ``entries``, ``ties`` (entries minus distinct ranks) and ``first_choice_id``.

    ``deduped_prefs`` must have no duplicate entries, and may include null placeholder rows for owners.
    """
    per_rank_df = deduped_prefs.groupBy(
        *market_keys(deduped_prefs, *AGENT_KEYS, "pref_rank")
    ).agg(F.count("candidate_id").alias("size"), F.min("candidate_id").alias("head"))
    return per_rank_df.groupBy(*market_keys(deduped_prefs, *AGENT_KEYS)).agg(
        F.sum("size").alias("entries"),
        (F.sum("size") - F.count("pref_rank")).alias("ties"),
        F.min_by("head", "pref_rank").alias("first_choice_id"),
    )


def compute_side_stats(prefs: DataFrame) -> DataFrame:
    """Compute ``agents``, ``avg_length`` and ``avg_ties`` per side, returning two rows even for empty input."""
    sides_df = single_row_df(prefs.sparkSession, sides=list(SIDES)).select(
        F.explode("sides").alias("side")
    )
    return (
        union_by_name(summarize_entries(entries_and_owners(prefs)), sides_df)
        .groupBy("side")
        .agg(
            F.count("entries").alias("agents"),
            F.avg("entries").alias("avg_length"),
            F.avg("ties").alias("avg_ties"),
        )
    )


def lookup_ranks(pairs: DataFrame, prefs: DataFrame) -> DataFrame:
    """Add columns to each pair showing whether each side lists the other (``*_lists``) and at what rank."""
    keys = market_keys(prefs, *PAIR_KEYS)
    edges = listed_pairs(filter_entries_by_pairs(prefs, pairs.select(*keys).distinct()))
    joined_df = join_groups(
        pairs.drop(*RANK_COLUMNS), edges.select(*keys, *RANK_COLUMNS), keys, "left"
    )
    return joined_df.withColumns(
        {f"{side}_lists": F.col(f"{side}_rank").isNotNull() for side in SIDES}
    )


def one_sided_entries(prefs: DataFrame) -> DataFrame:
    """Return the unreciprocated entries with a ``reason``: unknown_agent, empty_list or not_listed."""
    one_sided_df = pairs_to_entries(listed_pairs(prefs).filter(~is_mutual())).filter(
        F.col("pref_rank").isNotNull()
    )
    candidates_df = _get_owners(prefs).withColumn("side", side_name(on_side(ACCEPTOR)))
    keys = market_keys(prefs, "side", "candidate_id")
    reason = (
        F.when(F.col("has_entries").isNull(), "unknown_agent")
        .when(F.col("has_entries"), "not_listed")
        .otherwise("empty_list")
    )
    joined_df = join_groups(
        one_sided_df,
        candidates_df.withColumnRenamed("agent_id", "candidate_id"),
        keys,
        "left",
    )
    return joined_df.select(
        *market_keys(prefs, *ENTRY_KEYS), "pref_rank", reason.alias("reason")
    )
