"""Validate any pairing against the preference lists.

``pairs`` must be distinct and non-null, as returned by ``get_recorded_pairs``, but need not be one-to-one.
An agent with several partners is evaluated on its best-ranked one; an unlisted partner, or no partner, ranks last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairloom.functions.draws import required_sample_size, uniform
from pairloom.model import (
    ACCEPTOR,
    AGENT_KEYS,
    ENTRY_KEYS,
    OPPOSITE_SIDE,
    PAIR_KEYS,
    PROPOSER,
    SIDES,
    entry_pair_columns,
    is_entry,
    is_mutual,
    market_keys,
)
from pairloom.operators.preferences import (
    pairs_to_entries,
    entries,
    filter_entries_by_pairs,
    listed_pairs,
    mutual_pairs,
)
from pairloom.plans.groups import (
    GroupTransform,
    Groups,
    join_groups,
    single_row_df,
    semi_join_any,
    union_by_name,
)
from pairloom.plans.scratch import materialize

VIOLATION_TYPES = ["unacceptable", "inconsistent", "double_booked", "blocking"]

# Boolean column that flags whether an edge is part of a pairing.
PLACED_COLUMN = "_placed"


class InvalidMatching(RuntimeError):
    """Raised when a pairing that must be a stable matching fails validation."""


def get_recorded_pairs(records: DataFrame) -> DataFrame:
    """Return the distinct pairs in one side's records, dropping nulls. A null partner means unmatched."""
    return records.select(*market_keys(records, *PAIR_KEYS)).dropna().distinct()


def unacceptable_pairs(pairs: DataFrame, prefs: DataFrame) -> DataFrame:
    """Return one row for each pair and ``side`` where the agent does not list its partner."""
    keys = market_keys(pairs, *PAIR_KEYS, "side")
    partner_entries = entries(filter_entries_by_pairs(prefs, pairs)).withColumns(
        entry_pair_columns()
    )
    return (
        pairs.withColumn("side", F.explode(F.lit(list(SIDES))))
        .select(*keys)
        .join(partner_entries, keys, "anti")
    )


def inconsistent_pairs(
    proposer_records: DataFrame, acceptor_records: DataFrame
) -> DataFrame:
    """Return the mismatches between the acceptors that each proposer ``claims`` and those it is ``claimed_by``.

    Either column is null if that side has no record for the proposer. This is a full outer join written as
    three joins, each of which Spark can split if the data is skewed on a proposer.
    """
    keys = market_keys(proposer_records, "proposer_id")
    proposer_claims = proposer_records.select(
        *keys, F.col("acceptor_id").alias("claims")
    )
    acceptor_claims = acceptor_records.select(
        *keys, F.col("acceptor_id").alias("claimed_by")
    )
    mismatches = join_groups(proposer_claims, acceptor_claims, keys).filter(
        "claims != claimed_by"
    )
    one_sided_claims = (
        join_groups(left, right.select(*keys).distinct(), keys, "anti")
        for left, right in (
            (proposer_claims, acceptor_claims),
            (acceptor_claims, proposer_claims),
        )
    )
    return union_by_name(mismatches, *one_sided_claims)


def get_partner_ranks(pairs: DataFrame, prefs: DataFrame) -> DataFrame:
    """Return the best ``partner_rank`` for each agent that lists at least one of its partners."""
    partner_entries = filter_entries_by_pairs(prefs, pairs).filter(is_entry())
    return partner_entries.groupBy(*market_keys(prefs, *AGENT_KEYS)).agg(
        F.min("pref_rank").alias("partner_rank")
    )


def preferred_alternatives(pairs: DataFrame, prefs: DataFrame) -> DataFrame:
    """Return the entries that each agent strictly prefers to its partner, along with ``partner_rank``."""
    joined = join_groups(
        entries(prefs),
        get_partner_ranks(pairs, prefs),
        market_keys(prefs, *AGENT_KEYS),
        "left",
    )
    preferred = joined.filter("partner_rank IS NULL OR pref_rank < partner_rank")
    return preferred.select(
        *market_keys(prefs, *ENTRY_KEYS), "pref_rank", "partner_rank"
    )


def blocking_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the mutual ``edges`` whose agents both strictly prefer each other to their current assignment."""
    return find_blocking_claims(materialize(mark_placed(edges, pairs, claims)))


def mark_placed(
    edges: DataFrame, pairs: DataFrame, transform: GroupTransform | None = None
) -> DataFrame:
    """Add ``PLACED_COLUMN`` to the edges, optionally applying a per-proposer ``transform`` in the same shuffle."""
    combined = union_by_name(
        edges,
        pairs.select(*market_keys(edges, *PAIR_KEYS))
        .dropna()
        .withColumn("_mark", F.lit(True)),
    )

    def add_placed_flag(df: DataFrame, proposers: Groups) -> DataFrame:
        with_counts = (
            proposers.within("acceptor_id")
            .attach(df, _marks=F.count("_mark"))
            .filter("_mark IS NULL")
        )
        marked = with_counts.select(
            *proposers.with_keys(*edges.columns),
            (F.col("_marks") > 0).alias(PLACED_COLUMN),
        )
        return transform(marked, proposers) if transform else marked

    return (
        Groups.of(combined, market_keys(edges, "proposer_id"))
        .bundled()
        .each(combined, add_placed_flag)
    )


def claims(marked: DataFrame, proposers: Groups) -> DataFrame:
    """Return the edges flagged by ``PLACED_COLUMN``, plus mutual edges the proposer strictly prefers to its assignment."""
    with_partner_rank = proposers.attach(
        marked, partner_rank=F.expr(f"min(IF({PLACED_COLUMN}, proposer_rank, NULL))")
    )
    is_preferred = is_mutual() & F.expr(
        "partner_rank IS NULL OR proposer_rank < partner_rank"
    )
    return with_partner_rank.filter(F.col(PLACED_COLUMN) | is_preferred).select(
        *marked.columns
    )


def find_blocking_claims(claims_df: DataFrame) -> DataFrame:
    """Return the blocking pairs in the materialized output of ``claims``."""
    return _filter_preferred_edges(
        claims_df.filter(f"NOT {PLACED_COLUMN}").drop(PLACED_COLUMN),
        claims_df.filter(PLACED_COLUMN),
        ACCEPTOR,
    )


def blocking_against(edges: DataFrame, held: DataFrame) -> DataFrame:
    """Return the mutual ``edges`` that both agents strictly prefer to ``held``, a pairing with its true ranks."""
    return _filter_preferred_edges(
        _filter_preferred_edges(edges.filter(is_mutual()), held, PROPOSER),
        held,
        ACCEPTOR,
    )


def find_incident_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize the pairs that share an agent with any edge. Only these determine whether the edges are blocking."""
    return materialize(
        semi_join_any(
            pairs,
            *[edges.select(*market_keys(edges, id_column)) for id_column in PAIR_KEYS],
        )
    )


def enlargeable_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the mutual pairs whose members could each take an unmatched agent without then blocking together.

    Each member's ``spare_*_id`` is its best unmatched mutual candidate. A stable matching without such pairs is
    at least two thirds the size of the largest one.
    """
    edges = edges.filter(is_mutual())
    matched_edges = edges.join(pairs, market_keys(edges, *PAIR_KEYS), "semi")
    for side in SIDES:
        other_side = OPPOSITE_SIDE[side]
        keys = market_keys(edges, f"{side}_id")
        candidate_keys = market_keys(edges, f"{other_side}_id")
        unmatched_candidates = join_groups(
            edges, pairs.select(*candidate_keys).distinct(), candidate_keys, "anti"
        )
        best_candidate = F.expr(
            f"min(struct({side}_rank AS rank, {other_side}_id AS id)) AS spare_{other_side}"
        )
        matched_edges = join_groups(
            matched_edges, unmatched_candidates.groupBy(*keys).agg(best_candidate), keys
        )
    return matched_edges.filter(
        "spare_acceptor.rank <= proposer_rank OR spare_proposer.rank <= acceptor_rank"
    ).selectExpr(
        *market_keys(edges, *PAIR_KEYS),
        *[f"spare_{side}.id AS spare_{side}_id" for side in (ACCEPTOR, PROPOSER)],
    )


def verify(
    pairs: DataFrame,
    edges: DataFrame,
    acceptor_records: DataFrame | None = None,
    markets: DataFrame | None = None,
) -> DataFrame:
    """Return one row per market with the number of ``pairs``, a count per violation type and a ``valid`` flag.

    ``unacceptable`` counts pair members that do not list their partner, ``double_booked`` counts agents in several
    pairs and ``blocking`` counts blocking pairs. ``inconsistent`` counts mismatches with ``acceptor_records``. If
    that is omitted, ``pairs`` serves as the record of both sides, which then agree unless an agent is double
    booked. ``markets`` lists markets that must appear in the result even if they have no pairs or edges.
    """
    market_columns = market_keys(edges)
    claims_df = materialize(mark_placed(edges, pairs, claims))
    held = claims_df.filter(PLACED_COLUMN)
    partner_counts = (
        pairs_to_entries(pairs.select(*market_columns, *PAIR_KEYS))
        .groupBy(*market_columns, *AGENT_KEYS)
        .count()
    )
    if markets is None:
        markets = (
            pairs.limit(0) if market_columns else single_row_df(pairs.sparkSession)
        )
    partial_counts = [
        markets.selectExpr(*market_columns, "0L AS inconsistent"),
        pairs.selectExpr(*market_columns, "1 AS pairs", "2 AS unacceptable"),
        held.selectExpr(
            *market_columns,
            "-int(proposer_rank IS NOT NULL) - int(acceptor_rank IS NOT NULL) AS unacceptable",
        ),
        partner_counts.filter("count > 1").selectExpr(
            *market_columns, "1 AS double_booked"
        ),
        find_blocking_claims(claims_df).selectExpr(*market_columns, "1 AS blocking"),
    ]
    if acceptor_records is not None:
        partial_counts.append(_count_inconsistent_pairs(pairs, acceptor_records))
    totals = [
        F.expr(f"nvl(sum({name}), 0) AS {name}") for name in ["pairs", *VIOLATION_TYPES]
    ]
    return (
        union_by_name(*partial_counts)
        .groupBy(*market_columns)
        .agg(*totals)
        .withColumn("valid", F.greatest(*VIOLATION_TYPES) == 0)
    )


def require_stable(pairs: DataFrame, edges: DataFrame) -> None:
    """Raise ``InvalidMatching`` unless the pairs are a stable matching in every market."""
    failure = verify(pairs, edges).filter("NOT valid").first()
    if failure is not None:
        raise InvalidMatching(f"not a stable matching: {failure.asDict()}")


def estimate_blocking_share(
    pairs: DataFrame, prefs: DataFrame, error: float = 0.01, failure_prob: float = 1e-6
) -> DataFrame:
    """Estimate the fraction of mutual pairs that are blocking, using a deterministic sample.

    Returns one row with ``blocking_share`` and the sample size, ``checked_pairs``. By Hoeffding's inequality, the
    estimate is off by more than ``error`` with probability below ``failure_prob``. Pairs are sampled by a hash of
    their ids, so both sides filter out the same pairs during the scan and only the sample is shuffled.
    """
    required_size = required_sample_size(error, failure_prob)
    fraction = 1.0
    size = prefs.count() / 2
    while True:
        fraction = min(1.0, fraction * 1.3 * required_size / max(size, 1))
        sample = materialize(
            mutual_pairs(
                prefs.filter(
                    uniform(F.lit(0), "audit", *entry_pair_columns().values())
                    < fraction
                )
            )
        )
        size = sample.count()
        if size >= required_size or fraction == 1.0:
            break
    held = materialize(
        listed_pairs(filter_entries_by_pairs(prefs, find_incident_pairs(pairs, sample)))
    )
    blocking = blocking_against(sample, held)
    return blocking.selectExpr(
        f"try_divide(count(*), {size}) AS blocking_share", f"{size}L AS checked_pairs"
    )


def _filter_preferred_edges(edges: DataFrame, held: DataFrame, side: str) -> DataFrame:
    """Keep the edges that the agent on ``side`` strictly prefers to all of its partners in ``held``."""
    keys = market_keys(edges, f"{side}_id")
    partner_ranks = held.groupBy(*keys).agg(F.min(f"{side}_rank").alias("partner_rank"))
    joined = join_groups(edges, partner_ranks, keys, "left")
    return joined.filter(f"partner_rank IS NULL OR {side}_rank < partner_rank").select(
        *edges.columns
    )


def _count_inconsistent_pairs(
    proposer_records: DataFrame, acceptor_records: DataFrame
) -> DataFrame:
    """Count the rows that ``inconsistent_pairs`` would return for each proposer, without running the joins."""
    keys = market_keys(proposer_records, *PAIR_KEYS)
    records = union_by_name(
        proposer_records.selectExpr(*keys, "1 AS placed"),
        acceptor_records.selectExpr(*keys, "1 AS confirmed"),
    )
    pair_counts = records.groupBy(*keys).agg(
        F.expr("count(placed) AS p"), F.expr("count(confirmed) AS c")
    )
    mismatch_count = F.expr(
        "greatest(sum(p), 1) * greatest(sum(c), 1) - sum(p * c) AS inconsistent"
    )
    return (
        pair_counts.groupBy(*market_keys(proposer_records, "proposer_id"))
        .agg(mismatch_count)
        .drop("proposer_id")
    )
