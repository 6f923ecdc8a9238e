"""Queries that compute matchings for the stored markets."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions.tokens import format_tokens
from pairloom.jobs import collections, matching
from pairloom.model import AGENT_KEYS, MARKET_KEY, PAIR_KEYS, PROPOSER, SIDES
from pairloom.operators import audit, outcomes, scores
from pairloom.operators.preferences import agents, mutual_pairs
from pairloom.plans.folders import resolve_output_dir
from pairloom.plans.groups import single_row_df, union_by_name
from pairloom.plans.scratch import materialize, scratch_folder
from pairloom.solvers import maximum, policies, rounds, shortlists
from pairloom.sources import list_files
from pairloom.sources.tables import (
    load,
    load_edges,
    load_instances,
    load_list_lines,
    load_pairs,
    load_prefs,
    load_side,
    save,
)


def stable_match(spark: SparkSession, tables: str) -> DataFrame:
    """Run deferred acceptance and return the matched pairs with both sides' ranks."""
    return _run_solver(spark, tables, rounds.BASIC).pairs


def large_stable_match(spark: SparkSession, tables: str) -> DataFrame:
    """Return each proposer's partner in a 2/3-approximation of the maximum stable matching."""
    return outcomes.get_proposer_outcomes(
        _run_solver(spark, tables, rounds.LARGE).pairs,
        load_side(spark, tables, PROPOSER),
    )


def round_limited_match(
    spark: SparkSession, tables: str, max_rounds: int = 3
) -> DataFrame:
    """Run deferred acceptance for up to ``max_rounds`` and return the provisional pairs with a ``converged`` flag."""
    return _get_provisional_pairs(_run_solver(spark, tables, rounds.BASIC, max_rounds))


def round_limited_large_match(
    spark: SparkSession, tables: str, max_rounds: int = 3
) -> DataFrame:
    """Run the two-pass solver for up to ``max_rounds`` and return the provisional pairs with a ``converged`` flag."""
    return _get_provisional_pairs(_run_solver(spark, tables, rounds.LARGE, max_rounds))


def match_round_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-round counts of offers, active proposers and pairs for deferred acceptance."""
    return _run_solver(spark, tables, rounds.BASIC).trace()


def large_match_round_trace(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-round counts of offers, active proposers and pairs for the two-pass solver."""
    return _run_solver(spark, tables, rounds.LARGE).trace()


def match_report(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Return each solver's matching size, round count and validity. Results go to per-solver directories in ``out``."""
    out = resolve_output_dir(spark, out, "matchings")
    edges = load_edges(spark, tables, one_sided=True)
    reports = []
    for algorithm in (rounds.BASIC, rounds.LARGE):
        _, report = matching.match_edges(edges, algorithm, f"{out}/{algorithm}")
        reports.append(single_row_df(spark, **asdict(report)))
    agent_counts = dict(
        agents(load_prefs(spark, tables)).groupBy("side").count().collect()
    )
    unmatched_cols = [
        (agent_counts.get(side, 0) - F.col("pairs")).alias(f"unmatched_{side}s")
        for side in SIDES
    ]
    return union_by_name(*reports).select(
        "algorithm", "pairs", "rounds", *unmatched_cols, "valid"
    )


def resume_stopped_match(
    spark: SparkSession, tables: str, stop_after: int = 3, out: str | None = None
) -> DataFrame:
    """Checkpoint a partial run in ``out``, resume it, and return each proposer's partner before and after resuming."""
    out = resolve_output_dir(spark, out, "saved-run")
    edges = load_edges(spark, tables, one_sided=True)
    partial_run = matching.match_resumably(edges, out, rounds.BASIC, stop_after)
    resumed_run = matching.match_resumably(edges, out, rounds.BASIC)
    partial_outcomes = outcomes.get_proposer_outcomes(
        partial_run.pairs, load_side(spark, tables, PROPOSER)
    )
    return partial_outcomes.toDF("proposer_id", "acceptor_at_stop").join(
        resumed_run.pairs.select(*PAIR_KEYS), "proposer_id", "left"
    )


def match_list_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Restore the list files stored in ``list_lines``, run the main job on them and return each proposer's partner."""
    out = resolve_output_dir(spark, out, "matching")
    with scratch_folder(spark) as temp_dir:
        list_files.write_lines(load_list_lines(spark, tables), temp_dir)
        return matching.match_list_files(spark, temp_dir, out).outcomes()


def match_agent_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Run deferred acceptance on the nested ``agent_lists`` and return each proposer's verified partner."""
    return matching.match_nested_lists(load(spark, tables, "agent_lists")).outcomes()


def match_instance_files(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each proposer's partner in a large stable matching of each valid instance file."""
    out = resolve_output_dir(spark, out, "instance-matchings")
    instances = load_instances(spark, tables)
    pairs = collections.match_instances(instances, out).pairs
    return outcomes.get_proposer_outcomes(pairs, instances.agents()).withColumnRenamed(
        MARKET_KEY, "instance_id"
    )


def instance_match_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each instance file's ``status`` and ``n``, plus the pair count and verification result for valid files."""
    instances = load_instances(spark, tables)
    report = collections.match_instances(instances).report.selectExpr(
        f"{MARKET_KEY} AS instance_id", "pairs", "valid"
    )
    return (
        instances.checks()
        .select("instance_id", "status", "n")
        .join(report, "instance_id", "left")
    )


def match_random_markets(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Return each agent's list and partner in a large stable matching of each market in ``market_requests``."""
    out = resolve_output_dir(spark, out, "random-matchings")
    lists, result = collections.match_random_markets(
        load(spark, tables, "market_requests"), out
    )
    return outcomes.with_partners(lists, result.pairs).select(
        F.col(MARKET_KEY).alias("request_id"),
        *AGENT_KEYS,
        format_tokens(F.col("tokens")).alias("tokens"),
        "partner_id",
    )


def agent_assignments(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Write each agent's outcome in the proposer-optimal matching to a table partitioned by side, and return it."""
    out = resolve_output_dir(spark, out, "assignments")
    pairs = shortlists.optimal_matching(load_edges(spark, tables))
    return save(
        outcomes.assignments(pairs, load_prefs(spark, tables)),
        out,
        partition_by=["side"],
    )


def match_with_seats(spark: SparkSession, tables: str) -> DataFrame:
    """Return the proposer-optimal assignment under the acceptor capacities in ``acceptor_seats``."""
    edges = mutual_pairs(load_prefs(spark, tables))
    return shortlists.match_with_seats(
        edges, load(spark, tables, "acceptor_seats")
    ).select(*PAIR_KEYS, "seat_no")


def match_by_lottery(
    spark: SparkSession, tables: str, draws: int = 3, draw_key: int = 0
) -> DataFrame:
    """Return each agent's partner under each of ``draws`` tie-breaking lotteries."""
    return policies.match_by_lottery(
        load_edges(spark, tables), load_prefs(spark, tables), draws, draw_key
    )


def fairest_stable_match(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pairs, with both sides' ranks, of a verified stable matching with a low total rank sum."""
    edges = load_edges(spark, tables)
    pairs = materialize(policies.find_fair_matching(edges))
    audit.require_stable(pairs, edges)
    return pairs


def almost_stable_match(
    spark: SparkSession, tables: str, share: float = 0.01
) -> DataFrame:
    """Return each proposer's partner and ``blocking`` pair count, allowing up to ``share`` of mutual pairs to block."""
    pairs, blocking_pairs = policies.find_almost_stable_matching(
        load_edges(spark, tables), share
    )
    blocking_counts = blocking_pairs.groupBy("proposer_id").agg(
        F.count("*").alias("blocking")
    )
    partners = outcomes.get_proposer_outcomes(pairs, load_side(spark, tables, PROPOSER))
    return partners.join(blocking_counts, "proposer_id", "left").fillna({"blocking": 0})


def near_maximum_matching(
    spark: SparkSession, tables: str, share: float = 0.97
) -> DataFrame:
    """Return each proposer's partner in a matching of at least ``share`` of the maximum cardinality, ignoring ranks."""
    pairs = maximum.find_maximum_matching(load_edges(spark, tables), share)
    return outcomes.get_proposer_outcomes(pairs, load_side(spark, tables, PROPOSER))


def match_from_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the verified proposer-optimal pairs based on the latest meeting scores."""
    latest_scores = scores.get_latest_scores(load(spark, tables, "pair_ratings"))
    edges = materialize(scores.scores_to_edges(latest_scores.dropna()))
    pairs = shortlists.optimal_matching(edges)
    audit.require_stable(pairs, edges)
    return pairs.select(*latest_scores.columns)


def match_customers_to_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Return a stable matching of customers to parts they bought. Customers rank by discount, parts by quantity."""
    purchase_scores = materialize(
        scores.compute_purchase_scores(
            load(spark, tables, "orders"), load(spark, tables, "lineitem")
        )
    )
    pairs = shortlists.optimal_matching(scores.scores_to_edges(purchase_scores))
    return pairs.select(*purchase_scores.columns).toDF(
        "custkey", "partkey", "discount", "quantity"
    )


def restabilize_placements(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Derive a verified stable matching from the placements, save it in ``out`` and return the placement changes."""
    out = resolve_output_dir(spark, out, "restabilized")
    edges = load_edges(spark, tables)
    placements = load_pairs(spark, tables, "placements")
    pairs = policies.restabilize(placements, edges)
    audit.require_stable(pairs, edges)
    return policies.classify_placement_changes(placements, save(pairs, out))


def match_leftover_agents(spark: SparkSession, tables: str) -> DataFrame:
    """Return the valid, confirmed placements together with a stable matching of the remaining agents."""
    placements, confirmations = (
        load_pairs(spark, tables, name) for name in ("placements", "confirmations")
    )
    return policies.match_remaining_agents(
        placements, confirmations, load_edges(spark, tables)
    )


def _run_solver(
    spark: SparkSession, tables: str, algorithm: str, max_rounds: int | None = None
) -> rounds.Run:
    rounds.check_limit(max_rounds)
    return rounds.solve(
        load_edges(spark, tables, one_sided=algorithm == rounds.BASIC),
        algorithm,
        max_rounds,
    )


def _get_provisional_pairs(run: rounds.Run) -> DataFrame:
    return run.pairs.select(*PAIR_KEYS, F.lit(run.converged).alias("converged"))
