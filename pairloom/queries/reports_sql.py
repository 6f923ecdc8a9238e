"""DuckDB reference SQL for the market reports."""

from __future__ import annotations

from pairloom.queries.shared_sql import (
    MARKET_CTE,
    PLACED_CTE,
    STABLE_MATCHING_CTE,
    optimal_matching,
    build_statement,
)

MARKET_COMPONENTS_SQL = build_statement(
    MARKET_CTE,
    """
labels(proposer_id, component_id) USING KEY (proposer_id) AS (
    SELECT DISTINCT proposer_id, proposer_id FROM mutual
    UNION ALL
    SELECT proposer_id, min(lowest)
    FROM (SELECT acceptor_id, min(component_id) AS lowest FROM labels JOIN mutual USING (proposer_id) GROUP BY ALL)
    JOIN mutual USING (acceptor_id) JOIN recurring.labels USING (proposer_id)
    WHERE lowest < component_id GROUP BY proposer_id),
members AS (
    SELECT 'proposer' AS side, proposer_id AS agent_id, component_id FROM labels
    UNION
    SELECT 'acceptor', acceptor_id, component_id FROM labels JOIN mutual USING (proposer_id))""",
    """
SELECT *, count(*) FILTER (side = 'proposer') OVER (PARTITION BY component_id) AS proposers,
       count(*) FILTER (side = 'acceptor') OVER (PARTITION BY component_id) AS acceptors
FROM members""",
)

PRUNE_HOPELESS_PAIRS_SQL = build_statement(
    MARKET_CTE,
    """
remaining AS MATERIALIZED (
    SELECT *, 0 AS step FROM mutual
    UNION ALL (
    WITH marked AS (
        SELECT *, count(*) OVER (PARTITION BY proposer_id ORDER BY proposer_rank) = 1 AS proposer_sure,
               count(*) OVER (PARTITION BY acceptor_id ORDER BY acceptor_rank) = 1 AS acceptor_sure
        FROM remaining),
    judged AS (
        SELECT *, coalesce(
            acceptor_rank > min(acceptor_rank) FILTER (proposer_sure) OVER (PARTITION BY acceptor_id)
            OR proposer_rank > min(proposer_rank) FILTER (acceptor_sure) OVER (PARTITION BY proposer_id),
            false) AS hopeless
        FROM marked)
    SELECT proposer_id, acceptor_id, proposer_rank, acceptor_rank, step + 1
    FROM judged QUALIFY bool_or(hopeless) OVER () AND NOT hopeless))""",
    """
SELECT * EXCLUDE (step),
       count(*) OVER (PARTITION BY proposer_id) = 1 AND count(*) OVER (PARTITION BY acceptor_id) = 1 AS settled
FROM remaining WHERE step = (SELECT max(step) FROM remaining)""",
)

COMPARE_PROPOSING_SIDES_SQL = build_statement(
    MARKET_CTE,
    STABLE_MATCHING_CTE,
    "swapped(acceptor_id, proposer_id, acceptor_rank, proposer_rank) AS (FROM mutual)",
    optimal_matching("worst", "swapped"),
    """
SELECT best.proposer_id, best.acceptor_id AS best_acceptor_id, worst.proposer_id AS worst_acceptor_id,
       best.proposer_rank AS best_rank, worst.acceptor_rank AS worst_rank,
       best_acceptor_id != worst_acceptor_id AS differs
FROM matched best JOIN worst ON worst.acceptor_id = best.proposer_id""",
)

PARTNER_RANK_PROFILE_SQL = build_statement(
    MARKET_CTE,
    PLACED_CTE,
    STABLE_MATCHING_CTE,
    """
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY side, agent_id ORDER BY pref_rank) AS choice FROM entries),
partners AS (SELECT 'placed' AS pairing, * FROM placed_ends UNION ALL SELECT 'stable', * FROM matched_ends),
choices AS (
    SELECT pairing, side, agent_id, coalesce(min(choice), 0) AS choice_no
    FROM (SELECT unnest(['placed', 'stable']) AS pairing, * FROM owners)
    LEFT JOIN (FROM partners NATURAL JOIN numbered) USING (pairing, side, agent_id)
    GROUP BY ALL)""",
    """
SELECT pairing, side, choice_no, count(*) AS agents, agents / sum(agents) OVER (PARTITION BY pairing, side) AS share
FROM choices GROUP BY pairing, side, choice_no""",
)

UNMATCHED_REASONS_SQL = build_statement(
    MARKET_CTE,
    STABLE_MATCHING_CTE,
    """
attempts AS (
    SELECT e.side, e.agent_id, e.candidate_id, back.pref_rank AS rank_received, won.pref_rank AS winning_rank
    FROM entries e
    LEFT JOIN entries back ON back.side != e.side AND back.agent_id = e.candidate_id AND back.candidate_id = e.agent_id
    LEFT JOIN (FROM matched_ends NATURAL JOIN entries) won ON won.side != e.side AND won.agent_id = e.candidate_id)""",
    """
SELECT side, agent_id, count(candidate_id) AS entries, count(rank_received) AS mutual_entries,
       CASE WHEN entries = 0 THEN 'empty_list' WHEN mutual_entries = 0 THEN 'not_listed_back'
            WHEN bool_or(rank_received = winning_rank) THEN 'lost_tie' ELSE 'outranked' END AS reason
FROM (FROM owners ANTI JOIN matched_ends USING (side, agent_id)) LEFT JOIN attempts USING (side, agent_id)
GROUP BY side, agent_id""",
)

ACCEPTOR_DEMAND_SQL = build_statement(
    MARKET_CTE,
    STABLE_MATCHING_CTE,
    """
listings AS (
    SELECT candidate_id AS acceptor_id, pref_rank = min(pref_rank) OVER (PARTITION BY agent_id) AS is_first,
           coalesce(pref_rank < proposer_rank, true) AS refused
    FROM entries LEFT JOIN matched ON proposer_id = agent_id WHERE side = 'proposer')""",
    """
SELECT acceptor_id, count(is_first) AS listed_by, count(*) FILTER (is_first) AS first_choice_of,
       count(*) FILTER (refused) AS turned_away, min(acceptor_rank) AS cutoff_rank
FROM (SELECT acceptor_id FROM acceptor_prefs UNION SELECT acceptor_id FROM listings)
LEFT JOIN listings USING (acceptor_id) LEFT JOIN matched USING (acceptor_id)
GROUP BY acceptor_id""",
)

SHORTLIST_SWEEP_SQL = build_statement(
    MARKET_CTE,
    """
listings AS (
    SELECT unnest([1, 3, 5]) AS depth, *
    FROM (SELECT agent_id AS proposer_id, candidate_id AS acceptor_id,
                 dense_rank() OVER (PARTITION BY agent_id ORDER BY pref_rank) AS choice
          FROM entries WHERE side = 'proposer')),
short AS (SELECT * FROM listings WHERE choice <= depth)""",
    optimal_matching("matched", "short NATURAL JOIN mutual", market="depth"),
    """
blocking AS (
    SELECT pair.depth
    FROM (FROM listings NATURAL JOIN mutual) pair
    LEFT JOIN matched p ON p.depth = pair.depth AND p.proposer_id = pair.proposer_id
    LEFT JOIN matched a ON a.depth = pair.depth AND a.acceptor_id = pair.acceptor_id
    WHERE coalesce(pair.proposer_rank < p.proposer_rank, true)
      AND coalesce(pair.acceptor_rank < a.acceptor_rank, true))""",
    """
SELECT depth, (SELECT count(*) FROM short WHERE depth = tried.depth) AS entries,
       (SELECT count(*) FROM matched WHERE depth = tried.depth) AS pairs,
       (SELECT count(*) FROM blocking WHERE depth = tried.depth) AS blocking
FROM (SELECT unnest([1, 3, 5]) AS depth) tried""",
)
