"""DuckDB reference SQL for the matching queries that have a unique result."""

from __future__ import annotations

from pairloom.queries.preferences_sql import UNPACK_PREFERENCE_LISTS_SQL
from pairloom.queries.shared_sql import (
    CONFIRMED_CTE,
    LATEST_SCORES_CTE,
    MARKET_CTE,
    PLACED_CTE,
    STABLE_MATCHING_CTE,
    mutual_entries,
    optimal_matching,
    build_statement,
)


def _build_basic_offers_cte(tiebreak_column: str) -> str:
    """Build CTEs listing each offer and its round for basic deferred acceptance on ``entries``.

    Ties between equally ranked offers go to the earlier offer.
    """
    return f"""
turns AS MATERIALIZED (
    SELECT p.agent_id AS proposer_id, p.candidate_id AS acceptor_id,
           p.pref_rank AS proposer_rank, a.pref_rank AS acceptor_rank,
           row_number() OVER (PARTITION BY p.agent_id ORDER BY p.pref_rank, p.{tiebreak_column}) AS turn
    FROM entries p LEFT JOIN entries a
      ON a.side = 'acceptor' AND a.agent_id = p.candidate_id AND a.candidate_id = p.agent_id
    WHERE p.side = 'proposer'),
taken_turns(proposer_id, turn, round_no) USING KEY (proposer_id, turn) AS (
    SELECT proposer_id, turn, 0::BIGINT FROM turns WHERE turn = 1
    UNION ALL
    SELECT proposer_id, turn + 1, (SELECT max(round_no) + 1 FROM taken_turns)
    FROM (SELECT proposer_id, max(turn) AS turn, max(round_no) AS since FROM recurring.taken_turns GROUP BY ALL)
    JOIN turns USING (proposer_id, turn)
    QUALIFY row_number() OVER (PARTITION BY acceptor_id ORDER BY acceptor_rank, since, proposer_id) > 1
            OR acceptor_rank IS NULL),
offers AS MATERIALIZED (SELECT * FROM taken_turns JOIN turns USING (proposer_id, turn))"""


def _build_held_offers_cte(name: str, condition: str = "true") -> str:
    return f"""
{name} AS (
    SELECT proposer_id, acceptor_id, proposer_rank, acceptor_rank
    FROM offers WHERE acceptor_rank IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY acceptor_id ORDER BY acceptor_rank, round_no, proposer_id) = 1)"""


_OFFERS_CTE = _build_basic_offers_cte("candidate_id")
_FINAL_PAIRS_CTE = _build_held_offers_cte("final_pairs")
_EARLY_PAIRS_CTE = _build_held_offers_cte("early_pairs", "round_no < 3")

# State of every mutual pair after each round of the two-pass algorithm; round -1 is the initial state.
_LARGE_ROUNDS_CTE = """
states AS MATERIALIZED (
    SELECT *, -1::BIGINT AS round_no, 0 AS strikes, false AS held, false AS offered FROM mutual
    UNION ALL (
    WITH flagged AS (
        SELECT * EXCLUDE (offered), bool_or(held) OVER (PARTITION BY proposer_id) AS engaged,
               bool_or(held) OVER (PARTITION BY acceptor_id) AS taken
        FROM states),
    offering AS (
        SELECT *, bool_or(NOT taken) OVER (PARTITION BY proposer_id, proposer_rank) AS wavering,
               row_number() OVER (PARTITION BY proposer_id ORDER BY strikes, proposer_rank, taken, acceptor_id) = 1
                   AND NOT engaged AND strikes < 2 AS offered
        FROM flagged),
    contending AS (
        SELECT *, offered OR held AND NOT (wavering AND bool_or(offered) OVER (PARTITION BY acceptor_id)) AS contends
        FROM offering QUALIFY bool_or(offered) OVER ()),
    judged AS (
        SELECT *, contends AND row_number() OVER (
            PARTITION BY acceptor_id, contends ORDER BY acceptor_rank, strikes DESC, held DESC, proposer_id) = 1 AS wins
        FROM contending)
    SELECT proposer_id, acceptor_id, proposer_rank, acceptor_rank, round_no + 1,
           strikes + (contends AND NOT wins AND taken)::INT, wins, offered
    FROM judged)),
large_trace AS (
    SELECT round_no, count(*) FILTER (offered) AS proposals,
           lead(proposals, 1, 0) OVER (ORDER BY round_no) AS active_single, count(*) FILTER (held) AS pairs
    FROM states WHERE round_no >= 0 GROUP BY round_no)"""

STABLE_MATCH_SQL = build_statement(
    MARKET_CTE, _OFFERS_CTE, _FINAL_PAIRS_CTE, "SELECT * FROM final_pairs"
)

ROUND_LIMITED_MATCH_SQL = build_statement(
    MARKET_CTE,
    _OFFERS_CTE,
    _EARLY_PAIRS_CTE,
    "SELECT proposer_id, acceptor_id, (SELECT max(round_no) < 3 FROM offers) AS converged FROM early_pairs",
)

ROUND_LIMITED_LARGE_MATCH_SQL = build_statement(
    MARKET_CTE,
    _LARGE_ROUNDS_CTE,
    """
SELECT proposer_id, acceptor_id, (SELECT max(round_no) < 3 FROM states) AS converged
FROM states WHERE held AND round_no = (SELECT least(max(round_no), 2) FROM states)""",
)

MATCH_ROUND_TRACE_SQL = build_statement(
    MARKET_CTE,
    _OFFERS_CTE,
    """
SELECT round_no, count(*) AS proposals, lead(proposals, 1, 0) OVER (ORDER BY round_no) AS active_single,
       (sum(count(DISTINCT acceptor_id) FILTER (round_no = first_taken)) OVER (ORDER BY round_no))::BIGINT AS pairs
FROM (SELECT *, min(round_no) FILTER (acceptor_rank IS NOT NULL) OVER (PARTITION BY acceptor_id) AS first_taken
      FROM offers)
GROUP BY round_no""",
)

LARGE_MATCH_ROUND_TRACE_SQL = build_statement(
    MARKET_CTE, _LARGE_ROUNDS_CTE, "SELECT * FROM large_trace"
)

MATCH_REPORT_SQL = build_statement(
    MARKET_CTE,
    _OFFERS_CTE,
    _FINAL_PAIRS_CTE,
    _LARGE_ROUNDS_CTE,
    """
SELECT *, (SELECT count(*) FROM owners WHERE side = 'proposer') - pairs AS unmatched_proposers,
       (SELECT count(*) FROM owners WHERE side = 'acceptor') - pairs AS unmatched_acceptors, true AS valid
FROM (SELECT 'basic' AS algorithm, (SELECT count(*) FROM final_pairs) AS pairs, count(DISTINCT round_no) AS rounds
      FROM offers
      UNION ALL
      SELECT 'large', coalesce(max(pairs), 0), count(*) FROM large_trace)""",
)

RESUME_STOPPED_MATCH_SQL = build_statement(
    MARKET_CTE,
    _OFFERS_CTE,
    _EARLY_PAIRS_CTE,
    _FINAL_PAIRS_CTE,
    """
SELECT proposer_id, early_pairs.acceptor_id AS acceptor_at_stop, final_pairs.acceptor_id
FROM (SELECT DISTINCT proposer_id FROM proposer_prefs)
LEFT JOIN early_pairs USING (proposer_id) LEFT JOIN final_pairs USING (proposer_id)""",
)

MATCH_AGENT_LISTS_SQL = build_statement(
    f"""
entries AS (
    SELECT if(is_proposer, 'proposer', 'acceptor') AS side, *
    FROM ({UNPACK_PREFERENCE_LISTS_SQL}) WHERE candidate_id IS NOT NULL)""",
    _build_basic_offers_cte("pos"),
    _FINAL_PAIRS_CTE,
    """
SELECT proposer_id, acceptor_id
FROM (SELECT DISTINCT agent_id AS proposer_id FROM agent_lists WHERE is_proposer)
LEFT JOIN final_pairs USING (proposer_id)""",
)

AGENT_ASSIGNMENTS_SQL = build_statement(
    MARKET_CTE,
    STABLE_MATCHING_CTE,
    """
SELECT side, agent_id, candidate_id AS partner_id, pref_rank AS partner_rank
FROM owners LEFT JOIN (FROM matched_ends NATURAL JOIN entries) USING (side, agent_id)""",
)

MATCH_WITH_SEATS_SQL = build_statement(
    MARKET_CTE,
    optimal_matching(
        "admitted",
        "mutual LEFT JOIN acceptor_seats USING (acceptor_id)",
        seats="coalesce(seats, 1)",
    ),
    """
SELECT proposer_id, acceptor_id,
       row_number() OVER (PARTITION BY acceptor_id ORDER BY acceptor_rank, proposer_id) AS seat_no
FROM admitted""",
)

MATCH_FROM_SCORES_SQL = build_statement(
    LATEST_SCORES_CTE,
    mutual_entries("mutual", "scores"),
    STABLE_MATCHING_CTE,
    """
SELECT proposer_id, acceptor_id, (-proposer_rank)::INT AS proposer_score, (-acceptor_rank)::INT AS acceptor_score
FROM matched""",
)

MATCH_CUSTOMERS_TO_PARTS_SQL = build_statement(
    """
mutual AS (
    SELECT o_custkey AS proposer_id, l_partkey AS acceptor_id, max(l_discount) AS discount, max(l_quantity) AS quantity,
           -discount AS proposer_rank, -quantity AS acceptor_rank
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND NOT isnan(l_discount) AND NOT isnan(l_quantity)
    GROUP BY o_custkey, l_partkey)""",
    STABLE_MATCHING_CTE,
    "SELECT proposer_id AS custkey, acceptor_id AS partkey, discount, quantity FROM matched",
)

RESTABILIZE_PLACEMENTS_SQL = build_statement(
    MARKET_CTE,
    PLACED_CTE,
    """
marked AS (SELECT mutual.*, placed.proposer_id IS NULL AS strangers FROM mutual NATURAL LEFT JOIN placed)""",
    optimal_matching("matched", "marked", tiebreak="strangers,"),
    """
SELECT proposer_id, acceptor_id,
       CASE WHEN acceptor_id IS NULL THEN 'dropped' WHEN NOT strangers THEN 'kept'
            WHEN was_placed THEN 'moved' ELSE 'new' END AS outcome
FROM matched FULL JOIN (SELECT DISTINCT proposer_id, true AS was_placed FROM placed) USING (proposer_id)""",
)

MATCH_LEFTOVER_AGENTS_SQL = build_statement(
    MARKET_CTE,
    PLACED_CTE,
    CONFIRMED_CTE,
    """
exclusive AS (
    SELECT * FROM placed
    QUALIFY count(*) OVER (PARTITION BY proposer_id) = 1 AND count(*) OVER (PARTITION BY acceptor_id) = 1),
kept AS (SELECT proposer_id, acceptor_id FROM exclusive NATURAL JOIN confirmed NATURAL JOIN mutual)""",
    optimal_matching(
        "matched",
        "mutual ANTI JOIN kept p USING (proposer_id) ANTI JOIN kept a USING (acceptor_id)",
    ),
    "SELECT *, 'kept' AS origin FROM kept UNION ALL SELECT proposer_id, acceptor_id, 'new' FROM matched",
)
