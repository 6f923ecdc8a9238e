"""DuckDB reference SQL for the preference list queries."""

from __future__ import annotations

from pairloom.queries.shared_sql import LATEST_SCORES_CTE, MARKET_CTE, build_statement

_NESTED_LISTS_CTE = """
nested AS (SELECT DISTINCT is_proposer, agent_id, prefs FROM agent_lists),
sound AS (
    SELECT is_proposer, agent_id, element.candidate_id, element.pref_rank, pos
    FROM (SELECT is_proposer, agent_id, unnest(prefs) AS element, unnest(range(len(prefs))) AS pos FROM nested)
    WHERE element.candidate_id IS NOT NULL AND element.pref_rank IS NOT NULL)"""

NORMALIZE_PREFERENCES_SQL = build_statement(
    MARKET_CTE,
    """
SELECT side, agent_id, candidate_id,
       dense_rank() OVER (PARTITION BY side, agent_id ORDER BY entries.pref_rank) AS pref_rank,
       row_number() OVER (PARTITION BY side, agent_id ORDER BY entries.pref_rank, candidate_id) - 1 AS pos
FROM entries
UNION ALL BY NAME
SELECT * FROM owners ANTI JOIN entries USING (side, agent_id)""",
)

PACK_PREFERENCE_LISTS_SQL = build_statement(
    MARKET_CTE,
    """
SELECT agent_id AS proposer_id, count(candidate_id) AS entries,
       coalesce(list(struct_pack(pref_rank, candidate_id) ORDER BY pref_rank, candidate_id)
                    FILTER (candidate_id IS NOT NULL), []) AS prefs
FROM owners LEFT JOIN entries USING (side, agent_id) WHERE side = 'proposer' GROUP BY agent_id""",
)

UNPACK_PREFERENCE_LISTS_SQL = build_statement(
    _NESTED_LISTS_CTE,
    """
SELECT is_proposer, agent_id, candidate_id, arg_min(pref_rank, pos) AS pref_rank, min(pos) AS pos
FROM nested LEFT JOIN sound USING (is_proposer, agent_id) GROUP BY is_proposer, agent_id, candidate_id""",
)

AUDIT_AGENT_LISTS_SQL = build_statement(
    _NESTED_LISTS_CTE,
    """
SELECT is_proposer, agent_id, coalesce(max(len(prefs)), 0) AS elements, elements - count(pos) AS broken,
       count(pos) - count(DISTINCT candidate_id) AS repeats,
       coalesce(bool_and(rank_before <= pref_rank), true) AS in_order,
       coalesce(min(pref_rank) = 1 AND max(pref_rank) = count(DISTINCT pref_rank), true) AS dense
FROM nested LEFT JOIN (
    SELECT *, lag(pref_rank) OVER (PARTITION BY is_proposer, agent_id ORDER BY pos) AS rank_before FROM sound
) USING (is_proposer, agent_id)
GROUP BY is_proposer, agent_id""",
)

TRANSPOSE_PREFERENCES_SQL = build_statement(
    MARKET_CTE,
    """
SELECT candidate_id AS acceptor_id, agent_id AS proposer_id,
       row_number() OVER (PARTITION BY candidate_id ORDER BY agent_id) - 1 AS pos, pref_rank
FROM entries WHERE side = 'proposer'""",
)

LOOKUP_RANKS_SQL = build_statement(
    MARKET_CTE,
    """
SELECT DISTINCT rating_id, proposer_id, acceptor_id,
       p.pref_rank IS NOT NULL AS proposer_lists, p.pref_rank AS proposer_rank,
       a.pref_rank IS NOT NULL AS acceptor_lists, a.pref_rank AS acceptor_rank
FROM pair_ratings
LEFT JOIN entries p ON p.side = 'proposer' AND p.agent_id = proposer_id AND p.candidate_id = acceptor_id
LEFT JOIN entries a ON a.side = 'acceptor' AND a.agent_id = acceptor_id AND a.candidate_id = proposer_id""",
)

TIE_GROUPS_SQL = build_statement(
    MARKET_CTE,
    """
SELECT side, agent_id, pref_rank, count(*) AS group_size, list(candidate_id ORDER BY candidate_id) AS candidates
FROM entries GROUP BY ALL""",
)

EMPTY_LISTS_SQL = build_statement(
    MARKET_CTE, "SELECT * FROM owners ANTI JOIN entries USING (side, agent_id)"
)

PREFERENCE_STATS_SQL = build_statement(
    MARKET_CTE,
    """
SELECT side, count(agent_id) AS agents, avg(length) AS avg_length, avg(length - ranks) AS avg_ties
FROM (SELECT unnest(['proposer', 'acceptor']) AS side) LEFT JOIN (
    SELECT side, agent_id, count(candidate_id) AS length, count(DISTINCT pref_rank) AS ranks
    FROM owners LEFT JOIN entries USING (side, agent_id) GROUP BY ALL
) USING (side)
GROUP BY side""",
)

RANK_BY_SCORE_SQL = build_statement(
    LATEST_SCORES_CTE,
    """
SELECT side, agent_id, candidate_id, score,
       dense_rank() OVER (PARTITION BY side, agent_id ORDER BY score DESC) AS pref_rank,
       row_number() OVER (PARTITION BY side, agent_id ORDER BY score DESC, candidate_id) - 1 AS pos
FROM scores""",
)

MUTUAL_PAIRS_SQL = build_statement(MARKET_CTE, "SELECT * FROM mutual")

ONE_SIDED_ENTRIES_SQL = build_statement(
    MARKET_CTE,
    """
SELECT e.*,
       CASE WHEN NOT EXISTS (FROM owners o WHERE o.side != e.side AND o.agent_id = e.candidate_id) THEN 'unknown_agent'
            WHEN NOT EXISTS (FROM entries o WHERE o.side != e.side AND o.agent_id = e.candidate_id) THEN 'empty_list'
            ELSE 'not_listed' END AS reason
FROM entries e ANTI JOIN entries back
  ON back.side != e.side AND back.agent_id = e.candidate_id AND back.candidate_id = e.agent_id""",
)
