"""DuckDB reference SQL for the final results of merges and streaming jobs, computed in a single batch."""

from __future__ import annotations

from pairloom.queries.shared_sql import (
    INSTANCES_CTE,
    LIST_LINES_CTE,
    MARKET_CTE,
    PLACED_CTE,
    STABLE_MATCHING_CTE,
    mutual_entries,
    optimal_matching,
    build_preferred_entries_cte,
    build_statement,
)

_CHANGES_CTE = """
changes AS (
    SELECT DISTINCT *, if(is_proposer, 'proposer', 'acceptor') AS side,
           if(is_proposer, proposer_id, acceptor_id) AS agent_id,
           if(is_proposer, acceptor_id, proposer_id) AS candidate_id
    FROM pref_changes)"""

_EDITED_CTE = """
edited AS (
    SELECT side, agent_id, candidate_id, new_rank AS pref_rank, change_id FROM changes
    QUALIFY row_number() OVER (PARTITION BY side, agent_id, candidate_id ORDER BY changed_at DESC, change_id DESC) = 1
            AND new_rank IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM entries ANTI JOIN changes USING (side, agent_id, candidate_id))"""

MERGE_PREFERENCE_CHANGES_SQL = build_statement(
    MARKET_CTE, _CHANGES_CTE, _EDITED_CTE, "SELECT * FROM edited"
)

REMATCH_AFTER_CHANGES_SQL = build_statement(
    MARKET_CTE,
    STABLE_MATCHING_CTE,
    _CHANGES_CTE,
    _EDITED_CTE,
    mutual_entries("edited_pairs", "edited"),
    optimal_matching("rematched", "edited_pairs"),
    """
SELECT proposer_id, matched.acceptor_id AS old_acceptor_id, rematched.acceptor_id AS new_acceptor_id,
       CASE WHEN old_acceptor_id IS NULL THEN 'gained' WHEN new_acceptor_id IS NULL THEN 'lost' ELSE 'moved' END
           AS outcome
FROM matched FULL JOIN rematched USING (proposer_id) WHERE old_acceptor_id IS DISTINCT FROM new_acceptor_id""",
)

STREAM_LIST_INGEST_SQL = build_statement(
    LIST_LINES_CTE,
    "SELECT * REPLACE (if(conflicting, NULL, coalesce(array_to_string(tokens, ' '), '')) AS tokens) FROM gathered",
)

STREAM_INSTANCE_MATCH_SQL = build_statement(
    INSTANCES_CTE,
    optimal_matching("matched", "file_pairs", market="instance_id"),
    """
SELECT instance_id, n, count(proposer_id) AS pairs, coalesce(sum(proposer_rank), 0)::BIGINT AS proposer_rank_sum,
       coalesce(sum(acceptor_rank), 0)::BIGINT AS acceptor_rank_sum
FROM files LEFT JOIN matched USING (instance_id) WHERE status = 'ok' GROUP BY instance_id, n""",
)

STREAM_PREFERENCE_STATE_SQL = build_statement(
    MARKET_CTE,
    _CHANGES_CTE,
    _EDITED_CTE,
    """
SELECT is_proposer, agent_id, changes, count(candidate_id) AS entries, entries - count(DISTINCT pref_rank) AS ties,
       first(candidate_id ORDER BY pref_rank, candidate_id) AS first_choice_id
FROM (SELECT is_proposer, side, agent_id, count(*) AS changes FROM changes GROUP BY ALL)
LEFT JOIN edited USING (side, agent_id)
GROUP BY is_proposer, agent_id, changes""",
)

STREAM_CHANGE_ACTIVITY_SQL = build_statement(
    _CHANGES_CTE,
    """
SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start, is_proposer, count(*) AS changes,
       count(*) FILTER (new_rank IS NULL) AS withdrawals,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 600_000_000) AS late_changes
FROM changes GROUP BY ALL""",
)

STREAM_MUTUAL_INTEREST_SQL = build_statement(
    _CHANGES_CTE,
    "rankings AS (SELECT *, epoch_us(changed_at) AS micros FROM changes WHERE new_rank IS NOT NULL)",
    """
SELECT proposer_id, acceptor_id, count(*) AS hits, make_timestamp(min(greatest(p.micros, a.micros))) AS mutual_at
FROM rankings p JOIN rankings a USING (proposer_id, acceptor_id)
WHERE p.is_proposer AND NOT a.is_proposer AND abs(p.micros - a.micros) <= 86_400_000_000 GROUP BY ALL""",
)

STREAM_BLOCKING_ALERTS_SQL = build_statement(
    MARKET_CTE,
    PLACED_CTE,
    _CHANGES_CTE,
    _EDITED_CTE,
    build_preferred_entries_cte("preferred_before", "entries"),
    build_preferred_entries_cte("preferred_after", "edited"),
    mutual_entries("blocking_before", "preferred_before"),
    mutual_entries("blocking_after", "preferred_after"),
    "SELECT * FROM blocking_after ANTI JOIN blocking_before USING (proposer_id, acceptor_id)",
)
