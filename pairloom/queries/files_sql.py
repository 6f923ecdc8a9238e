"""DuckDB reference SQL for the text format queries."""

from __future__ import annotations

from pairloom.queries.shared_sql import (
    INSTANCES_CTE,
    LIST_LINES_CTE,
    MARKET_CTE,
    PLACED_CTE,
    build_statement,
    build_token_entries_cte,
)

READ_PREFERENCE_LINES_SQL = build_statement(
    LIST_LINES_CTE,
    build_token_entries_cte("listed", "gathered", "is_proposer, agent_id"),
    """
SELECT is_proposer, agent_id, candidate_id, pref_rank, pos
FROM gathered LEFT JOIN listed USING (is_proposer, agent_id) WHERE NOT conflicting""",
)

REJECT_PREFERENCE_LINES_SQL = build_statement(
    LIST_LINES_CTE,
    """
SELECT line_id, is_proposer, coalesce(fault, 'conflict') AS reason
FROM judged_lines LEFT JOIN gathered USING (is_proposer, agent_id) WHERE fault IS NOT NULL OR conflicting""",
)

WRITE_PREFERENCE_LINES_SQL = build_statement(
    MARKET_CTE,
    """
written AS (
    SELECT *, if(pref_rank = lag(pref_rank) OVER listed, -candidate_id, candidate_id) AS token
    FROM entries WHERE candidate_id > 0
    WINDOW listed AS (PARTITION BY side, agent_id ORDER BY pref_rank, candidate_id))""",
    """
SELECT side, agent_id, concat(agent_id, ':', string_agg(' ' || token, '' ORDER BY pref_rank, candidate_id)) AS line_text
FROM owners LEFT JOIN written USING (side, agent_id) WHERE agent_id > 0 GROUP BY side, agent_id""",
)

READ_INSTANCE_FILES_SQL = build_statement(
    INSTANCES_CTE,
    """
SELECT instance_id, config, side, agent_id, candidate_id, pref_rank, pos
FROM file_entries JOIN files USING (instance_id)""",
)

CHECK_INSTANCE_FILES_SQL = build_statement(
    INSTANCES_CTE,
    "SELECT instance_id, status, n, list_count, if(status = 'token', first_bad, NULL) AS bad_line_no FROM files",
)

INSTANCE_PROFILE_SQL = build_statement(
    INSTANCES_CTE,
    """
sizes AS (
    SELECT instance_id, count(*) AS entries, count(DISTINCT (side, agent_id, pref_rank)) AS ranks
    FROM file_entries GROUP BY ALL),
counted AS (SELECT instance_id, count(*) AS listed_back FROM file_pairs GROUP BY ALL)""",
    """
SELECT instance_id, config, n, entries, coalesce(listed_back, 0) AS mutual_pairs,
       1 - mutual_pairs / (n * n) AS incomplete_share, (entries - ranks) / nullif(entries - 2 * n, 0) AS tie_share
FROM files JOIN sizes USING (instance_id) LEFT JOIN counted USING (instance_id)""",
)

CONVERT_INSTANCE_FILES_SQL = build_statement(
    INSTANCES_CTE,
    """
SELECT instance_id,
       CASE WHEN list_no = 0 THEN 'config.txt' WHEN side = 'proposer' THEN 'men.list' ELSE 'women.list' END
           AS file_name,
       if(list_no = 0, 1, agent_id) AS out_line_no,
       if(list_no = 0, trimmed, agent_id || ': ' || trimmed) AS out_text
FROM owned_lines WHERE status IN ('ok', 'token')""",
)

EXPORT_PAIRS_SQL = build_statement(
    PLACED_CTE,
    "SELECT *, format('({},{})', proposer_id, acceptor_id) AS line_text FROM placed",
)
