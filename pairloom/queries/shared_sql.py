"""Shared DuckDB CTEs that the ``*_sql`` modules use to build their statements."""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTE definitions followed by the main query."""
    return f"WITH RECURSIVE {','.join(parts[:-1])} {parts[-1]}"


def _is_positive_integer_sql(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, '[0-9]+') AND try_cast({expr} AS BIGINT) > 0, false)"


def _split_words_sql(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, '[^[:space:]]+')"


def _has_invalid_token_sql(tokens_expr: str) -> str:
    unsigned_expr = "regexp_replace(word, '^-', '')"
    return f"len(list_filter({tokens_expr}, lambda word: NOT {_is_positive_integer_sql(unsigned_expr)})) > 0"


def build_token_entries_cte(name: str, source: str, key_columns: str) -> str:
    """Build a CTE that explodes the ``tokens`` arrays of ``source``, keyed by ``key_columns``, into ranked entries."""
    return f"""
{name} AS (
    SELECT {key_columns}, abs(token) AS candidate_id, min(pref_rank)::BIGINT AS pref_rank, min(pos) AS pos
    FROM (SELECT *, count_if(pos = 0 OR token > 0) OVER (PARTITION BY {key_columns} ORDER BY pos) AS pref_rank
          FROM (SELECT {key_columns}, unnest(tokens) AS token, unnest(range(len(tokens))) AS pos FROM {source}))
    GROUP BY ALL)"""


def optimal_matching(
    name: str, pairs: str, market: str = "0", seats: str = "1", tiebreak: str = ""
) -> str:
    """Build CTEs that select the proposer-optimal matching from mutual ``pairs``, breaking ties by lowest id."""
    return f"""
{name}_lists AS MATERIALIZED (
    SELECT *, {market} AS market,
           row_number() OVER (PARTITION BY market, proposer_id ORDER BY proposer_rank, {tiebreak} acceptor_id) AS turn
    FROM {pairs}),
{name}_turns(market, proposer_id, turn) USING KEY (market, proposer_id) AS (
    SELECT market, proposer_id, turn FROM {name}_lists WHERE turn = 1
    UNION ALL
    SELECT market, proposer_id, turn + 1
    FROM recurring.{name}_turns JOIN {name}_lists USING (market, proposer_id, turn)
    WHERE market IN (SELECT market FROM {name}_turns)
    QUALIFY row_number() OVER (PARTITION BY market, acceptor_id ORDER BY acceptor_rank, {tiebreak} proposer_id)
            > {seats}),
{name} AS MATERIALIZED (
    SELECT * EXCLUDE (market, turn) FROM {name}_lists JOIN {name}_turns USING (market, proposer_id, turn))"""


def mutual_entries(name: str, entries: str) -> str:
    """Build a CTE that self-joins ``entries`` to find the pairs of agents that list each other."""
    return f"""
{name} AS (
    SELECT p.agent_id AS proposer_id, a.agent_id AS acceptor_id,
           p.pref_rank AS proposer_rank, a.pref_rank AS acceptor_rank
    FROM {entries} p JOIN {entries} a ON p.agent_id = a.candidate_id AND p.candidate_id = a.agent_id
    WHERE p.side = 'proposer' AND a.side = 'acceptor')"""


def build_pair_endpoints_cte(name: str, pairs: str) -> str:
    """Build a CTE that unpivots ``pairs`` into two rows per pair, one for each side."""
    return f"""
{name} AS (
    SELECT 'proposer' AS side, proposer_id AS agent_id, acceptor_id AS candidate_id FROM {pairs}
    UNION ALL
    SELECT 'acceptor', acceptor_id, proposer_id FROM {pairs})"""


def build_preferred_entries_cte(name: str, entries: str) -> str:
    """Build a CTE of the ``entries`` that each agent strictly prefers to all of its placed partners."""
    return f"""
{name} AS (
    SELECT side, agent_id, candidate_id, pref_rank, partner_rank
    FROM {entries} LEFT JOIN (
        SELECT side, agent_id, min(pref_rank) AS partner_rank FROM {entries} NATURAL JOIN placed_ends GROUP BY ALL
    ) USING (side, agent_id)
    WHERE partner_rank IS NULL OR pref_rank < partner_rank)"""


MARKET_CTE = f"""
stored AS (
    SELECT 'proposer' AS side, proposer_id AS agent_id, acceptor_id AS candidate_id, pref_rank FROM proposer_prefs
    UNION ALL
    SELECT 'acceptor', acceptor_id, proposer_id, pref_rank FROM acceptor_prefs),
owners AS (SELECT DISTINCT side, agent_id FROM stored),
entries AS (
    SELECT side, agent_id, candidate_id, min(pref_rank) AS pref_rank
    FROM stored WHERE candidate_id IS NOT NULL AND pref_rank IS NOT NULL GROUP BY ALL),
{mutual_entries("mutual", "entries")}"""

STABLE_MATCHING_CTE = f"{optimal_matching('matched', 'mutual')}, {build_pair_endpoints_cte('matched_ends', 'matched')}"

PLACED_CTE = f"""
placed AS (SELECT DISTINCT proposer_id, acceptor_id FROM placements WHERE acceptor_id IS NOT NULL),
{build_pair_endpoints_cte("placed_ends", "placed")}"""

CONFIRMED_CTE = """
confirmed AS (SELECT DISTINCT proposer_id, acceptor_id FROM confirmations WHERE proposer_id IS NOT NULL)"""

LATEST_SCORES_CTE = """
scores AS (
    SELECT side, agent_id, candidate_id, score, -score::BIGINT AS pref_rank
    FROM (SELECT 'proposer' AS side, proposer_id AS agent_id, acceptor_id AS candidate_id, proposer_score AS score, *
          FROM pair_ratings
          UNION ALL
          SELECT 'acceptor', acceptor_id, proposer_id, acceptor_score, * FROM pair_ratings)
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, agent_id, candidate_id ORDER BY rated_at DESC, rating_id DESC) = 1)"""

LIST_LINES_CTE = f"""
judged_lines AS (
    SELECT line_id, is_proposer, try_cast(head[1] AS BIGINT) AS agent_id, try_cast(words AS BIGINT[]) AS tokens,
           CASE WHEN len({_split_words_sql("line_text")}) = 0 THEN 'blank'
                WHEN len(parts) != 2 THEN 'colon'
                WHEN len(head) != 1 OR NOT {_is_positive_integer_sql("head[1]")} THEN 'id'
                WHEN {_has_invalid_token_sql("words")} THEN 'token' END AS fault
    FROM (SELECT *, string_split(line_text, ':') AS parts, {_split_words_sql("parts[1]")} AS head, {_split_words_sql("parts[2]")} AS words
          FROM list_lines)),
gathered AS (
    SELECT is_proposer, agent_id, count(*) AS line_count, count(DISTINCT tokens) > 1 AS conflicting,
           any_value(tokens) AS tokens
    FROM judged_lines WHERE fault IS NULL GROUP BY is_proposer, agent_id)"""

INSTANCES_CTE = f"""
filled_lines AS (
    SELECT instance_id, line_no, {_split_words_sql("line_text")} AS words,
           regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed,
           row_number() OVER (PARTITION BY instance_id ORDER BY line_no) - 1 AS list_no
    FROM instance_lines WHERE len(words) > 0),
files AS (
    SELECT *, CASE WHEN config IS NULL THEN 'empty' WHEN n IS NULL THEN 'header'
                   WHEN list_count != 2 * n::HUGEINT THEN 'count' WHEN first_bad IS NOT NULL THEN 'token'
                   ELSE 'ok' END AS status
    FROM (SELECT instance_id, min(trimmed) FILTER (list_no = 0) AS config,
                 min(try_cast(words[1] AS BIGINT)) FILTER (list_no = 0 AND {_is_positive_integer_sql("words[1]")}) AS n,
                 count(*) FILTER (list_no > 0) AS list_count,
                 min(line_no) FILTER (list_no > 0 AND {_has_invalid_token_sql("words")}) AS first_bad
          FROM (SELECT DISTINCT instance_id FROM instance_lines) LEFT JOIN filled_lines USING (instance_id)
          GROUP BY instance_id)),
owned_lines AS (
    SELECT *, if(list_no <= n, 'proposer', 'acceptor') AS side, if(list_no <= n, list_no, list_no - n) AS agent_id,
           try_cast(words AS BIGINT[]) AS tokens
    FROM filled_lines JOIN files USING (instance_id)),
{build_token_entries_cte("file_entries", "owned_lines WHERE status = 'ok' AND list_no > 0", "instance_id, side, agent_id")},
file_pairs AS (
    SELECT p.instance_id, p.agent_id AS proposer_id, a.agent_id AS acceptor_id,
           p.pref_rank AS proposer_rank, a.pref_rank AS acceptor_rank
    FROM file_entries p JOIN file_entries a
      ON p.instance_id = a.instance_id AND p.agent_id = a.candidate_id AND p.candidate_id = a.agent_id
    WHERE p.side = 'proposer' AND a.side = 'acceptor')"""
