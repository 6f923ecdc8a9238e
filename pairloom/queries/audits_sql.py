"""DuckDB reference SQL for the audit queries."""

from __future__ import annotations

from pairloom.queries.shared_sql import (
    CONFIRMED_CTE,
    MARKET_CTE,
    PLACED_CTE,
    mutual_entries,
    build_preferred_entries_cte,
    build_statement,
)

_UNACCEPTABLE_CTE = """
unacceptable AS (SELECT * FROM placed_ends ANTI JOIN entries USING (side, agent_id, candidate_id))"""

_INCONSISTENT_CTE = """
inconsistent AS (
    SELECT proposer_id, placed.acceptor_id AS claims, confirmed.acceptor_id AS claimed_by
    FROM placed FULL JOIN confirmed USING (proposer_id)
    WHERE claims IS DISTINCT FROM claimed_by)"""

_PREFERRED_CTE = build_preferred_entries_cte("preferred", "entries")
_BLOCKING_CTE = mutual_entries("blocking", "preferred")

VERIFY_MATCHING_SQL = build_statement(
    MARKET_CTE,
    PLACED_CTE,
    CONFIRMED_CTE,
    _UNACCEPTABLE_CTE,
    _INCONSISTENT_CTE,
    _PREFERRED_CTE,
    _BLOCKING_CTE,
    """
SELECT *, unacceptable + inconsistent + double_booked + blocking = 0 AS valid
FROM (SELECT (SELECT count(*) FROM placed) AS pairs,
             (SELECT count(*) FROM unacceptable) AS unacceptable,
             (SELECT count(*) FROM inconsistent) AS inconsistent,
             (SELECT count(*) FROM (SELECT 1 FROM placed_ends GROUP BY side, agent_id HAVING count(*) > 1))
                 AS double_booked,
             (SELECT count(*) FROM blocking) AS blocking)""",
)

UNACCEPTABLE_PAIRS_SQL = build_statement(
    MARKET_CTE,
    PLACED_CTE,
    _UNACCEPTABLE_CTE,
    """
SELECT if(side = 'proposer', agent_id, candidate_id) AS proposer_id,
       if(side = 'proposer', candidate_id, agent_id) AS acceptor_id, side
FROM unacceptable""",
)

INCONSISTENT_PAIRS_SQL = build_statement(
    PLACED_CTE, CONFIRMED_CTE, _INCONSISTENT_CTE, "SELECT * FROM inconsistent"
)

PREFERRED_ALTERNATIVES_SQL = build_statement(
    MARKET_CTE, PLACED_CTE, _PREFERRED_CTE, "SELECT * FROM preferred"
)

BLOCKING_PAIRS_SQL = build_statement(
    MARKET_CTE, PLACED_CTE, _PREFERRED_CTE, _BLOCKING_CTE, "SELECT * FROM blocking"
)

ENLARGEABLE_PAIRS_SQL = build_statement(
    MARKET_CTE,
    PLACED_CTE,
    """
spare_acceptors AS (
    SELECT proposer_id, acceptor_id AS spare_acceptor_id, proposer_rank AS spare_acceptor_rank
    FROM mutual ANTI JOIN placed USING (acceptor_id)
    QUALIFY row_number() OVER (PARTITION BY proposer_id ORDER BY proposer_rank, acceptor_id) = 1),
spare_proposers AS (
    SELECT acceptor_id, proposer_id AS spare_proposer_id, acceptor_rank AS spare_proposer_rank
    FROM mutual ANTI JOIN placed USING (proposer_id)
    QUALIFY row_number() OVER (PARTITION BY acceptor_id ORDER BY acceptor_rank, proposer_id) = 1)""",
    """
SELECT proposer_id, acceptor_id, spare_acceptor_id, spare_proposer_id
FROM mutual NATURAL JOIN placed NATURAL JOIN spare_acceptors NATURAL JOIN spare_proposers
WHERE spare_acceptor_rank <= proposer_rank OR spare_proposer_rank <= acceptor_rank""",
)
