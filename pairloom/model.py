"""Table schemas and column helpers shared across the library.

``prefs``   side, agent_id, candidate_id, pref_rank [, pos]
            Preference lists of both sides, one row per entry. A lower rank is better and equal ranks tie.
            A row with a null candidate or rank only records that the agent exists.
``edges``   proposer_id, acceptor_id, proposer_rank, acceptor_rank [, pos]
            One row per pair, with the rank given by each agent; null if that agent does not list the other.
``pairs``   proposer_id, acceptor_id
            A pairing. Solvers add both ranks.
``changes`` see ``CHANGE_SCHEMA``
            A change log of list edits. ``is_proposer`` says whose list is edited, and a null rank deletes the entry.

The first three may also have a ``market_id`` column, in which case they hold multiple independent markets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROPOSER = "proposer"
ACCEPTOR = "acceptor"
SIDES = (PROPOSER, ACCEPTOR)
OPPOSITE_SIDE = {PROPOSER: ACCEPTOR, ACCEPTOR: PROPOSER}

MARKET_KEY = "market_id"
AGENT_KEYS = ["side", "agent_id"]
ENTRY_KEYS = [*AGENT_KEYS, "candidate_id"]
PAIR_KEYS = ["proposer_id", "acceptor_id"]
RANK_COLUMNS = ["proposer_rank", "acceptor_rank"]

CHANGE_SCHEMA = """change_id long, is_proposer boolean, proposer_id long, acceptor_id long, new_rank long,
                   changed_at timestamp, received_at timestamp"""


class InvalidOption(ValueError):
    """Raised when a job is given an invalid or unsupported option, as opposed to failing during execution."""


def market_keys(df: DataFrame, *columns: str) -> list[str]:
    """Return the given column names, preceded by ``market_id`` if the DataFrame has that column."""
    return [MARKET_KEY, *columns] if MARKET_KEY in df.columns else list(columns)


def order_keys_for_sort(keys: Sequence[str]) -> list[str]:
    """Move ``side`` and ``market_id`` to the end. Spark sorts fastest when the first key has high cardinality."""
    return sorted(keys, key=lambda name: name in (MARKET_KEY, "side"))


def side_name(is_proposer: Column) -> Column:
    """Return 'proposer' where the flag is true, otherwise 'acceptor'."""
    return F.when(is_proposer, PROPOSER).otherwise(ACCEPTOR)


def on_side(side: str) -> Column:
    """Return a predicate for rows that belong to the given side."""
    return F.col("side") == side


def is_entry() -> Column:
    """Return a predicate for ``prefs`` rows with a non-null candidate and rank."""
    return F.col("candidate_id").isNotNull() & F.col("pref_rank").isNotNull()


def is_mutual() -> Column:
    """Return a predicate for ``edges`` rows whose two agents list each other."""
    return F.col("proposer_rank").isNotNull() & F.col("acceptor_rank").isNotNull()


def entry_pair_columns() -> dict[str, Column]:
    """Return the expressions that derive ``proposer_id`` and ``acceptor_id`` from a ``prefs`` row."""
    return {
        f"{side}_id": F.when(on_side(side), F.col("agent_id")).otherwise(
            F.col("candidate_id")
        )
        for side in SIDES
    }
