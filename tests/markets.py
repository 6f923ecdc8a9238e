"""Small synthetic markets and helpers for converting them to and from Spark DataFrames."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGES_SCHEMA = (
    "proposer_id long, acceptor_id long, proposer_rank long, acceptor_rank long"
)
PAIRS_SCHEMA = "proposer_id long, acceptor_id long"
PREFS_SCHEMA = "side string, agent_id long, candidate_id long, pref_rank long"
EDGE_CASE_NUMBERS = [
    0,
    -1,
    -7,
    1,
    2,
    3,
    5,
    8,
    13,
    2**32 + 1,
    2**53 + 1,
    2**63 - 2,
    2**63 - 1,
    -(2**63),
]


def create_arrow_table(rows, schema):
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def collect_sorted_rows(table, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    rows = (table.select(*columns) if columns else table).collect()
    return in_order(map(tuple, rows))


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generate_random_market(rng, largest=6):
    """Generate a market with ties, one-sided entries, rank gaps, and extreme IDs and ranks."""
    proposers, acceptors = (
        rng.sample(EDGE_CASE_NUMBERS, rng.randint(1, largest)) for _ in range(2)
    )
    rank_pools = [
        rng.sample(EDGE_CASE_NUMBERS, rng.choice([1, 2, 3, 12])) for _ in range(2)
    ]
    density = rng.choice([0.3, 0.6, 1.0])
    market = {
        (proposer, acceptor): tuple(
            rng.choice(pool) if rng.random() < 0.92 else None for pool in rank_pools
        )
        for proposer in proposers
        for acceptor in acceptors
        if rng.random() < density
    }
    return {pair: ranks for pair, ranks in market.items() if ranks != (None, None)}


def generate_random_markets(count, seed, largest=6):
    rng = random.Random(seed)
    return {
        market_id: generate_random_market(rng, largest) for market_id in range(count)
    }


def generate_skewed_market(size, seed):
    """Generate a market with two hot keys: acceptor 7 and proposer 0 each appear in about a third of the pairs."""
    rng = random.Random(seed)
    pairs = [
        pair
        for agent in range(size)
        for pair in ((agent, 7), (0, agent), (agent, rng.randrange(size)))
    ]
    return {pair: (rng.randint(1, 3), rng.randint(1, 3)) for pair in pairs}


def build_chain_market(lengths):
    """Build a market of disjoint chains in which each proposer displaces the next in successive rounds."""
    starts = [sum(lengths[:index]) for index in range(len(lengths))]
    links = [
        (start, p)
        for start, length in zip(starts, lengths)
        for p in range(start, start + length)
    ]
    return {(p, a): (a, p) for start, p in links for a in (p - 1, p) if a >= start}


def parse_market(proposers, acceptors):
    """Parse a market from preference lists such as '1: 1 -2; 2: 1'. A minus marks a tie with the previous entry."""
    ranks = defaultdict(lambda: [None, None])
    for side, text in enumerate((proposers, acceptors)):
        for line in text.split(";"):
            owner, tokens = line.split(":")
            for candidate, rank in tokens_to_ranks(tokens).items():
                ranks[(int(owner), candidate)[:: 1 - 2 * side]][side] = rank
    return {pair: tuple(pair_ranks) for pair, pair_ranks in ranks.items()}


def tokens_to_ranks(tokens):
    """Parse a string of preference tokens into a candidate-to-rank mapping."""
    ranks, rank = {}, 0
    for token in map(int, tokens.split()):
        rank += token > 0 or rank == 0
        ranks.setdefault(abs(token), rank)
    return ranks


def create_prefs_df(spark, market):
    rows = [("proposer", p, a, ranks[0]) for (p, a), ranks in market.items()]
    return create_df(
        spark,
        rows + [("acceptor", a, p, ranks[1]) for (p, a), ranks in market.items()],
        PREFS_SCHEMA,
    )


def write_files(folder, **contents):
    """Write text files and return the folder path. The last underscore in each file name is replaced with a dot."""
    folder.mkdir(exist_ok=True)
    for name, text in contents.items():
        (folder / ".".join(name.rsplit("_", 1))).write_bytes(text.encode())
    return str(folder)


def read_text_lines(folder):
    """Read the lines of all part files in a folder, in file name order."""
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def create_edges_df(spark, market):
    return create_df(
        spark, [(*pair, *ranks) for pair, ranks in market.items()], EDGES_SCHEMA
    )


def create_multi_market_edges_df(spark, markets):
    rows = [
        (market_id, *pair, *ranks)
        for market_id, market in markets.items()
        for pair, ranks in market.items()
    ]
    return create_df(spark, rows, f"market_id long, {EDGES_SCHEMA}")


def pairs_of(table):
    rows = collect_sorted_rows(
        table.dropna(subset=["acceptor_id"]), "proposer_id", "acceptor_id"
    )
    assert len(rows) == len(set(rows))
    return set(rows)


def pairs_by_market(table, key="market_id"):
    market_pairs = defaultdict(set)
    for market_id, *pair in collect_sorted_rows(
        table.dropna(subset=["acceptor_id"]), key, "proposer_id", "acceptor_id"
    ):
        assert tuple(pair) not in market_pairs[market_id]
        market_pairs[market_id].add(tuple(pair))
    return market_pairs
