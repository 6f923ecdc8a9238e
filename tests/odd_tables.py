"""Small synthetic versions of all input tables, covering the edge cases their schemas allow."""

from __future__ import annotations

import math
import random

import pyarrow.parquet as pq

from tests.markets import EDGE_CASE_NUMBERS, create_arrow_table

IDS = sorted({*EDGE_CASE_NUMBERS, *range(1, 30)})
RANKS = [1, 1, 2, 2, 3, 4, 9, 0, -3, 2**63 - 1, -(2**63)]
MINUTE, DAY = 60_000_000, 86_400_000_000

# Synthetic preference list lines: some deliberately malformed, others valid but unusually formatted.
LIST_LINES = [
    "\ufeff140: 1",
    "",
    " \t\r",
    "\v",
    "\u00a0",
    "101 2 3",
    "102: 2: 3",
    ":",
    ": 4",
    "x: 1",
    "0: 1",
    "-5: 1",
    "+5: 1",
    "1 03: 1",
    "\u0663: 1",
    "9223372036854775808: 1",
    "103\uff1a 1",
    *(
        f"104: 1 {token}"
        for token in [
            "0",
            "-0",
            "00",
            "x",
            "1.5",
            "1e3",
            "+2",
            "--2",
            "-",
            "2-3",
            "\u22122",
            "\u0663",
        ]
    ),
    "104: 1\u00a02",
    "104: 1\u2028",
    "104: 1\x85",
    "104: 1\x00",
    "104: 9223372036854775808",
    "104: -9223372036854775808",
    "104: 3 -4",
    "105:",
    "105: \r",
    "106: 1 -2",
    "\t0106 :\t001  -02\r",
    "107: 1 2",
    "107: 1 -2",
    "107: 1 2",
    "108: -4 5 4 -6 -5 7",
    "109:1\r2\f3\v-4",
    "110: -1",
    "110: 1",
    "111:",
    "111: 1",
    "0009223372036854775807: 0000000000000000000000007 -9223372036854775807",
]

# Synthetic instance files; most are deliberately malformed.
INSTANCE_FILES = [
    [""],
    [" ", "\t\r"],
    ["n 80 20", "1", "1"],
    ["0"],
    ["-1", "1", "1"],
    ["1.0", "1", "1"],
    ["9223372036854775807", "1", "1"],
    ["9223372036854775808", "1", "1"],
    ["1"],
    ["2 0 0", "1", "x", "1"],
    ["1", "1", "1", "1"],
    ["2", "1", "1 0", "\u00e9", "2"],
    ["1", "1: 1", "1"],
    ["1", "\u00a0", "1"],
    ["1", "2", "3"],
    ["1 whatever \u00e9", "1", "-1"],
    ["", " 02\t80  20\r", "\v", "-1 -2 1 9", " 1\t", "", "1 2 2", "001", ""],
    ["2 80 20", "1 2", "2 1", "2 1", "1 2"],
]

REQUESTS = [
    (0, None, None, None, None),
    (-1, 1, 0.0, 0.0, 0),
    (2, 12, 0.0, 1.0, -(2**63)),
    (3, 40, 0.999999999, 0.5, 2**63 - 1),
    (4, 30, 0.7, 0.4, 5),
    (2**63 - 1, 30, 0.7, 0.4, 5),
    (6, 30, 0.7, 0.4, 6),
    (7, 100, 0.8, 0.2, 9),
    (8, None, None, None, 9),
    (9, 0, 0.5, 0.5, 1),
    (10, -(2**63), 0.5, 0.5, 1),
    (11, 2**63 - 1, 1.0, 0.5, 1),
    (12, 5, 80.0, 20.0, 1),
    (13, 5, math.nan, 0.5, 1),
    (14, 5, 0.5, math.nan, 1),
    (15, 5, 0.5, -0.1, 1),
    (16, 3, math.nextafter(1, 0), 0.0, 1),
]


def write(folder, empty=False, seed=0):
    """Write every table to a folder as Parquet and return the folder."""
    for name, (schema, rows) in _tables(random.Random(seed)).items():
        pq.write_table(
            create_arrow_table([] if empty else rows, schema),
            f"{folder}/{name}.parquet",
        )
    return folder


def get_schemas():
    return {name: schema for name, (schema, _) in _tables(random.Random(0)).items()}


def _tables(rng):
    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    pairs = [(rng.choice(IDS), rng.choice(IDS)) for _ in range(110)] + [
        (proposer, 7) for proposer in IDS
    ]
    pairs += [(0, acceptor) for acceptor in IDS[::2]]
    placements = rng.sample(pairs, 22) + [(3, 999), (998, 4), (997, 996)]

    def generate_prefs(side):
        rows = [
            (pair[side], maybe_null(pair[1 - side]), maybe_null(rng.choice(RANKS)))
            for pair in pairs + pairs[:20]
        ]
        return add_duplicates(
            rows
            + [
                (50, None, None),
                (51, 3, None),
                (1, 50, 1),
                (2, 51, 1),
                (3, 52 + side, 1),
            ]
        )

    def generate_placements(side):
        return add_duplicates(
            [
                (pair[side], maybe_null(pair[1 - side]))
                for pair in placements + rng.sample(pairs, 4)
            ]
        )

    def generate_timestamp():
        return rng.choice([-DAY, 0, DAY, 2 * DAY, 20_000 * DAY]) + rng.choice(
            [0, 0, 1, -1, 59 * MINUTE]
        )

    changes = []
    for change_id in range(-5, 250):
        pair, changed_at = (
            rng.choice(pairs[::3] + placements + [(60, 61), (60, 7), (50, 1)]),
            generate_timestamp(),
        )
        delay = rng.choice(
            [0, -MINUTE, 10 * MINUTE, 10 * MINUTE + 1, 3 * DAY, 30_000 * DAY]
        )
        changes.append(
            (
                change_id,
                rng.random() < 0.5,
                *pair,
                rng.choice([None, None, *RANKS]),
                changed_at,
                changed_at + delay,
            )
        )
    changes.append((2**63 - 1, True, 70, 1, None, 0, 0))

    scores = [None, None, 1, 5, 5, 7, 10, 0, -(2**31), 2**31 - 1]
    ratings = [
        (rating_id, *rng.choice(pairs), *rng.choices(scores, k=2), generate_timestamp())
        for rating_id in range(-20, 280)
    ]

    def generate_tokens(size):
        return " ".join(
            str(rng.choice([1, 1, -1]) * rng.randint(1, size + 1))
            for _ in range(rng.randint(1, size))
        )

    lines = [(side, text) for side in (True, False) for text in LIST_LINES]
    lines += add_duplicates(
        [
            (side, f"{agent}: {generate_tokens(14)}")
            for side in (True, False)
            for agent in range(1, 15)
        ]
    )

    files = INSTANCE_FILES + [
        [f"{n} 50 30", *(generate_tokens(n) for _ in range(2 * n))]
        for n in [3, 3, 5, 5, 5, 8, 30]
    ]
    file_lines = [
        (file_idx - 3, 5 * line_idx - 7, text)
        for file_idx, file in enumerate(files)
        for line_idx, text in enumerate(file)
    ]

    def generate_nested_prefs(side, agent):
        candidates = [
            pair[1 - side] for pair in pairs + pairs[:20] if pair[side] == agent
        ]
        return [
            maybe_null((maybe_null(rng.choice(RANKS)), maybe_null(candidate)))
            for candidate in candidates
        ]

    agent_lists = [
        (agent, side == 0, generate_nested_prefs(side, agent))
        for side in (0, 1)
        for agent in IDS
    ]
    agent_lists += [
        (50, True, None),
        (51, True, []),
        (52, True, [None]),
        (53, False, [(1, 4), (1, 5), (2, 4)]),
    ]

    amounts = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        0.05,
        0.05,
        0.1,
        3.0,
        3.0,
        1e300,
    ]
    line_items = [
        (rng.randint(0, 45), maybe_null(rng.choice(IDS)), *rng.choices(amounts, k=2))
        for _ in range(250)
    ]

    return {
        "proposer_prefs": (
            "proposer_id long, acceptor_id long, pref_rank long",
            generate_prefs(0),
        ),
        "acceptor_prefs": (
            "acceptor_id long, proposer_id long, pref_rank long",
            generate_prefs(1),
        ),
        "placements": ("proposer_id long, acceptor_id long", generate_placements(0)),
        "confirmations": ("acceptor_id long, proposer_id long", generate_placements(1)),
        "acceptor_seats": (
            "acceptor_id long, seats int",
            [
                (
                    agent,
                    9 if agent == 7 else rng.choice([None, 0, -2, 1, 1, 2, 2**31 - 1]),
                )
                for agent in IDS[3:]
            ],
        ),
        "pref_changes": (
            "change_id long, is_proposer boolean, proposer_id long, acceptor_id long, new_rank long,"
            " changed_at timestamp, received_at timestamp",
            add_duplicates(changes),
        ),
        "pair_ratings": (
            "rating_id long, proposer_id long, acceptor_id long, proposer_score int, acceptor_score int,"
            " rated_at timestamp",
            add_duplicates(ratings),
        ),
        "list_lines": (
            "line_id long, is_proposer boolean, line_text string",
            [
                (line_id, *line)
                for line_id, line in zip(rng.sample(range(-99, 999), len(lines)), lines)
            ],
        ),
        "agent_lists": (
            "agent_id long, is_proposer boolean, prefs array<struct<pref_rank: long, candidate_id: long>>",
            add_duplicates(agent_lists),
        ),
        "instance_lines": (
            "instance_id long, line_no long, line_text string",
            rng.sample(file_lines, len(file_lines)),
        ),
        "market_requests": (
            "request_id long, side_size long, p_incomplete double, p_tie double, draw_key long",
            REQUESTS,
        ),
        "orders": (
            "o_orderkey long, o_custkey long",
            [(order_key, maybe_null(rng.choice(IDS))) for order_key in range(40)],
        ),
        "lineitem": (
            "l_orderkey long, l_partkey long, l_discount double, l_quantity double",
            add_duplicates(line_items),
        ),
    }
