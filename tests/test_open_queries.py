"""Property-based checks for queries that have more than one valid result."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

import pytest

from pairloom.queries import (
    audits,
    changes,
    changes_sql,
    files,
    files_sql,
    matching,
    preferences,
    reports,
    shared_sql,
)
from tests import brute_force
from tests.markets import pairs_by_market, tokens_to_ranks, collect_sorted_rows


def partners(df, proposers):
    """Assert that the result has exactly one row per given proposer and return the matched pairs."""
    rows = collect_sorted_rows(df, "proposer_id", "acceptor_id")
    assert [proposer for proposer, _ in rows] == sorted(proposers)
    return {pair for pair in rows if pair[1] is not None}


def assert_stable_and_large(market, pairs):
    assert brute_force.is_stable(market, pairs)
    assert brute_force.is_large_matching(market, pairs)


def assert_binomial(count, trials, probability, extra=0.0):
    assert (
        abs(count - trials * probability - extra)
        <= 6 * math.sqrt(trials * probability * (1 - probability)) + 5
    )


def build_market_from_lists(pref_lists):
    """Build a market from a {(side, agent): tokens} mapping."""
    ranks = defaultdict(lambda: [None, None])
    for (side, agent), tokens in pref_lists.items():
        for candidate, rank in tokens_to_ranks(tokens).items():
            ranks[(agent, candidate) if side == "proposer" else (candidate, agent)][
                side == "acceptor"
            ] = rank
    return {pair: tuple(pair_ranks) for pair, pair_ranks in ranks.items()}


def test_large_stable_match(spark, tables):
    pairs = partners(
        matching.large_stable_match(spark, tables.folder), tables.proposers()
    )
    assert_stable_and_large(tables.market(), pairs)


def test_match_list_files(spark, tables):
    select_with_side = "SELECT if(is_proposer, 'proposer', 'acceptor') AS side, *"
    parsed_cte = (
        f"parsed AS ({select_with_side} FROM ({files_sql.READ_PREFERENCE_LINES_SQL}))"
    )
    proposers = [
        agent
        for (agent,) in tables.rows(
            parsed_cte, "SELECT DISTINCT agent_id FROM parsed WHERE is_proposer"
        )
    ]
    market = tables.market(
        parsed_cte,
        shared_sql.mutual_entries("parsed_pairs", "parsed"),
        "FROM parsed_pairs",
    )
    assert_stable_and_large(
        market, partners(matching.match_list_files(spark, tables.folder), proposers)
    )


def test_match_instance_files(spark, tables):
    result_df = matching.match_instance_files(spark, tables.folder)
    sizes = tables.rows(
        shared_sql.INSTANCES_CTE,
        "SELECT instance_id, n FROM files WHERE status = 'ok' ORDER BY 1",
    )
    assert collect_sorted_rows(result_df, "instance_id", "proposer_id") == [
        (instance_id, p + 1) for instance_id, n in sizes for p in range(n)
    ]
    markets = tables.markets(shared_sql.INSTANCES_CTE, "FROM file_pairs")
    pairs = pairs_by_market(result_df, "instance_id")
    for instance_id, _ in sizes:
        assert_stable_and_large(markets[instance_id], pairs[instance_id])


def test_instance_match_report(spark, tables):
    checks = tables.rows(
        shared_sql.INSTANCES_CTE, "SELECT instance_id, status, n FROM files ORDER BY 1"
    )
    pairs = pairs_by_market(
        matching.match_instance_files(spark, tables.folder), "instance_id"
    )
    expected = [
        (
            (*check, len(pairs[check[0]]), True)
            if check[1] == "ok"
            else (*check, None, None)
        )
        for check in checks
    ]
    assert (
        collect_sorted_rows(matching.instance_match_report(spark, tables.folder))
        == expected
    )


def test_compare_solvers_by_config(spark, tables):
    markets = tables.markets(shared_sql.INSTANCES_CTE, "FROM file_pairs")
    metrics_by_config = defaultdict(list)
    headers_sql = "SELECT instance_id, n, words FROM owned_lines WHERE status = 'ok' AND list_no = 0"
    for instance_id, n, words in tables.rows(shared_sql.INSTANCES_CTE, headers_sql):
        optimal_pairs, (large_pairs, _) = brute_force.optimal(
            markets[instance_id]
        ), brute_force.simulate_two_pass_rounds(markets[instance_id])
        metrics_by_config[" ".join(words)].append(
            (
                1,
                n,
                len(optimal_pairs),
                len(large_pairs),
                brute_force.compute_maximum_matching_size(markets[instance_id]),
            )
        )
    expected = sorted(
        (config, *map(sum, zip(*rows))) for config, rows in metrics_by_config.items()
    )
    assert (
        collect_sorted_rows(reports.compare_solvers_by_config(spark, tables.folder))
        == expected
    )


def validate_generated_markets(rows, tables):
    """Validate the format and distribution of generated (request, side, agent, tokens) rows and return their markets."""
    lists_by_request = defaultdict(dict)
    for request_id, side, agent, tokens in rows:
        assert (side, agent) not in lists_by_request[request_id]
        assert tokens == " ".join(str(int(token)) for token in tokens.split())
        assert not tokens.startswith("-") and len(tokens_to_ranks(tokens)) == len(
            tokens.split()
        )
        lists_by_request[request_id][side, agent] = tokens
    valid_requests = tables.rows(
        """SELECT request_id, coalesce(side_size, 100) AS n, coalesce(p_incomplete, 0.8) AS dropped,
                  coalesce(p_tie, 0.2) AS tied, draw_key
           FROM market_requests WHERE n >= 1 AND dropped >= 0 AND dropped < 1 AND tied BETWEEN 0 AND 1"""
    )
    assert lists_by_request.keys() == {request_id for request_id, *_ in valid_requests}
    markets, lists_by_params = {}, {}
    for request_id, n, p_incomplete, p_tie, seed in valid_requests:
        pref_lists = lists_by_request[request_id]
        assert pref_lists.keys() == {
            (side, agent + 1) for side in ("proposer", "acceptor") for agent in range(n)
        }
        assert all(pref_lists["proposer", agent + 1] for agent in range(n))
        markets[request_id] = market = build_market_from_lists(pref_lists)
        assert market == brute_force.mutual(market)
        assert_binomial(len(market), n * n, 1 - p_incomplete, extra=n * p_incomplete**n)
        tail_tokens = [
            token for tokens in pref_lists.values() for token in tokens.split()[1:]
        ]
        assert_binomial(
            sum(token.startswith("-") for token in tail_tokens), len(tail_tokens), p_tie
        )
        assert (
            seed is None
            or lists_by_params.setdefault((n, p_incomplete, p_tie, seed), pref_lists)
            == pref_lists
        )
    return markets


def test_generate_preferences(spark, tables):
    validate_generated_markets(
        collect_sorted_rows(files.generate_preferences(spark, tables.folder)), tables
    )


def test_random_market_stats(spark, tables):
    list_stats = defaultdict(list)
    for request_id, side, _, tokens in collect_sorted_rows(
        files.generate_preferences(spark, tables.folder)
    ):
        list_stats[request_id, side].append((len(tokens.split()), tokens.count("-")))
    expected_lengths = {
        request_id: (100 if size is None else size)
        * (1 - (0.8 if p_incomplete is None else p_incomplete))
        for request_id, size, p_incomplete in tables.rows(
            "SELECT request_id, side_size, p_incomplete FROM market_requests"
        )
    }
    expected = [
        (
            request_id,
            side,
            len(stats),
            *map(
                pytest.approx, [*map(fmean, zip(*stats)), expected_lengths[request_id]]
            ),
        )
        for (request_id, side), stats in list_stats.items()
    ]
    assert (
        collect_sorted_rows(files.random_market_stats(spark, tables.folder)) == expected
    )


def test_match_random_markets(spark, tables):
    rows = collect_sorted_rows(matching.match_random_markets(spark, tables.folder))
    reported_pairs = defaultdict(set)
    for request_id, side, agent, _, partner in rows:
        if partner is not None:
            reported_pairs[request_id, side].add(
                (agent, partner) if side == "proposer" else (partner, agent)
            )
    for request_id, market in validate_generated_markets(
        [row[:-1] for row in rows], tables
    ).items():
        assert (
            reported_pairs[request_id, "proposer"]
            == reported_pairs[request_id, "acceptor"]
        )
        assert_stable_and_large(market, reported_pairs[request_id, "proposer"])


def test_match_by_lottery(spark, tables):
    rows = collect_sorted_rows(matching.match_by_lottery(spark, tables.folder))
    market = tables.market()
    agents = sorted(tables.rows("FROM owners"))
    assert [row[:3] for row in rows] == [
        (draw, *agent) for draw in (1, 2, 3) for agent in agents
    ]
    lottery_numbers = {row[:3]: row[3] for row in rows}
    assert len(
        {(side, lottery) for (_, side, _), lottery in lottery_numbers.items()}
    ) == len(rows)
    expected_partners, sizes = {}, {}
    for draw in (1, 2, 3):
        strict_market = {
            (p, a): (
                (ranks[0], lottery_numbers[draw, "acceptor", a]),
                (ranks[1], lottery_numbers[draw, "proposer", p]),
            )
            for (p, a), ranks in market.items()
        }
        pairs = brute_force.optimal(strict_market)
        expected_partners |= {(draw, "proposer", p): a for p, a in pairs} | {
            (draw, "acceptor", a): p for p, a in pairs
        }
        sizes[draw] = len(pairs)
    best_draw = max(sizes, key=sizes.get)
    assert [row[4:] for row in rows] == [
        (expected_partners.get(row[:3]), row[0] == best_draw) for row in rows
    ]


def test_fairest_stable_match(spark, tables):
    rows = collect_sorted_rows(matching.fairest_stable_match(spark, tables.folder))
    market = tables.market()
    pairs = [row[:2] for row in rows]
    assert brute_force.is_stable(market, pairs)
    assert rows == [(*pair, *market[pair]) for pair in pairs]


def test_almost_stable_match(spark, tables):
    result_df = matching.almost_stable_match(spark, tables.folder)
    market = tables.market()
    pairs = partners(result_df, tables.proposers())
    blocking_counts = Counter(
        proposer for proposer, _ in brute_force.blocking(market, pairs)
    )
    assert brute_force.is_matching(market, pairs)
    assert blocking_counts.total() <= len(market) // 100
    assert collect_sorted_rows(result_df, "proposer_id", "blocking") == [
        (agent, blocking_counts[agent]) for agent in tables.proposers()
    ]


def test_near_maximum_matching(spark, tables):
    pairs = partners(
        matching.near_maximum_matching(spark, tables.folder), tables.proposers()
    )
    market = tables.market()
    assert brute_force.is_stable(dict.fromkeys(market, (1, 1)), pairs)
    assert len(pairs) >= 0.97 * brute_force.compute_maximum_matching_size(market)


def test_stream_live_matching(spark, tables):
    merged_cte = f"final AS ({changes_sql.MERGE_PREFERENCE_CHANGES_SQL})"
    proposer_rows = tables.rows(
        merged_cte, "SELECT DISTINCT agent_id FROM final WHERE side = 'proposer'"
    )
    pairs = partners(
        changes.stream_live_matching(spark, tables.folder),
        [agent for (agent,) in proposer_rows],
    )
    market = tables.market(
        merged_cte,
        shared_sql.mutual_entries("final_pairs", "final"),
        "FROM final_pairs",
    )
    assert brute_force.is_stable(market, pairs)


def test_assign_random_ties(spark, tables):
    entries_by_proposer = defaultdict(list)
    result_df = preferences.assign_random_ties(spark, tables.folder)
    for proposer, *entry in collect_sorted_rows(
        result_df, "proposer_id", "pos", "acceptor_id", "new_rank"
    ):
        entries_by_proposer[proposer].append(entry)
    pref_lists = tables.proposer_lists()
    rank_deltas = defaultdict(list)
    assert entries_by_proposer.keys() == pref_lists.keys()
    for proposer, ranks in pref_lists.items():
        positions, acceptors, new_ranks = zip(*entries_by_proposer[proposer])
        assert list(acceptors) == sorted(
            ranks, key=lambda acceptor: (ranks[acceptor], acceptor)
        )
        assert positions == tuple(range(len(ranks))) and new_ranks[0] == 1
        for pos, (prev_rank, next_rank) in enumerate(pairwise(new_ranks)):
            rank_deltas[pos].append(next_rank - prev_rank)
            rank_deltas["all"].append(next_rank - prev_rank)
    for deltas in rank_deltas.values():
        assert set(deltas) <= {0, 1}
        assert_binomial(deltas.count(0), len(deltas), 0.2)


def test_estimate_blocking_share(spark, tables):
    [(share, sample_size)] = collect_sorted_rows(
        audits.estimate_blocking_share(spark, tables.folder)
    )
    preferred_cte = shared_sql.build_preferred_entries_cte("preferred", "entries")
    blocking_pairs = tables.rows(
        shared_sql.PLACED_CTE,
        preferred_cte,
        shared_sql.mutual_entries("found", "preferred"),
        "FROM found",
    )
    num_pairs = len(tables.market())
    assert sample_size <= num_pairs
    assert (
        abs(share - len(blocking_pairs) / num_pairs) <= 0.01
        if num_pairs
        else share is None
    )


def test_approx_list_length_quantiles(spark, tables):
    agent_counts = tables.rows(
        """SELECT side, (SELECT count(*) FROM entries e WHERE e.side = o.side AND e.agent_id = o.agent_id),
                  (SELECT count(*) FROM entries e WHERE e.side != o.side AND e.candidate_id = o.agent_id)
           FROM owners o"""
    )
    values = defaultdict(list)
    for side, list_length, times_listed in agent_counts:
        values[side, "list_length"].append(list_length)
        values[side, "times_listed"].append(times_listed)
    rows = collect_sorted_rows(
        preferences.approx_list_length_quantiles(spark, tables.folder)
    )
    assert [row[:3] for row in rows] == [
        (*key, permille) for key in sorted(values) for permille in (500, 900, 990, 999)
    ]
    assert rows == sorted(rows, key=lambda row: (*row[:2], row[3]))
    for side, measure, permille, estimate in rows:
        sorted_values = sorted(values[side, measure])
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.0005 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(sorted_values) * permille / 1000
            <= max_rank + tolerance
        )


def test_approx_popular_acceptors(spark, tables):
    counts = Counter(
        acceptor for ranks in tables.proposer_lists().values() for acceptor in ranks
    )
    rows = collect_sorted_rows(
        preferences.approx_popular_acceptors(spark, tables.folder)
    )
    assert [rank for rank, *_ in rows] == list(range(1, min(20, len(counts)) + 1))
    assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
    exact_top_counts = {acceptor: counts.pop(acceptor) for _, acceptor, _ in rows}
    for _, acceptor, estimate in rows:
        assert (
            abs(estimate - exact_top_counts[acceptor])
            <= 0.05 * exact_top_counts[acceptor] + 1
        )
        assert max(counts.values(), default=0) <= 1.12 * exact_top_counts[acceptor] + 3


def test_approx_rival_counts(spark, tables):
    market = tables.market()
    tie_groups = defaultdict(list)
    for (proposer, acceptor), (_, rank) in market.items():
        tie_groups[acceptor, rank].append(proposer)
    # Represent sets of proposers as integer bitmasks.
    bit_index = {proposer: index for index, proposer in enumerate(tables.proposers())}
    rival_masks = defaultdict(int)
    cumulative_mask = 0
    current_acceptor = None
    for (acceptor, _), tied_proposers in sorted(tie_groups.items()):
        cumulative_mask = (
            cumulative_mask if acceptor == current_acceptor else 0
        ) | sum(1 << bit_index[agent] for agent in tied_proposers)
        current_acceptor = acceptor
        for proposer in tied_proposers:
            rival_masks[proposer] |= cumulative_mask
    rows = collect_sorted_rows(preferences.approx_rival_counts(spark, tables.folder))
    assert [row[:2] for row in rows] == sorted(
        Counter(proposer for proposer, _ in market).items()
    )
    exact_counts = {
        proposer: mask.bit_count() - 1 for proposer, mask in rival_masks.items()
    }
    assert all(estimate >= 0 for *_, estimate in rows)
    within_tolerance = [
        abs(estimate - exact_counts[agent]) <= 0.1 * exact_counts[agent] + 2
        for agent, _, estimate in rows
    ]
    assert sum(within_tolerance) >= 0.99 * len(rows)
