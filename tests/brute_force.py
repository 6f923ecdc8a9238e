"""Brute-force reference implementations used to verify the Spark jobs.

A market is a dict from (proposer, acceptor) to (proposer's rank, acceptor's rank), with None for unranked.
"""

from __future__ import annotations

from collections import Counter, defaultdict


def mutual(market):
    return {pair: ranks for pair, ranks in market.items() if None not in ranks}


def simulate_basic_rounds(market, max_rounds=None, position=None):
    """Run basic deferred acceptance and return the pairs and a per-round (proposals, active_single, pairs) trace."""
    untried = defaultdict(list)
    for (proposer, acceptor), (rank, _) in market.items():
        if rank is not None:
            untried[proposer].append(
                (rank, position[proposer, acceptor] if position else acceptor, acceptor)
            )
    for entries in untried.values():
        entries.sort(reverse=True)
    partner, trace = {}, []

    def get_active_proposers():
        matched = set(partner.values())
        return [
            proposer
            for proposer, entries in untried.items()
            if entries and proposer not in matched
        ]

    while get_active_proposers() and len(trace) != max_rounds:
        proposals = [
            (proposer, untried[proposer].pop()[2])
            for proposer in sorted(get_active_proposers())
        ]
        for proposer, acceptor in proposals:
            rank = market[proposer, acceptor][1]
            if rank is not None and (
                acceptor not in partner or rank < market[partner[acceptor], acceptor][1]
            ):
                partner[acceptor] = proposer
        trace.append((len(proposals), len(get_active_proposers()), len(partner)))
    return {(proposer, acceptor) for acceptor, proposer in partner.items()}, trace


def simulate_two_pass_rounds(market, max_rounds=None):
    """Run the two-pass algorithm and return the pairs and trace in the same format as ``simulate_basic_rounds``."""
    market = mutual(market)
    rejections, partner, trace = Counter(), {}, []
    prefs = defaultdict(list)
    for proposer, acceptor in market:
        prefs[proposer].append(acceptor)

    def get_proposals():
        matched = set(partner.values())
        proposals = defaultdict(list)
        for p in prefs.keys() - matched:
            eligible = [
                (rejections[p, a], market[p, a][0], a in partner, a)
                for a in prefs[p]
                if rejections[p, a] < 2
            ]
            if eligible:
                proposals[min(eligible)[3]].append(p)
        return proposals

    while (proposals := get_proposals()) and len(trace) != max_rounds:
        previous = dict(partner)
        for a, proposers in proposals.items():
            incumbent, candidates = previous.get(a), list(proposers)
            if a in previous and not any(
                other not in previous
                and market[incumbent, other][0] == market[incumbent, a][0]
                for other in prefs[incumbent]
            ):
                candidates.append(incumbent)
            partner[a] = min(
                (market[p, a][1], -rejections[p, a], p != incumbent, p)
                for p in candidates
            )[3]
            rejections.update(
                (p, a) for p in candidates if p != partner[a] and a in previous
            )
        trace.append(
            (
                sum(map(len, proposals.values())),
                sum(map(len, get_proposals().values())),
                len(partner),
            )
        )
    return {(proposer, acceptor) for acceptor, proposer in partner.items()}, trace


def optimal(market, seats=None):
    """Return the proposer-optimal stable matching, breaking ties by lower id."""
    market, seats = mutual(market), seats or {}
    untried = defaultdict(list)
    admitted = defaultdict(list)
    for (proposer, acceptor), (rank, _) in market.items():
        untried[proposer].append((rank, acceptor))
    free = list(untried)
    while free:
        proposer = free.pop()
        if untried[proposer]:
            untried[proposer].remove(choice := min(untried[proposer]))
            held = admitted[choice[1]]
            held.append((market[proposer, choice[1]][1], proposer))
            if len(held) > seats.get(choice[1], 1):
                held.remove(worst := max(held))
                free.append(worst[1])
    return {
        (proposer, acceptor)
        for acceptor, held in admitted.items()
        for _, proposer in held
    }


def acceptor_optimal(market):
    return {
        pair[::-1]
        for pair in optimal({pair[::-1]: ranks[::-1] for pair, ranks in market.items()})
    }


def blocking(market, pairs):
    best_rank = [{}, {}]
    for pair in pairs:
        for side, rank in enumerate(market.get(pair, (None, None))):
            if rank is not None:
                best_rank[side][pair[side]] = min(
                    rank, best_rank[side].get(pair[side], rank)
                )
    return {
        pair
        for pair, ranks in mutual(market).items()
        if all(
            pair[side] not in best_rank[side]
            or ranks[side] < best_rank[side][pair[side]]
            for side in (0, 1)
        )
    }


def is_matching(market, pairs):
    pairs = list(pairs)
    is_one_to_one = all(
        len({pair[side] for pair in pairs}) == len(pairs) for side in (0, 1)
    )
    return is_one_to_one and set(pairs) <= mutual(market).keys()


def is_stable(market, pairs):
    return is_matching(market, pairs) and not blocking(market, pairs)


def is_large_matching(market, pairs):
    """Return whether applying any length-3 augmenting path would turn the pair it splits into a blocking pair."""
    matched = [{pair[side] for pair in pairs} for side in (0, 1)]
    best_free_rank = [{}, {}]
    for pair, ranks in mutual(market).items():
        for side in (0, 1):
            if pair[1 - side] not in matched[1 - side]:
                best_free_rank[side][pair[side]] = min(
                    ranks[side], best_free_rank[side].get(pair[side], ranks[side])
                )
    return not any(
        all(pair[side] in best_free_rank[side] for side in (0, 1))
        and any(
            best_free_rank[side][pair[side]] <= market[pair][side] for side in (0, 1)
        )
        for pair in pairs
    )


def enumerate_stable_matchings(market):
    """Return all stable matchings by exhaustive search. Only feasible for tiny markets."""
    matchings = [frozenset()]
    for proposer, acceptor in mutual(market):
        compatible = [
            pairs
            for pairs in matchings
            if all(p != proposer and a != acceptor for p, a in pairs)
        ]
        matchings += [pairs | {(proposer, acceptor)} for pairs in compatible]
    return [pairs for pairs in matchings if not blocking(market, pairs)]


def compute_shortlist(market):
    remaining = mutual(market)
    while True:
        cutoff = {}
        for side in (0, 1):
            prefs = defaultdict(list)
            for pair, ranks in remaining.items():
                prefs[pair[side]].append((ranks[side], pair))
            for entries in prefs.values():
                entries.sort()
                if len(entries) == 1 or entries[0][0] < entries[1][0]:
                    pair = entries[0][1]
                    first_choice = (1 - side, pair[1 - side])
                    rank = remaining[pair][1 - side]
                    cutoff[first_choice] = min(rank, cutoff.get(first_choice, rank))
        filtered = {
            pair: ranks
            for pair, ranks in remaining.items()
            if all(
                ranks[side] <= cutoff.get((side, pair[side]), ranks[side])
                for side in (0, 1)
            )
        }
        if len(filtered) == len(remaining):
            return set(filtered)
        remaining = filtered


def compute_maximum_matching_size(market):
    """Return the size of a maximum matching, using a BFS for an augmenting path from each proposer in turn."""
    adjacency = defaultdict(list)
    proposer_of = {}
    acceptor_of = {}
    for proposer, acceptor in mutual(market):
        adjacency[proposer].append(acceptor)

    def find_augmenting_path(start):
        queue, parent = [start], {}
        for proposer in queue:
            for acceptor in adjacency[proposer]:
                if acceptor not in parent and acceptor not in dead_ends:
                    parent[acceptor] = proposer
                    if acceptor not in proposer_of:
                        return acceptor, parent
                    queue.append(proposer_of[acceptor])
        dead_ends.update(parent)
        return None, {}

    dead_ends = set()
    for start in adjacency:
        acceptor, parent = find_augmenting_path(start)
        while acceptor is not None:
            proposer_of[acceptor] = proposer = parent[acceptor]
            acceptor_of[proposer], acceptor = acceptor, acceptor_of.get(proposer)
    return len(acceptor_of)


def components(pairs):
    """Return the connected components of the graph formed by ``pairs``, as sets of (side, agent)."""
    component_of = {}
    for proposer, acceptor in pairs:
        nodes = ("proposer", proposer), ("acceptor", acceptor)
        smaller, larger = sorted(
            (component_of.setdefault(node, {node}) for node in nodes), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_of.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_of.values()}.values()
    )
