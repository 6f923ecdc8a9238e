"""Brute-force reference implementations of the operators, shared by the operator tests and the query tests."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

# One rule per secret kind: (regex, capture group containing the secret, minimum length).
SECRET_RULES = [
    (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]


def find_secret_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), kind, match.end(group))
        for kind, (pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (["assign", "access", "hex"][kind], start, end)
        for start, kind, end in sorted(spans)
    ]


def extract_ngrams(text, order):
    """Return the n-grams ending at each token, shortest first. None is both the end token and the start padding."""
    tokens = [None] * (order - 1) + (text or "").encode().lower().split() + [None]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, order + 1)]
        for end in range(order, len(tokens) + 1)
    ]


def compute_language_scores(training_texts, rows, order):
    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def estimate_count(ngram):
        upper_bound = 2 ** counts[ngram].bit_length()
        return math.sqrt(upper_bound // 2 * (upper_bound - 1))

    def interpolate_probability(unigram, *higher_order_ngrams):
        probability = (estimate_count(unigram) + 0.1) / smoothed_total
        for ngram in higher_order_ngrams:
            if context_count := estimate_count(
                ngram[:-1] if any(ngram[:-1]) else (None,)
            ):
                weight = 0.5 * context_count / (context_count + 100)
                probability = (
                    weight * estimate_count(ngram) / context_count
                    + (1 - weight) * probability
                )
        return probability

    for doc_id, text in rows:
        token_ngrams = extract_ngrams(text, order)
        base_score = sum(
            math.log10((counts[ngrams[0]] + 0.1) / smoothed_total)
            for ngrams in token_ngrams
        )
        score = sum(
            math.log10(interpolate_probability(*ngrams)) for ngrams in token_ngrams
        )
        yield doc_id, len(token_ngrams), sum(
            counts[ngrams[0]] > 0 for ngrams in token_ngrams
        ), base_score, score


def pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(placements, capacity):
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    spans_by_sequence = defaultdict(list)
    for sequence_id, *span in sorted(placements):
        spans_by_sequence[sequence_id].append(span)
    for spans in spans_by_sequence.values():
        *starts, end = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == starts and end <= capacity
    return len(spans_by_sequence)


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}
