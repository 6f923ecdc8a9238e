"""Tests for shared operator utilities: tokenization, fingerprints, message exchange and connected components."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pairloom.llm.batches import chunk_slices
from pairloom.llm.components import LINK_SCHEMA, union_edges, find_connected_components
from pairloom.llm.exchange import FingerprintBuckets, decode_replies
from pairloom.llm.words import make_lowercase_table, split_words
from tests.llm.literal import components
from tests.markets import create_df, collect_sorted_rows

TEXT_FRAGMENTS = [
    b"a",
    b"A",
    b"\x00",
    b"\xc3\xa9",
    b"abcdefgh",
    b"x" * 30,
    b" ",
    b"\n",
    b"\x0b",
    b"\x1c",
]
texts_strategy = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map(b"".join), max_size=6
)


@given(texts_strategy, st.integers(1, 4))
@settings(database=None, deadline=None, derandomize=True)
def test_ngram_fingerprints_are_equal_iff_words_are_equal(texts, n):
    ngrams = split_words(texts, make_lowercase_table()).ngrams(n)
    expected = [
        list(zip(*[text.lower().split()[offset:] for offset in range(n)]))
        for text in texts
    ]
    assert ngrams.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), ngrams.keys.tolist()))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({key for _, key in pairs})
    )

    distinct_ngrams, counts = ngrams.distinct()
    for text_index in range(len(texts)):
        key_counts = zip(
            distinct_ngrams.keys[distinct_ngrams.of(text_index)],
            counts[distinct_ngrams.of(text_index)],
        )
        assert list(key_counts) == sorted(
            Counter(ngrams.keys[ngrams.of(text_index)]).items()
        )


def test_chunks_cover_all_rows_and_exceed_size_limit_by_at_most_one_row():
    values = pa.array(["abc", None, "", "d" * 50, "ef", "ghijk", "l", "mnopqrstu"])
    chunks = [
        values[chunk_slice].to_pylist() for chunk_slice in chunk_slices(values, 8)
    ]
    assert sum(chunks, []) == values.to_pylist()
    assert all(len("".join(filter(None, chunk[:-1]))) < 8 for chunk in chunks)
    assert chunk_slices(values[:0]) == []


def test_replies_are_decoded_in_request_order():
    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 500, np.uint64))
    buckets = FingerprintBuckets(7, np.int32, key_bytes=6)
    column_names = ["bucket", "block", "keys", "payload"]
    messages = pa.table(buckets.post(keys, np.arange(500), block=3), column_names).take(
        [4, 2, 6, 0, 1, 5, 3]
    )
    received_keys, values = buckets.receive(messages)
    assert (received_keys == keys[values] % 2**48).all()
    replies = pa.table(
        buckets.reply(messages, values * 0.5), ["bucket", "block", "payload"]
    )
    assert decode_replies(replies, np.float64).tolist() == [
        value * 0.5 for value in range(500)
    ]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(150), 150)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(399, leaf) for leaf in range(200, 399)],
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    expected = components(range(900), edges)
    assert collect_sorted_rows(
        find_connected_components(create_df(spark, edges * 2, LINK_SCHEMA))
    ) == [pair for pair in expected.items() if pair[0] != pair[1]]
    assert union_edges(np.arange(900), *np.array(edges).T).tolist() == list(
        expected.values()
    )
