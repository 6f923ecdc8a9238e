from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, normalizers

from pairloom.llm.genetic import Island
from pairloom.llm.packing import GeneticConfig, assemble_sequences, pack_pieces
from pairloom.llm.tokenization import TOKEN_ID_DTYPE, tokenize_into_pieces
from tests.llm import literal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    prose,
    add_conflicting_columns,
)
from tests.llm.literal import validate_and_count_sequences
from tests.markets import create_df, in_order, collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def generate_triplet_sizes(num_bins, seed):
    """Return size triplets that exactly fill ``num_bins`` bins of 1000, a hard case for best-fit decreasing."""
    rng = random.Random(seed)
    pairs = [(rng.randint(380, 490), rng.randint(250, 300)) for _ in range(num_bins)]
    return [
        size
        for first, second in pairs
        for size in (first, second, 1000 - first - second)
    ]


@pytest.mark.parametrize("plain", [True, False], ids=["word_by_word", "whole_texts"])
def test_piece_token_ids_match_full_text_tokenization(
    spark, tokenizer_file, tmp_path, plain
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(0)
    if not plain:
        tokenizer.normalizer = normalizers.Replace("a b", "c")
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    fragments = [" ", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", ".", ",", "!"]
    fragments += ["a", "b", "Z", "'s", "'", "é", "7", "<", "<|endoftext|>", "語"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS + texts + [prose(rng, 50_000), " a" * 15, " a" * 16]
        ),
        (None, "x"),
        (3, "one"),
    ]
    pieces_df = tokenize_into_pieces(
        create_corpus_df(spark, rows),
        f"{tmp_path}/tokenizer.json",
        end_id=2,
        capacity=16,
    )
    assert collect_sorted_rows(pieces_df) == in_order(
        literal.pieces(tokenizer, rows, 16)
    )


def test_crossover_injects_whole_bins_and_keeps_each_item_once():
    sizes = np.array(generate_triplet_sizes(100, seed=1))
    island = Island(sizes, 1000, np.random.default_rng(1))
    [initial_parent], optimal_parent = island.founders(1), np.arange(300) // 3
    child = island.cross(initial_parent, optimal_parent)
    bin_loads = np.bincount(child, sizes)
    assert 0 < bin_loads.min() and bin_loads.max() <= 1000

    def count_intact_triplets(packing):
        return sum(
            len(set(packing[start : start + 3])) == 1 for start in range(0, 300, 3)
        )

    assert count_intact_triplets(child) > count_intact_triplets(initial_parent)


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(80, seed=2)
    pieces_df = create_df(
        spark, [(doc_id, 0, size) for doc_id, size in enumerate(sizes)], PIECES_SCHEMA
    )
    greedy_config = GeneticConfig(islands=1, population=1, epochs=1, children=0)
    sequence_counts = [
        validate_and_count_sequences(
            collect_sorted_rows(
                pack_pieces(pieces_df, 1000, config), "sequence_id", "offset", "length"
            ),
            1000,
        )
        for config in (GeneticConfig(), GeneticConfig(children=0), greedy_config)
    ]
    assert 80 <= sequence_counts[0] < sequence_counts[1] <= sequence_counts[2]


def test_pooled_packing_assigns_every_row_independent_of_input_order(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, 0, rng.choice([64, 64, 7, rng.randint(1, 64)]))
        for doc_id in range(3000)
    ]
    rows += [(None, None, 5), (None, None, 5), rows[0], rows[1]]
    columns = ["sequence_id", "offset", "length", "doc_id", "piece"]
    config = GeneticConfig(pool_pieces=300)
    pieces_df = add_conflicting_columns(create_df(spark, rows, PIECES_SCHEMA))
    packed_df = pack_pieces(pieces_df, 64, config)
    packed_rows = collect_sorted_rows(packed_df, *columns)
    assert sorted(packed_df.columns) == sorted(pieces_df.columns)
    assert in_order((*row[3:], row[2]) for row in packed_rows) == in_order(rows)
    assert (
        validate_and_count_sequences([row[:3] for row in packed_rows], 64)
        <= sum(row[2] for row in rows) / 64 * 1.01
    )
    assert (
        collect_sorted_rows(
            pack_pieces(
                create_df(spark, rows[::-1], PIECES_SCHEMA).repartition(5), 64, config
            ),
            *columns,
        )
        == packed_rows
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(50)]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_corpus_df(spark, enumerate(texts)), tokenizer_file, 2, 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        token_ids_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert [
        tokenizer.decode(token_ids_by_doc[doc_id][:-1]) for doc_id in range(50)
    ] == texts


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 64"):
        pack_pieces(create_df(spark, [(1, 0, length)], PIECES_SCHEMA), 64)
