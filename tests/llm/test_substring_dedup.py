from __future__ import annotations

import random

import pytest

from pairloom.llm import substring_dedup
from pairloom.llm.corpus import select_id_and_text
from pairloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, edited, prose
from tests.markets import EDGE_CASE_NUMBERS, in_order, collect_sorted_rows


def tokenize(text):
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_dedup(rows, ngram_size):
    first_doc_by_ngram = {}
    for doc_id, text in in_order(rows):
        words, removed_positions = tokenize(text), set()
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + ngram_size))
        yield doc_id, len(words), len(removed_positions), " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )


@pytest.mark.parametrize(
    "size, block_words, letters",
    [(13, 128, "ab"), (13, 5, "ab"), (5, 3, "abcdeA"), (1, 1, "ab")],
)
def test_dedup_matches_brute_force_and_spans_reference_their_source(
    spark, size, block_words, letters
):
    rng = random.Random(block_words)
    doc_ids = rng.sample(sorted({*EDGE_CASE_NUMBERS, *range(100)}), 90)
    text_by_id = {
        doc_id: rng.choice([" ", "\n", " \t"]).join(
            rng.choices(letters, k=rng.randrange(120))
        )
        for doc_id in doc_ids
    }
    result_rows = remove_repeated_passages(
        create_corpus_df(spark, text_by_id.items()), size, block_words
    ).collect()
    assert sorted((*row[:3], row.text) for row in result_rows) == list(
        brute_force_dedup(text_by_id.items(), size)
    )
    for row in result_rows:
        for start, end, source_id, source_start in row.spans:
            assert end - start >= size and source_id < row.doc_id
            assert (
                tokenize(text_by_id[row.doc_id])[start:end]
                == tokenize(text_by_id[source_id])[source_start:][: end - start]
            )


def test_finds_match_overlapping_end_of_previous_match(spark):
    rows = [(1, "a b c d e"), (2, "d e f g"), (3, "x a b c d e f g y")]
    *_, (_, spans, text) = collect_sorted_rows(
        remove_repeated_passages(create_corpus_df(spark, rows), 4),
        "doc_id",
        "spans",
        "text",
    )
    assert (list(map(tuple, spans)), text) == ([(1, 6, 1, 0), (4, 8, 2, 0)], "x y")


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    long_text = prose(rng, 100_000)
    passage = prose(rng, 40)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, long_text),
        (51, edited(rng, long_text, 3000)),
        (52, f"{passage} {passage}"),
    ]
    rows += [(52, f"{passage} {passage}"), (52, long_text[:500]), (53, passage)]
    deduplicated_df = remove_repeated_passages(
        create_corpus_df(spark, [(None, passage), *rows])
    ).drop("spans")
    assert collect_sorted_rows(deduplicated_df) == in_order(brute_force_dedup(rows, 13))


def test_passage_shared_by_all_documents_does_not_skew_source_ids(spark):
    rng = random.Random(1)
    passage = prose(rng, 20)
    docs_df = select_id_and_text(
        create_corpus_df(
            spark, [(doc_id, f"{passage} end{doc_id}") for doc_id in range(600)]
        )
    )
    reference_counts = collect_sorted_rows(
        substring_dedup._find_source_blocks(docs_df, 13, 128)
        .groupBy("source_id")
        .count(),
        "count",
    )
    assert sum(count for (count,) in reference_counts) == 599 and max(
        reference_counts
    ) <= (2,)


def test_heavily_duplicated_rows_each_reference_one_copy_of_their_source(
    spark, monkeypatch
):
    def count_references(_, chunk):
        reference_counts = [
            len(references or []) for references in chunk["references"].to_pylist()
        ]
        return [
            chunk["doc_id"],
            reference_counts,
            reference_counts,
            [[]] * len(chunk),
            chunk["text"],
        ]

    passage = prose(random.Random(2), 20)
    rows = [(1, passage), (2, f"{passage} end")] * 300
    assert collect_sorted_rows(
        remove_repeated_passages(create_corpus_df(spark, rows)).drop("spans")
    ) == in_order(brute_force_dedup(rows, 13))
    monkeypatch.setattr(substring_dedup, "_parse_chunk", count_references)
    assert set(
        collect_sorted_rows(
            remove_repeated_passages(create_corpus_df(spark, rows)), "doc_id", "n_words"
        )
    ) == {(1, 0), (2, 1)}
