from __future__ import annotations

import random
import re

import pytest

from pairloom.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, prose
from tests.markets import create_df, in_order, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "max_pattern_bytes", [1 << 20, 2000], ids=["one_automaton", "several"]
)
def test_overlap_matches_brute_force(spark, max_pattern_bytes):
    rng = random.Random(0)
    long_item = prose(rng, 40)
    short_item = prose(rng, 13)
    null_id_item = prose(rng, 15)
    items = [(9, long_item), (9, long_item), (10, long_item[30:]), (2, short_item)]
    items += [(3, "La, LA!"), (4, None), (5, "?"), (None, null_id_item)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 20)} {long_item.replace(' ', ' -- ').replace('a', 'A')} {short_item}",
        f"x{short_item}",
        f"{short_item} {prose(rng, 247)}",
        f"{short_item} {prose(rng, 248)}",
        " ".join(long_item.split()[5:17]),
        f"{prose(rng, 60_000)} {null_id_item}",
    ]
    rows = [*enumerate(texts), (None, short_item), (1, long_item), (1, long_item)]
    expected = in_order(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )
    docs_df = create_corpus_df(spark, rows)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    assert (
        collect_sorted_rows(
            compute_benchmark_overlap(
                docs_df, benchmark_df, max_pattern_bytes=max_pattern_bytes
            ).drop("spans")
        )
        == expected
    )

    clean_df = drop_contaminated(
        docs_df, benchmark_df, max_pattern_bytes=max_pattern_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        row[:1] for row in expected if not row[-1]
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    text = "\U0001f600 Größe?? WHAT is...\n\nthe  Capital, then? It's Zürich!"
    benchmark_df = create_df(
        spark,
        [(1, "what is the capital", "Zürich")],
        "item_id long, question string, answer string",
    )
    [overlap] = compute_benchmark_overlap(
        create_corpus_df(spark, [(1, text)]),
        benchmark_df,
        fields=["question", "answer"],
    ).collect()
    assert [text[span.start : span.end] for span in overlap.spans] == [
        "WHAT is...\n\nthe  Capital",
        "Zürich",
    ]
    assert [span[:2] for span in overlap.spans] == [(2, 6), (9, 10)]


def test_empty_benchmark_drops_nothing_and_scans_once_without_shuffle(spark, capsys):
    clean_df = drop_contaminated(
        create_df(spark, [(1, "some text")], "doc_id long, text string"),
        create_df(spark, [], ITEMS_SCHEMA),
    )
    clean_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert collect_sorted_rows(clean_df) == [(1, "some text")]
