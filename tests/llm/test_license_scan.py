from __future__ import annotations

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from pairloom.llm.license_scan import find_licenses
from pairloom.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus_df, edited, prose
from tests.markets import collect_sorted_rows


def dice(words, template):
    text_bigrams = Counter(pairwise(words))
    template_bigrams = Counter(pairwise(template.split()))
    return (
        2
        * (text_bigrams & template_bigrams).total()
        / (text_bigrams.total() + template_bigrams.total())
    )


def test_identifies_each_template_embedded_in_prose(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, f"{prose(rng, 50)}\n{text}\n{prose(rng, 50)}")
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    licenses_df = find_licenses(create_corpus_df(spark, rows)).selectExpr(
        "doc_id", "license", "dice", "size(matches)"
    )
    assert collect_sorted_rows(licenses_df) == [
        (doc_id, name, 1.0, 1) for doc_id, (name, _) in enumerate(TEMPLATES)
    ]


def test_detects_license_despite_reformatting_and_small_edits(spark):
    rng = random.Random(1)
    comment = textwrap.indent(
        textwrap.fill(edited(rng, LICENSE_TEXTS["BSD-3-Clause"], 6).upper(), 40), " * "
    )
    notice = "released   under the M.I.T. licence, or rather: Released under the “MIT” licence"
    texts = [
        f"/*\n{comment}\n*/",
        edited(rng, LICENSE_TEXTS["MIT"], 60),
        f"\U0001f600 é {notice}. All rights reserved",
    ]
    licenses_df = find_licenses(create_corpus_df(spark, enumerate(texts)))
    light_edit_matches, heavy_edit_matches, notice_matches = [
        matches for _, matches in collect_sorted_rows(licenses_df, "doc_id", "matches")
    ]
    assert [(match.license, 0.9 < match.dice < 1) for match in light_edit_matches] == [
        ("BSD-3-Clause", True)
    ]
    assert heavy_edit_matches == []
    assert [texts[2][m.start : m.end] for m in notice_matches] == [
        "Released under the “MIT” licence",
        "All rights reserved",
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_pruning_has_no_false_negatives(spark, threshold):
    rng = random.Random(2)
    templates = {
        str(size): " ".join(rng.choices("abcd", k=size)) for size in (7, 9, 14)
    }
    tokenized_texts = [rng.choices("abcde", k=rng.randrange(25)) for _ in range(300)]
    licenses_df = find_licenses(
        create_corpus_df(spark, enumerate(map(" ".join, tokenized_texts))),
        list(templates.items()),
        threshold,
    )
    matched_count = 0
    for words, (_, matches) in zip(
        tokenized_texts, collect_sorted_rows(licenses_df, "doc_id", "matches")
    ):
        passages = [
            words[start:end] for start, end in combinations(range(len(words) + 1), 2)
        ]
        assert bool(matches) == any(
            dice(passage, template) >= threshold
            for passage in passages
            for template in templates.values()
        )
        for name, score, start, end in matches:
            assert (
                score
                == dice(" ".join(words)[start:end].split(), templates[name])
                >= threshold
            )
        matched_count += bool(matches)
    assert 0 < matched_count < len(tokenized_texts)


def test_handles_edge_case_rows(spark):
    long_text = f"{prose(random.Random(3), 300_000)} {LICENSE_TEXTS['ISC']}"
    rows = [
        (None, LICENSE_TEXTS["MIT"]),
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
    ]
    expected = [
        (None, "MIT"),
        *[(doc_id, None) for doc_id in range(len(EDGE_CASE_TEXTS))],
        (50, "ISC"),
        (50, "ISC"),
    ]
    assert (
        collect_sorted_rows(
            find_licenses(create_corpus_df(spark, rows)), "doc_id", "license"
        )
        == expected
    )


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        find_licenses(create_corpus_df(spark, []), [("MIT", "MIT")])
