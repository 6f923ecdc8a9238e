"""Tests for secret detection and redaction. All keys, tokens and passwords in this file are fake."""

from __future__ import annotations

import random
import re
import string

from pairloom.llm.secret_scan import SECRET_KINDS, find_secrets, redact_secrets
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_TEXTS, create_corpus_df
from tests.llm.literal import find_secret_spans
from tests.markets import create_df, in_order, collect_sorted_rows

BASE62 = string.digits + string.ascii_letters
ALPHABETS = [
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    BASE62[:36],
    BASE62,
    BASE62 + "+/",
    BASE62 + "-_",
]
STRUCTURED_STRINGS = [
    "Donaudampfschifffahrtsgesellschaft",
    "12345678901234567890123",
    "ABABABABABABABABABABABAB",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "/usr/local/lib/python3/site-packages/setuptools",
    "AbstractSingletonProxyFactoryBeanInitializer",
    "test_settings_are_restored_after_2_failures",
    "AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAB3",
    "release-2024-01-15-hotfix-2024-01-16",
]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        ":",
        "=",
        " ",
        "'",
        '"',
        "AKIA",
        "ABCDEFGH",
    ]
    fragments += ["0123456789ab", "abc", "\U0001f600", "é", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "token:token: abcdefg",
        f"secret = 'AKIA{'1' * 24}'",
        "é token=abcdef " * 5000,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + texts),
        (None, "passwd:123456"),
        (None, "passwd:123456"),
    ]
    result_rows = find_secrets(create_corpus_df(spark, rows)).collect()
    assert all(
        row.spans
        == sorted(
            row.spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
        )
        for row in result_rows
    )
    pattern_matches = in_order(
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in result_rows
    )
    assert pattern_matches == in_order(
        (doc_id, find_secret_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in pattern_matches for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_whole_match_includes_keyword_but_min_length_applies_to_value(spark):
    docs_df = create_corpus_df(
        spark, [(1, f"\U0001f600 Token = '{'ab12' * 6}' password=short")]
    )
    [(_, spans)] = collect_sorted_rows(find_secrets(docs_df, whole_matches=True))
    assert spans == [("assign", 2, 35), ("hex", 11, 35)]


def test_detects_random_strings_in_any_encoding_and_ignores_structured_strings(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ALPHABETS
        for size in (24, 40, 64, 300) * 40
    ]
    paths = [
        f"{prefix}/part-{part_index:05d}"
        for prefix in STRUCTURED_STRINGS[4:7]
        for part_index in range(300)
    ]
    rows = [
        (doc_id, f"é {token}, and")
        for doc_id, token in enumerate(keys + STRUCTURED_STRINGS + paths)
    ]
    spans_by_id = dict(collect_sorted_rows(find_secrets(create_corpus_df(spark, rows))))
    detected_flags = [
        ("random", 2, 2 + len(key)) in spans_by_id[doc_id]
        for doc_id, key in enumerate(keys)
    ]
    assert sum(detected_flags) >= 0.98 * len(keys)
    assert [text for doc_id, text in rows[len(keys) :] if spans_by_id[doc_id]] == []


def test_redaction_merges_overlapping_spans_into_one_mask(spark):
    expected_by_text = {
        f"\U0001f600 token={'ab12' * 7}.tail and {'f' * 24}": "\U0001f600 token=# and #",
        f"AKIA{'7' * 30}Z é q3Zx9LmB0tRw7YvK2nHs5PdJ8cFa1GeU": "# é #",
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }
    docs_df = create_corpus_df(spark, enumerate(expected_by_text))
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(expected_by_text.values())
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    for scan in (find_secrets, redact_secrets):
        scan(create_df(spark, [(1, "text")], DOCS_SCHEMA).coalesce(1)).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
