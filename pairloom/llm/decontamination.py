"""Benchmark decontamination: find benchmark passages in a corpus with an Aho-Corasick automaton.

Texts are normalised to words: A to Z are lower-cased, and every non-alphanumeric ASCII character is a word
separator. The search patterns are the word n-grams of the benchmark items.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pairloom.llm.batches import as_bytes, chunk_slices
from pairloom.llm.corpus import select_id_and_text, store
from pairloom.llm.words import make_lowercase_table
from pairloom.plans.scratch import ScratchTables

# Matches a word before lower-casing. The regex behaves the same in Java and Python.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = make_lowercase_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_HITS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, one_in: int = 20, **options: object
) -> DataFrame:
    """Compute each document's overlap with a benchmark table of ``item_id`` and ``text``.

    A word is a hit if it lies inside any occurrence of a benchmark n-gram. The result has ``doc_id``, ``n_words``,
    ``n_hit``, the matching ``item_ids`` as sorted strings, and the ``spans`` of hits, as end-exclusive word and code
    point offsets into the original text. A row is ``contaminated`` if it has at least one hit and a hit ratio of at
    least ``1 / one_in``. The ``options`` are passed to ``with_benchmark_hits``.

    Null text in either table is treated as empty. Every row is scanned, even with a null or duplicate id. Duplicate
    items count once, and an item with a null id produces hits but is not listed. Other columns are ignored.
    """
    scanned = with_benchmark_hits(select_id_and_text(docs), benchmark, **options)
    return scanned.select(
        "row.doc_id",
        "hits.n_words",
        _matched_word_count().alias("n_hit"),
        "hits.item_ids",
        "hits.spans",
        _is_contaminated(one_in).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, one_in: int = 20, **options: object
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags, keeping all columns. The corpus is not shuffled."""
    return (
        with_benchmark_hits(docs, benchmark, **options)
        .where(~_is_contaminated(one_in))
        .select("row.*")
    )


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 13,
    max_pattern_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each corpus row as a ``row`` struct, with its benchmark matches in ``hits``.

    An n-gram is ``window`` consecutive words from one of an item's ``fields``, such as its question or answer;
    a shorter non-empty field is a single n-gram. The n-grams are compiled into a broadcast automaton that scans
    each text once. It needs about 70 bytes of memory per pattern byte, so above ``max_pattern_bytes`` the n-grams
    are sharded across several automata that run in sequence and produce the same result.
    """
    if min(window, max_pattern_bytes) < 1:
        raise ValueError(
            f"window and max_pattern_bytes must be positive, not {window} and {max_pattern_bytes}"
        )
    scratch = ScratchTables()
    ngrams = store(_extract_ngrams(benchmark, fields, window), scratch)
    pattern_bytes = (
        ngrams.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "pattern", "item_id")))
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(pattern_bytes / max_pattern_bytes)
    scanned = docs.select(
        F.struct("*").alias("row"),
        F.lit(None).cast(from_arrow_type(_HITS_TYPE)).alias("hits"),
    )
    for shard_id in range(num_shards):
        previous = store(scanned, scratch) if shard_id else scanned
        scratch.keep_only(ngrams, previous)
        shard = ngrams.where(
            F.pmod(F.xxhash64("pattern", "item_id"), F.lit(num_shards)) == shard_id
        )
        scanned = previous.withColumn(
            "hits",
            _scan(docs.sparkSession.sparkContext.broadcast(_build_automaton(shard))),
        )
    scratch.keep_only(previous)
    return scanned


def _matched_word_count() -> Column:
    return F.expr(
        "aggregate(hits.spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )


def _is_contaminated(one_in: int) -> Column:
    return (_matched_word_count() > 0) & (
        _matched_word_count() * one_in >= F.col("hits.n_words")
    )


def _extract_ngrams(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return the distinct n-grams of each item, as normalised words joined and padded with spaces."""
    texts = F.explode(F.array(*[F.col(name).cast("string") for name in fields]))
    items = benchmark.select(F.col("item_id").cast("string"), texts.alias("text"))
    words = F.regexp_extract_all(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )
    items = items.select("item_id", words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    patterns = F.transform(
        starts,
        lambda i: F.format_string(
            " %s ", F.array_join(F.slice("words", i, window), " ")
        ),
    )
    return items.select(F.explode(patterns).alias("pattern"), "item_id").distinct()


def _build_automaton(ngrams: DataFrame) -> ahocorasick.Automaton | None:
    """Build an automaton that maps each n-gram's UTF-8 bytes to its word count and item ids, or None if empty."""
    ids_by_pattern = defaultdict(set)
    for pattern, item_id in ngrams.collect():
        ids_by_pattern[pattern].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(
            pattern.encode().decode("latin-1"),
            (pattern.count(" ") - 1, frozenset(item_ids - {None})),
        )
    automaton.make_automaton()
    return automaton if ids_by_pattern else None


def _scan(automaton: Broadcast) -> Column:
    """Return a column that merges this automaton's matches into the row's existing ``hits``."""

    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        hits = []
        for chunk in chunk_slices(texts):
            hits += map(
                partial(_scan_text, automaton.value),
                as_bytes(texts[chunk]),
                earlier[chunk].to_pylist(),
            )
        return pa.array(hits, _HITS_TYPE)

    # Mark the UDF non-deterministic so the optimiser does not duplicate the call in a filter on its result.
    scan_udf = F.arrow_udf(scan, from_arrow_type(_HITS_TYPE)).asNondeterministic()
    return scan_udf(F.col("row.text").cast("string"), "hits")


def _scan_text(
    automaton: ahocorasick.Automaton | None, text: bytes, earlier: dict | None
) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    normalised = b" ".join([b"", *words, b""])
    hits = earlier or {"n_words": len(words), "spans": [], "item_ids": []}
    matches = list(automaton.iter(normalised.decode("latin-1"))) if automaton else []
    if not matches:
        return hits

    # A match ends at the space after its last word.
    space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == ord(" "))
    is_hit = np.zeros(len(words), bool)
    for end, (_, (length, _)) in zip(
        np.searchsorted(space_offsets, [pos for pos, _ in matches]).tolist(), matches
    ):
        is_hit[end - length : end] = True
    for span in hits["spans"]:
        is_hit[span["first_word"] : span["end_word"]] = True
    word_offsets = [
        word.span()
        for word in re.finditer(_WORD_PATTERN, text.decode(errors="replace"))
    ]
    runs = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    spans = [
        {
            "first_word": first,
            "end_word": end,
            "start": word_offsets[first][0],
            "end": word_offsets[end - 1][1],
        }
        for first, end in runs
    ]
    item_ids = set(hits["item_ids"]).union(*{ids for _, (_, ids) in matches})
    return hits | {"spans": spans, "item_ids": sorted(item_ids)}
