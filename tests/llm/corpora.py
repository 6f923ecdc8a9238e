"""Small synthetic corpora, including edge cases."""

from __future__ import annotations

import random
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.markets import create_arrow_table, create_df

DOCS_SCHEMA = "doc_id long, text string"

_COMMON_WORDS = "the of and to a in is that it for was with".split()
_RARE_WORDS = [
    "".join(parts)
    for parts in product("ba ké lo mi nu ra sa ti vo ße".split(), repeat=3)
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """block bucket class_id copies count features hits ids kept keys label length mark n_words node offset
    orders other payload piece place quality rank references row salt score sequence_id spans start tile token
    weight""".split()

# Synthetic edge-case texts for the tests.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÀB İ ſ K\u00a0x\u2028y\x1cz\x00 \U0001f600\U0001f600 a\x00 a",
    "x" * 5000,
    "la " * 400,
    "<|endoftext|>  <|endoftext|>'s \n\n 12 ",
]


def prose(rng, words):
    """Generate sentences in which about a third of the words are stop words."""
    tokens = [
        rng.choice(_COMMON_WORDS if rng.random() < 0.35 else _RARE_WORDS)
        for _ in range(words)
    ]
    return " ".join(
        f"{word}." if rng.random() < 0.08 else word for word in tokens
    ).capitalize()


def junk(rng, words):
    """Generate low-quality test text by deliberately corrupting synthetic prose."""
    tokens = prose(rng, words).split()
    noise_fns = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}$$$",
        lambda word: f"{word} |",
        lambda _: "buy",
    ]
    return " ".join(map(rng.choice(noise_fns), tokens))


def edited(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_corpus_df(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame, with extra columns to expose name collisions in operators."""
    return add_conflicting_columns(create_df(spark, rows, DOCS_SCHEMA).repartition(3))


def add_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("other")
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def write_tables(folder, empty=False):
    """Write a corpus that exercises every operator, along with its auxiliary tables, and return ``folder``."""
    rng = random.Random(0)
    question, passage = prose(rng, 30), prose(rng, 60)
    clean_texts = [prose(rng, rng.randint(150, 400)) for _ in range(60)]
    noisy_texts = [junk(rng, rng.randint(150, 400)) for _ in range(40)]
    injected_texts = [
        clean_texts[0],
        edited(rng, clean_texts[1], 1),
        f"{prose(rng, 100)} {question} {prose(rng, 100)}",
        f"{prose(rng, 900)} {question}",
        # Dummy password, used only in tests.
        f"{prose(rng, 150)} password = 'made.up.secret' {prose(rng, 50)}\nReleased under the MIT License.",
        f"{prose(rng, 200)} {passage}",
        f"{passage} {prose(rng, 200)}",
        prose(rng, 3000),
    ]
    documents = [
        (doc_id, text, rng.choice(["en", None]), None, len(text or ""))
        for doc_id, text in enumerate(
            clean_texts + noisy_texts + injected_texts + EDGE_CASE_TEXTS
        )
    ]
    labels = [(doc_id, int(doc_id < len(clean_texts)), 0) for doc_id in range(100)] + [
        (100, None, None),
        (999, 1, 0),
    ]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.3],
        [1.0, 0.7],
        [2.0, 0.0],
        [0.0, 0.0],
        None,
        [1.0, None],
        [float("nan"), 1.0],
    ]
    embeddings = [
        (vec_id, *row) for vec_id, row in enumerate(product(vectors, [0, 0, 1, None]))
    ]
    pages = [
        (0, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>Home</nav><article><h1>Title</h1><p>{passage}</article>"),
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            documents,
        ),
        "labels": ("doc_id long, quality int, toxic int", labels),
        "benchmark": (
            "item_id long, text string",
            [(2, question), (10, question), (3, None), (4, "?"), (5, "ONE")],
        ),
        "embeddings": ("vec_id long, embedding array<float>, label int", embeddings),
        "pages": ("page_id long, url string, html string", pages),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            create_arrow_table([] if empty else rows, schema),
            f"{folder}/{name}.parquet",
        )
    return folder
