"""Predefined queries that apply each operator to a whole table. Each takes (spark, tables) and returns a DataFrame.

``tables`` is a directory with ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet. Texts,
ids and lists are reported as digests, so that two runs can be compared without storing another copy of the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm.decontamination import compute_benchmark_overlap
from pairloom.llm.embedding_dedup import find_near_duplicate_vectors
from pairloom.llm.html_text import extract_main_text
from pairloom.llm.language_model import LanguageModel
from pairloom.llm.license_scan import find_licenses
from pairloom.llm.minhash import cluster_near_duplicates
from pairloom.llm.packing import pack_pieces
from pairloom.llm.quality import QualityModel
from pairloom.llm.secret_scan import SECRET_KINDS, PATTERNS, find_secrets
from pairloom.llm.substring_dedup import remove_repeated_passages
from pairloom.llm.tokenization import tokenize_into_pieces
from pairloom.sources.tables import load

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's ``held_out`` flag, quality ``score`` and ``predicted`` label (1 if score >= 0.7)."""
    scores = train_quality_model(
        load(spark, tables, "documents"), load(spark, tables, "labels")
    ).corpus_scores()
    predicted = F.col("accepted").cast("int").alias("predicted")
    return scores.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word count, 13-gram overlap with the benchmark, matched items and contamination flag."""
    overlap = compute_benchmark_overlap(
        load(spark, tables, "documents"), load(spark, tables, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's neighbour count (same label, cosine >= 0.93), connected component and ``kept`` flag."""
    return find_near_duplicate_vectors(load(spark, tables, "embeddings"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on a 90% split of the corpus."""
    docs = load(spark, tables, "documents")
    held_out = _fold_id(10) == 0
    model = LanguageModel.train(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def packed_sequences(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in its document and training sequence, and a checksum of its token ids."""
    return build_packing_plan(load(spark, tables, "documents"), tokenizer_dir)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex matches, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    *pattern_counts, random_count = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in SECRET_KINDS
    ]
    digest = F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256")
    secrets = find_secrets(load(spark, tables, "documents"), whole_matches=True)
    return secrets.select(
        "doc_id",
        *pattern_counts,
        digest,
        format_spans(F.col("spans")).alias("spans"),
        random_count,
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word count, words removed as 13-grams of earlier documents, and a digest of the rest."""
    deduplicated = remove_repeated_passages(load(spark, tables, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster (similarity 0.8 on 5-word shingles) and whether it is kept."""
    return cluster_near_duplicates(load(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each web page's main text and its length."""
    return extract_main_text(load(spark, tables, "pages"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's best-matching license and Dice score, if any, and all matches as license:start:end."""
    licenses = find_licenses(load(spark, tables, "documents"))
    spans = F.transform(
        "matches",
        lambda match: F.concat_ws(":", match["license"], match["start"], match["end"]),
    )
    match_count = F.size("matches").cast("long").alias("n_matches")
    return licenses.select(
        "doc_id",
        "license",
        "dice",
        match_count,
        F.array_join(spans, ",").alias("spans"),
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model for a corpus on the 75% of its labels that are not held out."""
    return QualityModel.from_labels(docs, labels.filter(~_label_is_held_out()))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack a corpus, replacing each piece's token ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(docs, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _label_is_held_out() -> Column:
    return _fold_id(4) == 2
