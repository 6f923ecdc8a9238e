"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
``sf_dir`` is the directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``. Null text is
treated as empty, text is never truncated, extra columns are unrestricted, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.llm.corpus import store
from pairloom.llm.decontamination import drop_contaminated
from pairloom.llm.minhash import drop_near_duplicates
from pairloom.llm.queries import build_packing_plan, train_quality_model
from pairloom.llm.secret_scan import redact_secrets
from pairloom.plans.folders import require_path_absent
from pairloom.plans.scratch import ScratchTables, scratch_scope
from pairloom.sources.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Identical texts always get the same decision."""
    return train_quality_model(docs, load(spark, sf_dir, "labels")).accepted(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are dropped."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Each row is evaluated independently."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and return each chunk's position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    stage_outputs = ScratchTables()
    for _, stage in STAGES:
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), stage_outputs)
        stage_outputs.keep_only(docs)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and write the sequence packing plan."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("out", help="a new folder for the result")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.getOrCreate()
    require_path_absent(spark, options.out)
    with scratch_scope():
        run(spark, options.tables).write.parquet(options.out)


if __name__ == "__main__":
    main()
