"""Streaming job that solves instance files whose lines may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.functions import tokens
from pairloom.model import MARKET_KEY, RANK_COLUMNS
from pairloom.plans.groups import union_by_name
from pairloom.plans.scratch import materialize
from pairloom.solvers.collection import MarketCollection
from pairloom.sources.instance_files import Instances
from pairloom.streaming.base import StreamJob

INSTANCE_ID = "instance_id"


class InstanceMatchingJob(StreamJob):
    """Publishes the proposer-optimal matching of each file once it is complete and valid.

    A small ``progress`` table tracks each file's line count, so a file is read back only when the count matches its
    header. Any line that arrives later retracts or replaces the file's result.
    """

    SCHEMA = f"{INSTANCE_ID} long, line_no long, line_text string"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._lines = self.table("lines", looked_up_by=[INSTANCE_ID])
        self._progress = self.table(
            "progress", [INSTANCE_ID], looked_up_by=[INSTANCE_ID]
        )
        self._pairs = self.table(
            "pairs", [INSTANCE_ID, "proposer_id"], looked_up_by=[INSTANCE_ID]
        )
        self._results = self.table("results", [INSTANCE_ID], looked_up_by=[INSTANCE_ID])

    def update(self, batch_df: DataFrame, version: int) -> None:
        lines_df = batch_df.filter(tokens.trim_whitespace("line_text") != "")
        self._lines.append(version, lines_df)
        progress_df = materialize(self._count(lines_df, version))
        updated_ids = progress_df.select(INSTANCE_ID)
        complete_ids = progress_df.filter("filled - 1 - n = n").select(INSTANCE_ID)

        instances = Instances(self._lines.read(complete_ids))
        pairs_df = MarketCollection(instances.edges()).optimal()
        rank_sums = [
            F.expr(f"nvl(sum({rank}), 0) AS {rank}_sum") for rank in RANK_COLUMNS
        ]
        results_df = (
            union_by_name(pairs_df, instances.headers())
            .groupBy(F.col(MARKET_KEY).alias(INSTANCE_ID))
            .agg(
                F.max("n").alias("n"), F.count("proposer_id").alias("pairs"), *rank_sums
            )
        )
        self._pairs.replace_among(
            version, updated_ids, pairs_df.withColumnRenamed(MARKET_KEY, INSTANCE_ID)
        )
        self._results.replace_among(version, updated_ids, results_df)

    def result(self) -> DataFrame:
        """Return ``n``, the number of ``pairs`` and each side's sum of partner ranks for every valid file."""
        return self._results.read()

    def pairs(self) -> DataFrame:
        """Return the matched pairs of all valid files, with their ranks."""
        return self._pairs.read()

    def _count(self, lines_df: DataFrame, version: int) -> DataFrame:
        """Upsert and return the progress of each file with new lines.

        ``filled`` is the number of non-blank lines, and ``n`` is parsed from the lowest-numbered one received so far.
        """
        instance_size = tokens.parse_number(tokens.first_word("line_text"))
        counts_df = lines_df.select(
            INSTANCE_ID, "line_no", instance_size.alias("n"), F.lit(1).alias("filled")
        )
        updated_ids = lines_df.select(INSTANCE_ID)
        if self._progress.version() is not None:
            counts_df = counts_df.unionByName(self._progress.read(updated_ids))
        agg_exprs = [
            "min(line_no) AS line_no",
            "min_by(n, line_no) AS n",
            "sum(filled) AS filled",
        ]
        self._progress.upsert(
            version, counts_df.groupBy(INSTANCE_ID).agg(*map(F.expr, agg_exprs))
        )
        return self._progress.read(updated_ids)
