"""Activity metrics computed from the edit stream alone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pairloom.model import PAIR_KEYS
from pairloom.operators.changes import mutual_interest
from pairloom.plans.scratch import materialize
from pairloom.streaming.base import StreamJob


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires the update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation merges them before
    the shuffle. In a stream, ``current_timestamp`` is the batch timestamp, which stays the same on retry.
    """
    timestamped_df = stream_df.withColumn("_batch", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream_df.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_new")
    )
    return flagged_df.filter("_new").drop("_new")


class ChangeActivityJob(StreamJob):
    """Counts changes per side in hourly UTC event-time windows."""

    KEYS = ("hour_start", "is_proposer")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_threshold: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self._late_after = late_threshold
        self._counts = self.table("counts", self.KEYS)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
        events_df = stream_df.select(
            "change_id",
            "is_proposer",
            F.window("changed_at", "1 hour")["start"].alias("hour_start"),
            F.col("new_rank").isNull().alias("withdrawn"),
            (delay_micros > self._late_after // timedelta(microseconds=1)).alias(
                "late"
            ),
        )
        return super().writers(deduplicate_stream(events_df))

    def update(self, batch_df: DataFrame, version: int) -> None:
        count_exprs = [
            "1 AS changes",
            "int(withdrawn) AS withdrawals",
            "int(late) AS late_changes",
        ]
        counts_df = batch_df.selectExpr(*self.KEYS, *count_exprs)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in self.KEYS
        ]
        if self._counts.version() is not None:
            counts_df = counts_df.unionByName(
                self._counts.read(batch_df.select(*self.KEYS))
            )
        self._counts.upsert(version, counts_df.groupBy(*self.KEYS).agg(*sum_exprs))

    def result(self) -> DataFrame:
        """Return the ``changes`` per hour and side, and how many of them are ``withdrawals`` and ``late_changes``."""
        return self._counts.read()


class MutualInterestJob(StreamJob):
    """Finds pairs whose members rank each other within a given time window."""

    def __init__(
        self, spark: SparkSession, folder: str, within: timedelta = timedelta(days=1)
    ) -> None:
        super().__init__(spark, folder)
        self._within = within
        self._rankings = self.table("rankings", looked_up_by=["proposer_id"])
        self._pairs = self.table("pairs", PAIR_KEYS)

    def update(self, batch_df: DataFrame, version: int) -> None:
        rankings_df = batch_df.filter("new_rank IS NOT NULL").drop("received_at")
        self._rankings.append(version, rankings_df.distinct())
        history_df = materialize(self._rankings.read(rankings_df.select(*PAIR_KEYS)))
        self._pairs.upsert(version, mutual_interest(history_df, self._within))

    def result(self) -> DataFrame:
        """Return the result of ``mutual_interest`` over all changes processed so far."""
        return self._pairs.read()
