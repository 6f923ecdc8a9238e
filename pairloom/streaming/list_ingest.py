"""Streaming ingestion of preference list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pairloom.model import AGENT_KEYS
from pairloom.sources import list_files
from pairloom.streaming.base import StreamJob


class ListIngestJob(StreamJob):
    """Maintains one preference list per agent from a stream of (side, line_text), and quarantines malformed lines."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._lists = self.table("lists", AGENT_KEYS)
        self._quarantine = f"{folder}/quarantine"

    def land(self, batch_df: DataFrame, landing_dir: str) -> None:
        list_files.write_lines(batch_df, landing_dir, mode="append")

    def watch(self, landing_dir: str) -> DataFrame:
        return list_files.read_lines(self.spark.readStream, landing_dir)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        tokenized_df = list_files.tokenize_lines(stream_df)
        malformed_df = tokenized_df.filter("reason IS NOT NULL").select(
            *stream_df.columns, "reason"
        )
        quarantine_writer = malformed_df.writeStream.format("parquet").option(
            "path", self._quarantine
        )
        return super().writers(list_files.aggregate_lists(tokenized_df)) | {
            "quarantine": quarantine_writer
        }

    def update(self, batch_df: DataFrame, version: int) -> None:
        self._lists.upsert(version, batch_df)

    def result(self) -> DataFrame:
        """Return each agent's ``line_count``, whether its lines are ``conflicting`` and, if not, its ``tokens``."""
        return self._lists.read()

    def quarantined(self) -> DataFrame:
        """Return the raw malformed lines received so far, each with a ``reason``."""
        return self.spark.read.parquet(self._quarantine)
