"""Base class for streaming jobs, covering checkpoint and table locations and backfills from stored data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairloom.model import CHANGE_SCHEMA
from pairloom.plans.scratch import ScratchTables, scratch_scope
from pairloom.plans.settings import overridden
from pairloom.sources.versioned import VersionedTable

# State never expires, so keep it on disk in RocksDB. Settings already on the session take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that can be stopped at any time and resumed from the checkpoints and tables in ``folder``.

    Each micro-batch commits version ``batch_id + 1`` of the job's tables. When Spark retries an interrupted
    batch, the tables skip versions that are already committed, so each batch is applied exactly once.
    """

    # Schema of the job's input files.
    SCHEMA = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` such as '10 minutes', or else with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        defaults = {
            key: value
            for key, value in _STATE_STORE_CONFIG.items()
            if self.spark.conf.get(key, None) is None
        }
        with overridden(self.spark, defaults):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .start()
                for name, writer in self.writers(stream_df).items()
            ]

    def follow(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the job's queries and await their termination. If one fails, the others are stopped."""
        queries = running = self.start(stream_df, interval)
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def replay(self, batch_dfs: Sequence[DataFrame]) -> DataFrame:
        """Backfill by writing each batch to the landing directory and processing it, then return the result."""
        landing_dir = f"{self.folder}/landing"
        for batch_df in batch_dfs:
            self.land(batch_df, landing_dir)
            self.follow(self.watch(landing_dir))
        return self.result()

    def land(self, batch_df: DataFrame, landing_dir: str) -> None:
        """Append a batch to the landing directory."""
        batch_df.write.mode("append").parquet(landing_dir)

    def watch(self, landing_dir: str) -> DataFrame:
        """Read the landing directory as a file stream."""
        return self.spark.readStream.schema(self.SCHEMA).parquet(landing_dir)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name. The default writer passes new or changed rows to ``update``."""
        return {
            "tables": stream_df.writeStream.outputMode("update").foreachBatch(
                self._run_batch
            )
        }

    def table(
        self, name: str, keys: Sequence[str] = (), looked_up_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a versioned table under the job's directory."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", keys, looked_up_by=looked_up_by
        )

    @abstractmethod
    def update(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful operators run only once, and read it back in a session with AQE enabled.
        with scratch_scope():
            self.update(ScratchTables().write(batch_df, self.spark), batch_id + 1)
