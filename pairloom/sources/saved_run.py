"""Durable checkpoints for resuming a matching run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairloom.model import PAIR_KEYS, RANK_COLUMNS, InvalidOption, market_keys
from pairloom.plans.folders import resolve_hadoop_path, list_dir, touch

# Round number recorded in the checkpoint of a finished run.
_FINISHED_SENTINEL = 2**63 - 1


class RunCheckpoint:
    """A series of incremental checkpoints, each holding the newly ``decided`` rows and those still ``open``.

    A checkpoint is committed by an empty marker file, so a partial write is never resumed. Decided rows are
    written only once. A checkpoint's open rows are deleted after the same instance commits the next one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._own_open_rows: str | None = None

    def exists(self) -> bool:
        """Return whether any checkpoint has been committed."""
        return bool(self._saves())

    def next_round(self) -> int | None:
        """Return the round to resume from, or None if the run has finished."""
        round_no = int(self._saves()[-1].split("-")[0])
        return None if round_no == _FINISHED_SENTINEL else round_no

    def board(self) -> DataFrame:
        """Load the full run state as of the latest checkpoint."""
        checkpoint_paths = [f"{self._folder}/{name}" for name in self._saves()]
        return self._spark.read.parquet(
            *[f"{path}/decided" for path in checkpoint_paths],
            f"{checkpoint_paths[-1]}/open",
        )

    def claim(self, edges: DataFrame) -> None:
        """Record the market's row count and checksum on first use, and raise ``InvalidOption`` on a later mismatch."""
        checksum_columns = market_keys(
            edges, *PAIR_KEYS, *RANK_COLUMNS, *{"pos"} & set(edges.columns)
        )
        row_count, checksum = edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*checksum_columns))
        ).first()
        fingerprint = f"{row_count}-{(checksum or 0) % 2**64:016x}"
        stored_fingerprints = list_dir(self._spark, f"{self._folder}/_market")
        if not stored_fingerprints:
            touch(self._spark, f"{self._folder}/_market/{fingerprint}")
        elif stored_fingerprints != [fingerprint]:
            raise InvalidOption(
                f"the run saved in {self._folder} is of a different market"
            )

    def save(
        self, next_round: int | None, newly_decided: DataFrame, undecided: DataFrame
    ) -> None:
        """Write and commit a new checkpoint."""
        name = f"{_FINISHED_SENTINEL if next_round is None else next_round:019d}-{uuid.uuid4().hex}"
        newly_decided.write.parquet(f"{self._folder}/{name}/decided")
        undecided.write.parquet(open_rows_path := f"{self._folder}/{name}/open")
        touch(self._spark, f"{self._folder}/_commits/{name}")
        if self._own_open_rows is not None:
            file_system, previous_path = resolve_hadoop_path(
                self._spark, self._own_open_rows
            )
            file_system.delete(previous_path, True)
        self._own_open_rows = open_rows_path

    def _saves(self) -> list[str]:
        return sorted(list_dir(self._spark, f"{self._folder}/_commits"))
