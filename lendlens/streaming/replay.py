"""Replay a stored log as a stream.

Watermarks rely on rows being read in their original arrival order, which a table's files do not preserve.
"""

import math
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.sources import files
from lendlens.sources.store import Store
from lendlens.streaming.sinks import MAX_FILES_PER_BATCH


@dataclass(frozen=True)
class LogReplayer:
    """Replays an append-only ``log`` as files in a store's ``inbox`` directory, ordered by the ``arrival`` column."""

    log: DataFrame
    arrival: str
    store: Store

    def _hand_over(self) -> int:
        """Move the sorted files to the inbox, oldest first, and return the count. Streams read files in mtime order."""
        if not self.store.has("sorted"):
            return 0
        spark = self.store.spark
        staging_dir = self.store.newest("sorted")
        mtime_ms = 0
        pending_files = [
            name
            for name in files.list_dir(spark, staging_dir)
            if name.startswith("part-")
        ]
        for name in sorted(
            pending_files, key=lambda filename: int(filename.split("-")[1])
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
            files.move_file(
                spark,
                f"{staging_dir}/{name}",
                f"{self.store.path('inbox')}/{mtime_ms}.parquet",
                mtime_ms,
            )
        return len(pending_files)

    def catch_up(self, min_batches: int) -> DataFrame:
        """Append new log rows to the inbox and return a stream that reads them in at least ``min_batches`` batches.

        Rows whose arrival time equals the latest one in the inbox are written again, producing duplicates.
        """
        spark = self.store.spark
        inbox_dir = self.store.path("inbox")
        new_rows_df = self.log
        num_leftover_files = self._hand_over()
        if files.list_dir(spark, inbox_dir):
            max_arrival = (
                spark.read.schema(new_rows_df.schema)
                .parquet(inbox_dir)
                .agg(F.max(self.arrival).cast("string"))
                .first()[0]
            )
            new_rows_df = (
                new_rows_df.where(F.col(self.arrival) >= max_arrival)
                if max_arrival
                else new_rows_df
            )
        num_partitions = min_batches * max(
            new_rows_df.rdd.getNumPartitions() // min_batches, 1
        )
        self.store.write(
            "sorted", new_rows_df.repartitionByRange(num_partitions, self.arrival)
        )
        files_per_batch = min(
            math.ceil((num_leftover_files + self._hand_over()) / min_batches),
            MAX_FILES_PER_BATCH,
        )
        return (
            spark.readStream.schema(new_rows_df.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(inbox_dir)
        )
