"""Streaming sinks that write to an ``Store`` with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.runtime import collect_bounded, materialize, run_in_parallel
from lendlens.sources import files
from lendlens.sources.store import Store

MAX_FILES_PER_BATCH = 1_000
MAX_DAYS = 100_000


@dataclass(frozen=True)
class DeduplicationLedger:
    """Deduplicates rows across micro-batches without streaming state, however late the duplicates arrive.

    Duplicates match in every column, so they always share the same ``day``. Keys are stored partitioned by
    month and sorted by day, and each batch reads back only the days it contains.
    """

    key: str
    day: str

    def unseen(self, batch_df: DataFrame, batch_id: int, store: Store) -> DataFrame:
        """Return one row per key not seen in earlier batches, ignoring entries from failed attempts at this batch."""
        df = materialize(batch_df.dropDuplicates([self.key]))
        partitions = set(files.list_dir(store.spark, store.path("ledger")))
        if not partitions:
            return df
        days = [
            day
            for (day,) in collect_bounded(
                df.select(self.day).distinct(), MAX_DAYS, "days in a batch"
            )
        ]
        paths = [
            f"{store.path('ledger')}/{name}"
            for name in partitions & {f"month={day:%Y-%m}" for day in days}
        ]
        schema = df.select(self.key, self.day).schema.add("batch", "long")
        ledger_df = store.spark.read.schema(schema).parquet(*paths)
        seen_df = ledger_df.where(
            F.col(self.day).isin(days) & (F.col("batch") < batch_id)
        )
        return materialize(df.join(seen_df, self.key, "left_anti"))

    def file(self, df: DataFrame, batch_id: int, store: Store) -> None:
        """Append a batch's keys to the ledger. Safe to retry, as duplicate entries are harmless."""
        month = F.date_format(self.day, "yyyy-MM").alias("month")
        entries_df = df.select(
            self.key, self.day, F.lit(batch_id).cast("long").alias("batch"), month
        )
        sorted_df = entries_df.repartitionByRange(
            self.day, self.key
        ).sortWithinPartitions("month", self.day)
        sorted_df.write.partitionBy("month").mode("append").parquet(
            store.path("ledger")
        )


def write_batches(
    stream: DataFrame,
    store: Store,
    build_tables: Callable[[DataFrame], Mapping[str, DataFrame]],
    mode: str = "append",
    ledger: DeduplicationLedger | None = None,
    stateful: bool = False,
    progress: str = "checkpoint",
) -> list[tuple[int, int]]:
    """Apply ``build_tables`` to each micro-batch and write the resulting tables, versioned by batch ID.

    With a ``ledger``, each batch is deduplicated first. A batch replayed after a restart skips the table
    versions it already wrote. ``progress`` names the checkpoint directory within the store.
    Returns the IDs of the most recent batches, each with the number of state rows a ``stateful`` stream held after it.
    """

    def write_tables(df: DataFrame, batch_id: int) -> None:
        for name, table in build_tables(df).items():
            if not store.has(name, batch_id):
                store.write(name, table, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger:
            new_df = ledger.unseen(batch_df, batch_id, store)
            run_in_parallel(
                lambda: ledger.file(new_df, batch_id, store),
                lambda: write_tables(new_df, batch_id),
            )
        else:
            # Evaluating a stateful batch commits its state, so do it exactly once, even if all tables are written.
            write_tables(
                materialize(batch_df) if stateful or mode == "complete" else batch_df,
                batch_id,
            )

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    query = (
        writer.option("checkpointLocation", store.path(progress))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return [
        (update.batchId, sum(op.numRowsTotal for op in update.stateOperators))
        for update in query.recentProgress
    ]
