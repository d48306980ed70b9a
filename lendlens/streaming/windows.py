"""Watermarked event-time windows that are emitted once and then evicted from state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.operators.core.reshape import alias_columns

# A Monday at midnight. The watermark starts at epoch 0, so times are offset from an origin that precedes any event.
WINDOW_ORIGIN = "0001-01-01"


def _window_origin_column() -> Column:
    return F.lit(WINDOW_ORIGIN).cast("timestamp_ntz")


def deduplicate_stream(
    stream: DataFrame, key: str, at: str, lateness: str
) -> DataFrame:
    """Deduplicate a stream by key and event time, using ``lateness`` as the watermark delay.

    ``at`` is the event-time column, a ``timestamp_ntz``. Late rows that arrive behind the watermark are also dropped.
    """
    instant = F.timestamp_micros(
        F.timestamp_diff("MICROSECOND", _window_origin_column(), F.col(at))
    )
    return (
        stream.withColumn("_instant", instant)
        .withWatermark("_instant", lateness)
        .dropDuplicates([key, "_instant"])
    )


def aggregate_closed_windows(
    stream: DataFrame,
    key: str,
    at: str,
    every: str,
    lateness: str,
    by: Sequence[str] = (),
    **aggregates: Column
) -> DataFrame:
    """Deduplicate the stream and compute ``aggregates`` per ``window_start`` and group, for append output mode.

    A window closes once an event time is at least ``lateness`` past its end. It is then emitted and evicted, so
    state is bounded by the keys within the last ``lateness`` and the aggregates of the open windows.
    """
    grouped = deduplicate_stream(stream, key, at, lateness).groupBy(
        F.window("_instant", every), *by
    )
    start = F.timestamp_add(
        "MICROSECOND", F.unix_micros("window.start"), _window_origin_column()
    ).alias("window_start")
    return grouped.agg(*alias_columns(**aggregates)).select(start, *by, *aggregates)
