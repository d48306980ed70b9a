"""Checkpointing of intermediate results for operators that shuffle corpus-sized data."""

import threading

from pyspark.sql import DataFrame

from lendlens.runtime import materialize

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = threading.Lock()


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark delete its upstream shuffle files immediately.

    The shuffle files would otherwise fill the executors' disks until the next full garbage collection.
    """
    conf = df.sparkSession.conf
    with _conf_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
        conf.set(SHUFFLE_CLEANUP_KEY, "true")
        try:
            # A DataFrame captures this setting when it is created.
            cleanup_enabled_df = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
    return materialize(cleanup_enabled_df)
