"""Execution helpers: reliable checkpointing, partitioning, concurrent actions and small DataFrames."""

import getpass
import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlens.errors import TooManyRowsError

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 12
SMALL_TABLE_PARTITIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; a cluster has to name one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="lendlens-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_cache_dir(spark: SparkSession) -> str:
    """Return the cross-run cache path: under the shared directory, or a fixed temp path if a local session sets none."""
    if spark.conf.get(
        CHECKPOINT_DIR_KEY, None
    ) or not spark.sparkContext.master.startswith("local"):
        return f"{get_shared_dir(spark)}/lendlens/cache"
    return f"{tempfile.gettempdir()}/lendlens-cache-{getpass.getuser()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across the actions in a ``with`` block, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_by_key(df: DataFrame, key: str, min_partitions: int = 1) -> DataFrame:
    """Repartition a scanned or materialized DataFrame by ``key``, using every core and at least ``min_partitions``.

    Call this before a step that multiplies rows, so later aggregations by ``key`` need no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, min_partitions, df.rdd.getNumPartitions()), key)


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` for expensive row-wise work, unless ``df`` already has a partition for every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)


def compute_num_partitions(size: int, min_size: int = 5_000) -> int:
    """Return a partition count for iterating over ``size`` rows or other units, at 1 to 50 times ``min_size`` each.

    The count is independent of the cluster, so fits that draw random numbers per partition are reproducible anywhere.
    """
    return max(
        1,
        min(SMALL_TABLE_PARTITIONS, size // min_size),
        math.ceil(size / (50 * min_size)),
    )


def materialize_deterministic(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` for repeated fits, with partitioning and row order that depend only on the data.

    MLlib draws random numbers by partition and row position, so a fixed layout makes fits reproducible.
    """
    return materialize(
        df.repartition(compute_num_partitions(df.count()), key).sortWithinPartitions(
            key
        )
    )


def materialize_for_fit(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` for layout-independent fits, skipping the shuffle if it has a partition for every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        materialize(df)
        if df.rdd.getNumPartitions() >= cores
        else materialize_deterministic(df, key)
    )


def parallel_map(
    action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    make_inheritable = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(make_inheritable(action), item) for item in items]
        return [future.result() for future in futures]


def run_in_parallel(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument callables concurrently and return their results in order."""
    return parallel_map(lambda action: action(), actions)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python values. Uses Arrow so that Catalyst knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``TooManyRowsError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit} {description}.")
    return rows
