"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lendlens.functions.numeric import total
from lendlens.operators.core.ordering import add_running_aggregates
from lendlens.runtime import materialize

BROADCAST_BYTES = 32 * 2**20


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = total(
            _estimate_value_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
    else:
        return F.lit(8)
    return 8 + F.coalesce(payload_bytes, F.lit(0))


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a table's size from its values, since Catalyst's estimate is unreliable after a join or explode."""
    return (
        df.agg(F.sum(_estimate_value_bytes(F.struct(*df.columns), df.schema))).first()[
            0
        ]
        or 0
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast. Scans the table once."""
    return estimate_size_bytes(table) <= BROADCAST_BYTES


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left- or inner-join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    The table is scanned first to estimate its size, so it should be materialized or cheap to compute.
    Small tables are broadcast; larger ones use a shuffle join with salted hot keys.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), list(on), how)
    return salted_join(rows, table, on, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    sizes: str | None = None,
    one_per_key: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting keys that have more ``rows`` than an average partition to spread them over tasks.

    There are fewer hot keys than partitions, which bounds both their broadcast size and the replication of
    matching ``table`` rows. Detecting them takes one pass over the keys of ``rows``, unless ``sizes`` names a
    ``table`` column with precomputed counts. ``one_per_key`` deduplicates the table by key within the join's shuffle.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        table.select(*on, F.col(sizes).alias("count"))
        if sizes
        else rows.groupBy(*on).count()
    )
    rows_per_partition = key_counts.select(
        F.greatest(F.sum("count") / num_partitions, F.lit(1.0))
    ).scalar()
    salt_counts = key_counts.dropna(subset=list(on)).select(
        *on, F.ceil(F.col("count") / rows_per_partition).alias("_salts")
    )
    hot_keys = F.broadcast(materialize(salt_counts.where(F.col("_salts") > 1)))

    num_salts = F.coalesce("_salts", F.lit(1))
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = F.array_contains(F.array(*(F.isnull(column) for column in on)), True)
    row_hash = F.xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype))
    salted_rows = rows.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    replicated_table = table.join(hot_keys, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    if one_per_key:
        replicated_table = replicated_table.dropDuplicates([*on, "_salt"])
    return (
        salted_rows.drop("_salts")
        .join(replicated_table.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def aggregate_prior_history(
    events: DataFrame,
    history: DataFrame,
    by: str,
    at: str,
    known_at: str,
    **outputs: tuple[str, str]
) -> DataFrame:
    """Add to each event aggregates over the ``history`` rows with the same ``by`` key known strictly before it.

    Outputs are specified as in ``add_running_aggregates``. The tables are unioned into one timeline rather than
    joined, so the cost per key is the sum of its event and history counts, not their product. Null keys match no
    history.
    """
    input_columns = sorted({column for _, column in outputs.values()})
    sum_columns = [column for agg_name, column in outputs.values() if agg_name == "sum"]
    event_rows = events.select(
        by, F.col(at).alias("_time"), F.struct(*events.columns).alias("_event")
    )
    history_rows = history.dropna(subset=[by, known_at]).select(
        by, F.col(known_at).alias("_time"), *input_columns
    )
    timeline = (
        event_rows.unionByName(history_rows, allowMissingColumns=True)
        .fillna(0, sum_columns)
        .withColumns(
            {
                "_is_history": F.isnull("_event"),
                "_tie": F.xxhash64("_event", *input_columns),
            }
        )
    )
    aggregated = add_running_aggregates(
        timeline, ["_time", "_is_history", "_tie"], [by], **outputs
    )
    return aggregated.where(~F.col("_is_history")).select("_event.*", *outputs)


def asof_join(
    events: DataFrame,
    history: DataFrame,
    by: str,
    at: str,
    known_at: str,
    newest: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the latest ``history`` row known strictly before it, or to nulls if there is none.

    The latest row is the one with the greatest values in the ``newest`` columns, or in ``known_at`` by default.
    """
    fields = [
        column
        for column in dict.fromkeys([*newest, known_at, *history.columns])
        if column != by
    ]
    versions = history.select(by, known_at, F.struct(*fields).alias("_version"))
    joined = aggregate_prior_history(
        events, versions, by, at, known_at, _newest=("max", "_version")
    )
    return joined.select(*events.columns, "_newest.*")
