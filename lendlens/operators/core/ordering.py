"""Running aggregates, row numbers and top-k rows for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.runtime import SMALL_TABLE_PARTITIONS, materialize

SortKeys = Sequence[str | Column]

# Each entry holds the within-block aggregate and a function that merges in the carry-over from preceding blocks.
_RUNNING_AGGREGATES = {
    "sum": (F.sum, lambda local, carry: local + F.coalesce(carry, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}
SAMPLES_PER_BLOCK = 100
MAX_SAMPLES = 1_000_000


def _compute_range_boundaries(
    keys: DataFrame, num_blocks: int, num_rows: int
) -> Column:
    """Return a sorted literal array of fewer than ``num_blocks`` boundaries that split ``_key`` into even ranges."""
    sample = keys.sample(
        min(1.0, min(SAMPLES_PER_BLOCK * num_blocks, MAX_SAMPLES) / max(num_rows, 1)),
        seed=0,
    )
    sorted_sample = sample.agg(F.sort_array(F.collect_list("_key")).alias("keys"))
    sample_size = F.size("keys")
    boundaries = F.filter(
        "keys",
        lambda _, i: (i > 0) & (i.cast("long") * num_blocks % sample_size < num_blocks),
    )
    # Any key is a valid boundary, so it does not matter that JSON loses timestamp precision.
    boundaries_json = sorted_sample.select(F.to_json(boundaries)).first()[0]
    return F.sort_array(
        F.from_json(F.lit(boundaries_json), sorted_sample.schema["keys"].dataType)
    )


def add_running_aggregates(
    df: DataFrame,
    order: SortKeys,
    by: Sequence[str] = (),
    totals: bool = False,
    **outputs: tuple[str, str],
) -> DataFrame:
    """Add running aggregates per group in ascending ``order``, including the current row.

    Specify each output as ``name=("sum" | "min" | "max", column)``; summed columns must not be null. With
    ``totals``, ``<name>_total`` holds the aggregate over the whole group.

    A plain window would sort each group in a single task. Instead, rows are shuffled once into equal-sized range
    partitions (blocks), each with its own window. Only groups at a block boundary can span blocks, so their partial
    aggregates are carried over in a table with at most two rows per block. If many rows can tie, end ``order`` with
    a tiebreaker key so that they can also be split across blocks.
    """
    sort_columns = [
        F.col(column) if isinstance(column, str) else column for column in [*by, *order]
    ]
    sort_key = F.struct(*(field.alias(f"_{i}") for i, field in enumerate(sort_columns)))
    keyed_df = materialize(df).withColumn("_key", sort_key)
    num_rows = keyed_df.count()
    num_blocks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        max(num_rows // 1_000, SMALL_TABLE_PARTITIONS),
    )
    boundaries = _compute_range_boundaries(
        keyed_df.select("_key"), num_blocks, num_rows
    )

    def binary_search_step(block: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundaries, block + stride - 1) <= F.col("_key"), block + stride
        ).otherwise(block)

    def get_group_key(key: Column) -> Column:
        return F.struct(
            key.isNull().alias("absent"),
            *(key[f"_{i}"].alias(f"_{i}") for i in range(len(by))),
        )

    strides = F.lit([2**power for power in reversed(range(num_blocks.bit_length()))])
    bucketed_df = keyed_df.withColumns(
        {
            "_block": F.aggregate(strides, F.lit(0), binary_search_step),
            "_group": get_group_key(F.col("_key")),
        }
    )
    is_boundary_group = F.col("_group").isin(
        *(
            get_group_key(F.get(boundaries, F.col("_block") - offset))
            for offset in (0, 1)
        )
    )

    group_window = Window.partitionBy("_group").orderBy("_block")
    block_window = Window.partitionBy("_block", "_group")
    running_window = block_window.orderBy("_key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    block_aggs = []
    carry_columns = []
    local_columns = {}
    output_columns = {}
    for name, (agg_name, column) in outputs.items():
        aggregate, combine = _RUNNING_AGGREGATES[agg_name]
        block_aggs.append(aggregate(column).alias(name))
        carry_columns.append(
            aggregate(name)
            .over(group_window.rowsBetween(full_frame[0], -1))
            .alias(f"_carried_{name}")
        )
        local_columns[f"_own_{name}"] = aggregate(column).over(running_window)
        output_columns[name] = combine(F.col(f"_own_{name}"), F.col(f"_carried_{name}"))
        if totals:
            carry_columns.append(
                aggregate(name)
                .over(group_window.rowsBetween(*full_frame))
                .alias(f"_spanning_{name}")
            )
            local_columns[f"_whole_{name}"] = aggregate(column).over(
                running_window.rowsBetween(*full_frame)
            )
            output_columns[f"{name}_total"] = F.coalesce(
                f"_spanning_{name}", f"_whole_{name}"
            )

    carry_df = (
        bucketed_df.where(is_boundary_group)
        .groupBy("_block", "_group")
        .agg(*block_aggs)
        .select("_block", "_group", *carry_columns)
    )
    windowed_df = bucketed_df.repartitionById(num_blocks, "_block").withColumns(
        local_columns
    )
    joined_df = windowed_df.join(F.broadcast(carry_df), ["_block", "_group"], "left")
    return joined_df.select(
        *df.columns, *(result.alias(name) for name, result in output_columns.items())
    )


def add_row_number(
    df: DataFrame, order: SortKeys, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per group in ascending ``order``."""
    with_ones = df.withColumn("_one", F.lit(1))
    return add_running_aggregates(with_ones, order, by, **{rank: ("sum", "_one")}).drop(
        "_one"
    )


def top_k_per_group(
    df: DataFrame, by: SortKeys, order: SortKeys, k: int, rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group. Spark keeps only ``k`` per group and task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank, row_number).where(F.col(rank) <= k)


def first_per_group(df: DataFrame, by: SortKeys, order: SortKeys) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_k_per_group(df, by, order, 1, "_rank").drop("_rank")


def top_k_rows(df: DataFrame, order: SortKeys, k: int, rank: str = "rank") -> DataFrame:
    """Return the first ``k`` rows of a table, numbered from 1."""
    return (
        df.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order)).alias(rank), "*")
    )
