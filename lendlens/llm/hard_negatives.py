"""Hard negative mining for retriever training: rows with a different label that score almost as high as a positive.

Rows are partitioned into blocks and anchors into groups, and each task runs a columnar scan of one block for one group.
Each block is packed once into columns of the smallest integer type, and is shuffled to its tasks as a single row.
Neither side is broadcast or collected, and block assignment is random, so the search tolerates label or vector skew.
The first pass finds each anchor's positives. The second searches the score window just below each positive.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lendlens.llm.vectors import MAX_SQUARED_NORM, is_finite, quantise
from lendlens.llm.vertical_scan import ColumnBlock
from lendlens.operators.core.ordering import top_k_per_group
from lendlens.operators.core.reshape import alias_columns
from lendlens.runtime import materialize

PACKED_SCHEMA = (
    "block long, dims int, kind string, ids binary, labels binary, columns binary"
)
HITS_SCHEMA = pa.schema(
    dict.fromkeys(["anchor", "window", "vec_id", "score"], pa.int64())
)


def _pack_block(rows: pa.Table, scale: int) -> pa.Table:
    """Pack a block's vectors of the same dimension into a single row, sorted by id."""
    rows = rows.sort_by("vec_id")
    quantised = quantise(rows["embedding"], scale)
    columns = quantised.T.astype(
        np.min_scalar_type(-1 - np.abs(quantised).max(initial=0))
    )
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "labels": rows["label"].to_numpy(),
        "columns": columns,
    }
    metadata = {
        "block": rows["block"][:1],
        "dims": rows["dims"][:1],
        "kind": [columns.dtype.str],
    }
    return pa.table(
        metadata | {name: [values.tobytes()] for name, values in arrays.items()}
    )


def _scan_block(
    anchors: pa.Table,
    block_table: pa.Table,
    label_predicate: Callable,
    k: int,
    scale: int,
) -> pa.Table:
    """Return the block's top ``k`` rows per anchor and score window, filtered by ``label_predicate``."""
    if not len(anchors) or not len(block_table):
        return HITS_SCHEMA.empty_table()
    [packed] = block_table.to_pylist()
    ids, labels = (np.frombuffer(packed[name], np.int64) for name in ("ids", "labels"))
    queries = quantise(anchors["embedding"], scale)
    anchor_rows = anchors.select(["vec_id", "label", "windows"]).to_pylist()
    columns = np.frombuffer(packed["columns"], packed["kind"]).reshape(
        packed["dims"], len(ids)
    )
    block = ColumnBlock.of(columns.T, queries)
    hits = [
        block.best_within(
            query,
            label_predicate(labels, row["label"]) & (ids != row["vec_id"]),
            np.array(row["windows"]),
            k,
        )
        for query, row in zip(queries, anchor_rows)
    ]
    windows, hit_indices, scores, _ = zip(*hits)
    anchor = np.repeat(anchors["row"].to_numpy(), list(map(len, hit_indices)))
    return pa.table(
        [
            anchor,
            np.concatenate(windows),
            ids[np.concatenate(hit_indices)],
            np.concatenate(scores),
        ],
        schema=HITS_SCHEMA,
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(num_partitions))


@dataclass(frozen=True)
class _TileGrid:
    """Search grid with one tile per combination of ``packed`` block and anchor group."""

    packed: DataFrame
    blocks: int
    groups: int
    scale: int

    def _dealt(
        self, df: DataFrame, first_tile: Column, step: int, count: int
    ) -> GroupedData:
        tiles = F.sequence(first_tile, first_tile + step * (count - 1), F.lit(step))
        replicated = df.withColumn("tile", F.explode(tiles.cast("array<int>")))
        return replicated.repartitionById(
            self.blocks * self.groups, F.col("tile")
        ).groupBy("tile", "dims")

    def search(
        self, anchors: DataFrame, label_predicate: Callable, k: int
    ) -> DataFrame:
        """Return the ``rank``, ``vec_id`` and ``score`` of the top ``k`` rows per ``anchor`` and ``window``."""
        queries = anchors.select(
            "row", "vec_id", "label", "dims", "embedding", "windows"
        )
        tiled_queries = self._dealt(
            queries, _hash_partition_id(self.groups), self.groups, self.blocks
        )
        tiled_blocks = self._dealt(
            self.packed, F.col("block") * self.groups, 1, self.groups
        )
        scale = self.scale
        schema = ", ".join(f"{name} long" for name in HITS_SCHEMA.names)
        hits = tiled_queries.cogroup(tiled_blocks).applyInArrow(
            lambda group, block: _scan_block(group, block, label_predicate, k, scale),
            schema,
        )
        return top_k_per_group(
            hits, ["anchor", "window"], [F.desc("score"), "vec_id"], k
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    scale: int = 256,
    block_values: int = 2**22,
) -> DataFrame:
    """Find each anchor's top ``positives``, and the top ``negatives`` that score just below each positive.

    Each component x is quantised to floor(``scale`` * x), and a row's score is its exact inner product with the anchor.
    Rows are ranked by descending score, then ascending ``vec_id``. Positives have the anchor's ``label`` and a
    different id. Negatives have a different label and score between ``min_percent`` and 100 percent of the positive,
    so a positive with a score below 0 has none. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score`` and ``positive_rank``. A block holds about ``block_values`` components.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Vectors are compared
    only with others of the same dimension; empty vectors all score 0. Duplicate rows are retained, both as anchors
    and as candidates. Empty input returns no rows, and other columns are ignored. A vector whose quantised norm is
    2^30 or more raises an error, since its scores could overflow a long.
    """
    valid_df = embeddings.dropna(subset=["vec_id", "label"]).where(
        is_finite(F.col("embedding"))
    )
    identity_cols = alias_columns(
        vec_id=F.col("vec_id").cast("long"),
        label=F.xxhash64("label"),
        is_anchor=is_anchor,
    )
    partition_cols = alias_columns(
        dims=F.size("embedding"), row=F.monotonically_increasing_id()
    )
    rows = materialize(valid_df.select(*identity_cols, *partition_cols, "embedding"))

    row_size = F.col("dims") + 1
    corpus_size, anchor_size = (
        total or 1
        for total in rows.agg(
            F.sum(row_size), F.sum(F.when(rows.is_anchor, row_size))
        ).first()
    )
    num_blocks = math.ceil(corpus_size / block_values)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        math.ceil(4 * anchor_size / block_values), math.ceil(num_cores / num_blocks)
    )
    by_block = (
        rows.withColumn("block", _hash_partition_id(num_blocks))
        .repartition(num_blocks, "block")
        .groupBy("block", "dims")
    )
    packed = materialize(
        by_block.applyInArrow(lambda table: _pack_block(table, scale), PACKED_SCHEMA)
    )
    grid = _TileGrid(packed, num_blocks, num_groups, scale)
    anchors = rows.where("is_anchor")

    full_score_range = F.array(
        F.array(F.lit(-2 * MAX_SQUARED_NORM), F.lit(2 * MAX_SQUARED_NORM))
    )
    positive_hits = grid.search(
        anchors.withColumn("windows", full_score_range), np.equal, positives
    )
    ranked_positives = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score"))
    ).alias("positives")
    anchors = materialize(
        anchors.join(
            positive_hits.groupBy(F.col("anchor").alias("row")).agg(ranked_positives),
            "row",
        )
    )

    def get_score_window(positive: Column) -> Column:
        min_score = F.ceil(positive.score.cast("decimal(20, 0)") * min_percent / 100)
        return F.array(min_score, positive.score).cast("array<long>")

    negative_hits = grid.search(
        anchors.withColumn("windows", F.transform("positives", get_score_window)),
        np.not_equal,
        negatives,
    )
    anchor_positives = anchors.select(
        *alias_columns(anchor=F.col("row"), anchor_id=F.col("vec_id")), "positives"
    )
    positive = F.get("positives", F.col("window").cast("int"))
    return negative_hits.join(anchor_positives, "anchor").select(
        "anchor_id",
        positive.vec_id.alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        *alias_columns(
            positive_score=positive.score,
            negative_score=F.col("score"),
            positive_rank=positive["rank"],
        ),
    )
