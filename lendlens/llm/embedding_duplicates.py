"""Group near-duplicate embeddings using an exact similarity join based on the subspace pigeonhole principle.

Identical vectors are deduplicated first, and links within dense clusters are counted without enumerating pairs (see
``cliques``). All vectors are then bucketed into the cells of each block (see ``subspaces``), shuffling only their byte
codes; oversized cells are split into tiles. Full vectors are joined back only for rows with a candidate, to compute
exact cosines. Each tile emits per-vector link counts and a spanning forest rather than individual pairs.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlens.functions.randomness import SEED
from lendlens.llm.arrays import to_binary_array, from_binary_array
from lendlens.llm.cliques import (
    NO_CLIQUE,
    SAMPLE_ROWS,
    find_clique_centres,
    assign_cliques,
)
from lendlens.llm.columns import sequence_from_one, get_shuffle_partitions
from lendlens.llm.staging import checkpoint_and_clean_shuffle
from lendlens.llm.subspaces import Candidates, Subspaces, encode_unit_vectors
from lendlens.llm.vectors import is_finite, to_matrix
from lendlens.operators.core.components import connected_components, update_roots
from lendlens.operators.core.joins import lookup
from lendlens.operators.core.reshape import alias_columns

CELL_KEYS = ["dims", "block", "cell"]
TILE_KEYS = [*CELL_KEYS, "first_part", "second_part"]
# Points near a split are replicated to both sides, so each half of a cell keeps about two thirds of its rows.
REDUCTION_PER_SPLIT = 1.5
# The number of vector components in one part of a tile. Two such parts take 128 MB as doubles.
TILE_VALUES = 2**23
# Minimum row size in components, to account for the overhead of ids and tile keys.
MIN_ROW_VALUES = 32


def _group_by_dims(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for dims in pc.unique(batch["dims"]):
            yield dims.as_py(), batch.filter(pc.equal(batch["dims"], dims))


def _rescale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return rescaled vectors and their norms. Scaling by powers of two is exact and keeps squares in range."""
    rows = to_matrix(vectors)
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows, np.linalg.norm(rows, axis=1)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    rows, norms = _rescale_vectors(vectors)
    return rows / norms[:, None]


def _read_codes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return from_binary_array(rows["code"], np.int8)[0].reshape(len(rows), -1)


@dataclass(frozen=True)
class _SimilarityJoin:
    """The executor-side steps of the similarity join, each applied to batches of vectors or to a tile."""

    min_cosine: float
    block_dims: int
    cuts: int
    seed: int

    def encode(
        self, batches: Iterator[pa.RecordBatch], centres: Mapping[int, np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        for dims, batch in _group_by_dims(batches):
            unit_vectors = _normalize_vectors(batch["vector"])
            codes = to_binary_array(
                encode_unit_vectors(unit_vectors, self.seed).ravel(),
                np.arange(len(batch) + 1) * dims,
            )
            cliques = assign_cliques(
                unit_vectors, centres.get(dims, unit_vectors[:0]), self.min_cosine
            )
            yield batch.append_column("code", codes).append_column(
                "clique", pa.array(cliques)
            )

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dims, batch in _group_by_dims(batches):
            subspaces = Subspaces(dims, self.min_cosine, self.block_dims, self.cuts)
            codes = _read_codes(batch)
            for block in range(subspaces.blocks):
                rows, cells = subspaces.cells(codes, block)
                block_rows = batch.take(rows).append_column(
                    "block", pa.array(np.full(len(rows), block, np.int32))
                )
                yield block_rows.append_column("cell", pa.array(cells))

    def _candidates(self, tile: pa.Table) -> Iterator[Candidates]:
        dims, block, cell, first_part, second_part = (
            tile[name][0].as_py() for name in TILE_KEYS
        )
        is_first = tile["part"].to_numpy() == first_part
        right_rows = None if first_part == second_part else np.flatnonzero(~is_first)
        subspaces = Subspaces(dims, self.min_cosine, self.block_dims, self.cuts)
        return subspaces.candidates(
            _read_codes(tile),
            tile["clique"].to_numpy(),
            np.flatnonzero(is_first),
            right_rows,
            block,
            cell,
        )

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Filter the tile to rows that belong to a candidate pair."""
        has_candidate = np.zeros(len(tile), bool)
        for rows, columns, candidate_mask in self._candidates(tile):
            has_candidate[rows[candidate_mask.any(axis=1)]] = has_candidate[
                columns[candidate_mask.any(axis=0)]
            ] = True
        return tile.drop_columns("code").filter(has_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``node``, its ``links`` count in this tile (including duplicates) and its ``root``."""
        (vectors, norms), copies = (
            _rescale_vectors(tile["vector"]),
            tile["copies"].to_numpy(),
        )
        link_counts = np.zeros(len(tile), np.int64)
        root = np.arange(len(tile))
        for rows, columns, candidate_mask in self._candidates(tile):
            cosines = (
                vectors[rows]
                @ vectors[columns].T
                / np.outer(norms[rows], norms[columns])
            )
            is_linked = candidate_mask & (cosines >= self.min_cosine)
            link_counts[rows] += is_linked @ copies[columns]
            link_counts[columns] += copies[rows] @ is_linked
            src, dst = np.nonzero(
                is_linked & np.not_equal.outer(root[rows], root[columns])
            )
            root = update_roots(root, rows[src], columns[dst])
        return pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(root),
                "links": link_counts,
            }
        ).filter(link_counts > 0)


def partition_cells(cell_assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell into parts of about ``tile_rows`` rows, returning one row per cell and clique.

    The group's ``n`` rows are spread over ``own`` parts starting at index ``first``, out of the cell's ``parts``.
    A large enough clique gets dedicated parts, which its rows ``skip`` when parts are paired into tiles.
    """
    cell_window = Window.partitionBy(CELL_KEYS)
    skip = F.col("skip")
    dedicated_parts = (
        F.when(F.col("clique") != NO_CLIQUE, F.bround(F.count("*") / tile_rows))
        .otherwise(0)
        .cast("long")
    )
    sizes = cell_assignments.groupBy(*CELL_KEYS, "clique").agg(
        *alias_columns(n=F.count("*"), skip=dedicated_parts)
    )
    shared_parts = F.ceil(
        F.sum(F.when(skip == 0, F.col("n")).otherwise(0)).over(cell_window) / tile_rows
    )
    return sizes.withColumns(
        {
            "first": F.when(
                skip > 0,
                shared_parts + F.sum(skip).over(cell_window.orderBy("clique")) - skip,
            ).otherwise(0),
            "own": F.when(skip > 0, skip).otherwise(shared_parts),
            "parts": shared_parts + F.sum(skip).over(cell_window),
        }
    )


def _find_clique_edges(distinct_vectors: DataFrame) -> DataFrame:
    """Return links within cliques, in the format of ``_SimilarityJoin.verify``. Sample size bounds the clique count."""
    members = distinct_vectors.where(F.col("clique") != NO_CLIQUE).select(
        "dims", "clique", "node", "copies"
    )
    cliques = members.groupBy("dims", "clique").agg(
        *alias_columns(root=F.min("node"), size=F.sum("copies"))
    )
    return members.join(F.broadcast(cliques), ["dims", "clique"]).selectExpr(
        "node", "root", "size - copies"
    )


def _find_edges(
    distinct_vectors: DataFrame, join: _SimilarityJoin, tile_rows: int
) -> DataFrame:
    """Return the union of the ``_SimilarityJoin.verify`` results for all tiles and the links within cliques."""
    cell_assignments = distinct_vectors.select(
        "node", "dims", "code", "clique"
    ).mapInArrow(
        lambda batches: join.place(batches),
        "node long, dims int, code binary, clique int, block int, cell long",
    )
    layout = checkpoint_and_clean_shuffle(partition_cells(cell_assignments, tile_rows))
    tiles_per_row = F.col("parts") - F.col("skip")
    n_shuffled_values = (
        layout.agg(F.sum(F.col("n") * F.col("dims") * tiles_per_row)).first()[0] or 0
    )
    n_partitions = max(
        get_shuffle_partitions(distinct_vectors), n_shuffled_values // (2 * TILE_VALUES)
    )

    other_part = (
        F.col("turn")
        - 1
        + F.when(F.col("turn") > F.col("first"), F.col("skip")).otherwise(0)
    )
    tile_assignments = (
        lookup(
            cell_assignments,
            layout.where("parts > 1 OR skip > 0").drop("n"),
            [*CELL_KEYS, "clique"],
        )
        .fillna({"first": 0, "own": 1, "parts": 1, "skip": 0})
        .withColumn("part", F.col("first") + F.pmod(F.xxhash64("node"), F.col("own")))
        .withColumn("turn", F.explode(sequence_from_one(tiles_per_row)))
        .withColumns(
            {
                "first_part": F.least("part", other_part),
                "second_part": F.greatest("part", other_part),
            }
        )
        .select(*TILE_KEYS, "part", "node", "clique", "code")
    )
    tiles = tile_assignments.repartition(n_partitions, *TILE_KEYS).groupBy(TILE_KEYS)
    candidates = checkpoint_and_clean_shuffle(
        tiles.applyInArrow(
            lambda tile: join.shortlist(tile), tile_assignments.drop("code").schema
        )
    )
    candidate_vectors = candidates.join(
        distinct_vectors.select("node", "code", "vector", "copies"), "node"
    ).repartition(n_partitions, *TILE_KEYS)
    verified = candidate_vectors.groupBy(TILE_KEYS).applyInArrow(
        lambda tile: join.verify(tile), "node long, root long, links long"
    )
    return checkpoint_and_clean_shuffle(
        verified.union(_find_clique_edges(distinct_vectors))
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    block_dims: int = 8,
    tile_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Link exactly the pairs of vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that is its own id). ``block_dims``,
    ``tile_rows`` and ``seed`` affect performance but never the result. A task holds at most about twice ``tile_rows``
    vectors; the default is as many as fit in ``TILE_VALUES``. Any number of exact duplicates cost the same as one
    vector, and a cluster within half the threshold angle of its centre takes linear time. Counting the links in a
    looser cluster requires pairwise comparisons.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors may have any
    dimensionality, but link only to vectors of the same dimensionality. Duplicate rows are linked to each other and
    get the same result. A row with a null id can be linked but is never kept. Empty input gives an empty result, and
    other columns are ignored.
    """
    embedding = F.col("embedding")
    is_valid = is_finite(embedding) & F.exists(
        embedding, lambda component: component != 0
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.when(is_valid, embedding).alias("vector")
    )
    n_rows = max(embeddings.count(), 1)
    sample = (
        rows.sample(min(SAMPLE_ROWS / n_rows, 1.0), seed)
        .select("vector", F.size("vector").alias("dims"))
        .dropna()
    )
    samples_by_dims = dict(
        _group_by_dims(sample.toArrow().combine_chunks().to_batches())
    )
    centres = {
        dims: find_clique_centres(_normalize_vectors(batch["vector"]), min_cosine)
        for dims, batch in samples_by_dims.items()
    }
    tile_rows = tile_rows or math.ceil(
        TILE_VALUES / max([MIN_ROW_VALUES, *samples_by_dims])
    )
    join = _SimilarityJoin(
        min_cosine,
        block_dims,
        math.ceil(math.log(max(n_rows / tile_rows, 1), REDUCTION_PER_SPLIT)),
        seed,
    )

    deduplicated = (
        rows.dropna(subset="vector")
        .groupBy("vector")
        .agg(*alias_columns(first=F.min("vec_id"), copies=F.count("*")))
    )
    deduplicated = deduplicated.withColumns(
        {"dims": F.size("vector"), "node": F.monotonically_increasing_id()}
    )
    encoded_schema = deduplicated.withColumns(
        {"code": F.lit(None).cast("binary"), "clique": F.lit(None).cast("int")}
    ).schema
    distinct_vectors = checkpoint_and_clean_shuffle(
        deduplicated.mapInArrow(
            lambda batches: join.encode(batches, centres), encoded_schema
        )
    )

    edges = _find_edges(distinct_vectors, join, tile_rows)
    components = connected_components(
        edges.where("node != root").select("node", "root").toDF("src", "dst")
    )
    linked_nodes = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    vector_components = distinct_vectors.join(linked_nodes, "node", "left").select(
        "vector",
        "first",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
    vector_components = checkpoint_and_clean_shuffle(
        vector_components.where("n_links > 0")
    )
    component_ids = vector_components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled_vectors = checkpoint_and_clean_shuffle(
        lookup(vector_components, component_ids, ["component"]).select(
            "vector", "n_links", "component_id"
        )
    )

    component = F.coalesce("component_id", "vec_id")
    return lookup(rows, labelled_vectors, ["vector"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
