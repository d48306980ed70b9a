"""Best-path search over chains of transfer matrices, using a parallel scan in the max-plus semiring."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MATRICES_SCHEMA = "chain string, step long, matrix array<array<double>>"
STATES_SCHEMA = "chain string, step long, entry long, exit long"


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the associative max-plus product: the best score from each ``left`` entry to each ``right`` exit state."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path(matrices: Sequence[np.ndarray], first: int, last: int) -> list[int]:
    """Return the entry state of each matrix on the best path from state ``first`` to state ``last``."""
    if len(matrices) == 1:
        return [first]
    left = matrices[: len(matrices) // 2]
    right = matrices[len(matrices) // 2 :]
    forward_scores = reduce(product, left[1:], left[0][[first]]).ravel()
    backward_scores = reduce(
        lambda acc, matrix: product(matrix, acc), right[-2::-1], right[-1][:, [last]]
    ).ravel()
    mid_state = int(np.argmax(forward_scores + backward_scores))
    if np.isneginf(forward_scores[mid_state] + backward_scores[mid_state]):
        raise ValueError("No path leads through the matrices.")
    return find_best_path(left, first, mid_state) + find_best_path(
        right, mid_state, last
    )


def _read_matrices(run: pa.Table) -> list[np.ndarray]:
    return [np.array(matrix) for matrix in run.sort_by("step")["matrix"].to_pylist()]


def _multiply_run(key: tuple[pa.Scalar, ...], run: pa.Table) -> pa.Table:
    chain, run_index = (part.as_py() for part in key)
    return pa.table(
        {
            "chain": [chain],
            "step": [run_index],
            "matrix": [reduce(product, _read_matrices(run)).tolist()],
        }
    )


def _backtrack_run(run: pa.Table, first: int, last: int) -> pa.Table:
    path = find_best_path(_read_matrices(run), first, last)
    return pa.table(
        {
            "chain": run["chain"],
            "step": run["step"].sort(),
            "entry": path,
            "exit": [*path[1:], last],
        }
    )


def find_best_states(
    matrices: DataFrame, max_chain_length: int, fan_in: int = 64
) -> DataFrame:
    """Return the ``entry`` and ``exit`` state of every step on its chain's best path from state 0 to state 0.

    The up-sweep multiplies runs of ``fan_in`` matrices in parallel, level by level, until the longest chain fits in
    one run. The down-sweep passes each run its two boundary states, from which it backtracks independently.
    """
    if max_chain_length <= fan_in:
        return matrices.groupBy("chain").applyInArrow(
            lambda run: _backtrack_run(run, 0, 0), STATES_SCHEMA
        )
    runs = matrices.withColumn("run", F.floor(F.col("step") / fan_in)).groupBy(
        "chain", "run"
    )
    boundary_states = find_best_states(
        runs.applyInArrow(_multiply_run, MATRICES_SCHEMA),
        math.ceil(max_chain_length / fan_in),
        fan_in,
    )
    return runs.cogroup(boundary_states.groupBy("chain", "step")).applyInArrow(
        lambda run, states: _backtrack_run(
            run, states["entry"][0].as_py(), states["exit"][0].as_py()
        ),
        STATES_SCHEMA,
    )
