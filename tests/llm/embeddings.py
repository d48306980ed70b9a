"""Synthetic vectors for the embedding tests."""

import math

from pyspark.sql import functions as F

from lendlens.runtime import create_small_df

CONFLICTING_COLUMN_NAMES = "row tile dims node code vector cluster distance draw rank score is_anchor windows dotted.name".split()


def make_invalid_vectors(dims):
    """Return vectors the operators must ignore: a null vector and ones with a null, NaN or infinite element."""
    return [
        None,
        *(
            [0.5] * (dims - 1) + [invalid]
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
    ]


def is_valid_vector(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def steps(vector, scale):
    return [math.floor(scale * x) for x in vector]


def embeddings(spark, rows, partitions=4):
    """Create a (vec_id, embedding, label) DataFrame with extra columns that collide with internal column names."""
    df = create_small_df(
        spark, rows, "vec_id long, embedding array<double>, label int"
    ).repartition(partitions)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def numbered(vectors):
    return [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
