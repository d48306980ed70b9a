"""Edge-case tests for clustering and nearest-neighbour search."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from lendlens.operators.cluster.hierarchy import link
from lendlens.operators.cluster.matching import agreement
from lendlens.plans.applications.scoring import SIMILARITY_FEATURES
from lendlens.plans.disputes.hot_spots import neighbour_distance_curve
from lendlens.sources.tables import DISPUTE_POINTS
from tests import brute_force
from tests.support import to_pandas, query, write_table


def make_points_table(coordinates):
    return (
        pd.DataFrame(np.asarray(coordinates, float), columns=["x", "y"])
        .rename_axis("point_id")
        .reset_index()
    )


def test_k_distance_is_null_with_fewer_than_ten_points(spark, tmp_path, store):
    input_dir = write_table(
        tmp_path, DISPUTE_POINTS, make_points_table([[1, 1]] * 9).to_dict("records")
    )
    distances = to_pandas(neighbour_distance_curve(spark, input_dir, store.root))
    assert len(distances) == 9 and distances.k_distance.isna().all()


def test_agreement_is_invariant_to_label_permutation():
    assert agreement(np.array([[1, 9, 0], [0, 0, 5], [4, 1, 0]])) == 0.9


@pytest.mark.parametrize(
    ("linkage", "height"),
    [
        ("single", 4.0),
        ("complete", 5.0),
        ("average", 4.5),
        ("ward", 4.5 * np.sqrt(4 / 3)),
    ],
)
def test_final_merge_height_depends_on_linkage(linkage, height):
    merges = link(np.array([[0.0], [1.0], [5.0]]), np.ones(3), linkage)
    assert merges == [
        (0, 0, 1, pytest.approx(1.0), 2),
        (1, 2, 3, pytest.approx(height), 3),
    ]


def test_precedents_are_nearest_neighbours_for_each_metric(run_jobs, data_dir):
    applications = (
        query("SELECT DISTINCT * FROM applications", data_dir)
        .set_index("application_id")
        .sort_index()
    )
    applications = applications[
        np.isfinite(applications[SIMILARITY_FEATURES]).all(axis=1)
    ]
    z = brute_force.standardised(applications[SIMILARITY_FEATURES])
    unlabelled = z[applications.defaulted.isna()]
    labelled = z[applications.defaulted.isin([0, 1])]
    norm_products = np.outer(
        np.linalg.norm(unlabelled, axis=1), np.linalg.norm(labelled, axis=1)
    )
    expected = {
        "euclidean": np.linalg.norm(unlabelled[:, None] - labelled, axis=2),
        "manhattan": np.abs(unlabelled[:, None] - labelled).sum(axis=2),
        "cosine": 1 - unlabelled @ labelled.T / norm_products,
    }
    result = run_jobs("precedents_by_metric")["precedents_by_metric"]
    for metric, distances in expected.items():
        actual = result[result.metric == metric].pivot(
            index="application_id", columns="neighbour_rank", values="distance"
        )
        assert_allclose(actual, np.sort(distances)[:, :5], atol=1e-9)
