"""Test the segmentation jobs against single-machine reference clusterings."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from lendlens.plans.segments.behaviour import BEHAVIOUR_FEATURES
from tests import brute_force
from tests.brute_force import inertia
from tests.support import SQL_QUERIES, query


@pytest.fixture(scope="module")
def runs(run_jobs):
    return run_jobs(
        "choose_segment_count",
        "segment_stability",
        "single_start_stability",
        "segments_without_delays",
        "account_segmentation",
        "centroid_anomalies",
        "soft_segments",
        "nested_segments",
        "segment_scaling_effect",
        "linkage_comparison",
        "principal_components",
        "component_scores",
    )


@pytest.fixture(scope="module")
def points(data_dir):
    return (
        query(SQL_QUERIES["card_segment_features"], data_dir)
        .sort_values("account_id")[BEHAVIOUR_FEATURES]
        .to_numpy()
    )


def index_by_account(df):
    return df.set_index("account_id").sort_index()


def assert_numbered_by_size(labels):
    sizes = labels.value_counts().sort_index()
    assert (
        sizes.index.tolist() == list(range(len(sizes)))
        and sizes.is_monotonic_decreasing
    )


def test_kmeans_segments_are_converged_and_near_optimal(runs, points):
    result = index_by_account(runs["account_segmentation"])
    assert_numbered_by_size(result.segment)
    assert (
        brute_force.assign_nearest_centroid(points, result.segment) == result.segment
    ).mean() >= 0.995
    assert inertia(points, result.segment) <= 1.01 * inertia(
        points, brute_force.fit_kmeans(points, 4)
    )
    centroids = (
        pd.DataFrame(points).groupby(result.segment.to_numpy()).transform("mean")
    )
    assert_allclose(result.distance, np.linalg.norm(points - centroids, axis=1))
    assert runs.report("account_segmentation", "segment_profiles").n.sum() == len(
        points
    )


def test_reported_silhouette_uses_euclidean_distance(runs, points):
    labels = index_by_account(runs["account_segmentation"]).segment.to_numpy()
    silhouettes = []
    for point, label in zip(points[:2_000], labels):
        n_other_points = np.bincount(labels) - (np.arange(4) == label)
        mean_dists = (
            np.bincount(labels, np.linalg.norm(points - point, axis=1)) / n_other_points
        )
        silhouettes.append(
            (np.delete(mean_dists, label).min() - mean_dists[label])
            / max(np.delete(mean_dists, label).min(), mean_dists[label])
        )
    quality = runs.report("account_segmentation", "fit_quality").squeeze()
    assert quality.silhouette == pytest.approx(
        np.mean(silhouettes), abs=1e-6 if len(points) <= 2_000 else 0.02
    )
    assert quality.inertia == pytest.approx(inertia(points, labels))


def test_segment_count_search_covers_real_and_shuffled_accounts(runs, points):
    result = runs["choose_segment_count"]
    assert len(result) == 18 and (result.n == len(points)).all()
    for _, group in result.sort_values("k").groupby("variant"):
        assert group.inertia.is_monotonic_decreasing
        assert group.index[group.is_best].tolist() == [group.silhouette.idxmax()]
    real_inertia = result[result.variant == "real"].set_index("k").inertia
    for k in (2, 7):
        assert real_inertia[k] == pytest.approx(
            inertia(points, brute_force.fit_kmeans(points, k)), rel=0.03
        )


def test_stability_tables_cover_each_trial(runs, points):
    result = runs["segment_stability"]
    assert len(result) == 48
    sizes = result.groupby("trial").n.sum()
    assert (
        sizes["reseed"] == sizes["drop_feature"] == len(points)
        and abs(sizes["resample"] - 0.8 * len(points)) < 1
    )
    base_sizes = result[result.trial == "reseed"].groupby("base_segment").n.sum()
    assert (
        base_sizes.tolist()
        == runs["account_segmentation"].segment.value_counts().tolist()
    )
    assert result.agreement.between(0.25, 1).all()


def test_anomalies_are_top_one_percent_by_centroid_distance(runs):
    distances = index_by_account(runs["account_segmentation"]).distance
    anomalies = runs["centroid_anomalies"].sort_values("anomaly_rank")
    assert (
        anomalies.account_id.tolist()
        == distances.nlargest(-(-len(distances) // 100)).index.tolist()
    )
    assert anomalies.anomaly_rank.tolist() == list(range(1, len(anomalies) + 1))


def test_soft_memberships_are_em_fixed_point(runs, points):
    result = index_by_account(runs["soft_segments"])
    memberships = result[["p0", "p1", "p2", "p3"]].to_numpy()
    log_probs = []
    for weights in memberships.T:
        centred = points - np.average(points, axis=0, weights=weights)
        covariance = np.cov(points.T, aweights=weights, ddof=0) + 1e-6 * np.eye(6)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_probs.append(
            np.log(weights.mean())
            - (mahalanobis_sq + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert (
        np.abs(
            np.exp(log_probs - np.logaddexp.reduce(log_probs)).T - memberships
        ).mean()
        < 0.001
    )
    assert (
        np.diff(memberships.mean(axis=0)) <= 0
    ).all() and result.segment.nunique() == 4
    assert (result.segment == memberships.argmax(axis=1)).all()
    assert (result.borderline == (memberships.max(axis=1) < 0.6)).all()


def test_coarser_cuts_match_exact_ward_merges(runs, points):
    result = index_by_account(runs["nested_segments"])
    assert inertia(points, result.cut_8) <= 1.25 * inertia(
        points, brute_force.fit_kmeans(points, 8)
    )
    labels = result.cut_8
    for n_clusters in range(7, 1, -1):
        candidate_merges = (
            labels.replace(a, b) for a, b in combinations(labels.unique(), 2)
        )
        labels = min(candidate_merges, key=lambda merged: inertia(points, merged))
        if n_clusters in (4, 2):
            assert len(set(zip(labels, result[f"cut_{n_clusters}"]))) == n_clusters
    for column in result:
        assert_numbered_by_size(result[column])
    dendrogram = runs.report("nested_segments", "merge_tree").sort_values("step")
    assert dendrogram.height.is_monotonic_increasing and dendrogram["size"].iloc[
        -1
    ] == len(points)


def test_ward_segments_are_more_balanced_than_single_linkage(runs):
    sizes = runs["linkage_comparison"].pivot(
        index="segment", columns="linkage", values="n"
    )
    assert sizes.ward.tolist() == runs["nested_segments"].cut_4.value_counts().tolist()
    assert sizes.sum().nunique() == 1 and sizes.single[0] > sizes.ward[0]


def test_best_single_start_matches_reference_kmeans_inertia(runs, points):
    starts = runs["single_start_stability"].sort_values("inertia")
    assert starts.inertia.iloc[0] <= 1.01 * inertia(
        points, brute_force.fit_kmeans(points, 4)
    )
    assert_allclose(starts.excess_inertia, starts.inertia / starts.inertia.iloc[0] - 1)
    assert (
        starts.agreement.iloc[0] == 1
        and (starts.agreement[starts.excess_inertia > 1e-6] < 1).all()
    )


def test_dropping_delay_features_lowers_max_segment_default_rate(runs):
    profiles = dict(
        list(runs["segments_without_delays"].sort_values("segment").groupby("variant"))
    )
    assert (
        profiles["with_delays"].n.tolist()
        == runs["account_segmentation"].segment.value_counts().tolist()
    )
    assert (
        profiles["without_delays"].default_rate.max()
        < profiles["with_delays"].default_rate.max() - 0.1
    )


def test_unscaled_segments_are_dominated_by_age(runs):
    explained = runs["segment_scaling_effect"].pivot(
        index="feature", columns="variant", values="explained_share"
    )
    assert explained.unscaled["age"] > 0.8 > 0.1 > explained.unscaled.drop("age").max()
    assert explained.scaled.sum() > explained.unscaled.sum()


def test_pca_components_and_scores_match_svd(runs, points):
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    axes *= np.sign([axis[np.abs(axis).argmax()] for axis in axes])[:, None]
    components = runs["principal_components"]
    loadings = components.pivot(index="component", columns="feature", values="loading")
    assert_allclose(loadings[BEHAVIOUR_FEATURES], axes, atol=1e-9)
    assert_allclose(
        np.unique(components.cumulative_ratio),
        np.cumsum(singular_values**2) / np.sum(singular_values**2),
    )
    scores = index_by_account(runs["component_scores"])
    assert_allclose(scores[["pc1", "pc2"]], points @ axes[:2].T, atol=1e-9)
    assert_allclose(
        scores.reconstruction_error, ((points @ axes[2:].T) ** 2).sum(axis=1), atol=1e-9
    )
