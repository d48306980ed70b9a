"""Single-machine reference implementations used to verify the library's results."""

import re
from collections import Counter

import numpy as np
import pandas as pd

from tests.support import SQL_QUERIES, query


def load_complete_accounts(data_dir: str) -> pd.DataFrame:
    """Load the scoring features and label of the complete accounts, indexed by account ID."""
    accounts = (
        query(SQL_QUERIES["card_scoring_features"], data_dir)
        .set_index("account_id")
        .sort_index()
    )
    return accounts[accounts.pop("complete")]


def standardised(values, like=None) -> np.ndarray:
    values = np.asarray(values, float)
    like = values if like is None else np.asarray(like, float)
    return (values - like.mean(axis=0)) / np.where(
        np.ptp(like, axis=0) > 0, like.std(axis=0), np.inf
    )


def auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def auc_standard_error(labels: pd.Series, scores: pd.Series) -> float:
    """Return DeLong's standard error of the AUC, from the fraction of the other class ranked below each row."""
    is_positive = labels == 1
    placements = scores.rank() - scores.groupby(is_positive).rank()
    return np.sqrt(
        sum(
            (placements[mask] / (~mask).sum()).var() / mask.sum()
            for mask in (is_positive, ~is_positive)
        )
    )


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def probabilities(features, coefficients) -> np.ndarray:
    return 1 / (1 + np.exp(-add_intercept(features) @ coefficients))


def logistic(features, labels, c: float = 1.0, weights=None) -> np.ndarray:
    """Fit L2-regularised logistic regression using a fixed Hessian bound. Return the intercept and coefficients."""
    design = add_intercept(features)
    labels = np.asarray(labels, float)
    weights = np.ones(len(labels)) if weights is None else np.asarray(weights)
    penalty = (np.arange(design.shape[1]) > 0) / c
    inv_bound = np.linalg.inv((design.T * weights) @ design / 4 + np.diag(penalty))
    beta = np.zeros(design.shape[1])
    for _ in range(600):
        beta -= inv_bound @ (
            design.T @ (weights * (1 / (1 + np.exp(-design @ beta)) - labels))
            + penalty * beta
        )
    return beta


def fit_logistic_newton(features, labels) -> np.ndarray:
    """Fit the same model as ``logistic`` by damped Newton steps on the full Hessian, for when that is too slow."""
    design = add_intercept(features)
    labels = np.asarray(labels, float)
    penalty = np.arange(design.shape[1]) > 0
    beta = np.zeros(design.shape[1])
    while True:
        probs = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * probs * (1 - probs)) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (probs - labels) + penalty * beta)
        beta -= step / max(1, np.abs(design @ step).max() / 3)
        if np.abs(step).max() < 1e-10:
            return beta


def svm_objective(features, signs, coefficients, c: float) -> float:
    margins = add_intercept(features) @ coefficients
    return (
        coefficients[1:] @ coefficients[1:] / 2
        + c * np.maximum(0, 1 - signs * margins).sum()
    )


def fit_linear_svm(features, signs, c: float) -> np.ndarray:
    """Fit a linear SVM by quadratic majorisation of the hinge loss. Return the intercept and coefficients."""
    design = add_intercept(features) * np.asarray(signs)[:, None]
    penalty = np.diag((np.arange(design.shape[1]) > 0) / c)
    beta = np.zeros(design.shape[1])
    for _ in range(300):
        gap = np.maximum(np.abs(1 - design @ beta), 1e-7)
        beta = np.linalg.solve(
            (design.T / (2 * gap)) @ design + penalty,
            design.T @ ((1 + gap) / (2 * gap)),
        )
    return beta


def best_gini_gain(features: pd.DataFrame, labels: pd.Series, min_leaf: int) -> float:
    best_gain, n = 0.0, len(labels)
    for column in features:
        left = labels.groupby(features[column]).agg(["size", "sum"]).cumsum()
        left = left[left["size"].between(min_leaf, n - min_leaf)]
        children = [
            (left["size"], left["sum"]),
            (n - left["size"], labels.sum() - left["sum"]),
        ]
        gains = (
            2 * labels.var(ddof=0)
            - sum(2 * n_pos * (size - n_pos) / size for size, n_pos in children) / n
        )
        best_gain = max([best_gain, *gains])
    return best_gain


def inertia(points, labels) -> float:
    points = pd.DataFrame(np.asarray(points))
    return float(
        ((points - points.groupby(np.asarray(labels)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def assign_nearest_centroid(points: np.ndarray, labels) -> np.ndarray:
    membership = np.unique(labels)[:, None] == np.asarray(labels)
    centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    return np.unique(labels)[
        ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
    ]


def fit_kmeans(points: np.ndarray, k: int, n_init: int = 20) -> np.ndarray:
    rng, runs = np.random.default_rng(0), []
    for _ in range(n_init):
        labels = np.argmin(
            [
                np.linalg.norm(points - centroid, axis=1)
                for centroid in rng.choice(points, k)
            ],
            axis=0,
        )
        for _ in range(40):
            labels = assign_nearest_centroid(points, labels)
        runs.append(labels)
    return min(runs, key=lambda labels: inertia(points, labels))


def words(text: str | None) -> list[str]:
    return re.findall(r"\w\w+", (text or "").lower())


def tfidf(texts, train_texts=None, analyser=words) -> tuple[np.ndarray, list[str]]:
    """Return a dense L2-normalised TF-IDF matrix and its vocabulary, fitted on ``train_texts`` (default: ``texts``)."""
    train_texts = texts if train_texts is None else train_texts
    doc_freq = Counter(term for text in train_texts for term in set(analyser(text)))
    vocabulary = {term: index for index, term in enumerate(sorted(doc_freq))}
    weights = np.zeros((len(texts), len(vocabulary)))
    for row, text in enumerate(texts):
        for term, count in Counter(analyser(text)).items():
            if term in vocabulary:
                weights[row, vocabulary[term]] = count * (
                    np.log((1 + len(train_texts)) / (1 + doc_freq[term])) + 1
                )
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)
    return weights, list(vocabulary)


def class_probabilities(features: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(parameters[0] + features @ parameters[1:])
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_softmax_regression(
    features: np.ndarray, labels
) -> tuple[np.ndarray, list[str]]:
    """Fit by gradient descent with momentum. Return the parameters (intercepts in row 0) and the sorted classes."""
    one_hot = pd.get_dummies(pd.Series(list(labels)))
    beta = velocity = np.zeros((features.shape[1] + 1, one_hot.shape[1]))
    for _ in range(1_500):
        errors = class_probabilities(features, beta) - one_hot.to_numpy()
        velocity = 0.95 * velocity - np.vstack(
            [errors.sum(axis=0), features.T @ errors + beta[1:]]
        ) / len(features)
        beta = beta + velocity
    return beta, list(one_hot.columns)
