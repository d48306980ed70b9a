import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlens.llm.additive import CyclicBooster
from lendlens.llm.quality_model import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from lendlens.llm.queries import additive_quality_scores
from lendlens.llm.text_features import FEATURES, extract_text_features
from lendlens.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    records,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_text_features_match_hand_computed_values():
    rows = extract_text_features(pa.array([None, "Go on.\nGo on.\n\n### 42!", ""]))
    assert not rows[[0, 2]].any()
    assert extract_text_features(pa.array(["so so so far", "far"]))[
        :, FEATURES.index("stutter_share")
    ].tolist() == [0.5, 0]
    assert dict(zip(FEATURES, rows[1], strict=True)) == pytest.approx(
        {
            "n_words": 6,
            "word_length": 16 / 6,
            "words_per_line": 2,
            "lower_share": 6 / 22,
            "upper_share": 2 / 22,
            "digit_share": 2 / 22,
            "stop_share": 2 / 22,
            "exclamation_share": 1 / 22,
            "symbol_share": 3 / 22,
            "non_ascii_share": 0,
            "short_word_share": 1,
            "long_word_share": 0,
            "letterless_word_share": 2 / 6,
            "distinct_word_share": 4 / 6,
            "top_word_share": 2 / 6,
            "stutter_share": 0,
            "repeated_pair_share": 1 / 6,
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
        }
    )


def test_lookup_tables_recover_nonlinear_effects():
    rng = np.random.default_rng(10)
    features = rng.uniform(-1, 1, (30_000, 3))
    true_probabilities = 1 / (
        1 + np.exp(-(2 * np.sin(3 * features[:, 0]) + 3 * features[:, 1] ** 2 - 1))
    )
    model = CyclicBooster(pairs=0).fit(
        features[5000:], (rng.random(30_000) < true_probabilities)[5000:].astype(float)
    )
    assert (
        np.abs(model.probabilities(features[:5000]) - true_probabilities[:5000]).mean()
        < 0.04
    )
    assert np.ptp(model.tables[2]) < 0.2 * np.ptp(model.tables[0])


def test_pairwise_terms_learn_xor_interaction():
    features = np.random.default_rng(11).uniform(-1, 1, (6000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    models = [
        CyclicBooster(pairs=pairs).fit(features[2000:], labels[2000:].astype(float))
        for pairs in (0, 1)
    ]
    baseline_accuracy, pairwise_accuracy = (
        ((model.probabilities(features[:2000]) > 0.5) == labels[:2000]).mean()
        for model in models
    )
    assert models[1].terms[-1] == (1, 3)
    assert baseline_accuracy < 0.6 and pairwise_accuracy > 0.95


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    generator = TextGenerator(12)
    # Three synthetic kinds of low-quality text.
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper(),
        lambda text: text[:30] * 20,
    ]
    true_labels = [generator.random() < 0.7 for _ in range(600)]
    texts = ["\n".join(generator.lines(generator.randint(4, 30))) for _ in true_labels]
    texts = [
        text if is_good else generator.choice(corruptions)(text)
        for text, is_good in zip(texts, true_labels, strict=True)
    ]
    texts += ["\n".join(generator.lines(20_000)), *EDGE_CASE_TEXTS]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )

    def train_and_score(labels):
        table = pa.table(
            {
                "doc_id": range(len(labels)),
                "quality": pa.array(map(int, labels), pa.int32()),
            }
        )
        pq.write_table(table, tmp_path / "labels.parquet")
        return collect_by_doc_id(additive_quality_scores(spark, str(tmp_path)))

    rows_by_id = train_and_score(true_labels)
    assert rows_by_id == train_and_score(
        [label ^ is_held_out(doc_id) for doc_id, label in enumerate(true_labels)]
    )
    assert [rows_by_id[doc_id]["held_out"] for doc_id in range(len(texts))] == list(
        map(is_held_out, range(len(texts)))
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows_by_id.values()
    )
    assert (
        np.mean(
            [
                rows_by_id[doc_id]["predicted"] == label
                for doc_id, label in enumerate(true_labels)
                if is_held_out(doc_id)
            ]
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "labels, lowest, highest",
    [
        ([], 0.5, 0.5),
        ([(1, 0), (1, 1), (1, 1), (None, 1), (2, None), (9, 1)], 0.5, 0.5),
        ([(1, 0), (2, 0)], 0, 0.2),
    ],
)
def test_scores_are_valid_with_few_or_no_labels(spark, labels, lowest, highest):
    features = extract_document_features(
        documents(spark, [(1, "a b"), (1, "a b"), (2, None), (None, "c")])
    )
    model = fit_quality_model(
        features, create_small_df(spark, labels, "doc_id long, quality int")
    )
    scores = [row["score"] for row in records(score_quality(features, model))]
    assert len(scores) == 4 and lowest <= min(scores) <= max(scores) <= highest


def test_training_rows_are_capped_and_empty_input_returns_no_rows(spark):
    features = extract_document_features(
        documents(spark, [(doc_id, "text") for doc_id in range(50)])
    )
    labels = create_small_df(
        spark, [(doc_id, 1) for doc_id in range(50)], "doc_id long, quality int"
    )
    assert fit_quality_model(
        features, labels, max_training_rows=10
    ).intercept == pytest.approx(np.log(10.5 / 0.5))
    empty_features = extract_document_features(documents(spark, []))
    assert (
        score_quality(
            empty_features, fit_quality_model(empty_features, labels)
        ).collect()
        == []
    )


def reference_stump(features, edges, term, residuals, hessians):
    """Find the best single split on a term's features by brute force; return per-row Newton steps and the gain."""

    def fit_leaf(rows):
        return residuals[rows].sum() / (hessians[rows].sum() + 2), residuals[
            rows
        ].sum() ** 2 / (hessians[rows].sum() + 2)

    root_step, root_score = fit_leaf(slice(None))
    left_masks = [
        features[:, feature] <= threshold
        for feature in term
        for threshold in edges[feature]
    ]
    best_mask = max(left_masks, key=lambda mask: fit_leaf(mask)[1] + fit_leaf(~mask)[1])
    gain = fit_leaf(best_mask)[1] + fit_leaf(~best_mask)[1] - root_score
    return (
        (np.where(best_mask, fit_leaf(best_mask)[0], fit_leaf(~best_mask)[0]), gain)
        if gain >= 4
        else (np.full(len(residuals), root_step), 0.0)
    )


def test_lookup_tables_match_row_wise_reference_booster():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(400, 3))
    labels = (
        2 * np.abs(features[:, 0]) + features[:, 1] + rng.logistic(size=400) > 1.5
    ).astype(float)
    model = CyclicBooster(rounds=6, rate=0.2, depth=1, pairs=2).fit(features, labels)
    logits = np.full(400, np.log((labels.sum() + 0.5) / (400.5 - labels.sum())))

    def fit_stump(term):
        probabilities = 1 / (1 + np.exp(-logits))
        return reference_stump(
            features,
            model.edges,
            term,
            labels - probabilities,
            probabilities * (1 - probabilities),
        )

    for term in [(0,), (1,), (2,)] * 6:
        logits += 0.2 * fit_stump(term)[0]
    for term in model.terms[3:] * 6:
        logits += 0.2 * fit_stump(term)[0]
    np.testing.assert_allclose(model.probabilities(features), 1 / (1 + np.exp(-logits)))
    for row, logit in zip(features, logits):
        bins = [
            sum(edge < value for edge in bin_edges)
            for value, bin_edges in zip(row, model.edges)
        ]
        contributions = (
            table[tuple(bins[feature] for feature in term)]
            for term, table in zip(model.terms, model.tables)
        )
        assert model.intercept + sum(contributions) == pytest.approx(logit)
