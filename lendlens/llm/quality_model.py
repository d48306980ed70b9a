"""An interpretable quality classifier: an additive model over surface-level text features."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlens.functions.randomness import uniform
from lendlens.llm.additive import AdditiveModel, CyclicBooster
from lendlens.llm.arrays import to_list_array, slice_text_batches, whole
from lendlens.llm.columns import select_id_and_text
from lendlens.llm.text_features import FEATURES, extract_text_features
from lendlens.runtime import materialize

Batches = Iterator[pa.RecordBatch]


def _to_feature_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return whole(rows["features"]).flatten().to_numpy().reshape(-1, len(FEATURES))


def _extract_batch_features(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        features = to_list_array(
            extract_text_features(batch["text"]).ravel(),
            np.arange(len(batch) + 1) * len(FEATURES),
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})


def extract_document_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``features`` vector for each row, computed from the full text without truncation.

    Null text is treated as empty, and duplicate rows are preserved. Other columns are not read.
    """
    return select_id_and_text(docs).mapInArrow(
        _extract_batch_features, "doc_id long, features array<float>"
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    booster: CyclicBooster = CyclicBooster(),
    max_training_rows: int = 100_000,
) -> AdditiveModel:
    """Fit the model on documents with a 0/1 label in ``label_col``, hash-sampled to at most ``max_training_rows``.

    Only the sampled rows are collected to the driver. Null ids and labels are ignored, duplicate rows count once,
    and conflicting labels for a document are averaged. With no labels every score is 0.5, and with a single class
    the model always predicts that class.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.where(F.col("label").between(0, 1))
        .distinct()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    examples = materialize(
        features.select("doc_id", "features").join(doc_labels, "doc_id").distinct()
    )
    sample_key = uniform(F.struct("doc_id", "features"), "quality sample")
    # Pre-filter to the lowest sample keys so the sort stays small regardless of the number of partitions.
    candidates = examples.where(
        sample_key * examples.count() < 2 * max_training_rows + 100
    )
    sample = candidates.orderBy(sample_key).limit(max_training_rows).toArrow()
    return booster.fit(_to_feature_matrix(sample), sample["label"].to_numpy())


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``) per row.

    Every row is scored, regardless of its id or text length. Empty input returns no rows.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probabilities(_to_feature_matrix(batch)),
                }
            )

    scored = features.select("doc_id", "features").mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
