"""Train a credit default model on historical CSV data and score new CSV batches with the saved model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.datasets.features import Features
from lendlens.datasets.sheet import Sheet
from lendlens.functions.aggregates import share
from lendlens.operators.core.reshape import alias_columns, explode_cases
from lendlens.operators.models.base import (
    Examples,
    SequentialPreprocessor,
    PreprocessedModel,
    FeatureUnion,
)
from lendlens.operators.models.levels import SparseLogistic
from lendlens.operators.prepare.encoding import KnownLevels
from lendlens.operators.prepare.imputation import Imputer
from lendlens.operators.prepare.scaling import Scaler
from lendlens.plans.policy import DECLINE_THRESHOLD
from lendlens.runtime import run_in_parallel
from lendlens.sources.store import Store


@dataclass(frozen=True)
class CsvModel:
    """Scoring artifacts: the feature schema, the known category ``levels``, and the ``model`` with its preprocessing.

    ``gaps`` holds the missing and unseen rates of the historical data, as a baseline for new batches.
    """

    features: Features
    levels: KnownLevels
    model: PreprocessedModel
    gaps: DataFrame


def _compute_missing_and_unseen_rates(
    flagged_df: DataFrame, features: Features
) -> DataFrame:
    """Compute the missing-value rate and the unseen-category rate of each ``feature``."""
    cases = [
        {
            "feature": header,
            "missing": F.isnull(name),
            "unseen": F.array_contains("unseen", name),
        }
        for name, header in features.headers.items()
    ] or [{"feature": F.lit(None).cast("string"), "missing": False, "unseen": False}]
    agg_exprs = alias_columns(
        missing_share=share(F.col("missing")), unseen_share=share(F.col("unseen"))
    )
    return explode_cases(flagged_df, cases).dropna().groupBy("feature").agg(*agg_exprs)


def _fit_numeric_pipeline(
    df: DataFrame, numeric_cols: Sequence[str]
) -> SequentialPreprocessor:
    imputer = Imputer.fit(df, median=numeric_cols).or_else(0.0)
    return SequentialPreprocessor(
        [imputer, Scaler.fit(imputer.transform(df), imputer.outputs)]
    )


def train_on_csv(
    spark: SparkSession,
    path: str,
    key: str,
    target: str,
    ignore: Sequence[str] = (),
    out: str | None = None,
) -> str:
    """Fit a logistic regression for the 0/1 ``target`` on the CSV files at ``path`` and return the output directory.

    Rows are deduplicated, and those with any other target value are excluded from training. Numeric features get
    median imputation and a missing indicator, both standardised. Text features are trimmed, lowercased and one-hot
    encoded with no cardinality limit. They are not standardised, so regularisation shrinks rare categories towards
    the average. Raises ``NotEnoughData`` if a class is absent. Writes the ``leakage_audit`` and saves a
    ``CsvModel`` as ``model``.
    """
    store = Store(spark, out)
    sheet = Sheet.read(spark, path)
    features = Features.infer(sheet, key, target, ignore, store)
    history_df = features.rows(sheet, target)
    train_set = Examples(
        history_df.dropna(subset=["label"]), "row_id", list(features.headers), "label"
    )
    train_set.class_sizes()
    numeric_pipeline, levels = run_in_parallel(
        lambda: _fit_numeric_pipeline(train_set.rows, list(features.numbers)),
        lambda: KnownLevels.fit(train_set.rows, list(features.categories)),
    )
    preprocessor = FeatureUnion([numeric_pipeline, levels.encoding()])
    model = PreprocessedModel(
        preprocessor,
        SparseLogistic(standardise=False).fit(train_set.prepared(preprocessor)),
    )
    store.save_model(
        "model",
        CsvModel(
            features,
            levels,
            model,
            _compute_missing_and_unseen_rates(levels.mark_unseen(history_df), features),
        ),
    )
    return store.root


def score_csv(
    spark: SparkSession,
    path: str,
    model_dir: str,
    threshold: float = DECLINE_THRESHOLD,
    out: str | None = None,
) -> DataFrame:
    """Score the CSV files at ``path`` with the model that ``train_on_csv`` saved in ``model_dir``.

    The files must contain the id and feature columns under their training headers, in any order. For each distinct
    row, returns ``row_id``, ``pd``, ``declined`` (``pd >= threshold``) and ``n_unseen``, the number of categories not
    seen in training, which contribute nothing to the score. Writes these as ``scores``. Also writes ``feature_gaps``,
    each feature's missing and unseen rates next to the training baseline, as an early warning of upstream changes.
    """
    store = Store(spark, out)
    csv_model = Store(spark, model_dir).load_model("model")
    batch_df = csv_model.levels.mark_unseen(
        csv_model.features.rows(Sheet.read(spark, path))
    )
    decision_cols = alias_columns(
        n_unseen=F.size("unseen"), declined=F.col("pd") >= threshold
    )
    baseline_df = csv_model.gaps.toDF(
        "feature", "history_missing_share", "history_unseen_share"
    )
    scores_df, _ = run_in_parallel(
        lambda: store.write(
            "scores",
            csv_model.model.score(batch_df).select("row_id", "pd", *decision_cols),
        ),
        lambda: store.write(
            "feature_gaps",
            _compute_missing_and_unseen_rates(batch_df, csv_model.features).join(
                baseline_df, "feature", "right"
            ),
        ),
    )
    return scores_df
