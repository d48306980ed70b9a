"""Common interfaces for supervised models: a learner is fitted to examples and returns a model that scores rows."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.runtime import materialize_deterministic

log = logging.getLogger(__name__)


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


@dataclass(frozen=True)
class Examples:
    """A training dataset with its key, feature and label columns. Other columns are passed through unused."""

    rows: DataFrame
    key: str
    features: Sequence[str]
    label: str

    @property
    def categories(self) -> list[str]:
        """The names of the categorical (string-typed) features."""
        dtypes = dict(self.rows.dtypes)
        return [feature for feature in self.features if dtypes[feature] == "string"]

    def where(self, condition: Column) -> "Examples":
        return replace(self, rows=self.rows.where(condition))

    def using(self, features: Sequence[str]) -> "Examples":
        return replace(self, features=list(features))

    def without(self, *excluded: str) -> "Examples":
        return self.using(
            [feature for feature in self.features if feature not in excluded]
        )

    def with_columns(self, **columns: Column) -> "Examples":
        return replace(self, rows=self.rows.withColumns(columns))

    def arranged(self) -> "Examples":
        """Materialize the rows in a deterministic layout.

        This makes tree and neural network training reproducible, and repeated fits cheaper.
        """
        return replace(self, rows=materialize_deterministic(self.rows, self.key))

    def prepared(self, preprocessor: "Preparation") -> "Examples":
        """Apply a fitted preprocessor and use its output columns as the features."""
        return replace(
            self, rows=preprocessor.transform(self.rows), features=preprocessor.outputs
        )

    def vectors(self, *extra_cols: Column) -> DataFrame:
        """Return the ``features`` and ``label`` columns that MLlib expects, plus any extra columns."""
        label = F.col(self.label).cast("double").alias("label")
        return assemble_features(self.rows, self.features).select(
            "features", label, *extra_cols
        )

    def class_sizes(self) -> tuple[int, int]:
        """Return the counts of labels 0 and 1. Raises if either is absent, since a classifier needs both."""
        n_good, n_bad = self.rows.agg(
            *(F.count_if(F.col(self.label) == value) for value in (0, 1))
        ).first()
        if not n_good or not n_bad:
            raise NotEnoughData(
                f"Both classes of {self.label} are needed, but there are {n_good} and {n_bad}."
            )
        return n_good, n_bad


class Model(Protocol):
    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        """Add the model's score as ``output``. A higher score means label 1 is more likely."""


class Learner(Protocol):
    def fit(self, examples: Examples) -> Model:
        """Fit a model using only the given examples."""


class Preparation(Protocol):
    """A fitted preprocessing step that adds the columns listed in ``outputs``."""

    outputs: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame: ...


def score_all(df: DataFrame, **models: Model) -> DataFrame:
    """Add one score column per model, named after its keyword argument."""
    for output, model in models.items():
        df = model.score(df, output)
    return df


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib model. The score is the probability of label 1 for classifiers, the prediction for regressors."""

    features: Sequence[str]
    fitted: Transformer

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        scored_df = self.fitted.transform(assemble_features(df, self.features))
        score_col = (
            vector_to_array("probability")[1]
            if "probability" in scored_df.columns
            else F.col("prediction")
        )
        return scored_df.select(*df.columns, score_col.alias(output))


@dataclass(frozen=True)
class FeatureUnion:
    """Applies several preprocessors and concatenates their outputs."""

    parts: Sequence[Preparation]

    @property
    def outputs(self) -> list[str]:
        return [output for step in self.parts for output in step.outputs]

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.parts:
            df = step.transform(df)
        return df


@dataclass(frozen=True)
class SequentialPreprocessor(FeatureUnion):
    """Chains preprocessors so that each one consumes the outputs of the previous one."""

    @property
    def outputs(self) -> list[str]:
        return list(self.parts[-1].outputs)


@dataclass(frozen=True)
class PreprocessedModel:
    """A model bundled with its fitted preprocessor, so that it can score raw rows."""

    preparation: Preparation
    model: Model

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        return self.model.score(self.preparation.transform(df), output).select(
            *df.columns, output
        )


@dataclass(frozen=True)
class PreprocessedLearner:
    """A pipeline of a preprocessor and a learner, so that cross-validation refits both in every fold."""

    prepare: Callable[[Examples], Preparation]
    learner: Learner

    def fit(self, examples: Examples) -> PreprocessedModel:
        preprocessor = self.prepare(examples)
        return PreprocessedModel(
            preprocessor, self.learner.fit(examples.prepared(preprocessor))
        )


@dataclass(frozen=True)
class NullModel:
    """A placeholder for a model that could not be fitted. Returns a null score for every row."""

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        return df.withColumn(output, F.lit(None).cast("double"))


@dataclass(frozen=True)
class NullFallbackLearner:
    """Falls back to ``NullModel`` on insufficient data, so that the rest of a report can still be produced."""

    learner: Learner

    def fit(self, examples: Examples) -> Model:
        try:
            return self.learner.fit(examples)
        except NotEnoughData as exc:
            log.warning("A model abstains: %s", exc)
            return NullModel()
