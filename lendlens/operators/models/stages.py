"""Adapters for using ``pyspark.ml`` stages as lendlens learners, and lendlens learners as ``pyspark.ml`` stages."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark import ml
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlens.errors import NotEnoughData
from lendlens.operators.models.base import Examples, Learner, Model
from lendlens.sources import models

Stage = ml.Estimator | ml.Transformer


def _prepare_inputs(
    df: DataFrame, features: Sequence[str], vector_col: str | None, extra_col: Column
) -> DataFrame:
    input_df = df.select(*features, extra_col)
    numeric_cols = [
        name for name, dtype in input_df.select(*features).dtypes if dtype != "string"
    ]
    return (
        ml.feature.VectorAssembler(
            inputCols=numeric_cols, outputCol=vector_col
        ).transform(input_df)
        if vector_col
        else input_df
    )


def _score_expr(stage: ml.Transformer) -> Column:
    """Return the stage's positive-class probability, falling back to its margin and then its prediction."""
    if isinstance(stage, ml.PipelineModel):
        return _score_expr(stage.stages[-1])
    if isinstance(
        stage, ml.tuning.CrossValidatorModel | ml.tuning.TrainValidationSplitModel
    ):
        return _score_expr(stage.bestModel)
    for param in ("probabilityCol", "rawPredictionCol"):
        if stage.hasParam(param) and stage.getOrDefault(param):
            return vector_to_array(stage.getOrDefault(param))[1]
    if not stage.hasParam("predictionCol"):
        raise ValueError(
            f"A chain has to end in a stage that predicts, not in {type(stage).__name__}."
        )
    return F.col(stage.getOrDefault("predictionCol"))


@dataclass(frozen=True)
class StagePipelineModel:
    """A fitted ``StagePipeline``. Passthrough columns are packed in a struct so stages cannot read or overwrite them."""

    features: Sequence[str]
    vector: str | None
    fitted: ml.PipelineModel

    def score(self, df: DataFrame, output: str = "pd") -> DataFrame:
        row_struct = F.struct(*df.drop(output).columns).alias("_row")
        scored_df = self.fitted.transform(
            _prepare_inputs(df, self.features, self.vector, row_struct)
        )
        return scored_df.select("_row.*", _score_expr(self.fitted).alias(output))


@dataclass(frozen=True)
class StagePipeline:
    """A learner built from ``pyspark.ml`` estimators and transformers. Each fit uses fresh copies of the stages.

    Stages receive only the feature columns, the numeric features assembled into the ``vector`` column (unless it is
    ``None``) and, during fitting, ``label``. The model can be saved if every stage supports persistence.
    """

    stages: Sequence[Stage]
    vector: str | None = "features"

    def fit(self, examples: Examples) -> StagePipelineModel:
        label = F.col(examples.label).cast("double").alias("label")
        # Copy the stages because folds are fitted concurrently and stages are not thread-safe.
        pipeline = ml.Pipeline(stages=[stage.copy() for stage in self.stages])
        pipeline_model = pipeline.fit(
            _prepare_inputs(examples.rows, examples.features, self.vector, label)
        )
        return StagePipelineModel(list(examples.features), self.vector, pipeline_model)


def _vector_to_columns(vector_col: str, size: int) -> dict[str, Column]:
    return {
        f"_component_{index}": vector_to_array(vector_col)[index]
        for index in range(size)
    }


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        models.save(self.sparkSession, [self.instance.model, self.instance.size], path)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> "ModelStage":
        stage = super().load(path)
        stage.model, stage.size = models.load(self.sparkSession, path)
        return stage


class ModelStage(ml.Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """A fitted ``LearnerStage``, whose prediction is the model's score. A ``PipelineModel`` can save and load it."""

    def __init__(self, model: Model | None = None, size: int = 0):
        super().__init__()
        self.model, self.size = model, size

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_cols = (
            column.alias(name)
            for name, column in _vector_to_columns(
                self.getFeaturesCol(), self.size
            ).items()
        )
        scored_df = self.model.score(
            dataset.select(F.struct("*").alias("_row"), *feature_cols), "_score"
        )
        return scored_df.select(
            "_row.*", F.col("_score").alias(self.getPredictionCol())
        )

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls: type[Self]) -> _ModelReader:
        return _ModelReader(cls)


class LearnerStage(ml.Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Wraps a learner as an estimator on a vector column.

    Rows have no ID and are keyed by a hash of their values, so duplicates get the same random draws in any split.
    """

    def __init__(self, learner: Learner, **columns: str):
        super().__init__()
        self.learner = learner
        self._set(**columns)

    def _fit(self, dataset: DataFrame) -> ModelStage:
        input_df = dataset.select(self.getFeaturesCol(), self.getLabelCol()).toDF(
            "_vector", "_label"
        )
        if not (first_row := input_df.first()):
            raise NotEnoughData("There are no rows to learn from.")
        feature_cols = _vector_to_columns("_vector", len(first_row[0]))
        train_df = (
            input_df.withColumns(feature_cols)
            .drop("_vector")
            .withColumn("_key", F.xxhash64(*feature_cols, "_label"))
        )
        model = self.learner.fit(
            Examples(train_df, "_key", list(feature_cols), "_label")
        )
        return self._copyValues(ModelStage(model, len(feature_cols)))
