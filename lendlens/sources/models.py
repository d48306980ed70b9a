"""Serialization of fitted models.

A fitted model is a dataclass defined in this package. Its plain fields are stored in one human-readable JSON
file, and any DataFrames and MLlib models it holds are stored in directories next to that file.
"""

import dataclasses
import importlib
import itertools
import json
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from lendlens.sources import files

METADATA_FILE = "model.json"
ROOT_PACKAGE = __name__.partition(".")[0]


def save(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Serialize ``model`` to a new directory."""
    part_names = (f"part-{index}" for index in itertools.count())

    def encode(value: Any) -> Any:
        if dataclasses.is_dataclass(value):
            fields = {
                field.name: encode(getattr(value, field.name))
                for field in dataclasses.fields(value)
            }
            return {
                "module": type(value).__module__,
                "class": type(value).__name__,
                "fields": fields,
            }
        if isinstance(value, DataFrame):
            part = next(part_names)
            value.write.parquet(f"{model_dir}/{part}")
            return {"table": part}
        if isinstance(value, Transformer):
            part = next(part_names)
            PipelineModel([value]).save(f"{model_dir}/{part}")
            return {"mllib": part}
        if isinstance(value, np.ndarray):
            return {"array": value.tolist()}
        if isinstance(value, dict):
            return {"items": [[key, encode(item)] for key, item in value.items()]}
        if isinstance(value, list | tuple):
            return [encode(item) for item in value]
        return value

    files.create_text_file(
        spark,
        f"{model_dir}/{METADATA_FILE}",
        json.dumps(encode(model), ensure_ascii=False),
    )


def load(spark: SparkSession, model_dir: str) -> Any:
    """Deserialize a model written by ``save``. Classes named in the JSON must be dataclasses from this package."""

    def decode(node: dict) -> Any:
        match node:
            case {"module": str(module), "class": str(name), "fields": dict(fields)}:
                if module.partition(".")[0] != ROOT_PACKAGE:
                    raise ValueError(
                        f"{module}.{name} is not a class of {ROOT_PACKAGE}."
                    )
                cls = getattr(importlib.import_module(module), name)
                if not dataclasses.is_dataclass(cls):
                    raise ValueError(f"{module}.{name} is not a fitted object.")
                return cls(**fields)
            case {"table": str(part)}:
                return spark.read.parquet(f"{model_dir}/{part}")
            case {"mllib": str(part)}:
                return PipelineModel.load(f"{model_dir}/{part}").stages[0]
            case {"array": list(values)}:
                return np.array(values)
            case {"items": list(items)}:
                return dict(items)
        return node

    return json.loads(
        files.read_text(spark, f"{model_dir}/{METADATA_FILE}"), object_hook=decode
    )
