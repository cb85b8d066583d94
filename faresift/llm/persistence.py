"""Keeping fitted models and built indexes for later sessions.

Tables are written as Parquet and arrays in NumPy's format, so loading runs no stored code. The
description comes last: a save that stops midway leaves no model, and can simply be repeated.
"""

import io
import json
import uuid
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from faresift.llm.language import LanguageModel
from faresift.llm.metric_tree import MetricForest
from faresift.llm.multi_index import BinaryCoder, MultiIndex
from faresift.llm.pii import Tagger
from faresift.sources.storage import Folder

Model = LanguageModel | Tagger | MetricForest | MultiIndex | BinaryCoder

_CLASSES = {each.__name__: each for each in Model.__args__}
_METADATA_FILE = "model.json"


def save(spark: SparkSession, model: Model, location: str) -> None:
    """Write `model` to a folder that holds none yet. Tasks write the entries of an index."""
    folder = Folder(spark, location)

    def stored(value) -> dict:
        name = uuid.uuid4().hex
        if isinstance(value, DataFrame):
            value.write.parquet(f"{location}/{name}")
            return {"table": name}
        if isinstance(value, np.ndarray):
            np.save(content := io.BytesIO(), value, allow_pickle=False)
            folder.create(f"{name}.npy", content.getvalue())
            return {"array": f"{name}.npy"}
        if is_dataclass(value):
            parts = {
                field.name: stored(getattr(value, field.name))
                for field in fields(value)
            }
            return {"class": type(value).__name__, "parts": parts}
        return {"value": value}

    is_free = not folder.exists(_METADATA_FILE)
    if not (
        is_free and folder.create(_METADATA_FILE, json.dumps(stored(model)).encode())
    ):
        raise FileExistsError(f"{location} already holds a model")


def load(spark: SparkSession, location: str, *expected: type) -> Model:
    """What `save` wrote to `location`. It must be of one of the `expected` classes, if any."""
    folder = Folder(spark, location)

    def restored(description: dict):
        match description:
            case {"table": name}:
                return spark.read.parquet(f"{location}/{name}")
            case {"array": name}:
                return np.load(io.BytesIO(folder.read(name)), allow_pickle=False)
            case {"class": name, "parts": parts}:
                return _CLASSES[name](
                    **{field: restored(part) for field, part in parts.items()}
                )
        return description["value"]

    model = restored(json.loads(folder.read(_METADATA_FILE)))
    if expected and not isinstance(model, expected):
        wanted = " or ".join(each.__name__ for each in expected)
        raise ValueError(f"{location} holds a {type(model).__name__}, not a {wanted}")
    return model
