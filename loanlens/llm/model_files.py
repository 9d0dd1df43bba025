"""Save and load fitted models, so later document batches are scored by the same model.

Each model is a NumPy archive of plain arrays. Nothing is pickled, so loading cannot execute code.
"""

from __future__ import annotations

import io
import zipfile
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from loanlens.errors import InputError
from loanlens.llm.language_model import LanguageModel
from loanlens.llm.quality import QualityModel
from loanlens.llm.toxicity import ToxicityModel
from loanlens.sources.files import FileSystem

Model = TypeVar("Model", LanguageModel, QualityModel, ToxicityModel)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write a model to a new file on any file system that Spark supports."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=type(model).__name__, **model.to_arrays())
    try:
        FileSystem(spark.sparkContext, path).create_bytes(path, buffer.getvalue())
    except FileExistsError:
        raise InputError(f"{path} exists already") from None


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model written by ``save_model``, checking that its type is ``model_class``."""
    fs = FileSystem(spark.sparkContext, path)
    buffer = io.BytesIO(fs.read_bytes(path) if fs.exists(path) else b"")
    if not zipfile.is_zipfile(buffer):
        raise InputError(f"there is no model at {path}")
    buffer.seek(0)
    with np.load(buffer) as archive:
        arrays = dict(archive)
    if arrays.pop("kind", None) != model_class.__name__:
        raise InputError(f"{path} holds no {model_class.__name__}")
    return model_class.from_arrays(arrays)
