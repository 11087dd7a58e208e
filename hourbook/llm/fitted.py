"""Save and load fitted model parameters on any file system that Spark supports."""

from io import BytesIO

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from hourbook.files import Folder

_PARAMS_FILE = "fitted.npz"


def save_model_params(spark: SparkSession, path: str, **params: ArrayLike) -> None:
    """Save arrays and scalars in a single write. Fails if ``path`` already has saved parameters."""
    buffer = BytesIO()
    np.savez_compressed(buffer, **params)
    Folder(spark, path).create_file(_PARAMS_FILE, buffer.getvalue())


def load_model_params(spark: SparkSession, path: str) -> dict[str, ArrayLike]:
    folder = Folder(spark, path)
    if not folder.exists(_PARAMS_FILE):
        raise FileNotFoundError(f"no finished model lies in {path}")
    with np.load(BytesIO(folder.read_file(_PARAMS_FILE))) as archive:
        return {
            name: value if value.ndim else value.item()
            for name, value in archive.items()
        }
