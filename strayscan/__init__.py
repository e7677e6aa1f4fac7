"""Outlier detection on Spark: fit many small clusters and flag points far from their center."""

import sys

from pyspark import cloudpickle

from strayscan.errors import MalformedInputError, ModelNotFoundError, NoPointsError
from strayscan.model import Bounds, Centers, Model
from strayscan.operators.fitting import fit_model
from strayscan.sources.models import load_model, save_model

__all__ = [
    "Bounds",
    "Centers",
    "MalformedInputError",
    "Model",
    "ModelNotFoundError",
    "NoPointsError",
    "fit_model",
    "load_model",
    "save_model",
]

# Pickle the helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
