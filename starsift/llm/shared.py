"""Broadcast a model of bounded size to all Python workers."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast ``model`` with its code, so executors do not need this package installed.

    Each worker deserializes the model once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    """Unpickles as the wrapped object. Needed as plain broadcasts pickle classes by reference."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
