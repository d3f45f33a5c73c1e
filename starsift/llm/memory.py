"""Limit the executor memory overhead of Python workers, outside the JVM heap."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at a few MB, rather than thousands of texts, for jobs run in this context.

    Rows larger than the cap are not split. A limit already set on the session is left unchanged.
    """
    was_unset = spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None
    if was_unset:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def release_unused() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
