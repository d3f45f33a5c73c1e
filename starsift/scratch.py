"""Working storage in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starsift.filesystem import TemporaryFolder

# Temporary folders owned by the innermost ``working_tables`` block.
_scope: ContextVar[list[TemporaryFolder]] = ContextVar("working_tables")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, inside a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root, which must be configured explicitly on a cluster.

    A local session falls back to a folder in its SQL warehouse, removed when the session ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(TemporaryFolder(spark, warehouse_dir).path)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_shared_root(spark)}/starsift/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in shared storage and read it back.

    This truncates lineage in a way that survives executor loss, and later steps get column pruning
    and accurate size statistics. The table is removed when the enclosing ``working_tables`` block
    exits or, outside such a block, when the application ends.
    """
    folder = _temporary_folder(rows.sparkSession)
    _scope.get([]).append(folder)
    return _write(rows, folder)


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` and remove the intermediate tables it created."""
    outer_scope = _scope.get([])
    with working_tables():
        rows = step()
        outer_scope.append(folder := _temporary_folder(rows.sparkSession))
        return _write(rows, folder)


@contextmanager
def working_tables() -> Iterator[None]:
    """Track the tables materialized in the ``with`` block and remove them on exit."""
    folders = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def temporarily(rows: DataFrame, rows_per_file: int = 0) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    folder = _temporary_folder(rows.sparkSession)
    try:
        yield _write(rows, folder, rows_per_file)
    finally:
        folder.remove()


def _temporary_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, f"{get_shared_root(spark)}/starsift")


def _write(
    rows: DataFrame, folder: TemporaryFolder, rows_per_file: int = 0
) -> DataFrame:
    rows.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
        folder.path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
