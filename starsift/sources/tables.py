"""Read tables with their declared schemas from one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.errors import require_columns
from starsift.operators.skew import (
    get_default_parallelism,
    ensure_min_parallelism,
    splits_per_core,
)
from starsift.schemas import TABLES
from starsift.sources.folders import require_existing_paths, watch_parquet


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES``. Declared columns missing from the files are null."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet or CSV, such as a manually maintained word list, and cast it to ``schema``."""
    require_existing_paths(spark, path)
    if path.endswith(".csv"):
        df = spark.read.csv(path, header=True, escape='"', multiLine=True)
    else:
        df = spark.read.parquet(path)
    require_columns(df, schema.names, f"Reading {path}")
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but with enough partitions to parse or tokenize rows in parallel."""
    return ensure_min_parallelism(read_table(spark, data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table as a file stream, oldest files first."""
    # A file stream needs a directory or a glob; using a glob also supports single-file tables.
    return watch_parquet(spark, table_path(data_dir, f"{{{name}}}"), TABLES[name])


def stream_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``stream_table``, but with enough partitions to parse or tokenize rows in parallel."""
    stream = stream_table(spark, data_dir, name)
    static_df = read_table(spark, data_dir, name)
    return (
        stream.repartition(get_default_parallelism(static_df))
        if splits_per_core(static_df) < 1
        else stream
    )
