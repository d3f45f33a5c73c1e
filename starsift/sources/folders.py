"""Read plain files into DataFrames, with one row per CSV chunk or per line."""

import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from starsift.errors import InputError
from starsift.filesystem import Location, resolve_arrow_path
from starsift.functions.naming import TEMP_SUFFIX, PART_SUFFIX_PATTERN
from starsift.sources.csv_pieces import CHUNK_BYTES, read_chunks

_LISTING_SCHEMA = pa.schema(
    {"file_name": pa.string(), "path": pa.string(), "size": pa.int64()}
)


def read_files(
    spark: SparkSession, paths: str | Sequence[str], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the given files, folders or glob patterns as CSV chunks (see ``csv_pieces``).

    Spark's file listing skips empty files and names that begin with "." or "_", so the folders are
    listed and read through PyArrow. File names must be unique, because outputs and logs are keyed
    by file name.
    """
    expanded = (
        Location(spark, path).matches() for path in require_existing_paths(spark, paths)
    )
    files = {
        file for matches in expanded for match in matches for file in _list_files(match)
    }
    for name, count in Counter(
        path.rpartition("/")[2] for _, path, _ in files
    ).most_common(1):
        if count > 1:
            raise InputError(f"More than one input file is named {name}")
    listing = pa.Table.from_struct_array(
        pa.array(sorted(files), pa.struct(_LISTING_SCHEMA))
    )
    return read_chunks(spark.createDataFrame(listing), chunk_bytes)


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``file_name``, ``path`` and ``size`` of the files that arrive in a folder.

    Every restart emits all files again, so consumers must skip those already processed.
    Files must arrive atomically, for example by being moved into the folder.
    """
    require_existing_paths(spark, folder)
    spark.dataSource.register(_FolderListing)
    return spark.readStream.format(_FolderListing.name()).load(
        Location(spark, folder).qualified()
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each line as ``file_name``, ``raw_line`` and ``landed_at`` (file modification time)."""
    return _load_lines(spark.read, require_existing_paths(spark, paths))


def watch_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of each new file once, with the same columns as ``read_lines``."""
    return _load_lines(_build_stream_reader(spark, folder, files_per_batch), folder)


def watch_parquet(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the rows of each new Parquet file in a folder or glob pattern once.

    With ``files_per_batch``, a backlog is committed over several micro-batches, oldest files first.
    """
    return (
        _build_stream_reader(spark, folder, files_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def require_existing_paths(
    spark: SparkSession, paths: str | Sequence[str]
) -> list[str]:
    """Return the paths as a list, raising ``FileNotFoundError`` if any of them matches nothing."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    missing = [path for path in paths if not Location(spark, path).matches_anything()]
    if missing:
        raise FileNotFoundError(f"No such input: {', '.join(missing)}")
    return paths


def _list_files(location: str) -> Iterator[tuple[str, str, int]]:
    """Yield ``_LISTING_SCHEMA`` rows for a file, or recursively for all files in a folder."""
    fs, path = resolve_arrow_path(location)
    info = fs.get_file_info(path)
    entries = (
        [info] if info.is_file else fs.get_file_info(FileSelector(path, False, True))
    )
    for entry in entries:
        if entry.is_file and not entry.base_name.endswith(TEMP_SUFFIX):
            name = re.sub(PART_SUFFIX_PATTERN, "", entry.base_name)
            yield name, location + entry.path.removeprefix(path), entry.size


class _FolderListing(DataSource):
    @classmethod
    def name(cls) -> str:
        return "starsift_folder_listing"

    def schema(self) -> StructType:
        return from_arrow_schema(_LISTING_SCHEMA)

    def simpleStreamReader(self, schema: StructType) -> SimpleDataSourceStreamReader:
        return _FolderStreamReader(self.options["path"])


class _FolderStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, folder: str):
        self._folder, self._named = folder, set()

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        new_files = [
            file for file in _list_files(self._folder) if file not in self._named
        ]
        self._named.update(new_files)
        return iter(new_files), {"listing": uuid.uuid4().hex} if new_files else start

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return _list_files(self._folder)


def _build_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int | None
) -> DataStreamReader:
    require_existing_paths(spark, folder)
    # By default, a file stream ignores a newly moved file whose timestamp is over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _load_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    return reader.text(paths, recursiveFileLookup=True).select(
        _file_name().alias("file_name"),
        F.make_valid_utf8("value").alias("raw_line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _file_name() -> Column:
    encoded = F.substring_index("_metadata.file_path", "/", -1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
