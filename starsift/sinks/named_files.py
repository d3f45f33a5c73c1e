"""Writers for files whose names come from the data, such as one scored copy per input file.

Spark's writers choose file names themselves and give all files the same header. Here Spark
concatenates each file's lines into one value, and Python only writes that buffer to storage. Each
file is written to a temporary path and renamed when complete, so readers never see a partial file
and task retries are idempotent.

To bound the work per task, a file holds at most ``RECORDS_PER_PART`` records and rolls over to
``NAME.part-000001`` and so on, each with the header. ``sources.folders`` reads them as one file.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.filesystem import Location, resolve_arrow_path
from starsift.functions import naming
from starsift.functions.csv_text import format_row

RECORDS_PER_PART = 50_000


def write_csv_files(
    records: DataFrame, folder: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Write one CSV file per ``file_name`` from ``header``, ``record_no`` and ``cells``.

    A row without cells represents a header-only file.
    """
    parts = _concat_lines_into_files(
        records.withColumn("line", format_row("cells")), records_per_part, "header"
    )
    body_with_header = F.concat(format_row("header"), F.lit("\n"), "body")
    write_files(parts.withColumn("body", body_with_header), folder)


def write_text_files(
    lines: DataFrame, folder: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Write one file per ``file_name`` from ``record_no`` and ``line``."""
    write_files(_concat_lines_into_files(lines, records_per_part), folder)


def write_files(files: DataFrame, folder: str) -> None:
    """Write each ``body`` to its ``file_name``, which must be a valid file name."""
    location = Location(files.sparkSession, folder).qualified()
    filesystem, root = resolve_arrow_path(location)
    filesystem.create_dir(root)
    written_files = files.select("file_name", "body").mapInArrow(
        partial(_store, location), "name string"
    )
    written_files.write.format("noop").mode("append").save()


def _concat_lines_into_files(
    lines: DataFrame, records_per_part: int, *per_file_cols: str
) -> DataFrame:
    part = F.floor(F.zeroifnull("record_no") / records_per_part).alias("part")
    numbered_line = F.struct("record_no", F.concat("line", F.lit("\n")).alias("line"))
    body = F.array_join(F.sort_array(F.collect_list(numbered_line))["line"], "")
    return (
        lines.groupBy("file_name", part)
        .agg(body.alias("body"), *(F.first(name).alias(name) for name in per_file_cols))
        .withColumn(
            "file_name",
            naming.part_name(naming.safe_file_name("file_name"), F.col("part")),
        )
    )


def _store(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(location)
    for batch in batches:
        for name, body in zip(batch["file_name"].to_pylist(), batch["body"]):
            temp_path = f"{root}/.{uuid.uuid4().hex}{naming.TEMP_SUFFIX}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body.as_buffer())
            filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"name": batch["file_name"]})
