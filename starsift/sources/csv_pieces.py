"""Read CSV files of any size as bounded chunks, each with the header and only complete records.

Quoted fields may contain newlines, so a task cannot find record boundaries from its split alone.
However, a line starts either inside or outside quotes. Each task scans its split under both
assumptions, and a window over these small per-split results resolves the actual quote state.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starsift.filesystem import resolve_arrow_path
from starsift.operators.skew import get_default_parallelism
from starsift.scratch import materialize

CHUNK_BYTES = 4 << 20

# Python returns a task's chunks in a single batch. Opening a file costs as much as reading 16 kB.
_CHUNKS_PER_TASK = 4
_FILE_OPEN_COST_BYTES = 1 << 14
_LOOK_AHEAD_BYTES = 1 << 14
_BYTE_ORDER_MARK = "﻿".encode()

# Same CSV dialect as functions.csv_text: a quote opens only at the start of a field.
_REST_OF_QUOTED_FIELD = rb'(?:[^"]++|"")*+"'
_QUOTES = rb'(?<![^,\n])"' + _REST_OF_QUOTED_FIELD + rb'|(?<=[^,\n])"'
_OUTSIDE_QUOTES = re.compile(rb'(?:[^"]++|' + _QUOTES + rb")*+")
_REST_OF_RECORD = rb'(?:[^"\n]++|' + _QUOTES + rb")*+(?:\n|\Z)"
_REST_OF_OPEN_RECORD = re.compile(_REST_OF_QUOTED_FIELD + _REST_OF_RECORD)
_FIRST_RECORD = re.compile(rb"(?:\r?\n)*+" + _REST_OF_RECORD)

# The offset of a split's first record and whether the split ends inside quotes, for each initial
# quote state (closed or open).
_SPLIT_SCAN_TYPE = pa.struct(
    {
        "first": pa.int64(),
        "first_if_open": pa.int64(),
        "open_if_closed": pa.bool_(),
        "open_if_open": pa.bool_(),
    }
)


def read_chunks(listing: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the listed files as chunks with ``file_name``, ``piece``, ``pieces`` and ``body``.

    ``listing`` has ``file_name``, ``path`` and ``size``. Paths that share a name are the ordered
    parts of one file. Chunks are numbered from 0, and an empty file has one chunk. ``body`` is read
    lazily, so filters on the file name are applied first.
    """
    split_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    (cost_bytes,) = listing.agg(
        F.zeroifnull(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES))
    ).first()
    num_partitions = max(
        get_default_parallelism(listing),
        cost_bytes // (_CHUNKS_PER_TASK * max(chunk_bytes, CHUNK_BYTES)),
    )

    @F.arrow_udf(from_arrow_type(_SPLIT_SCAN_TYPE))
    def scan_splits(paths: pa.Array, offsets: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(paths.to_pylist(), offsets.to_pylist(), sizes.to_pylist())
        return pa.array(
            [_scan_split(*row, chunk_bytes) for row in rows], _SPLIT_SCAN_TYPE
        )

    @F.arrow_udf("binary")
    def read_bodies(paths: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(paths.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array([_read_chunk(*row) for row in rows], pa.binary())

    splits = listing.withColumn("offset", F.explode(split_offsets)).repartition(
        num_partitions
    )
    scans = splits.withColumn("found", scan_splits("path", "offset", "size")).select(
        "*", "found.*"
    )
    body = F.make_valid_utf8(read_bodies("path", "start", "end").cast("string"))
    bounds = materialize(_resolve_chunk_bounds(scans)).repartition(num_partitions)
    return bounds.select("file_name", "piece", "pieces", body.alias("body"))


def _resolve_chunk_bounds(scans: DataFrame) -> DataFrame:
    """Propagate quote state through each file and start a chunk at each split's first record."""
    # A split either ends in a fixed state, or propagates its initial state, possibly toggled.
    resets_state = F.col("open_if_closed") == F.col("open_if_open")
    toggles_state = F.col("open_if_closed") & ~F.col("open_if_open")
    path_window = Window.partitionBy("file_name", "path").orderBy("offset")
    preceding = path_window.rowsBetween(Window.unboundedPreceding, -1)
    parity = F.col("flipped")
    last_reset = F.last(
        F.when(resets_state, F.col("open_if_open") != parity), True
    ).over(preceding)
    starts_open = F.coalesce(last_reset, F.lit(False)) != parity
    file_window = Window.partitionBy("file_name")
    return (
        scans.repartition("file_name")
        .withColumn("flipped", F.count_if(toggles_state).over(preceding) % 2 == 1)
        .withColumn(
            "start",
            F.when(starts_open, F.col("first_if_open")).otherwise(F.col("first")),
        )
        .where(F.isnotnull("start"))
        .select(
            "file_name",
            "path",
            "start",
            F.coalesce(F.lead("start").over(path_window), "size").alias("end"),
            (F.row_number().over(file_window.orderBy("path", "offset")) - 1).alias(
                "piece"
            ),
            F.count("*").over(file_window).alias("pieces"),
        )
    )


def _scan_split(path: str, offset: int, size: int, chunk_bytes: int) -> tuple:
    """Scan the lines that start in a split for the first record offset and the final quote state.

    The header is excluded from every split and always belongs to the first chunk.
    """
    if size <= chunk_bytes:
        return 0, 0, False, False
    with _open(path) as file:
        bounds = (offset, offset + chunk_bytes)
        header_end = len(_read_header(file))
        start, end = (
            max(_find_line_start(file, bound), header_end) for bound in bounds
        )
        lines = file.read_at(end - start, start)

    def ends_in_quotes(pos: int) -> bool:
        return _OUTSIDE_QUOTES.match(lines, pos).end() < len(lines)

    def to_file_offset(pos: int) -> int | None:
        return start + pos if pos < len(lines) else None

    first = to_file_offset(0) if offset else 0
    if match := _REST_OF_OPEN_RECORD.match(lines):
        return (
            first,
            to_file_offset(match.end()),
            ends_in_quotes(0),
            ends_in_quotes(match.end()),
        )
    return first, None, ends_in_quotes(0), True


def _read_chunk(path: str, start: int, end: int) -> bytes:
    with _open(path) as file:
        return (_read_header(file) if start else b"") + file.read_at(end - start, start)


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = resolve_arrow_path(path)
    return fs.open_input_file(fs_path)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for pos in range(offset - 1, file.size(), _LOOK_AHEAD_BYTES):
        if (newline_index := file.read_at(_LOOK_AHEAD_BYTES, pos).find(b"\n")) >= 0:
            return pos + newline_index + 1
    return file.size()


def _read_header(file: pa.NativeFile) -> bytes:
    """Read to the end of the first record. An unterminated record is truncated and left open."""
    for length in (_LOOK_AHEAD_BYTES, CHUNK_BYTES):
        head = file.read_at(length, 0)
        text = head.removeprefix(_BYTE_ORDER_MARK)
        if (record := _FIRST_RECORD.match(text)) and record.end() < len(text):
            return head[: len(head) - len(text) + record.end()]
    return head
