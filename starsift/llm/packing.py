"""Pack tokenized documents into training sequences with little padding and few splits."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.bin_slack import generate_packing_patterns
from starsift.llm.characters import iter_texts
from starsift.llm.memory import release_unused, small_batches
from starsift.llm.shared import share
from starsift.llm.tokens import ID_BYTES, TokenEncoder
from starsift.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "padding": pa.int64(),
    }
)
_WINDOWS_PER_BATCH = 64
# A sequence id has the partition id in its high bits and a per-task counter in this many low bits.
_COUNTER_BITS = 32
# Memory overhead of a piece's metadata, measured in token ids.
_MIN_PIECE_WEIGHT = 64


class _Piece(NamedTuple):
    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return self._replace(start=self.start + start, ids=ids)


_Window = list[_Piece]


def pack_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 4096,
    max_padding: int = 32,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize documents and pack each token into one sequence of at most ``capacity`` tokens.

    Documents are split at multiples of ``capacity``. Each task buffers pieces into pools of
    ``pool_tokens`` tokens and packs them by minimum bin slack, which avoids shuffling the corpus.
    Pieces are split further only when the best packing leaves more than ``max_padding`` unused.
    Each pool leaves at most one underfilled sequence; these are regrouped and repacked once.

    Returns one row per piece: ``doc_id``, ``row_id``, ``doc_tokens``, ``start`` (in the document),
    ``ids`` (little-endian unsigned 32-bit), ``length``, ``sequence_id`` (unique, not consecutive),
    ``offset`` (in the sequence, contiguous from 0) and the sequence's ``padding``.

    Null or empty text yields only the end token. Rows with a null or duplicate ``doc_id`` are also
    packed; ``row_id`` distinguishes duplicates. Pieces of equal length are used in input order.
    Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "The capacity must be positive and the padding cannot be negative"
        )
    broadcast_encoder = share(documents.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        for pool in _group_into_pools(
            _tokenize_into_pieces(batches, broadcast_encoder.value, capacity),
            pool_tokens,
        ):
            yield from _to_record_batches(
                _pack_pool(pool, capacity, max_padding), sequence_ids, capacity
            )
            pool.clear()
            release_unused()

    def repack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pool = [_Piece(**row) for row in table.select(_Piece._fields).to_pylist()]
        # Repacking produces fuller sequences, so there are enough existing ids to reuse.
        sequence_ids = iter(table["sequence_id"].unique().to_pylist())
        batches = _to_record_batches(
            _pack_pool(pool, capacity, max_padding), sequence_ids, capacity
        )
        return pa.Table.from_batches(batches, _PIECE_SCHEMA)

    schema = from_arrow_schema(_PIECE_SCHEMA)
    row_id = F.monotonically_increasing_id().alias("row_id")
    texts = documents.select(F.col("doc_id").cast("long"), row_id, "text")
    with small_batches(documents.sparkSession):
        packed = materialize(texts.mapInArrow(pack_partition, schema))

    underfilled = packed.where(F.col("padding") > max_padding)
    n_pools = (
        underfilled.agg(F.zeroifnull(F.sum("length"))).first()[0] // pool_tokens + 1
    )
    pool_id = F.pmod(F.xxhash64("sequence_id"), F.lit(n_pools))
    repacked = (
        underfilled.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(repack_group, schema)
    )
    return packed.where(F.col("padding") <= max_padding).unionByName(repacked)


def build_padded_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with padded ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id", "padding").agg(
        sorted_pieces.alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_hex = F.lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    return sequences.select(
        "sequence_id",
        F.concat(
            token_ids, F.unhex(F.repeat(pad_hex, F.col("padding").cast("int")))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: TokenEncoder, capacity: int
) -> Iterator[_Piece]:
    for batch in batches:
        encoded = encoder.encode_each(iter_texts(batch["text"]))
        for ids, doc_id, row_id in zip(
            encoded, batch["doc_id"].tolist(), batch["row_id"].tolist()
        ):
            doc = _Piece(doc_id, row_id, len(ids) // ID_BYTES, 0, ids)
            yield from (
                doc.part(start, start + capacity)
                for start in range(0, doc.length, capacity)
            )


def _group_into_pools(
    pieces: Iterable[_Piece], pool_tokens: int
) -> Iterator[list[_Piece]]:
    pool, n_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        n_tokens += max(piece.length, _MIN_PIECE_WEIGHT)
        if n_tokens >= pool_tokens:
            yield pool
            pool, n_tokens = [], 0
    yield pool


def _pack_pool(
    pool: list[_Piece], capacity: int, max_padding: int
) -> Iterator[_Window]:
    pieces_by_length = defaultdict(deque)
    for piece in pool:
        pieces_by_length[piece.length].append(piece)
    length_counts = {length: len(pieces) for length, pieces in pieces_by_length.items()}

    underfilled = []
    for pattern, repeats in generate_packing_patterns(length_counts, capacity):
        lengths = sorted(pattern.elements(), reverse=True)
        windows = (
            [pieces_by_length[length].popleft() for length in lengths]
            for _ in range(repeats)
        )
        if capacity - sum(lengths) <= max_padding:
            yield from windows
        else:
            underfilled.extend(windows)
    yield from _compact_windows(underfilled, capacity)


def _compact_windows(windows: list[_Window], capacity: int) -> Iterator[_Window]:
    """Fill the fullest windows from the emptiest, splitting at most one piece per filled window."""
    queue = deque(sorted(windows, key=_count_window_tokens, reverse=True))
    while queue:
        window = queue.popleft()
        remaining = capacity - _count_window_tokens(window)
        while remaining and queue:
            piece = queue[-1].pop()
            if piece.length > remaining:
                queue[-1].append(piece.part(remaining, piece.length))
            elif not queue[-1]:
                queue.pop()
            window.append(piece.part(0, remaining))
            remaining -= window[-1].length
        yield window


def _count_window_tokens(window: _Window) -> int:
    return sum(piece.length for piece in window)


def _to_record_batches(
    windows: Iterable[_Window], sequence_ids: Iterator[int], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batched(windows, _WINDOWS_PER_BATCH):
        rows = []
        for window in batch:
            sequence_id = next(sequence_ids)
            offset = 0
            padding = capacity - _count_window_tokens(window)
            for piece in window:
                rows.append((*piece, piece.length, sequence_id, offset, padding))
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
