"""A file format for token ids with random access to individual documents.

Each document is one Zstandard frame. Short documents compress poorly on their own, so all frames
share a dictionary trained on serialized id arrays. A corpus is a folder containing:

- ``dictionary.zstd``: the shared dictionary;
- ``shard-NNNNNN.tokens``: eight magic bytes and the dictionary's SHA-256, followed by the frames
  of a range of documents in ascending ``doc_id`` order;
- ``index``: a Parquet table with each document's ``doc_id``, ``shard``, byte ``offset`` and
  ``size``, ``n_tokens``, and ``start``, the total token count of all preceding documents;
- ``manifest.json``: the dictionary's hash and the id serialization format. It is written last, so
  a folder without it is incomplete.

The folder must be on a file system that PyArrow can also access, such as HDFS, S3 or a shared
mount.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.errors import InputError
from starsift.filesystem import Location, resolve_arrow_path, require_empty_folder
from starsift.llm.characters import iter_texts
from starsift.llm.id_ranges import with_id_range
from starsift.llm.running_totals import with_exclusive_running_total
from starsift.llm.sampling import sample_texts
from starsift.llm.shared import share
from starsift.llm.tokens import ID_BYTES, ID_TYPE, TokenEncoder
from starsift.operators.skew import ensure_min_parallelism, get_shuffle_partitions
from starsift.scratch import temporarily

MAGIC_BYTES = b"STOKENS1"

_ENTRY_COLUMNS = ["doc_id", "shard", "offset", "size", "n_tokens"]
_DOCUMENTS_PER_SHARD = 1_000_000
_SHORT_DOCUMENT_CHARS = 8192
_STRIPE_BYTES = 1 << 22


@dataclass(frozen=True)
class TokenCorpus:
    """A folder of token files."""

    folder: str
    dictionary: bytes
    stored_type: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenCorpus":
        """Open the corpus in ``folder``.

        Raises ``InputError`` if the manifest is missing or the dictionary checksum does not match.
        """
        folder = Location(spark, folder).qualified()
        manifest_file = Location(spark, f"{folder}/manifest.json")
        if not manifest_file.exists():
            raise InputError(f"{folder} holds no finished token corpus")
        manifest = json.loads(manifest_file.read_text())
        fs, path = resolve_arrow_path(f"{folder}/dictionary.zstd")
        with fs.open_input_file(path) as source:
            dictionary = source.read()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise InputError(
                f"The dictionary in {folder} is not the one its files were made with"
            )
        return cls(folder, dictionary, manifest["stored_type"])

    @property
    def header(self) -> bytes:
        return MAGIC_BYTES + hashlib.sha256(self.dictionary).digest()

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.tokens"

    def index(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` (little-endian uint32) for each index entry.

        Accepts the full index or any subset of it. Only the requested frames are decompressed.
        """

        def read_stripe(stripe: pa.Table) -> pa.Table:
            stripe = stripe.sort_by("offset")
            byte_ranges = stripe["offset"].to_pylist(), stripe["size"].to_pylist()
            ids = self.read_frames(stripe["shard"][0].as_py(), *byte_ranges)
            return stripe.select(["doc_id", "start"]).append_column(
                "ids", pa.array(ids)
            )

        stripes = entries.withColumn("stripe", F.floor(F.col("offset") / _STRIPE_BYTES))
        # Index rows are far smaller than their frames, so partitions must not be coalesced.
        repartitioned = stripes.repartition(
            get_shuffle_partitions(entries), "shard", "stripe"
        )
        return repartitioned.groupBy("shard", "stripe").applyInArrow(
            read_stripe, "doc_id long, start long, ids binary"
        )

    def read_frames(
        self, shard: int, offsets: list[int], sizes: list[int]
    ) -> list[bytes]:
        """Fetch the token ids of nearby documents in a shard with one range read, without Spark."""
        fs, path = resolve_arrow_path(self.shard_path(shard))
        start = min(offsets)
        end = max(map(sum, zip(offsets, sizes)))
        header = self.header
        with fs.open_input_file(path) as source:
            if source.read_at(len(header), 0) != header:
                raise InputError(
                    f"{path} was not written with this corpus's dictionary"
                )
            content = memoryview(source.read_at(end - start, start))
        codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        frames = (
            content[offset - start :][:size] for offset, size in zip(offsets, sizes)
        )
        return [
            _cast_token_ids(codec.decompress(frame), self.stored_type, ID_TYPE)
            for frame in frames
        ]


def write_token_files(
    documents: DataFrame,
    encoder: TokenEncoder,
    folder: str,
    shards: int | None = None,
    dictionary_bytes: int = 112_640,
    dictionary_documents: int = 2000,
    level: int = 3,
) -> TokenCorpus:
    """Tokenize all documents and write them to a new or empty ``folder``, sorted by ``doc_id``.

    The dictionary is trained on the short documents in a sample of at most
    ``dictionary_documents``, and only affects file size. Texts are tokenized and compressed
    map-side, so only frames are shuffled. The default is one shard per shuffle partition or per
    million documents, whichever gives more shards.

    A null or empty text is encoded as just the end id, and long texts are not truncated. Every row
    is written: null ids sort first, and rows with duplicate ids are ordered shortest first. Other
    columns are ignored. Empty input produces a corpus with an empty index.
    """
    spark = documents.sparkSession
    require_empty_folder(spark, folder)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    broadcast_encoder = share(spark, encoder)
    stored_type = "<u2" if encoder.highest_id < 1 << 16 else ID_TYPE
    samples = _collect_dictionary_samples(
        texts, broadcast_encoder, stored_type, dictionary_documents
    )
    corpus = TokenCorpus(
        Location(spark, folder).qualified(),
        _train_dictionary(samples, dictionary_bytes),
        stored_type,
    )

    fs, path = resolve_arrow_path(corpus.folder)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/dictionary.zstd", compression=None) as sink:
        sink.write(corpus.dictionary)

    shards = shards or max(
        get_shuffle_partitions(texts), texts.count() // _DOCUMENTS_PER_SHARD
    )
    written_entries = (
        ensure_min_parallelism(with_id_range(texts, "shard", shards))
        .select(
            "shard",
            "doc_id",
            _tokenize_and_compress(corpus, broadcast_encoder, level).alias("stored"),
        )
        .repartitionById(shards, "shard")
        .sortWithinPartitions("doc_id", "stored")
        .select("doc_id", "stored.*")
        .mapInArrow(
            lambda batches: _write_shard(corpus, batches),
            ", ".join(f"{name} long" for name in _ENTRY_COLUMNS),
        )
    )
    with temporarily(written_entries) as entries:
        index = with_exclusive_running_total(
            entries, "start", F.col("n_tokens"), ["shard", "offset"]
        )
        index.write.parquet(f"{corpus.folder}/index")

    manifest = {
        "dictionary_sha256": hashlib.sha256(corpus.dictionary).hexdigest(),
        "stored_type": stored_type,
        "end_id": encoder.end_id,
    }
    Location(spark, f"{corpus.folder}/manifest.json").publish_text(json.dumps(manifest))
    return corpus


def _tokenize_and_compress(
    corpus: TokenCorpus, encoder: Broadcast, level: int
) -> Column:
    @F.arrow_udf("n_tokens long, frame binary")
    def compress_batch(batch: pa.Array) -> pa.Array:
        dictionary = zstandard.ZstdCompressionDict(corpus.dictionary)
        token_counts = []
        frames = []
        codec = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True, write_dict_id=False
        )
        for ids in encoder.value.encode_each(iter_texts(batch)):
            token_counts.append(len(ids) // ID_BYTES)
            frames.append(
                codec.compress(_cast_token_ids(ids, ID_TYPE, corpus.stored_type))
            )
        return pa.StructArray.from_arrays([token_counts, frames], ["n_tokens", "frame"])

    return compress_batch("text")


def _write_shard(
    corpus: TokenCorpus, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's frames to a shard file and yield their index entries.

    Frames go to a temporary file that is renamed on completion. Task retries are idempotent.
    """
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    fs, path = resolve_arrow_path(corpus.shard_path(shard))
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        end = sink.write(corpus.header)
        for batch in chain([first_batch], batches):
            sizes = np.array(
                [sink.write(frame.as_buffer()) for frame in batch["frame"]]
            )
            offsets, end = end + np.cumsum(sizes) - sizes, end + sizes.sum()
            locations = np.full_like(sizes, shard), offsets, sizes
            yield pa.record_batch(
                [batch["doc_id"], *locations, batch["n_tokens"]], _ENTRY_COLUMNS
            )
    fs.move(temp_path, path)


def _collect_dictionary_samples(
    texts: DataFrame, encoder: Broadcast, stored_type: str, max_documents: int
) -> list[bytes]:
    @F.arrow_udf("binary")
    def encode_batch(batch: pa.Array) -> pa.Array:
        encoded = encoder.value.encode_each(iter_texts(batch))
        return pa.array(
            [_cast_token_ids(ids, ID_TYPE, stored_type) for ids in encoded], pa.binary()
        )

    text_if_short = F.when(F.length("text") <= _SHORT_DOCUMENT_CHARS, F.col("text"))
    short_texts = sample_texts(texts, max_documents, text_if_short)
    return sorted(
        short_texts.select(encode_batch("text")).toArrow().column(0).to_pylist()
    )


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return MAGIC_BYTES + b"".join(samples)[:size]


def _cast_token_ids(ids: bytes, source_type: str, target_type: str) -> bytes:
    return np.frombuffer(ids, source_type).astype(target_type).tobytes()
