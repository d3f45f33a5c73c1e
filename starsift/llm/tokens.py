"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token ids are passed between operators as binary values: little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
ID_BYTES = 4

# "İ" is excluded because its lowercase form ends in a combining dot, which is grouped with
# any punctuation that follows.
_LATIN_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ž]")
_PROBE_TEXT = "It's  a test,\n\nof 12 cafés.\nWe'll\tsee!  \n x.y (é) ΟΔΟΣ 東京 3rd, (a-b; c.d.e? "

# Bit flags for the characters that can follow a split: whitespace and punctuation.
_GAP, _MARK = 1, 2
_SEGMENT_START_FLAGS = bytes(
    _GAP * (byte in b" \n") | _MARK * (byte in b".,;:!?") for byte in range(256)
)

_BATCH_CHARS = 1 << 20
# Per-text memory overhead, expressed in characters.
_MIN_TEXT_WEIGHT = 16

# Cache limits per Python worker. An entry count alone does not bound memory, because entries are
# ten times larger in some writing systems.
_MAX_REMEMBERED_BYTES = 24 << 20
_MAX_REMEMBERED = 1_000_000
_MAX_CACHED_LENGTH = 32
_MIN_CHUNK_BYTES = 1 << 18
_CACHE_SCHEMA = pa.schema({"stretch": pa.string(), "ids": pa.binary()})
# Maximum cache entries to scan per requested segment. Scanning more costs more than it saves.
_CACHE_SCAN_RATIO = 64


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class TokenEncoder:
    """Encodes a text without special tokens and appends ``end_id``. Null is treated as empty.

    Most words in a corpus repeat, so texts are split into segments and each distinct segment is
    tokenized once. If splitting would change the ids, as with tokenizers that mark the start of a
    text, full texts are tokenized instead. Broadcast the encoder so that executors do not need the
    vocabulary file and each Python worker reuses its cache across tasks.
    """

    def __init__(self, vocabulary_path: str, end_id: int):
        self._definition = Path(vocabulary_path).read_text(encoding="utf-8")
        self._end = end_id.to_bytes(ID_BYTES, "little")
        self._known, self._prepared = None, {}
        self.end_id = end_id

        tokenizer = self._new_tokenizer()
        self.highest_id = max(end_id, *tokenizer.get_vocab().values())
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + " and ".join([*added_tokens, "end."])
        cache = _TokenIdCache(tokenizer)
        self.cuts_texts = cache.in_stretches([probe]) == [cache.ask(probe)]

    def encode(self, text: str | None) -> bytes:
        """Encode a single text. For many texts, ``encode_each`` is several times faster."""
        ids = self._prepared.get(text)
        return (self._ids_of([text])[text] if ids is None else ids) + self._end

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Yield ``encode(text)`` for each text in order, tokenizing in batches of about 1 MB."""
        for batch in _batch_texts(texts):
            self._prepared = self._ids_of(batch)
            pa.default_memory_pool().release_unused()
            yield from map(self.encode, batch)
            self._prepared = {}

    def __getstate__(self) -> dict:
        return vars(self) | {"_known": None, "_prepared": {}}

    def _ids_of(self, texts: list[str | None]) -> dict[str | None, bytes]:
        if self._known is None:
            self._known = _TokenIdCache(self._new_tokenizer())
        cache = self._known
        filled_texts = [text or "" for text in texts]
        ids = (
            cache.in_stretches(filled_texts)
            if self.cuts_texts
            else map(cache.ask, filled_texts)
        )
        return dict(zip(texts, ids))

    def _new_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _TokenIdCache:
    """Wraps a tokenizer and caches its most recent results for short segments in an Arrow table."""

    def __init__(self, tokenizer: Tokenizer):
        self._encode = tokenizer.encode
        self._ask_model = tokenizer.model.tokenize
        self._spelling = _build_translation_table(tokenizer)
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain_word = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch
        self._cuts_after = _build_split_table()
        self._answers = _CACHE_SCHEMA.empty_table()

    def __len__(self) -> int:
        return len(self._answers)

    def ask(self, stretch: str) -> bytes:
        if self._is_plain_word(stretch):
            ids = [
                token.id for token in self._ask_model(stretch.translate(self._spelling))
            ]
        else:
            ids = self._encode(stretch, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def in_stretches(self, texts: list[str]) -> list[bytes]:
        """Encode each text by segment. Only cache misses are converted to Python objects."""
        segments, first_segment_indices = self._cut(texts)
        ids = self._look_up(segments.dictionary).take(segments.indices)
        _, offsets, content = ids.buffers()
        text_offsets = np.frombuffer(offsets, np.int64)[first_segment_indices]
        return _slice_by_offsets(pa.large_binary(), content, text_offsets).to_pylist()

    def _cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into dictionary-encoded segments.

        Also returns the index of each text's first segment, followed by the total segment count.
        """
        content = b"".join(map(str.encode, texts))
        text_offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
        start_flags = np.frombuffer(
            content.translate(_SEGMENT_START_FLAGS) + b"\0", np.uint8
        )
        preceding_byte_pairs = np.ndarray(
            len(start_flags), ">u2", b"  " + content, strides=1
        )
        is_split = (self._cuts_after[preceding_byte_pairs] & start_flags) > 0
        is_split[text_offsets] = True
        split_offsets = np.flatnonzero(is_split)
        segments = _slice_by_offsets(
            pa.large_string(), pa.py_buffer(content), split_offsets
        )
        return segments.dictionary_encode(), np.searchsorted(
            split_offsets, text_offsets
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``segments``, tokenizing any cache misses."""
        recent = self._answers[: _CACHE_SCAN_RATIO * len(segments)]
        hits = recent.filter(pc.is_in(recent["stretch"], segments.cast(pa.string())))
        misses = self._ask_all(
            segments.filter(pc.invert(pc.is_in(segments, hits["stretch"])))
        )
        cacheable = misses.filter(
            pc.less_equal(pc.utf8_length(misses["stretch"]), _MAX_CACHED_LENGTH)
        )
        self._remember(cacheable.cast(_CACHE_SCHEMA))
        combined = pa.concat_tables([hits.cast(misses.schema), misses])
        return (
            combined["ids"]
            .take(pc.index_in(segments, combined["stretch"]))
            .combine_chunks()
        )

    def _ask_all(self, segments: pa.Array) -> pa.Table:
        ids = list(map(self.ask, segments.to_numpy(zero_copy_only=False)))
        return pa.table({"stretch": segments, "ids": pa.array(ids, pa.large_binary())})

    def _remember(self, new_entries: pa.Table) -> None:
        chunks = [*new_entries.to_batches(), *self._answers.to_batches()]
        if len(chunks) > 1 and chunks[1].nbytes < _MIN_CHUNK_BYTES:
            chunks[:2] = [pa.concat_batches(chunks[:2])]
        within_limit = (
            np.cumsum([chunk.nbytes for chunk in chunks]) <= _MAX_REMEMBERED_BYTES
        )
        self._answers = pa.Table.from_batches(
            compress(chunks, within_limit), _CACHE_SCHEMA
        )[:_MAX_REMEMBERED]


def _batch_texts(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += max(len(text or ""), _MIN_TEXT_WEIGHT)
        if n_chars >= _BATCH_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _slice_by_offsets(
    kind: pa.DataType, content: pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Return zero-copy slices of ``content`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), content]
    )


def _build_split_table() -> np.ndarray:
    """Map each pair of UTF-8 bytes to the flags of characters that start a new segment after it.

    Word-splitting tokenizers always split before whitespace that follows other text, and between a
    Latin letter and a punctuation mark. A character whose last two bytes match a whitespace
    character is treated as whitespace, which at worst skips a split.
    """
    table = np.full((256, 256), _GAP, np.uint8)
    characters = "".join(map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
    letters = _LATIN_LETTER.findall(characters)
    whitespace = filter(str.isspace, characters)
    for character_class, flags in ((letters, _GAP | _MARK), (whitespace, 0)):
        for character in character_class:
            table[..., *character.encode()[-2:]] = flags
    return table.ravel()


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and Latin letters to their normalized, pre-tokenized form.

    Letters that split a word are excluded. The table lets plain words skip normalization and
    pre-tokenization, which account for three quarters of their encoding cost.
    """
    has_normalizer = tokenizer.normalizer is not None

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if has_normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.pre_tokenizer is None
        or any(map(str.isalpha, added_tokens))
        or len(pre_tokenize(" a")) != 1
    ):
        return {}
    table = {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}
    for letter in filter(str.isalpha, map(chr, range(ord("A"), ord("ž") + 1))):
        translated = "".join(pre_tokenize(letter))
        if pre_tokenize(f"a{letter}a") == [f"a{translated}a"]:
            table[ord(letter)] = translated
    return table
