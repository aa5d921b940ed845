"""SentencePiece encoding that knows where in the text every piece comes from.

A text is normalized through the model's compiled character map: at each place
the longest entry that fits is replaced, and each byte written remembers the
byte of the text it stands for.  Pieces are spans of the normalized text, and
that record projects them back to byte spans of the original.

The library only merges characters into pieces; it gets text that is already
normalized.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"  # stands for a space in pieces
BATCH_BYTES = 4 << 20

#: Fields of the model file: its pieces and its normalizer, and what these hold.
PIECE, NORMALIZER = 1, 3
PIECE_TEXT, PIECE_KIND, BYTE_KIND, USER_KIND = 1, 3, 6, 4
CHARACTER_MAP, DUMMY_PREFIX, TRIM_SPACES, ESCAPE_SPACES = 2, 3, 4, 5


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer's fields."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at:at + size]
        at += size


def _field(number: int, value: bytes | bool) -> bytes:
    """A field of under 128 bytes as it stands in a protocol buffer."""
    return bytes([number << 3 | 2, len(value)]) + value if isinstance(value, bytes) else bytes([number << 3, value])


def character_bytes(first: int) -> int:
    """Length in UTF-8 of the character that begins with this byte."""
    return 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


class CharacterMap:
    """A compiled character map: a double-array trie of texts, and what replaces each."""

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self._texts = compiled[4 + size:]

    def _step(self, node: int, byte: int) -> tuple[int, int | None] | None:
        """The node below ``node`` for ``byte``, and where the replacement of the text so far begins."""
        units = self._units
        unit = units[node]
        node ^= (unit >> 10) << ((unit & 0x200) >> 6) ^ byte
        unit = units[node]
        if unit & 0x800000FF != byte:
            return None
        end = node ^ (unit >> 10) << ((unit & 0x200) >> 6)
        return node, units[end] & 0x7FFFFFFF if unit & 0x100 else None

    def replace_at(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        node, found = 0, None
        for i in range(at, len(text) if self._units else at):
            step = self._step(node, text[i])
            if step is None:
                break
            node, start = step
            if start is not None:
                found = i + 1 - at, start
        if found is None:
            return None
        return found[0], self._texts[found[1]:self._texts.index(b"\0", found[1])]


class Encoder:
    """Piece ids of texts with the byte span of each piece."""

    def __init__(self, model: bytes) -> None:
        pieces, self._dummy_prefix, trims, escapes, compiled = [], True, True, True, b""
        for number, value in _fields(model):
            if number == PIECE:
                pieces.append({PIECE_KIND: 1} | dict(_fields(value)))
            elif number == NORMALIZER:
                spec = dict(_fields(value))
                compiled = spec.get(CHARACTER_MAP, b"")
                self._dummy_prefix, trims, escapes = (bool(spec.get(k, 1)) for k in (DUMMY_PREFIX, TRIM_SPACES, ESCAPE_SPACES))
        kinds = [p[PIECE_KIND] for p in pieces]
        if trims or not escapes or USER_KIND in kinds or BYTE_KIND not in kinds:
            raise ValueError("needs a model that keeps and marks spaces, has byte pieces and none of users")
        texts = [p[PIECE_TEXT] for p in pieces]
        is_byte = np.array([k == BYTE_KIND for k in kinds])
        self._is_part = is_byte & np.array([t >= b"<0x80>" for t in texts])  # bytes of longer characters
        self._sizes = np.where(is_byte, 1, [len(t) for t in texts])
        self._text_sizes = np.where(is_byte, 1, [len(t.replace(MARK.encode(), b" ")) for t in texts])
        self._map = CharacterMap(compiled) if compiled else None
        # The library gets text that is normalized already.
        as_it_is = b"".join([_field(1, b"identity"), _field(CHARACTER_MAP, b""), _field(DUMMY_PREFIX, False)])
        self._merge = SentencePieceProcessor(model_proto=model + _field(NORMALIZER, as_it_is)).encode

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalized text, and for each of its bytes, and its end, the byte of ``text`` it stands for."""
        mark = MARK.encode()
        if self._map:
            out, sizes, at = [], [], 0
            while at < len(text):
                size, new = self._map.replace_at(text, at) or (0, b"")
                if not size:  # one character as it is
                    size = character_bytes(text[at])
                    new = text[at:at + size]
                out.append(new.replace(b" ", mark))
                sizes += [len(out[-1]), *[0] * (size - 1)]
                at += size
            normal = b"".join(out)
        else:  # an empty map replaces nothing but spaces
            normal, sizes = text.replace(b" ", mark), np.where(np.frombuffer(text, np.uint8) == 32, len(mark), 1)
        source = np.append(np.repeat(np.arange(len(text), dtype=np.int32), sizes), np.int32(len(text)))
        if self._dummy_prefix and text:
            return mark + normal, np.append(np.zeros(len(mark), np.int32), source)
        return normal, source

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, starts, ends)`` of a text; an empty one has none."""
        if self._map or MARK in text:
            normal, source = self.normalize(text.encode())
            ids = self._merge(normal.decode(), return_type="numpy")
            starts, ends = self._measure(ids, self._sizes, normal)
            return ids.astype(np.int32), source[starts], source[ends]
        # Only spaces are written differently, so pieces can be measured on the text itself.
        begun = " " + text if self._dummy_prefix and text else text
        ids = self._merge(begun.replace(" ", MARK), return_type="numpy")
        starts, ends = self._measure(ids, self._text_sizes, begun)
        if len(begun) > len(text):
            starts, ends = np.maximum(starts - 1, 0), ends - 1
        return ids.astype(np.int32), starts.astype(np.int32), ends.astype(np.int32)

    def _measure(self, ids: np.ndarray, sizes: np.ndarray, text: str | bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece begins and ends; of a character in several byte pieces, the last one has its span."""
        ends = np.cumsum(sizes[ids])
        starts = ends - sizes[ids]
        parts = np.flatnonzero(self._is_part[ids])
        if len(parts):
            raw = text if isinstance(text, bytes) else text.encode()
            first = np.flatnonzero(np.frombuffer(raw + b" ", np.uint8) & 0xC0 != 0x80)
            at = np.searchsorted(first, starts[parts], side="right")
            ends[parts] = np.where(ends[parts] == first[at], first[at], first[at - 1])
            starts[parts] = first[at - 1]
        return starts, ends


_ENCODERS: dict[bytes, Encoder] = {}
_DECODERS: dict[bytes, SentencePieceProcessor] = {}


def _shared(made: dict, model: bytes, make):
    """One per process: reading a model takes longer than a small task."""
    if model not in made:
        made.clear()
        made[model] = make(model)
    return made[model]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _read(docs: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, starts, ends`` of every row: piece ids and the byte span of each piece.

    Ids equal the library's, without begin or end ids.  A space put before the
    text has an empty span, and of a character written in byte pieces the last
    one has its span.  NULL and empty texts have no pieces, rows that repeat
    stay apart, and other columns don't matter.
    """
    model = _read(docs, model_path)
    lists = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _shared(_ENCODERS, model.value, Encoder).encode
        for batch in batches:
            begin, held, found = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                found.append(encode(text.as_py()))
                held += 12 * len(found[-1][0])
                if held > BATCH_BYTES or i + 1 == len(batch):
                    columns = [pa.array(c, lists) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[begin:i + 1], *columns], names=["doc_id", "ids", "starts", "ends"])
                    begin, held, found = i + 1, 0, []

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")))
    return source.mapInArrow(run, "doc_id bigint, ids array<int>, starts array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the text of its piece ids as ``decoded`` instead of the ids; NULL ids give an empty text."""
    model = _read(encoded, model_path)
    others = [c for c in encoded.columns if c != ids_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _shared(_DECODERS, model.value, lambda m: SentencePieceProcessor(model_proto=m)).decode
        for batch in batches:
            texts = [decode(ids.values.tolist()) if ids.is_valid and len(ids.values) else "" for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=[*others, "decoded"])

    schema = "".join(f"`{name}` {kind}, " for name, kind in encoded.select(*others).dtypes) + "decoded string"
    return encoded.select(ids_col, *others).mapInArrow(run, schema)
