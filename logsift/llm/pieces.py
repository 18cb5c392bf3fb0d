"""Encoding with a SentencePiece model that keeps each piece's place in the original text, and decoding."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from logsift.llm.tables import read_table
from logsift.llm.worker_memory import kept_by_worker

SPACE = "▁"  # stands for a space inside pieces
BATCH_BYTES = 1 << 20
MOST_REMEMBERED = 3_000_000  # characters of the words whose pieces an encoder remembers, about
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class CharacterMap:
    """The compiled character map of a model: which texts to replace by what, the longest first.

    The map is a tree of bytes in an array of 32-bit cells, and after it the
    replacements, each ended by a zero byte. A cell holds its own byte (bits 0-7), whether a
    key ends there (bit 8) and how far its children are (from bit 10, in units of 256
    if bit 9 is set); the child of a key's end for the byte zero holds the place of
    its replacement.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.cells = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]
        plain = bytes(b for b in range(128) if not self._leads_to_ascii(b))
        self.plain = re.compile(b"(?:[" + re.escape(plain) + b"](?![\x80-\xff]))+") if self.cells else None

    def _children(self, node: int) -> int:
        cell = self.cells[node]
        return node ^ (cell >> 10) << ((cell & 512) >> 6)

    def _leads_to_ascii(self, first: int) -> bool:
        """Whether a key begins with this ASCII character and goes on, if at all, with another."""
        if not self.cells:
            return False
        node = self._children(0) ^ first
        if self.cells[node] & 0x800000FF != first:
            return False
        children = self._children(node)
        return bool(self.cells[node] & 256) or any(self.cells[children ^ b] & 0x800000FF == b for b in range(1, 128))

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest key that the text has at `at`, and its replacement; 0 if there is none."""
        found, node = (0, b""), self._children(0)
        for length, byte in enumerate(text[at : at + 64], 1):
            node ^= byte
            if not byte or self.cells[node] & 0x800000FF != byte:
                break
            ends, node = self.cells[node] & 256, self._children(node)
            if ends:
                place = self.cells[node] & 0x7FFFFFFF
                found = length, self.replacements[place : self.replacements.index(0, place)]
        return found

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The replaced text, and for each of its bytes the place in `text` that it came from."""
        if not self.cells:
            return np.frombuffer(text, np.uint8), np.arange(len(text))
        parts, sources, at = [], [], 0
        while at < len(text):
            if run := self.plain.match(text, at):
                end, part = run.end(), run.group()
                sources.append(np.arange(at, end))
            else:
                length, part = self.longest(text, at)
                end = at + length
                if not length:  # one character as it is
                    end = at + 1
                    while end < len(text) and text[end] & 0xC0 == 0x80:
                        end += 1
                    part = text[at:end]
                sources.append(np.arange(at, end) if not length else np.full(len(part), at))
            parts.append(part)
            at = end
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([*sources, np.empty(0, np.int64)])


class PieceEncoder:
    """Encodes as the library does, and tells where each piece came from.

    Pair merges never leave a word if no piece holds a space after another character.
    Then each word is encoded once and remembered.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds = ModelProto.SentencePiece
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("the model must spell unknown characters in bytes, mark spaces before words and have no user-defined pieces")
        self.rules, self.map = proto.normalizer_spec, CharacterMap(proto.normalizer_spec.precompiled_charsmap)
        self.sizes = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in proto.pieces])
        whole = ModelProto.FromString(model)
        whole.normalizer_spec.Clear()
        whole.normalizer_spec.name = "identity"
        for rule in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(whole.normalizer_spec, rule, False)
        self.processor = SentencePieceProcessor(model_proto=whole.SerializeToString())
        self.by_word = proto.trainer_spec.model_type == proto.trainer_spec.BPE and not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def normalise(self, text: bytes) -> tuple[str, np.ndarray]:
        """The text that pieces are cut from, and the place in `text` that each of its bytes, and its end, came from."""
        data, source = self.map.apply(text)
        first = 0
        if self.rules.remove_extra_whitespaces:
            kept = (data != 32) | np.append(False, data[:-1] != 32)
            data, source = data[kept], source[kept]
            if not len(data) and (not text or len(kept)):
                return "", np.array([0])
            first = source[0] if len(source) else 0
        if self.rules.add_dummy_prefix and text:
            data, source = np.append(np.uint8(32), data), np.append(first, source)
        if self.rules.escape_whitespaces:
            widths = np.where(data == 32, 3, 1)
            spaces = (np.cumsum(widths) - widths)[data == 32]
            data, source = np.repeat(data, widths), np.repeat(source, widths)
            for k, byte in enumerate(SPACE.encode()):
                data[spaces + k] = byte
        normal, source = data.tobytes().decode(), np.append(source, len(text))
        if self.rules.remove_extra_whitespaces:
            normal = normal.rstrip(SPACE if self.rules.escape_whitespaces else " ")
            source = source[: len(normal.encode()) + 1]
        return normal, source

    def _remember(self, words: set[str]) -> None:
        """Encode words in one go."""
        # One without a space can only begin a text, and spaces alone only end it.
        words = sorted(words, key=lambda w: (w[0] == SPACE) + (w[-1] == SPACE))
        text = "".join(words)
        ids = np.array(self.processor.encode(text), "<i4")
        ends = np.cumsum([len(w.encode()) for w in words])
        ends = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()
        data = ids.tobytes()
        self.known.update((word, data[lo:hi]) for word, lo, hi in zip(words, [0, *ends[:-1]], ends, strict=True))
        self.remembered += len(text)

    def pieces(self, normal: str) -> np.ndarray:
        """Piece ids of a text that `normalise` gave."""
        if not self.by_word:
            return np.array(self.processor.encode(normal), "<i4")
        if self.remembered > MOST_REMEMBERED:
            self.known.clear()
            self.remembered = 0
        words = _WORD.findall(normal)
        if new := set(words).difference(self.known):
            self._remember(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the bytes of `text` at which pieces begin, with the end of the last one."""
        normal, source = self.normalise(text)
        ids = self.pieces(normal)
        return ids, source[np.append(0, np.cumsum(self.sizes[ids]))]


@kept_by_worker
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(model)


@kept_by_worker
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).astype(np.int32)))


def encode_pieces(rows: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """`rows` with `ids` and `offsets` in place of the column `text`.

    The ids are those that the library gives, without begin and end. Piece k covers the
    bytes offsets[k] to offsets[k + 1] of the text in UTF-8, whatever the model
    replaced or left out before cutting; there is one more offset than ids. The
    space put before the first word covers no bytes, and where a replacement was cut
    into several pieces, the last of them covers the whole original. Null counts as
    empty. The other columns must not be called ids or offsets.
    """
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    others = [c for c in rows.columns if c != text]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            lo, size, found = 0, 0, []
            for k, value in enumerate(batch.column(len(others)), 1):
                data = (value.as_py() or "").encode()
                found.append(encoder.encode(data))
                size += len(data)
                if size >= BATCH_BYTES or k == len(batch):
                    columns = [c.slice(lo, k - lo) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*columns, *map(_lists, zip(*found, strict=True))], [*others, "ids", "offsets"])
                    lo, size, found = k, 0, []

    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([*rows.select(*others).schema, T.StructField("ids", numbers), T.StructField("offsets", numbers)])
    return rows.select(*others, text).mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """`rows` with `decoded`, the text that the library makes of the column `ids`; null counts as empty."""
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(T.StringType())
    def decode(column: pa.Array) -> pa.Array:
        processor = _processor(model.value)
        column = column.fill_null([])
        values, ends = column.values.to_numpy(), column.offsets.to_numpy()
        return pa.array([processor.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return rows.withColumn("decoded", decode(ids))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number and checksum of its pieces, checksum of the text decoded from them, and the bytes they cover."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file), file)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1)).cast("long").alias("n_bytes"),
    )
