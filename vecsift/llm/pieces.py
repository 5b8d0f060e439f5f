"""SentencePiece encoding that keeps every piece's place in the original text.

A text is first normalised through the model's compiled character map: at each
position the longest key that the text starts with is replaced, and every byte
of the result remembers where its source began.  Pieces are cut from the
normalised text, so their edges lead back to byte offsets of the original.
The sentencepiece library only merges pieces here; its own normaliser is off.

No piece reaches across the start of a run of spaces.  Texts that the character
map leaves alone are therefore cut there, and each distinct chunk of an Arrow
batch is merged once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from ..sources.tables import read_table
from .columns import whole_text
from .words import hash_ranges, ragged, space_chunks, text_blocks

SPACE = "▁"

DECODED = ["n_tokens", "ids_sha256", "decoded"]


class CharacterMap:
    """A compiled character map: a double-array trie of keys and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self._units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self._texts = compiled[4 + size :]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest key that ``data`` has at ``at``."""
        if not self._units:
            return None
        child = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node, found = child(self._units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self._units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= child(unit)
            if unit & 0x100:
                found = self._units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        return self._texts[found[0] : self._texts.index(b"\0", found[0])], found[1]


@dataclass(frozen=True)
class Normaliser:
    """How a model prepares a text before it is cut into pieces."""

    characters: CharacterMap
    add_prefix: bool
    collapse_spaces: bool
    mark_spaces: bool

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source offset."""
        data = text.encode()
        space = SPACE.encode() if self.mark_spaces else b" "
        out, sources = bytearray(), []
        at, after_space = 0, self.collapse_spaces
        started = False
        while at < len(data):
            width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
            replaced = self.characters.longest(data, at)
            piece, taken = replaced or (data[at : at + width], width)
            if after_space:
                piece = piece.lstrip(b" ")
            if piece or not self.collapse_spaces:
                if not started and self.add_prefix:
                    out += space
                    sources += [at] * len(space)
                started = True
            if piece:
                marked = piece.replace(b" ", space)
                out += marked
                sources += [at] * len(marked) if replaced or marked != piece else range(at, at + width)
                after_space = self.collapse_spaces and piece.endswith(b" ")
            at += taken
        end = at
        while self.collapse_spaces and out.endswith(space):
            end = sources[-len(space)]
            del out[-len(space) :], sources[-len(space) :]
        return out.decode(), np.array([*sources, end], np.int32)


class PieceEncoder:
    """Encodes texts with one model; made once per task from the model's bytes."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("the model must fall back to bytes and have no user-defined pieces")
        spec = proto.normalizer_spec
        self.normaliser = Normaliser(
            CharacterMap(spec.precompiled_charsmap), spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        )
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec.precompiled_charsmap = b""
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self._merger = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        # In a text that the map leaves alone, each space mark stands for one byte.
        self._plain_widths = self.widths - np.array([2 * p.piece.count(SPACE) for p in proto.pieces])
        n = self.normaliser
        # The short way cuts texts at space marks, so no piece may hold one behind another character.
        inner = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self._plain = not (n.characters or inner or n.collapse_spaces) and n.add_prefix and n.mark_spaces

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the byte offsets between them: piece ``i`` is ``text[b[i]:b[i+1]]``."""
        normal, sources = self.normaliser.apply(text)
        ids = np.array(self._merger.encode(normal), np.int32)
        return ids, sources[np.concatenate([[0], np.cumsum(self.widths[ids])]).astype(np.int64)]

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All rows at once: ids, their row bounds, piece edges, their row bounds."""
        raw = data.tobytes()
        if not self._plain or SPACE.encode() in raw:
            each = [self.encode(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
            return *_joined([ids for ids, _ in each], np.int32), *_joined([edges for _, edges in each], np.int32)
        starts, ends, rows = space_chunks(data, offsets)
        _, first, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        merged = self._merger.encode(
            [SPACE + raw[a:b].decode().replace(" ", SPACE) for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        )
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged)))])
        flat = np.fromiter(chain.from_iterable(merged), np.int32, int(bounds[-1]))
        ids, chunk_bounds = ragged(flat, bounds, which)
        id_bounds = chunk_bounds[rows]
        # A row's first mark has no source byte, so its edges lie one byte further left.
        passed = np.concatenate([[0], np.cumsum(self._plain_widths[ids])])
        filled = np.diff(offsets) > 0
        lengths = np.diff(id_bounds) + 1
        edge_bounds = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(int(edge_bounds[-1])) - np.repeat(np.arange(len(filled)), lengths)
        edges = passed[places] - np.repeat(passed[id_bounds[:-1]] + filled, lengths)
        return ids, id_bounds, np.maximum(edges, 0).astype(np.int32), edge_bounds


    def marked(self, ids: np.ndarray, bounds: np.ndarray, edges: np.ndarray, edge_bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same rows with begin and end marks, which cover no bytes."""
        around = lambda b: np.stack([b[:-1], b[1:]], axis=1).ravel()
        marks = np.tile([self.library.bos_id(), self.library.eos_id()], len(bounds) - 1)
        outer = around(edge_bounds) - np.tile([0, 1], len(bounds) - 1)
        grown = 2 * np.arange(len(bounds))
        return (
            np.insert(ids, around(bounds), marks), bounds + grown, np.insert(edges, around(edge_bounds), edges[outer]), edge_bounds + grown
        )


def _joined(parts: list[np.ndarray], kind: type) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, kind), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32)))


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", marks: bool = False, decode: bool = False) -> DataFrame:
    """``key, ids, edges`` for every row, from its whole text; with ``decode`` also what ``decode_pieces`` adds.

    ``ids`` holds the pieces, with ``marks`` between the begin and end ids; ``edges`` has one entry
    more: piece ``i`` covers bytes ``edges[i]`` to ``edges[i + 1]`` of the UTF-8 text.  A null
    text is read as empty and has no pieces.  Repeated rows each get their own row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    numbers = T.ArrayType(T.IntegerType())
    schema = docs.select(F.col(key).alias(key)).schema.add("ids", numbers).add("edges", numbers)
    names = [key, "ids", "edges"]
    if decode:
        schema = schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded", "string")
        names += DECODED

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(sent.value)
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                found = encoder.encode_block(data, offsets)
                ids, id_bounds, edges, edge_bounds = encoder.marked(*found) if marks else found
                columns = [batch.column(0)[first:end], _lists(ids, id_bounds), _lists(edges, edge_bounds)]
                columns += _decoded(encoder.library, ids, id_bounds) if decode else []
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(key).alias(key), whole_text(F.col(text)).alias("text")).mapInArrow(encode, schema)


def _decoded(library: sentencepiece.SentencePieceProcessor, ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """Number of ids, digest of the ids and decoded text of each row."""
    runs = [ids[a:b].astype("<u4") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return [
        pa.array([len(r) for r in runs], pa.int64()), pa.array([hashlib.sha256(r.tobytes()).hexdigest() for r in runs], pa.string()),
        pa.array([library.decode(r.tolist()) for r in runs], pa.string()),
    ]


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """All rows and columns, with ``n_tokens, ids_sha256, decoded`` from the list column ``ids``.

    ``ids_sha256`` covers the ids as little-endian 32-bit numbers.  A null list is read as empty.
    Existing columns with these names are replaced.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in encoded.columns if c not in DECODED]
    columns = encoded.select(*[F.col(f"`{c}`") for c in kept])
    schema = T.StructType(columns.schema.fields.copy()).add("n_tokens", "long").add("ids_sha256", "string").add("decoded", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=sent.value)
        for batch in batches:
            column = batch.column(kept.index(ids)).fill_null([])
            found = _decoded(library, column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*kept, *DECODED])

    return columns.mapInArrow(decode, schema)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and digests of the ids, the decoded text and the pieces' byte edges of every document."""
    return encode_texts(docs, model, marks=True, decode=True).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.array_join("edges", ","), 256).alias("edges_sha256"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document in ``documents``."""
    return encoded_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_model())
