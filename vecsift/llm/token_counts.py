"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a text.
Dynamic programming over the positions keeps the best total score and the
number of pieces on that path, nothing else.  Ties follow the tokenizer: pieces
are tried by ascending start and only a strictly better score replaces an
earlier one, so the longest piece wins.  A character no single piece covers
costs the lowest score less ten and counts as its UTF-8 bytes.

No piece reaches across the start of a run of spaces, so texts are cut there and
each distinct chunk is counted once.  Scores add up in double precision from the
chunk's start.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import whole_text
from .words import hash_ranges, space_chunks, text_blocks

SPACE = "▁"
UNKNOWN_PENALTY = 10.0

# Chunk counts a task remembers from one block of text to the next.
REMEMBERED_CHUNKS = 500_000


class PieceCounter:
    """Counts the pieces of the best segmentation under ``{piece: score}``."""

    def __init__(self, scores: dict[str, float]):
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("a piece may hold space marks only at its start")
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        if scores:
            self._automaton.make_automaton()
        self._known = bool(scores)
        self._unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._seen: dict[int, int] = {}

    def count(self, marked: str) -> int:
        """Pieces of a text whose spaces are written as space marks."""
        n = len(marked)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        if self._known:
            for last, match in self._automaton.iter(marked):
                ends[last + 1].append(match)
        best, pieces = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            top = None
            single = False
            for length, score in ends[end]:  # longest first
                total = best[end - length] + score
                single = single or length == 1
                if top is None or total > top:
                    top, count = total, pieces[end - length] + 1
            if not single:
                total = best[end - 1] + self._unknown
                if top is None or total > top:
                    top, count = total, pieces[end - 1] + len(marked[end - 1].encode())
            best[end], pieces[end] = top, count
        return pieces[n]

    def count_block(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Counts of all rows of a block of text."""
        raw = data.tobytes()
        if SPACE.encode() in raw:
            return np.array(
                [self.count(SPACE + raw[a:b].decode().replace(" ", SPACE)) if b > a else 0 for a, b in zip(offsets[:-1], offsets[1:])]
            )
        starts, ends, rows = space_chunks(data, offsets)
        keys, first, which = np.unique(hash_ranges(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._seen) > REMEMBERED_CHUNKS:
            self._seen.clear()
        counts = np.empty(len(keys), np.int64)
        for k, (key, a, b) in enumerate(zip(keys.tolist(), starts[first].tolist(), ends[first].tolist())):
            known = self._seen.get(key)
            if known is None:
                known = self._seen[key] = self.count(SPACE + raw[a:b].decode().replace(" ", SPACE))
            counts[k] = known
        sums = np.concatenate([[0], np.cumsum(counts[which])])
        return sums[rows[1:]] - sums[rows[:-1]]


def read_scores(path: str | None = None) -> dict[str, float]:
    """Ordinary pieces of a SentencePiece model file and the scores stored with them.

    The default is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}


def count_tokens(docs: DataFrame, scores: dict[str, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens`` for every row, from its whole text.

    A null or empty text has no tokens.  With an empty vocabulary every UTF-8 byte
    counts.  Repeated rows each get their own row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(scores)
    schema = docs.select(F.col(key).alias(key)).schema.add("n_tokens", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(sent.value)
        for batch in batches:
            counts = [counter.count_block(data, offsets) for _, _, data, offsets in text_blocks(batch.column(1))]
            counts = np.concatenate([np.zeros(0, np.int64), *counts])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], [key, "n_tokens"])

    return docs.select(F.col(key).alias(key), whole_text(F.col(text)).alias("text")).mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token count of every document in ``documents``."""
    return count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_scores())
