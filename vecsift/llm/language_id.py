"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of fixed width, once forwards and once
backwards, and gives every byte a probability for each language.  A document's
probabilities are the mean over its bytes, so a passage in another language
moves the result only by its length.  Training is plain NumPy: backpropagation
through time with Adam, on a bounded sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .words import text_blocks

WINDOW = 64

# Windows that run side by side; with WINDOW it bounds the memory of a task.
LANES = 4096

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the weights of both directions.

    ``codes`` maps a byte to its gate inputs, ``state`` the last state to the
    gates, ``out`` a state to language scores.  Gates stand in the order update,
    reset, candidate; arrays hold one column per window.
    """

    languages: tuple[str, ...]
    forward: Weights
    backward: Weights
    bias: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _run(w: Weights, steps: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """Hidden states after each step; ``steps`` is (time, lanes). ``keep`` collects what training needs."""
    size = w["state"].shape[1]
    h = np.zeros((size, steps.shape[1]), np.float32)
    for x in steps:
        inputs = np.take(w["codes"], x, axis=1, mode="clip")
        gates = _sigmoid(inputs[: 2 * size] + w["state"][: 2 * size] @ h)
        update, reset = gates[:size], gates[size:]
        recalled = w["state"][2 * size :] @ h
        candidate = np.tanh(inputs[2 * size :] + reset * recalled)
        last, h = h, candidate + update * (h - candidate)
        if keep is not None:
            keep.append((x, last, update, reset, recalled, candidate))
        yield h


def _scores(model: LanguageModel, steps: np.ndarray) -> np.ndarray:
    """Language scores (time, languages, lanes) before normalisation."""
    scores = np.empty((len(steps), len(model.languages), steps.shape[1]), np.float32)
    for t, h in enumerate(_run(model.forward, steps)):
        scores[t] = model.forward["out"] @ h + model.bias[:, None]
    for t, h in enumerate(_run(model.backward, steps[::-1])):
        scores[len(steps) - 1 - t] += model.backward["out"] @ h
    return scores


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all rows: bytes (windows, WINDOW) padded with 0, filled lengths, rows."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[rows] + within * WINDOW
    lengths = np.minimum(WINDOW, offsets[rows + 1] - starts)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    filled = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    return np.where(np.arange(WINDOW) < lengths[:, None], filled, 0), lengths, rows


def document_probabilities(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities of the bytes of each row; zeros for an empty one."""
    filled, lengths, rows = windows(data, offsets)
    totals = np.zeros((len(offsets) - 1, len(model.languages)))
    for first in range(0, len(rows), LANES):
        part = slice(first, first + LANES)
        steps = np.ascontiguousarray(filled[part].T)
        probabilities = _softmax(_scores(model, steps))
        probabilities *= (np.arange(WINDOW)[:, None] < lengths[part])[:, None, :]
        np.add.at(totals, rows[part], probabilities.sum(axis=0).T)
    return totals / np.maximum(np.diff(offsets), 1)[:, None]


def position_labels(model: LanguageModel, text: str) -> list[str]:
    """The likeliest language at every byte of one text."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return []
    filled, lengths, _ = windows(data, np.array([0, len(data)]))
    best = _scores(model, np.ascontiguousarray(filled.T)).argmax(axis=1).T
    return [model.languages[k] for k in np.concatenate([row[:n] for row, n in zip(best, lengths)])]


def _backward_through_time(w: Weights, kept: list, into: np.ndarray, grads: Weights) -> None:
    """Add one direction's gradients; ``into`` (time, size, lanes) is the loss gradient of its states."""
    size = w["state"].shape[1]
    flowing = np.zeros_like(into[0])
    for t in range(len(kept) - 1, -1, -1):
        x, last, update, reset, recalled, candidate = kept[t]
        dh = into[t] + flowing
        d_candidate = dh * (1 - update) * (1 - candidate**2)
        d_gates = np.concatenate([dh * (last - candidate) * update * (1 - update), d_candidate * recalled * reset * (1 - reset)])
        d_recalled = d_candidate * reset
        flowing = dh * update + w["state"][: 2 * size].T @ d_gates + w["state"][2 * size :].T @ d_recalled
        grads["state"] += np.concatenate([d_gates, d_recalled]) @ last.T
        inputs = np.concatenate([d_gates, d_candidate])
        one_hot = np.zeros((len(x), 256), np.float32)
        one_hot[np.arange(len(x)), x] = 1
        grads["codes"] += inputs @ one_hot


def train(
    texts: list[bytes], labels: list[str], size: int = 8, steps: int = 280, batch: int = 256, rate: float = 0.02, seed: int = 7
) -> LanguageModel:
    """Fit the network on labelled windows of at most WINDOW bytes each."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), {}, {}, np.zeros(0, np.float32))
    random = np.random.default_rng(seed)
    fresh = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    parts = {
        side: {"codes": fresh(3 * size, 256), "state": fresh(3 * size, size), "out": fresh(len(languages), size)}
        for side in ("forward", "backward")
    }
    model = LanguageModel(languages, parts["forward"], parts["backward"], np.zeros(len(languages), np.float32))
    filled = np.zeros((len(texts), WINDOW), np.uint8)
    lengths = np.array([min(len(t), WINDOW) for t in texts])
    for row, text in zip(filled, texts):
        row[: min(len(text), WINDOW)] = np.frombuffer(text[:WINDOW], np.uint8)
    wanted = np.searchsorted(languages, labels)
    moments: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    # A small sample is passed over more often, so that the number of steps stays.
    epochs = -(-steps // -(-len(texts) // batch))
    step, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for first in range(0, len(order), batch):
            rows = order[first : first + batch]
            codes = np.ascontiguousarray(filled[rows].T)
            kept: dict[str, list] = {"forward": [], "backward": []}
            states = {
                "forward": np.stack(list(_run(model.forward, codes, kept["forward"]))),
                "backward": np.stack(list(_run(model.backward, codes[::-1], kept["backward"]))),
            }
            scores = (
                model.forward["out"] @ states["forward"]
                + (model.backward["out"] @ states["backward"])[::-1]
                + model.bias[:, None]
            )
            error = _softmax(scores)
            error[:, wanted[rows], np.arange(len(rows))] -= 1
            error *= (np.arange(WINDOW)[:, None] < lengths[rows])[:, None, :] / max(1, lengths[rows].sum())
            pairs = [(model.bias, error.sum(axis=(0, 2)))]
            for side, own in (("forward", error), ("backward", error[::-1])):
                w = parts[side]
                grads = {k: np.zeros_like(v) for k, v in w.items()}
                grads["out"] += np.einsum("tlb,thb->lh", own, states[side])
                _backward_through_time(w, kept[side], w["out"].T @ own, grads)
                pairs += [(w[k], grads[k]) for k in w]
            step += 1
            scale = min(1.0, 1.0 / max(1e-9, float(np.sqrt(sum(float((g**2).sum()) for _, g in pairs)))))
            for k, (weight, gradient) in enumerate(pairs):
                gradient = gradient * scale
                mean, square = moments.get(k, (np.zeros_like(weight), np.zeros_like(weight)))
                mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
                moments[k] = mean, square
                now = rate * (1 - 0.9 * step / total)
                weight -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return model


def sample_windows(docs: DataFrame, text: str, lang: str, order: str, per_language: int) -> tuple[list[bytes], list[str]]:
    """At most about ``per_language`` windows of each language, spread evenly over its documents.

    Documents are drawn by the hash of ``order`` and their text, each gives one window from a
    place drawn the same way, so the sample is the same on every run and does not
    grow with the table.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r["l"]: r["n"] for r in labelled.groupBy(F.col(lang).alias("l")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return [], []
    scale = 1 << 30
    shares = F.create_map(*[F.lit(x) for l, n in counts.items() for x in (l, min(scale, per_language * scale // n))])
    draw = F.xxhash64(F.col(order), F.col(text), F.lit("window"))
    place = F.pmod(F.shiftright(draw, 31), F.greatest(F.length(text) - WINDOW // 2, F.lit(1))).cast("int") + 1
    rows = (
        labelled.where(F.pmod(draw, F.lit(scale)) < F.element_at(shares, F.col(lang)))
        .select(F.col(lang).alias("l"), F.substring(F.col(text), place, F.lit(WINDOW)).alias("t"))
        .limit(2 * per_language * len(counts))
        .collect()
    )
    rows = sorted(rows)
    return [r["t"].encode()[:WINDOW] for r in rows], [r["l"] for r in rows]


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score`` for every row, from its whole text.

    A null text or one without a letter gets ``und`` and score 0, as does every
    text when the model knows no language.  Equal probabilities go to the first
    language by name.  Repeated rows each get their own row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(F.col(key).alias(key)).schema.add("lang_pred", "string").add("score", "double")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        names = np.array([*known.languages, "und"])
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            has_letter = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            if known.languages:
                for first, end, data, offsets in text_blocks(batch.column(1)):
                    means = document_probabilities(known, data, offsets)
                    own = has_letter[first:end]
                    best[first:end] = np.where(own, means.argmax(axis=1), len(names) - 1)
                    score[first:end] = np.where(own, means.max(axis=1).clip(0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best].tolist(), pa.string()), pa.array(score)], [key, "lang_pred", "score"]
            )

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col(key).alias(key), F.col(text).alias("text"), has_letter.alias("has_letter")).mapInArrow(label, schema)


def document_languages(spark: SparkSession, tables_dir: str, per_language: int = 3000) -> DataFrame:
    """Language of every document in ``documents``, learned from three quarters of them.

    Documents whose ``crc32(doc_id) mod 4`` is 2 are held out of training.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(*sample_windows(docs.where(~held_out), "text", "lang", "doc_id", per_language))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
