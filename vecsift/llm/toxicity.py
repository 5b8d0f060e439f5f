"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms, hashed into a fixed number of slots.  Each
slot has a weight and a short factor vector; the score adds the weights and the
dot products of all pairs of factors, so two terms that are harmless alone can
count together.  The pair sum is computed from running totals, linear in the
number of terms.  Training is plain NumPy (logistic loss, Adagrad) on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .columns import whole_text
from .words import NOT_ALPHANUMERIC, distinct_per_row, hash_words, text_blocks

SLOT_BITS = 18

# A slot is learned if its link with the label is this strong (log-likelihood ratio; 20 is a chance
# of about one in 100,000) or if it is common enough to matter in a pair. Rarer slots may still tell in pairs. They
# are learned too if they are in so many toxic documents that the model misses that a pair could explain them:
# this link is one that chance hardly gives to any of a hundred million pairs. Others keep weight 0.
MIN_EVIDENCE = 20.0
COMMON_SHARE = 0.05
PAIR_EVIDENCE = 45.0


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of sorted distinct slots."""
        known = self.weights[slots] != 0
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[known]
        linear, sums, squares = _row_sums(self, slots[known], rows, len(bounds) - 1)
        return _logistic(self.bias + linear + ((sums**2).sum(axis=1) - squares) / 2)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _row_sums(model: FactorizationMachine, slots: np.ndarray, rows: np.ndarray, n: int):
    factors = model.factors[slots]
    sums = np.stack([np.bincount(rows, column, n) for column in factors.T], axis=1)
    return np.bincount(rows, model.weights[slots], n), sums, np.bincount(rows, (factors**2).sum(axis=1), n)


def term_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct slots of each row's terms, and the row bounds."""
    hashes, bounds = hash_words(data, offsets, NOT_ALPHANUMERIC)
    return distinct_per_row((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), bounds)


def _evidence(documents: np.ndarray, toxic: np.ndarray, n: int, n_toxic: float) -> np.ndarray:
    """Log-likelihood ratio of the link between the label and being among ``documents``, of which ``toxic`` have label 1.

    Negative links, those of fewer toxic documents than usual, count as well.
    """
    share = n_toxic / n

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    documents, toxic = documents.astype(float), toxic.astype(float)
    evidence = np.zeros(len(documents))
    for total, hits in ((documents, toxic), (n - documents, n_toxic - toxic)):
        evidence += 2 * (part(hits, total * share) + part(total - hits, total * (1 - share)))
    return evidence


def _holders(documents: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """How many of the chosen documents hold each slot."""
    seen = np.zeros(1 << SLOT_BITS)
    for row in np.flatnonzero(chosen):
        seen[documents[row]] += 1
    return seen


def train(texts: list[str], labels: list[int], **options) -> FactorizationMachine:
    """Fit on whole texts with labels 0 and 1; without both labels the score is their share."""
    blocks = [term_slots(data, offsets) for _, _, data, offsets in text_blocks(pa.array(texts, pa.string()))]
    return fit([slots[a:b] for slots, bounds in blocks for a, b in zip(bounds[:-1], bounds[1:])], labels, **options)


def fit(documents: list[np.ndarray], labels: list[int], **options) -> FactorizationMachine:
    """Fit on each document's sorted distinct slots."""
    wanted = np.array(labels, np.float64)
    share = float(np.clip(wanted.mean(), 1e-3, 1 - 1e-3)) if len(wanted) else 0.001
    if len(set(labels)) < 2:
        return FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(1 << SLOT_BITS), np.zeros((1 << SLOT_BITS, 1)))
    evidence = lambda seen, toxic: _evidence(seen, toxic, len(wanted), wanted.sum())
    seen, toxic = _holders(documents, wanted >= 0), _holders(documents, wanted == 1)
    usual = (seen > 0) & ((evidence(seen, toxic) >= MIN_EVIDENCE) | (seen >= COMMON_SHARE * len(wanted)))
    model = _descend(documents, wanted, usual, **options)
    scores = np.array([model.scores(own, np.array([0, len(own)]))[0] for own in documents])
    missed = _holders(documents, (wanted == 1) & (scores < 0.5))
    paired = ~usual & (evidence(missed, missed) >= PAIR_EVIDENCE)
    return _descend(documents, wanted, usual | paired, **options) if paired.any() else model


def _descend(
    documents: list[np.ndarray], wanted: np.ndarray, usual: np.ndarray, size: int = 8, steps: int = 600, batch: int = 256,
    rate: float = 0.4, decay: float = 1e-5, seed: int = 11,
) -> FactorizationMachine:
    """Learn the slots ``usual`` by gradient descent."""
    share = float(np.clip(wanted.mean(), 1e-3, 1 - 1e-3))
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(1 << SLOT_BITS), np.zeros((1 << SLOT_BITS, size)))
    random = np.random.default_rng(seed)
    documents = [own[usual[own]] for own in documents]
    bounds = np.concatenate([[0], np.cumsum([len(own) for own in documents])])
    slots = np.concatenate(documents)
    model.factors[usual] = random.normal(0, 0.01, (int(usual.sum()), size))
    bias, seen_weights, seen_factors, seen_bias = model.bias, np.full(1 << SLOT_BITS, 1e-3), np.full((1 << SLOT_BITS, size), 1e-3), 1e-3
    for _ in range(-(-steps * batch // len(documents))):
        order = random.permutation(len(documents))
        for first in range(0, len(order), batch):
            chosen = order[first : first + batch]
            counts = bounds[chosen + 1] - bounds[chosen]
            own_rows = np.repeat(np.arange(len(chosen)), counts)
            places = np.arange(len(own_rows)) + np.repeat(bounds[chosen] - (np.cumsum(counts) - counts), counts)
            own = slots[places]
            linear, sums, squares = _row_sums(model, own, own_rows, len(chosen))
            error = (_logistic(bias + linear + ((sums**2).sum(axis=1) - squares) / 2) - wanted[chosen]) / len(chosen)
            touched, where = np.unique(own, return_inverse=True)
            pull = error[own_rows]
            gradient = np.bincount(where, pull, len(touched)) + decay * model.weights[touched]
            pair = (sums[own_rows] - model.factors[own]) * pull[:, None]
            factor_gradient = np.stack([np.bincount(where, c, len(touched)) for c in pair.T], axis=1) + decay * model.factors[touched]
            seen_weights[touched] += gradient**2
            seen_factors[touched] += factor_gradient**2
            seen_bias += error.sum() ** 2
            model.weights[touched] -= rate * gradient / np.sqrt(seen_weights[touched])
            model.factors[touched] -= 0.2 * rate * factor_gradient / np.sqrt(seen_factors[touched])
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    return FactorizationMachine(float(bias), model.weights.astype(np.float32), model.factors.astype(np.float32))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int) -> tuple[list[np.ndarray], list[int]]:
    """The slots of at most about ``per_label`` whole documents of each label, drawn by the hash of their key.

    Texts become slots where they lie; only these are collected.  Rows without a key, text or label are passed over; a key labelled both ways
    counts as toxic.
    """
    marks = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("k")).agg(F.max(label).cast("int").alias("y"))
    counts = {r["y"]: r["n"] for r in marks.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("k"), F.lit("label")), F.lit(scale))
    limits = [min(scale, per_label * scale // max(1, counts.get(y, 0))) for y in (0, 1)]
    # Bounded by 2 * per_label rows on average.
    drawn = F.broadcast(marks.where(draw < F.when(F.col("y") == 1, limits[1]).otherwise(limits[0])))

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                found, bounds = term_slots(data, offsets)
                packed = [found[a:b].astype("<i4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(packed, pa.binary())], ["y", "slots"])

    rows = (
        docs.where(F.col(text).isNotNull())
        .select(F.col(key).alias("k"), F.col(text).alias("t"))
        .join(drawn, "k")
        .select("y", "t")
        .mapInArrow(slots, "y int, slots binary")
        .collect()
    )
    rows = sorted((r["y"], bytes(r["slots"])) for r in rows)
    return [np.frombuffer(own, "<i4") for _, own in rows], [y for y, _ in rows]


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text", into: str = "toxicity") -> DataFrame:
    """All rows and columns, with the toxicity score of the whole text in column ``into``.

    A null or empty text gets the score of a document without known terms.  An
    existing column ``into`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != into]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add(into, "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            scores = [known.scores(*term_slots(data, offsets)) for _, _, data, offsets in text_blocks(batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *scores]))], [*kept, into]
            )

    return docs.select(*[F.col(f"`{c}`") for c in kept], whole_text(F.col(text)).alias("_scored_text")).mapInArrow(score, schema)


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_on_tables(docs: DataFrame, labels: DataFrame, per_label: int = 6000) -> FactorizationMachine:
    """Learn ``labels.toxic`` from all labelled documents but those held out (``crc32(doc_id) mod 5 = 0``)."""
    return fit(*labelled_sample(docs.where(~_held_out()), labels.where(~_held_out()), "doc_id", "text", "toxic", per_label))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document in ``documents``, learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_on_tables(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model, into="score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
