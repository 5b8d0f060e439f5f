"""The stages of the corpus pipeline, and cases that single operators once missed.

All texts, labels and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from vecsift.llm import language_id, merkle, pieces, secret_scan, toxicity, warc

SECRET = "password = hunter2hunter2"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "mix", "_toxicity"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """300 documents: every fourth one toxic, ten near copies, one secret; two columns clash with names that stages use."""
    draw = random.Random(2)
    prose = lambda: " ".join("".join(draw.choices("abcdefgh", k=4)) for _ in range(60))
    texts = [prose() + (" slur insult" if i % 4 == 0 else "") for i in range(300)]
    for i in range(1, 41, 4):
        texts[i] = texts[201] + f" x{i}"
    texts[3], texts[5:8:2] = f"{texts[3]} {SECRET}", [None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "kept", "kept") for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, mix string, _toxicity string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(250)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_does_its_work(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == COLUMNS and {r.doc_id for r in clean.collect()} == {i for i in range(300) if i % 4}
    single = {r.doc_id for r in stages["near_duplicates"](spark, clean, folder).collect()}
    copies = {201, *range(1, 41, 4)} - {5}
    assert len(single & copies) == 1 and single | copies == {i for i in range(300) if i % 4}
    masked = {r.doc_id: r for r in stages["secrets"](spark, clean, folder).collect()}
    assert masked[3].text == texts[3].replace(SECRET, "[secret]") and masked[3].n_chars == len(masked[3].text)
    assert masked[5].text is None and all(masked[i].text == texts[i] for i in masked if i not in (3, 5))
    mixed = stages["mixing"](spark, clean, folder)
    assert mixed.columns == COLUMNS and {r["mix"] for r in mixed.collect()} == {"kept"}
    assert mixed.where("source = 's1'").count() >= clean.where("source = 's1'").count()


def test_the_pipeline_ends_in_token_ids(spark, corpus):
    folder, texts = corpus
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and not any(r.doc_id % 4 == 0 for r in rows)
    for r in rows:
        text = (texts[r.doc_id] or "").replace(SECRET, "[secret]")
        assert r.ids == library.encode(text, add_bos=True, add_eos=True) and r.decoded == library.decode(r.ids) == text
        assert len(r.edges) == len(r.ids) + 1 and r.edges[:2] == [0, 0] and r.edges[-2:] == [len(text.encode())] * 2


def test_marks_cover_no_bytes():
    encoder = pieces.PieceEncoder(pieces.read_model())
    texts = ["", "ab cd", "", "é  x"]
    raw = "".join(texts).encode()
    found = encoder.encode_block(np.frombuffer(raw, np.uint8), np.cumsum([0, *[len(t.encode()) for t in texts]]))
    ids, bounds, edges, edge_bounds = encoder.marked(*found)
    for i, text in enumerate(texts):
        own = encoder.encode(text)
        assert ids[bounds[i] : bounds[i + 1]].tolist() == [encoder.library.bos_id(), *own[0].tolist(), encoder.library.eos_id()]
        around = own[1].tolist()
        assert edges[edge_bounds[i] : edge_bounds[i + 1]].tolist() == [around[0], *around, around[-1]]


def test_neighbours_of_very_large_ids(spark):
    """Ids near 2**60, which doubles cannot tell apart."""
    ids = [(1 << 60) + i for i in range(40)]
    rows = spark.createDataFrame([(i, str(i)) for i in ids] + [(None, "none")], "k long, t string")
    for size in (1000, 7):
        got = {r.k: r.next.t for r in merkle.with_next(rows, "k", ["t"], rows_per_bucket=size).collect()}
        assert got == {None: str(ids[-1]), ids[0]: "none", **{i: str(i - 1) for i in ids[1:]}}


def test_fingerprints_of_edited_texts(spark, tmp_path):
    texts = {3: "a b c. d e f\n\ng h", 7: None, 9: "a b c. d e f\n\ng h", 12: "é" * 500, 20: "one two three. " * 3000}
    spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, next string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in merkle.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(texts, reverse=True)
    for at, i in enumerate(order):
        own, following = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (own == edited)
        assert 0 <= rows[i].near_next <= 1 and (rows[i].near_next == 1) == (own == following)
    assert rows[3].fingerprint == rows[9].fingerprint


def test_a_key_without_an_end_is_found_behind_a_long_comment(spark):
    key = "\n".join("".join(random.Random(i).choices("ABCxyz019+/", k=64)) for i in range(9))
    text = f"before\n-----BEGIN PGP PRIVATE KEY BLOCK-----\nComment: {'long words ' * 30}\n\n{key}\nafter all"
    row = spark.createDataFrame([(text,)], "text string").select(secret_scan.redact(F.col("text"), secret_scan.find_spans(F.col("text"))).alias("t")).first()
    assert row.t.startswith("before\n[secret]") and not any(line in row.t for line in key.split("\n"))


def test_pair_sums_equal_all_pairs():
    random_ = np.random.default_rng(3)
    model = toxicity.FactorizationMachine(0.3, random_.normal(size=1 << toxicity.SLOT_BITS), random_.normal(size=(1 << toxicity.SLOT_BITS, 3)) / 9)
    slots = np.sort(random_.choice(1 << toxicity.SLOT_BITS, 12, replace=False))
    pairs = sum(model.factors[a] @ model.factors[b] for i, a in enumerate(slots) for b in slots[:i])
    wanted = 1 / (1 + np.exp(-(model.bias + model.weights[slots].sum() + pairs)))
    assert model.scores(slots, np.array([0, 12])) == pytest.approx([wanted])


def test_rare_terms_that_are_toxic_together_only():
    """Two terms, each in under 5% of the documents and as often in harmless ones, mark toxicity as a pair."""
    draw = random.Random(9)
    plain = [f"word{i}" for i in range(400)]
    text = lambda *more: " ".join([*draw.choices(plain, k=12), *more])
    cases = [(text("fox", "hen"), 1) for _ in range(40)] + [(text(w), 0) for w in ("fox", "hen") for _ in range(40)] + [(text(), i % 2) for i in range(1800)]
    model = toxicity.train([t for t, _ in cases], [y for _, y in cases])
    data = [text(*terms) for terms in (("fox", "hen"), ("fox",), ("hen",)) for _ in range(50)]
    bounds = np.cumsum([0, *[len(d) + 1 for d in data]])
    slots = toxicity.term_slots(np.frombuffer((" ".join(data) + " ").encode(), np.uint8), bounds)
    both, fox, hen = model.scores(*slots).reshape(3, 50).mean(axis=1)
    assert both > 0.7 and max(fox, hen) < 0.3


def test_languages_of_a_small_corpus(spark, sf001):
    """Held-out documents of about 1,000."""
    langs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = language_id.document_languages(spark, sf001).where("held_out and lang_pred != 'und'").join(langs, "doc_id").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) >= 0.95


def test_the_dictionary_knows_the_headers(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>page {i}</p>" * 20) for i in range(500)], "page_id long, url string, html string")
    samples = warc.sample_records(pages, 500)
    assert len(samples) == 500 and all(s.startswith(b"WARC/1.1\r\n") for s in samples)
    assert b"WARC-Payload-Digest" in warc.build_dictionary(samples)


def test_stored_ids_decode_again(spark):
    """Also where the table has columns with the names that decoding adds."""
    model = pieces.read_model()
    docs = spark.createDataFrame([(1, "ab  cd é"), (2, None), (2, None)], "doc_id long, text string")
    encoded = pieces.encode_texts(docs, model).withColumn("decoded", F.lit("clash")).unionByName(
        spark.createDataFrame([(3, None, None, "clash")], "doc_id long, ids array<int>, edges array<int>, decoded string")
    )
    rows = pieces.decode_pieces(encoded, model).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == [(1, "ab  cd é"), (2, ""), (2, ""), (3, "")]
