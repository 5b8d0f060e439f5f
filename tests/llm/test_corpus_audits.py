"""Top scores, filter orders and source divergence against plain Python.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations
from math import floor, inf, nan

import numpy as np
import pytest

from vecsift.llm import filter_audit, source_divergence, top_scores

WORDS = re.compile(r"[^ \t-\r]+")


def plain_top(rows, k, every):
    """Scores of all pairs of usable vectors, sorted."""
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and abs(x) < inf for x in v):
            usable[i] = max(usable.get(i, []), [floor(256 * x) for x in v])
    best = {}
    for q in usable:
        if q % every == 0:
            ranked = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            best[q] = [(rank + 1, i, -score) for rank, (score, i) in enumerate(ranked[:k])]
    return {q: b for q, b in best.items() if b}


@pytest.mark.parametrize("width, values", [(8, [x / 256 for x in range(-300, 300)]), (2, [-0.5, 0.0, 0.5])])
def test_top_scores_equal_a_full_comparison(spark, width, values):
    draw = random.Random(3)
    rows = [(i, draw.choices(values, k=width)) for i in range(300)]
    rows += [(None, [1.0] * width), (300, None), (310, [nan] * width), (320, [inf] * width), (330, [None] * width), (340, []), (350, [9.0]), *rows[:30]]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in top_scores.top_scores(table.where("vec_id % 10 = 0"), table, k=7).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert {q: sorted(b) for q, b in got.items()} == plain_top(rows, 7, 10)


def test_scores_carry_over_between_parts_of_a_block():
    values = np.random.default_rng(6).integers(-9, 9, (500, 6))
    ids = np.arange(500)
    whole = top_scores.block_top_scores(ids[::9], values[::9], ids, values, 4)
    parts = top_scores.block_top_scores(ids[::9], values[::9], ids, values, 4, at_once=3)
    assert [x.tolist() for x in whole] == [x.tolist() for x in parts]


def test_few_vectors_have_few_answers(spark):
    schema = "vec_id long, embedding array<double>"
    none, two = spark.createDataFrame([], schema), spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, -1.0])], schema)
    assert top_scores.top_scores(none, none).count() == 0
    assert [tuple(r) for r in top_scores.top_scores(two.where("vec_id = 0"), two).collect()] == [(0, 1, 1, 256 * 256)]


def test_lists_are_left_early():
    """With a score to reach, most pairs are ruled out before the lists' ends."""
    random_ = np.random.default_rng(2)
    values = random_.integers(-99, 99, (2000, 8))
    lists = top_scores.SortedLists(values)
    up, down = np.maximum(values[:50], 0.0), np.minimum(values[:50], 0.0)
    needed = np.sort(values[:50] @ values.T, axis=1)[:, -5].astype(float)
    step = lists.first_useful_step(up, down, needed)
    assert step < top_scores.STEPS // 2
    exact = values[:50] @ values.T
    for at in range(top_scores.STEPS):
        assert (lists.lowest(up, down, at) <= exact).all() and (exact <= lists.highest(up, down, at)).all()
    assert (lists.highest(up, down, step + 2) >= needed[:, None]).mean() < 0.2


def failing(text, earlier):
    words = WORDS.findall(text)
    capitals = len(re.findall("[A-Z]", text))
    return {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * capitals > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier,
    }


def plain_audit(docs, labels):
    """Runs every order over every document, one after another."""
    texts = [(i, t or "", lang or "") for i, t, lang in docs]
    fails = [(part, i, failing(t, i is not None and any(o is not None and o < i and t == u for o, u, _ in texts))) for i, t, part in texts]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[at] == 1} for at in (0, 1))
    rows, total = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, _, _ in fails}:
            left = [(i, f) for p, i, f in fails if p == part]
            everyone = left
            for step, letter in enumerate(order):
                gone = [(i, f) for i, f in left if f[letter]]
                left = [(i, f) for i, f in left if not f[letter]]
                total[part, letter] += len(gone)
                rows[part, order, step + 1] = (
                    len(left), len(gone), sum(f[letter] for _, f in everyone) - len(gone),
                    sum(f[letter] and sum(f.values()) == 1 for _, f in everyone), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone),
                )
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_filter_orders_equal_running_them_all(spark):
    draw = random.Random(5)
    fine = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(120)) for _ in range(6)]
    texts = [None, "", "", "a b", "A" * 30, *fine, fine[0], fine[0], fine[1] + " $5", fine[2].upper(), "x y " * 200, "# " + "X Y " * 90, "é" * 9000]
    docs = [(i, t, draw.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    docs += [docs[5], (None, fine[0], "en"), (None, None, None)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 20, 2)] + [(None, 1, 1), (4, 1, 0), (4, 0, 1)]
    counts = filter_audit.failure_counts(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, lang string, part string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    rows = filter_audit.audit_orders(counts, "ABCDE").collect()
    assert len(rows) == 600 * len({r.part for r in rows})
    assert {(r.part, r.filter_order, r.step): (*[r[m] for m in filter_audit.MEASURES], r.shapley) for r in rows} == plain_audit(docs, labels)


def test_no_documents_have_no_filter_orders(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(empty, labels), "ABCDE").count() == 0


def plain_divergence(docs, least, top):
    term = lambda text: [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
    docs = [tuple(x or "" for x in d) for d in docs]
    rows = set()
    for lang in {d[0] for d in docs}:
        own = [(s, term(t)) for code, s, t in docs if code == lang]
        held = Counter(x for _, ts in own for x in set(ts))
        kept = [t for t, n in held.items() if n >= least]
        uses = {s: Counter(t for o, ts in own if o == s for t in ts if held[t] >= least) for s, _ in own}
        everyone = sum(uses.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept}
        shares, q = {s: share(c) for s, c in uses.items()}, share(everyone)
        for s, p in shares.items():
            pairs = [(-sum(abs(p[t] - o[t]) for t in kept), other.encode(), other) for other, o in shares.items() if other != s]
            terms = [(q[t] - p[t], t.encode(), t) for t in kept if uses[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item, -value, rank + 1) for rank, (value, _, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("groups, terms", [(64, 512), (4, 8)])
def test_source_divergence_equals_all_counts(spark, groups, terms):
    """Also with tiles so small that sources and terms span many of them."""
    draw = random.Random(8)
    vocabulary = ["".join(draw.choices("abcÄé文", k=3)) for _ in range(60)] + ["The", "the", "THE", "🙂"]
    text = lambda: draw.choice([" ", "1", "_", "\n"]).join(draw.choices(vocabulary, range(1, 65), k=draw.randrange(40)))
    docs = [(draw.choice(["en", "de"]), f"s{draw.randrange(11)}", text()) for _ in range(250)]
    docs += [(None, None, None), ("", "x", "a"), ("en", "only-signs", "12 34"), ("fr", "a", "rare"), ("fr", "b", "words"), ("en", "long", "the b " * 3000), docs[0], docs[0]]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "lang string, source string, text string, term string")
    got = source_divergence.source_divergence(table, least_documents=5, top_terms=9, tile_groups=groups, tile_terms=terms).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_divergence(docs, 5, 9)


def test_terms_end_with_their_text():
    texts = ["aB", "cd 1é", "", "文x", "--", "Z"]
    raw = "".join(texts).encode()
    offsets = np.cumsum([0, *[len(t.encode()) for t in texts]])
    terms, rows = source_divergence.split_terms(np.frombuffer(raw, np.uint8), offsets)
    assert list(zip(terms.to_pylist(), rows.tolist())) == [("ab", 0), ("cd", 1), ("é", 1), ("文x", 3), ("z", 5)]


def test_no_documents_have_no_divergence(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
