import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelkit.llm import mixing, search, whitening


def shared_out(sizes, weights, share, most):
    """Targets by dealing out what the sources at their limit leave, again and again."""
    target, open_ = {}, set(sizes)
    while True:
        left = share * sum(sizes.values()) - sum(target.values())
        factor = left / sum(weights[s] for s in open_) if open_ else 0
        full = {s for s in open_ if factor * weights[s] > most * sizes[s]}
        if not full:
            return target | {s: factor * weights[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        open_ -= full


def test_mix_reaches_the_targets(spark):
    """Sources of very different size, a hot one, none at all, repeated rows, long documents and clashing columns."""
    rng = np.random.default_rng(5)
    sources = ["a", "b", "é", "Z", None, "tiny", "empty"]
    rows = [(i if i % 50 else None, " w" * int(rng.integers(0, 60) if i % 97 else 900) if i % 31 else None,
             sources[0 if i % 3 else i // 3 % 6], "copies") for i in range(3000)]
    rows += [(7, "same text", "a", "x")] * 20 + [(9000 + i, ["", None][i % 2], "empty", "x") for i in range(4)] + [(9100, "one", "tiny", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    found = mixing.mix_documents(docs, [3, 1, 2], share=1.5)
    got = found.collect()
    assert len(got) == len(rows)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_documents(docs, [3, 1, 2], share=1.5).collect()), key=str)
    sizes, taken, longest = Counter(), Counter(), Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
        longest[source] = max(longest[source], len((text or "").split()))
    names = sorted((s for s in sizes if s is not None)) + [None]
    want = shared_out(dict(sizes), {s: [3, 1, 2][i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and math.isclose(r["target"], want[r["source"]], abs_tol=1e-9)
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[s] - want[s]) <= 2 * longest[s] for s in sizes)
    mix = mixing.taken(found)
    assert mix.count() == sum(r["copies"] for r in got) and mix.where("copy > copies").count() == 0


@pytest.mark.parametrize("block_bits", [2, 16])
def test_copies_are_the_boundaries_that_running_sums_cross(spark, monkeypatch, block_bits):
    monkeypatch.setattr(mixing, "BLOCK_BITS", block_bits)
    rows = spark.range(500).select("id", (F.col("id") % 3).alias("g"), ((F.col("id") * 7 % 11) / 4).alias("e"))
    got = defaultdict(list)
    for r in sorted(mixing.systematic_copies(rows, "g", ["id"], F.col("e")).collect(), key=lambda r: r["id"]):
        got[r["g"]].append((r["e"], r["copies"]))
    assert sum(map(len, got.values())) == 500
    for pairs in got.values():
        over = np.cumsum([e for e, _ in pairs]) - np.cumsum([n for _, n in pairs])
        assert over.max() - over.min() < 1 and all(math.floor(e) <= n <= math.ceil(e) for e, n in pairs)


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_documents(docs, [1]).count() == 0
    only = spark.createDataFrame([(1, None, None)], docs.schema)
    assert [(r["size"], r["target"], r["copies"]) for r in mixing.mix_documents(only, [1]).collect()] == [(0, 0.0, 0)]


def whitened_in_numpy(vectors):
    x = np.floor(np.array(vectors) * 64).astype(np.int64) + 1_000_000
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    kept = np.argsort(-values)[:32]
    return centred @ directions[:, kept] / np.sqrt(values[kept]), ((n * x - s) ** 2).sum(axis=1), values[kept] / values.sum()


def test_whitening_equals_the_eigenvectors(spark):
    rng = np.random.default_rng(6)
    good = (rng.normal(size=(900, 40)) * np.geomspace(9, 0.3, 40) @ np.linalg.qr(rng.normal(size=(40, 40)))[0]).astype(np.float32).astype(float)
    odd = [None, [None] + [0.0] * 39, [math.inf] + [0.0] * 39, [math.nan] * 40, [1.0, 2.0], []]
    rows = [(i, v, 1) for i, v in enumerate([*good.tolist(), *odd])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")).orderBy("vec_id").collect()
    want, deviation, explained = whitened_in_numpy(good)
    assert [r["vec_id"] for r in got] == list(range(900)) and {r["n"] for r in got} == {900}
    assert [r["deviation"] for r in got] == deviation.tolist() and np.allclose(got[0]["explained"], explained)
    values = np.array([r["whitened"] for r in got])
    signs = np.sign((values * want).sum(axis=0))
    assert np.allclose(values * signs, want, atol=1e-8) and got[0]["identity_error"] < 1e-9


def test_whitening_of_few_or_equal_directions(spark):
    """One-hot vectors have equal variances; constant and repeated dimensions add no component."""
    hot = [[float(i == j) for j in range(7)] + [3.0, float(i == 0)] for i in range(7)]
    make = lambda rows: spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = whitening.whiten(make(hot * 3)).collect()
    assert {len(r["whitened"]) for r in got} == {6} and got[0]["identity_error"] < 1e-9 and math.isclose(sum(got[0]["explained"]), 1)
    assert [list(r["whitened"]) for r in whitening.whiten(make([[1.0, 2.0]] * 3)).collect()] == [[]] * 3
    assert whitening.whiten(make([])).count() == whitening.whiten(make([None, []])).count() == 0
    far = whitening.whiten(make([[1e9, 0.0], [-1e9, 1.0], [0.0, 5.0]])).orderBy("vec_id").collect()
    x = np.array([[64 * 10**9, 0], [-64 * 10**9, 64], [0, 320]], object)
    assert [r["deviation"] for r in far] == [d if d < 2**63 else None for d in ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1)]


def ranking(docs, items, top=10):
    """Score every document for every item."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    terms = {i: Counter(split(t)) for i, t in docs}
    n_docs, total = sum(1 for c in terms.values() if c), sum(sum(c.values()) for c in terms.values())
    holding = Counter(w for c in terms.values() for w in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in terms.items():
            if c:
                m = 10 + 90 * sum(c.values()) * n_docs // total
                scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                    for w in set(split(text)) if w in c), doc))
        out += [(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scored if x[0] < 0)[:top])]
    return out


@pytest.mark.parametrize("leaf", [1, 128])
def test_search_equals_scoring_every_document(spark, make_docs, odd_texts, monkeypatch, leaf):
    monkeypatch.setattr(search, "LEAF", leaf)
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(80)] + ["É", "Ünder", "x_y", "日本"]
    chance = 1 / np.arange(1, 85)
    text = lambda n: " ".join(rng.choice(words, n, p=chance / chance.sum()))
    texts = [*odd_texts, *[text(int(rng.integers(1, 60))) for _ in range(300)], *["w70 w71 w72"] * 15, "W5-w6.É"]
    items = [(1, texts[30]), (2, "w70 w83 w72 w72"), (3, "é É nothing"), (4, ""), (5, None), (6, "w1"), (7, "the END"), (7, "日本"), (1, texts[30])]
    frame = spark.createDataFrame(items, "item_id long, text string")
    got = search.search_documents(make_docs(texts).repartition(3), frame)
    assert sorted(map(tuple, got.collect())) == sorted(ranking(list(enumerate(texts)), items[:-1]))


def test_search_in_parts_and_in_nothing(spark, make_docs, monkeypatch):
    docs, items = make_docs(["a b", "b c", "c"]), spark.createDataFrame([(i, t) for i, t in enumerate("abcabc")], "item_id long, text string")
    whole = sorted(map(tuple, search.search_documents(docs, items).collect()))
    monkeypatch.setattr(search, "MOST_BYTES", 2)
    assert sorted(map(tuple, search.search_documents(docs, items).collect())) == whole and len(whole) == 10
    assert search.search_documents(docs.where("false"), items).count() == search.search_documents(docs, items.where("false")).count() == 0
