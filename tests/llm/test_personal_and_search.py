"""Personal data, ranked search and whitening against brute force, plain regular expressions and known spectra."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mavuno.llm import personal, queries, search, whitening
from mavuno.llm.labelled_numbers import EXAMPLES

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Made up for the test: forms that touch, overlap or nearly fit.
PERSONAL = [
    None, "", "no digits at all", "a@b", "a@b.c@d.e", "x@@y.z", "%@a.b.", "me@mail.example.com,you@x.y", "1.2.3.4.5.6.7.8", "1.2.3", "256.1.1.1 000255.1.1.1",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 014-2277 and +1+2 3", "+49 30 901820 4411 22 33 44", "é 4111111111111111 é a@b.cé",
    "1" * 5000, "1." * 3000, "a" * 3000 + "@", "+1 " + " " * 3000, "10.0.0.1" * 3,
]


def plain_spans(text):
    def fits(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(len(p) < 9 and int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
            return 14 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = [(m.start(), m.end(), kind) for kind, p in PLAIN.items() for m in re.finditer(p, text) if fits(kind, m[0])]
    return sorted(found, key=lambda s: (s[0], personal.KINDS.index(s[2])))


def test_forms_match_plain_expressions(spark):
    # An extra column with the name of an internal one must not disturb anything.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PERSONAL)], "doc_id long, text string, spans string")
    found = docs.select("doc_id", personal.personal_spans(docs["text"], personal.fit_tagger()).alias("found")).collect()
    by_form = {r.doc_id: [tuple(s) for s in r.found if s.kind in personal.FORMS] for r in found}
    assert by_form == {i: plain_spans(t or "") for i, t in enumerate(PERSONAL)}


def test_numbers_are_told_by_their_shape_on_lines_not_learnt():
    right = 0
    for fold in range(4):
        tagger = personal.fit_tagger(e for i, e in enumerate(EXAMPLES) if i % 4 != fold)
        held_out = [personal.read_marks(e) for i, e in enumerate(EXAMPLES) if i % 4 == fold]
        found = list(personal.by_shape([(i, text) for i, (text, _) in enumerate(held_out)], tagger))
        right += sum([s for at, s in found if at == i] == spans for i, (_, spans) in enumerate(held_out))
    assert right >= 0.85 * len(EXAMPLES)


def test_tagger_takes_the_best_path():
    rng = np.random.default_rng(5)
    kinds = 1 + len(personal.SHAPES)
    tagger = personal.Tagger(rng.normal(size=(sum(personal.BINS), kinds)), rng.normal(size=(kinds, kinds)))
    run = np.repeat(np.arange(30), rng.integers(1, 5, 30))
    bins = np.stack([rng.integers(0, n, len(run)) for n in personal.BINS], axis=1) + personal.STARTS
    labels, emit = tagger.labels(bins, run), tagger.traits[bins].sum(axis=1)
    for r in range(30):
        of = emit[run == r]
        worth = lambda path: sum(of[i, k] for i, k in enumerate(path)) + sum(tagger.moves[a, b] for a, b in zip(path, path[1:]))
        assert worth(labels[run == r]) == pytest.approx(max(map(worth, np.ndindex(*[kinds] * len(of)))))


def ranked_by_hand(docs, items, top):
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counted = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs) if c]
    n, total = len(counted), sum(size for _, _, size in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c, size in counted:
            m = 25 + 75 * size * n // total
            worth = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score := sum(k * worth(t) for t, k in terms(text).items()):
                scores.append((-score, i is None, i or 0))
        rows += [(item, rank + 1, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scores)[:top])]
    return sorted(rows, key=str)


def test_search_ranks_as_by_hand(spark):
    # Made up for the test: many ties, one word very often, odd letters, no text, repeated rows and ids.
    rng = np.random.default_rng(1)
    vocabulary = ["the", "Über", "été", "x1", "42", "a", "b", "c_d", "日本", "rare"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(300)]
    docs = list(enumerate(texts)) + [(300, None), (301, ""), (302, "--!"), (303, "the " * 3000), (7, texts[7]), (None, texts[9])] + [(400 + i, texts[3]) for i in range(40)]
    items = [(0, "The rare x1"), (1, "the the the Über"), (2, None), (3, ""), (4, "unheard"), (5, texts[3]), (5, "b été"), (6, " ".join(vocabulary))]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, query int").repartition(5)
    queries_ = spark.createDataFrame(items, "item_id long, text string")
    for block in (4_000_000, 10):
        found = search.search(frame, queries_, top=7, block_chars=block).collect()
        assert sorted(map(tuple, found), key=str) == ranked_by_hand(docs, items, 7)


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.filter("false"), items).count() == 0
    assert search.search(docs, items.filter("false")).count() == 0
    assert search.search(docs, items).columns == ["item_id", "rank", "doc_id", "score"]


def test_whitening_agrees_with_a_full_decomposition(spark, sf01):
    found = queries.whitened_vectors(spark, sf01).toPandas()
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas()
    x = np.floor(1024 * np.stack(rows.embedding).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    apart = x - sums / n
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    white = apart @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    table = found.pivot(index="vec_id", columns="component", values="whitened").loc[rows.vec_id].to_numpy()
    assert np.abs(table * np.sign((table * white).sum(axis=0)) - white).max() < 1e-9
    assert found.groupby("component").explained.first().to_numpy() == pytest.approx(values[:-9:-1] / values.sum(), rel=1e-9)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in zip(rows.vec_id, x)}
    assert dict(zip(found.vec_id, found.deviation)) == exact
    assert found.identity_error.max() < 1e-9


def test_whitening_of_few_directions(spark):
    # Made up for the test: two directions in four dimensions, repeated rows, nulls, other lengths, a clashing name.
    rng = np.random.default_rng(2)
    rows = [[int(a), int(b), int(a + b), 5] for a, b in rng.integers(-50, 50, (200, 2))]
    rows += [rows[0]] * 50 + [None, [1, None, 2, 3], [1, 2], []]
    frame = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "id long, vector array<long>, size string")
    found = whitening.whiten(frame, "vector")
    assert found.count() == 2 * 250 and found.agg(F.max("identity_error")).first()[0] < 1e-9
    assert found.filter("component = 1 and size = 'x'").count() == 250
    same = frame.limit(3).withColumn("vector", F.array(F.lit(1).cast("long")))
    assert whitening.whiten(same, "vector").count() == 0 and whitening.whiten(frame.filter("false"), "vector").count() == 0


def test_jacobi_finds_close_and_distant_values():
    rng = np.random.default_rng(4)
    axes, _ = np.linalg.qr(rng.normal(size=(31, 31)))
    values = np.concatenate([[1e9, 1e9 - 1, 5, 5], np.geomspace(1e6, 1e-3, 27)])
    factor = whitening.pivoted_cholesky((axes * values) @ axes.T)
    rotated = whitening.jacobi(factor)
    found = np.sort((rotated**2).sum(axis=0))[::-1]
    assert found[:20] == pytest.approx(np.sort(values)[::-1][:20], rel=1e-6)
    assert np.allclose(rotated @ rotated.T, (axes * values) @ axes.T, atol=1e-4)
