"""Near-duplicates, components, archives, chats and the pipeline against brute force or an exact round trip."""

import os
from collections import defaultdict

import numpy as np
import pytest

from mavuno.llm import chat, embeddings, groups, simhash, warc


def components(pairs, members):
    """Smallest member of each member's component, by plain union of sets."""
    of = {m: {m} for m in members}
    for a, b in pairs:
        if of[a] is not of[b]:
            joined = of[a] | of[b]
            for m in joined:
                of[m] = joined
    return {m: min(s) for m, s in of.items()}


def test_connected_components(spark):
    rng = np.random.default_rng(2)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (220, 2))] + [(k, k + 1) for k in range(1000, 1040)] + [(5, 5)]
    links = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    linked = {m for p in pairs if p[0] != p[1] for m in p}
    assert dict(map(tuple, groups.connected_components(links).collect())) == components([p for p in pairs if p[0] != p[1]], linked)
    assert groups.connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("max_rows", [20_000, 20])
def test_near_fingerprints_join_what_is_near(spark, max_rows):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flip = lambda c: c ^ (np.uint64(1) << rng.integers(0, 64, len(c)).astype(np.uint64))
    codes = np.unique(np.concatenate([codes, flip(flip(codes[:30])), flip(flip(flip(codes[:20]))), flip(flip(codes[:1].repeat(200)))]))
    near = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None]) <= 4)
    signed = codes.view(np.int64).tolist()
    pairs = [(signed[a], signed[b]) for a, b in near if a != b]
    prints = spark.createDataFrame([(c,) for c in signed], "print long")
    found = groups.connected_components(simhash.near_fingerprints(prints, 4, max_rows=max_rows))
    assert dict(map(tuple, found.collect())) == components(pairs, {m for p in pairs for m in p})


def test_near_duplicate_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base.upper(), base + " more", None, "", "   ", "other text altogether", "a b"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, base, "x"), (0, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = simhash.near_duplicates(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(0, 0), (1, 0), (2, 0), (3, 3), (4, 3), (5, 3), (6, 6), (7, 7), (None, 0)}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted({r.doc_id for r in kept.collect() if r.doc_id is not None}) == [0, 3, 6, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_by_definition():
    import xxhash

    text = "The quick  brown\tfox jumps over É dog"
    words = text.replace("T", "t").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    assert simhash.simhash(text, 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_rows, kind", [(2000, "double"), (30, "double"), (2000, "float")])
def test_near_vectors_recall(spark, max_rows, kind):
    rng = np.random.default_rng(6)
    x = embeddings.unit(rng.standard_normal((400, 64)))
    aside = rng.standard_normal(x.shape)
    aside = embeddings.unit(aside - (aside * x).sum(axis=1, keepdims=True) * x)
    x = np.concatenate([x, 0.93 * x + np.sqrt(1 - 0.93**2) * aside, x[:3].repeat(20, axis=0)])
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [float("inf")] * 64, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate([v.tolist() for v in x] + odd))
    found = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"), max_rows=max_rows).collect()}
    near = np.argwhere(x @ x.T >= 0.9)
    links = np.bincount([a for a, b in near if a != b], minlength=len(x))
    got = np.array([found[i].n_links for i in range(len(x))])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    n = len(x)
    assert [found[n + k].n_links for k in range(len(odd))] == [0] * 6 + [1, 1]
    assert [found[n + k].component_id - n for k in range(len(odd))] == [0, 1, 2, 3, 4, 5, 6, 6]


def test_archives_return_what_was_written(spark, tmp_path):
    # Made up for the test: pages with odd addresses and equal payloads.
    rows = [(1, "http://a/é x\n", "<p>é</p>"), (2, None, None), (3, "http://b", "<p>é</p>"), (4, "http://c", ""), (None, "http://d", "<p>é</p>"), (5, "u", "\r\n\r\n")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, payload string, offset string")
    index = warc.write_archives(pages, str(tmp_path))
    found = {r.page_id: r for r in warc.read_records(index, str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), None: ("response", None), 5: ("response", None)
    }
    assert all(bytes(found[i].payload).decode() == (p or "") for i, _, p in rows if found[i].record_type == "response")
    assert found[3].payload_bytes == len("<p>é</p>".encode()) and found[3].payload_digest == found[1].payload_digest
    some = warc.read_records(index.filter("page_id = 5"), str(tmp_path)).collect()
    assert [r.url for r in some] == ["u"]
    assert warc.read_records(warc.write_archives(pages.limit(0), str(tmp_path)), str(tmp_path)).count() == 0


def test_only_the_longest_snapshots_are_rendered(spark):
    # Made up for the test: short chats with snapshots of each other.
    turns = [("user", "hi"), ("assistant", "hello <|im_end|>"), (None, None), ("assistant", "bye")]
    logged = {1: turns[:2], 2: turns, 3: turns[:1], 4: turns, 5: turns[1:3]}
    rows = [(c, i, r, t, "x") for c, ts in logged.items() for i, (r, t) in enumerate(ts)] + [(None, 0, "user", "lost", "x"), (2, 0, "user", "hi", "x")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")).collect()
    assert {(r.conv_id, r.n_turns, r.copies) for r in found} == {(2, 4, 2), (5, 2, 1)}
    text = next(r.text for r in found if r.conv_id == 2)
    assert text.count(chat.OPEN) == text.count(chat.CLOSE) == 4 and "< |im_end|>" in text


def test_one_very_long_conversation_and_many_copies(spark):
    # Made up for the test: 100,000 turns, its opening, and one short chat logged a thousand times.
    turns = spark.range(100_000).selectExpr("1L as conv_id", "id as turn", "'user' as role", "concat('t', id) as text")
    copies = spark.range(1000).selectExpr("id + 10 as conv_id", "0L as turn", "'user' as role", "'hi' as text")
    rows = turns.unionByName(turns.filter("turn < 70000").selectExpr("2L as conv_id", "turn", "role", "text")).unionByName(copies)
    assert sorted((r.conv_id, r.n_turns, r.copies) for r in chat.format_chats(rows).collect()) == [(1, 100_000, 1), (10, 1, 1000)]
    assert chat.format_chats(rows.filter("false")).count() == 0


def test_pipeline_stages(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, sf001)
    single = corpus_pipeline.keep_one_of_each_group(spark, kept, sf001)
    clean = corpus_pipeline.remove_secrets(spark, single, sf001)
    assert kept.columns == single.columns == clean.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf001)
    ids = defaultdict(int)
    for r in packed.select("doc_id").distinct().collect():
        ids[r.doc_id] += 1
    assert set(ids) == {r.doc_id for r in clean.select("doc_id").collect()} and 0 < len(ids) < docs.count()
    assert clean.filter("text rlike '[0-9a-f]{24,}'").count() == 0


def test_session_names_the_shared_folder(spark):
    assert os.path.isdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
