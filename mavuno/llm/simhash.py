"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

The 64-bit fingerprint of a text has a bit set where more than half of its word
shingles' hashes have it set. To find all fingerprints within ``max_bits`` of
each other, the 64 bits are cut into ``max_bits + shared`` spans. Two near
fingerprints agree on at least ``shared`` whole spans, so each fingerprint goes
to one bucket for every choice of ``shared`` spans: the top level of the index,
where all members have one masked bit pattern. Within a bucket the fingerprints
are sorted by Gray rank, which puts similar ones side by side, and each run of
neighbours becomes a node that holds the bits they all share, up to one root.
Two nodes whose shared bits already differ in too many places are left out with
everything below them; two nodes whose members can't differ in too many places
are linked whole.

Defined cases: a text without words, or null, has fingerprint zero and links
like any other. Equal texts have equal fingerprints and are compared once.
A row with a null id takes part, but never names its group; a group of such rows
only has a null component. Repeated ids are treated as separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mavuno.llm.groups import by_task, connected_components, cut_lineage, deal_buckets, spanning_links, whole_tasks

SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts, ends = (ends + 1 - lengths)[: max(1, len(words) - shingle + 1)], ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint as a signed long with the same bits."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    hashed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(hashed, "long")(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit word in the Gray code's order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def span_masks(max_bits: int, shared: int) -> list[int]:
    """The bits of every choice of ``shared`` of the ``max_bits + shared`` spans of 64 bits."""
    edges = np.linspace(0, 64, max_bits + shared + 1).astype(int).tolist()
    spans = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(spans, shared)]


def near_links(codes: np.ndarray, task: np.ndarray, max_bits: int, fan: int = 8, chunk: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose codes differ in at most ``max_bits`` bits and that join all such pairs of each task.

    ``codes`` must be sorted by task and Gray rank. Where whole nodes are near
    each other, their members are linked to one of them only.
    """
    owner, first = task, np.arange(len(codes))
    levels = [(codes, np.full(len(codes), ALL), first, first, first + 1)]
    while len(owner) > len(np.unique(owner)):
        starts = np.flatnonzero(np.concatenate([[True], np.diff(owner) != 0]))
        place = np.arange(len(owner)) - np.repeat(starts, np.diff(np.append(starts, len(owner))))
        heads = np.flatnonzero(place % fan == 0)
        pattern, mask, _, leaf, end = levels[-1]
        # Bits on which all children agree, where all of them have one.
        ones, some = np.bitwise_and.reduceat(pattern, heads), np.bitwise_or.reduceat(pattern, heads)
        mask = np.bitwise_and.reduceat(mask, heads) & ~(ones ^ some)
        ends = np.append(heads[1:], len(owner))
        levels.append((ones & mask, mask, heads, leaf[heads], end[ends - 1]))
        owner = owner[heads]
    roots = np.arange(len(owner))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > chunk:
            stack += [(depth, a[k : k + chunk], b[k : k + chunk]) for k in range(0, len(a), chunk)]
            continue
        pattern, mask, heads, leaf, end = levels[depth]
        both = mask[a] & mask[b]
        apart = np.bitwise_count((pattern[a] ^ pattern[b]) & both)
        if not depth:
            near = (apart <= max_bits) & (a != b)
            yield a[near], b[near]
            continue
        whole = apart + np.bitwise_count(~both) <= max_bits
        for node in (a, b):
            size = (end[node] - leaf[node])[whole]
            member = np.repeat(leaf[node][whole], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield np.repeat(leaf[a][whole], size), member
        open_ = (apart <= max_bits) & ~whole
        a, b = a[open_], b[open_]
        if not len(a):
            continue
        below = np.append(heads[1:], len(levels[depth - 1][0])) - heads
        size = below[a] * below[b]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        width = np.repeat(below[b], size)
        left, right = np.repeat(heads[a], size) + at // width, np.repeat(heads[b], size) + at % width
        once = left <= right
        stack.append((depth - 1, left[once], right[once]))


def near_fingerprints(prints: DataFrame, max_bits: int = 4, shared: int = 2, max_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that join all fingerprints of the column ``print`` within ``max_bits`` of each other."""
    masks = [m - (1 << 64) if m >> 63 else m for m in span_masks(max_bits, shared)]
    spans = F.explode(F.array(*(F.struct(F.lit(i).alias("no"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(masks))))
    rows = (
        prints.select("print")
        .distinct()
        .select("print", spans.alias("span"))
        .select("print", F.xxhash64("span.no", F.col("print").bitwiseAND(F.col("span.mask"))).alias("bucket"))
    )

    def search(batches):
        for table, task in whole_tasks(batches):
            codes = table.column("print").to_numpy().view(np.uint64)
            alone = np.bincount(task)[task] == 1
            codes, task = codes[~alone], task[~alone]
            order = np.lexsort((gray_rank(codes), task))
            codes, task = codes[order], task[order]
            found = [spanning_links(a, b, len(codes)) for a, b in near_links(codes, task, max_bits)] if len(codes) else []
            if found:
                a, b = spanning_links(*map(np.concatenate, zip(*found)), len(codes))
                yield pa.RecordBatch.from_pydict({"a": codes[a].view(np.int64), "b": codes[b].view(np.int64)})

    return by_task(deal_buckets(rows, "print", max_rows).select("print", "task")).mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, print, component_id) of every row; a component joins all fingerprints within reach of each other."""
    prints = cut_lineage(docs.select("doc_id", fingerprint(docs["text"], shingle).alias("print")))
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_fingerprints(prints, max_bits)).withColumnRenamed("node", "print")
    members = cut_lineage(classes.join(linked, "print"))
    # Written first, so that the join below can split a component that is large.
    smallest = cut_lineage(members.groupBy("component").agg(F.min("first").alias("component_id")))
    joined = members.join(smallest, "component").select("print", "component_id")
    named = classes.join(joined, "print", "left").select("print", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with the smallest id of their component, with all their columns.

    Rows with a null id stay, as nothing else tells them apart; rows that share
    an id count as one document and stay or go together.
    """
    found = near_duplicates(docs, shingle, max_bits)
    gone = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
