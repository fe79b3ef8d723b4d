"""Ranked lexical search: the best documents for each of many queries, exactly, by way of bit-sliced signatures.

Every document gets a Bloom signature of its terms, and of the terms that occur
at least two, three and more times. The signatures of a block of documents are
stored by bit: one bitmap over the documents for each place of the signature. To
look up a term, a few bitmaps are intersected; what is left overestimates where
and how often the term occurs. Weighted sums of that bound every document's score
from above. The scores of the best bounds give each query a threshold, and all
documents whose bound reaches it are read and scored exactly.

A term's weight falls with the number of documents that hold it, and its
occurrences count for less the more there are and the longer the document is, all
in whole numbers (``weights`` and ``worth``).

Defined cases: null or empty texts have no terms; such documents are never found
and such queries find nothing. Repeated rows are documents, or queries, of their
own. Documents of equal score go by ascending id, without an id last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mavuno.llm import words as W
from mavuno.session import new_run_dir

#: Occurrences from which on a term has a signature entry of its own.
LEVELS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 17, 24, 40, 80, 200])
PLACES = 3
BITS_PER_ENTRY = 16
#: Candidates up to this number go to every task; beyond it the documents are shuffled to them.
BROADCAST_ROWS = 500_000


def _letters() -> np.ndarray:
    """For each byte: what it becomes in a term, or a space."""
    table = np.full(256, 0x20, np.uint8)
    for byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
        table[byte] = byte
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


LETTERS = _letters()


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of texts without nulls (runs of ASCII letters, digits and all other characters, in lower case), and their number in each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = LETTERS[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
    return W.split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)))


def occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Text, term and number of occurrences of each term of each text; the terms; and the number of terms of each text."""
    terms, size = split_terms(texts)
    codes, distinct = W.numbered(terms)
    keys, times = np.unique(np.repeat(np.arange(len(texts)), size) * max(1, len(distinct)) + codes, return_counts=True)
    return keys // max(1, len(distinct)), keys % max(1, len(distinct)), times, distinct, size


def hashes(terms: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(t) for t in terms.to_pylist()], np.uint64)


def places(terms: np.ndarray, level: np.ndarray | int, bits: int) -> np.ndarray:
    """The signature places of each hashed term at a level; ``bits`` is a power of two."""
    mixed = (terms + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    step = (mixed >> np.uint64(20)) | np.uint64(1)
    return np.stack([(mixed + step * np.uint64(i)) & np.uint64(bits - 1) for i in range(PLACES)], axis=-1).astype(np.int64)


def signatures(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, bytes]]:
    """Blocks of texts with about equally many terms: which texts, their numbers of terms, the signature's length and its bitmaps."""
    text, term, times, distinct, size = occurrences(texts)
    hashed = hashes(distinct)
    levels = np.searchsorted(LEVELS, times, side="right")
    entries = np.bincount(text, levels, len(texts)).astype(np.int64)
    wide = np.where(entries > 0, np.ceil(np.log2(BITS_PER_ENTRY * np.maximum(entries, 4))), 0).astype(np.int64)
    for power in np.unique(wide[wide > 0]):
        members = np.flatnonzero(wide == power)
        place = np.full(len(texts), -1)
        place[members] = np.arange(len(members))
        own = place[text] >= 0
        at, of, upto = place[text[own]], hashed[term[own]], levels[own]
        bits = np.zeros((1 << power, len(members)), bool)
        for level in range(int(upto.max())):
            there = upto > level
            bits[places(of[there], level, 1 << power), at[there][:, None]] = True
        yield members, size[members], 1 << int(power), np.packbits(bits, axis=1).tobytes()


def weights(documents: int, holding: list[int]) -> np.ndarray:
    """The weight of terms that so many of all ``documents`` hold."""
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * h + 1))) for h in holding], np.int64)


def worth(times: np.ndarray, size: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What ``times`` occurrences count for in a document of ``size`` terms, of ``documents`` with ``terms`` in all."""
    length = 25 + (75 * size * documents) // terms
    return (1_000_000_000 * times) // (1000 * times + 8 * length)


@dataclass(frozen=True)
class Queries:
    """Queries by number, each a run of (term, repeats), and what is known of their terms in all documents."""

    terms: list[str]
    starts: np.ndarray
    term: np.ndarray
    repeats: np.ndarray
    documents: int = 0
    total: int = 0
    weight: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        text, term, times, distinct, _ = occurrences(texts)
        return cls(distinct.to_pylist(), np.searchsorted(text, np.arange(len(texts) + 1)), term, times)

    def knowing(self, documents: int, total: int, holding: list[int]) -> Queries:
        return Queries(self.terms, self.starts, self.term, self.repeats, documents, total, weights(documents, holding))

    def bounds(self, size: np.ndarray, bits: int, slices: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each query with terms, its number and an upper bound of every document's score; ``slices`` has a row for each bit."""
        hashed = hashes(pa.array(self.terms, pa.string()))
        level = np.zeros((len(self.terms), len(size)), np.int8)
        live = np.arange(len(self.terms))
        for at in range(len(LEVELS)):
            met = np.bitwise_and.reduce(slices[places(hashed[live], at, bits)], axis=1)
            some = met.any(axis=1)
            live, met = live[some], met[some]
            if not len(live):
                break
            # A document counts at a level only if it did at the one before.
            level[live] += np.unpackbits(met, axis=1, count=len(size)).view(np.int8) * (level[live] == at)
        # At most one occurrence fewer than the next level asks for; at the last level, without end.
        most = np.append(LEVELS[1:] - 1, 1 << 32)
        value = np.stack([np.zeros(len(size), np.int64), *(worth(m, size, self.documents, self.total) for m in most)])
        found = np.flatnonzero(level.any(axis=1))
        row = np.full(len(self.terms), -1)
        row[found] = np.arange(len(found))
        score = self.weight[found, None] * value[level[found], np.arange(len(size))]
        for query, (a, b) in enumerate(zip(self.starts, self.starts[1:])):
            at = row[self.term[a:b]]
            if (at >= 0).any():
                yield query, self.repeats[a:b][at >= 0] @ score[at[at >= 0]]

    def scores(self, texts: pa.Array, text: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The exact score of each pair of a text and a query (which has terms)."""
        holder, term, times, distinct, size = occurrences(texts)
        number = pc.index_in(distinct.cast(pa.string()), pa.array(self.terms, pa.string())).fill_null(-1).to_numpy(zero_copy_only=False)
        known = number[term] >= 0
        keys = holder[known] * len(self.terms) + number[term[known]]
        order = np.argsort(keys)
        keys, times = np.append(keys[order], -1), np.append(times[known][order], 0)
        runs = self.starts[query + 1] - self.starts[query]
        first = np.cumsum(runs) - runs
        at = np.arange(runs.sum()) - np.repeat(first - self.starts[query], runs)
        wanted = np.repeat(text, runs) * len(self.terms) + self.term[at]
        place = np.searchsorted(keys[:-1], wanted)
        held = np.where(keys[place] == wanted, times[place], 0)
        each = worth(held, size[np.repeat(text, runs)], self.documents, self.total)
        return np.add.reduceat(self.repeats[at] * self.weight[self.term[at]] * each, first) if len(first) else np.zeros(0, np.int64)


def build_index(docs: DataFrame, id_column: str, terms: list[str], path: str) -> DataFrame:
    """Write the signatures of ``docs`` (an id, text) in blocks to ``path``, with the number of documents that hold each of ``terms``."""
    id_type = docs.schema[id_column].dataType.simpleString()
    names = ["ids", "sizes", "bits", "slices", "holding"]

    def indexed(batches):
        wanted = pa.array(terms, pa.string())
        holding, row = np.zeros(len(terms), np.int64), None
        for batch in batches:
            at, ids = 0, batch.column(id_column)
            row = lambda *values, kind=ids.type: pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, [pa.list_(kind), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.list_(pa.int64())])], names
            )
            for part in W.slices(batch.column("text")):
                _, term, _, distinct, _ = occurrences(part)
                number = pc.index_in(distinct.cast(pa.string()), wanted).fill_null(len(terms)).to_numpy(zero_copy_only=False)
                holding += np.bincount(number[term], minlength=len(terms) + 1)[: len(terms)]
                for members, size, bits, slices in signatures(part):
                    yield row(ids.take(pa.array(at + members)).to_pylist(), size.tolist(), bits, slices, None)
                at += len(part)
        if row:
            yield row(None, None, None, None, holding.tolist())

    schema = f"ids array<{id_type}>, sizes array<long>, bits long, slices binary, holding array<long>"
    docs.select(id_column, "text").mapInArrow(indexed, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _bounded(index: DataFrame, id_type: str, queries: Queries, least: np.ndarray, top: int | None) -> DataFrame:
    """(query, id, bound) where a bound reaches the query's ``least``; with ``top``, only so many of the best in each block."""

    def found(batches):
        for batch in batches:
            for ids, sizes, bits, slices in zip(*(batch.column(c) for c in ("ids", "sizes", "bits", "slices"))):
                size, ids = sizes.values.to_numpy(), ids.values
                bitmaps = np.frombuffer(slices.as_buffer(), np.uint8).reshape(bits.as_py(), -1)
                for a in range(0, len(size), 512):
                    some = size[a : a + 512]
                    for query, bound in queries.bounds(some, bits.as_py(), bitmaps[:, a // 8 : (a + 512) // 8]):
                        at = np.flatnonzero((bound >= least[query]) & (bound > 0))
                        if top is not None and len(at) > top:
                            at = at[np.argpartition(-bound[at], top)[:top]]
                        if len(at):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(at), query)), ids.take(pa.array(a + at)), pa.array(bound[at])], ["query", "id", "bound"]
                            )

    blocks = index.filter("holding is null").select("ids", "sizes", "bits", "slices")
    return blocks.mapInArrow(found, f"query long, id {id_type}, bound long")


def _scored(docs: DataFrame, candidates: DataFrame, queries: Queries, path: str) -> DataFrame:
    """(query, id, score) of the documents named by ``candidates`` (query, id), without scores of 0."""
    candidates.select("query", "id").groupBy("id").agg(F.collect_set("query").alias("queries")).write.parquet(path)
    named = docs.sparkSession.read.parquet(path)
    few = named.count() <= BROADCAST_ROWS
    named = F.broadcast(named) if few else named

    def scored(batches):
        for batch in batches:
            at, ids = 0, batch.column("id")
            for part in W.slices(batch.column("text")):
                asked = batch.column("queries").slice(at, len(part))
                text = np.repeat(np.arange(len(part)), pc.list_value_length(asked).to_numpy(zero_copy_only=False))
                query = asked.flatten().to_numpy(zero_copy_only=False)
                score = queries.scores(part, text, query)
                kept = score > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query[kept]), ids.take(pa.array(at + text[kept])), pa.array(score[kept])], ["query", "id", "score"]
                )
                at += len(part)

    rows = docs.select(F.col(docs.columns[0]).alias("doc"), "text").join(named, F.col("doc").eqNullSafe(F.col("id")))
    id_type = docs.schema[0].dataType.simpleString()
    return rows.select("id", "text", "queries").mapInArrow(scored, f"query long, id {id_type}, score long")


def _best(rows: DataFrame, top: int, *order) -> DataFrame:
    by = Window.partitionBy("query").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(by)).filter(F.col("rank") <= top)


def _search(docs: DataFrame, texts: pa.Array, top: int, folder: str) -> DataFrame:
    """(query, rank, id, score) for each query text by number; ``docs`` has an id and the text."""
    spark, id_column = docs.sparkSession, docs.columns[0]
    id_type = docs.schema[0].dataType.simpleString()
    queries = Queries.of(texts)
    index = build_index(docs, id_column, queries.terms, f"{folder}/index")
    sizes = index.select(F.explode("sizes").alias("size")).agg(F.count("*"), F.sum("size")).first()
    holding = index.select(F.posexplode("holding").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").collect()
    if not sizes[0] or not queries.terms:
        return spark.createDataFrame([], f"query long, rank int, id {id_type}, score long")
    queries = queries.knowing(sizes[0], sizes[1], [r.n for r in holding])

    first = _best(_bounded(index, id_type, queries, np.zeros(len(texts), np.int64), top), top, F.desc("bound"))
    scored = _scored(docs, first, queries, f"{folder}/first")
    least = np.zeros(len(texts), np.int64)
    for row in _best(scored, top, F.desc("score")).filter(F.col("rank") == top).collect():
        least[row["query"]] = row["score"]
    scored = _scored(docs, _bounded(index, id_type, queries, least, None), queries, f"{folder}/candidates")
    return _best(scored, top, F.desc("score"), F.asc_nulls_last("id")).select("query", "rank", "id", "score")


def search(docs: DataFrame, queries: DataFrame, top: int = 10, block_chars: int = 4_000_000) -> DataFrame:
    """The ``top`` documents with a score above 0 for each query: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``queries`` item_id and text. Queries are taken
    in blocks of about ``block_chars`` characters, each with an index of its own.
    """
    spark = docs.sparkSession
    blocks, room = [[]], block_chars
    for row in queries.select("item_id", "text").toLocalIterator():
        if room < 0:
            blocks, room = [*blocks, []], block_chars
        blocks[-1].append(row)
        room -= len(row["text"] or "")
    item = queries.schema["item_id"].dataType.simpleString()
    found = []
    for block in blocks:
        texts = pa.array([r["text"] or "" for r in block], pa.large_string())
        # As many rows as the block has queries.
        named = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], f"query long, item_id {item}")
        ranked = _search(docs.select("doc_id", "text"), texts, top, new_run_dir(spark, "search"))
        found.append(ranked.join(F.broadcast(named), "query").select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    return reduce(DataFrame.unionByName, found)
