"""Encode texts to SentencePiece ids and back, as joins on a lattice of substrings.

Texts are cut into words no vocabulary piece reaches across. Each distinct word
is exploded into its substrings of at most the longest piece's length, these are
joined to the piece table, and what was found is grouped by word: the lattice of
all its segmentations. A fold then walks it. The vocabulary is a byte-pair one,
whose segmentation is not the best-scored path but the result of merging
neighbours in order of rank; so the fold takes the edges by rank and merges where
one spans just two of the current segments.

Words are encoded once for the whole corpus. The ``COMMON`` most frequent ones go
to every task, in flat arrays; only the others are joined to their places in the
documents.

Defined cases: a null or empty text has no ids. Characters without a piece are
spelled in byte pieces. Words of more than ``LONG`` characters go to the library
itself, as the lattice's cost grows with their square. Repeated rows and rows
without an id each get a result of their own.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.llm import words as W
from mavuno.llm.arrays import bound
from mavuno.session import new_run_dir

SPACE = "▁"
LONG = 48
COMMON = 1 << 22
#: Bytes of text taken at once; their words take many times as much.
SLICE = 2 << 20
#: The rank of single characters in an edge.
SINGLE = ((1 << 20) - 1) << 26
LETTERS = re.escape("".join(c for c in map(chr, range(0x10000)) if c.isalpha()))
#: Letters, or other characters, with the spaces before them; or spaces at the end.
WORD = re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}*[^{LETTERS}{SPACE}]+|{SPACE}+")


@lru_cache(maxsize=2)
def processor(model: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model)


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """(key, known, code, late) of the ordinary pieces; its size is the vocabulary's.

    ``code`` is a piece's part of an edge (see ``encode_words``). ``late`` marks pieces with
    a part of a later rank: they may be merged out of order.
    """
    p = processor(model)
    rank = {p.id_to_piece(i): -p.get_score(i) for i in range(len(p)) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i))}
    for piece in rank:
        if len(WORD.findall(piece)) != 1:
            raise ValueError(f"{piece!r} reaches across words: texts can't be encoded word by word")

    def late(piece: str) -> bool:
        of = lambda part: rank.get(part) if len(part) > 1 else float("-inf")
        parts = [(of(piece[:k]), of(piece[k:])) for k in range(1, len(piece))]
        return any(None not in both and max(both) > rank[piece] for both in parts)

    nth = {r: n for n, r in enumerate(sorted(set(rank.values())))}
    place = lambda piece: SINGLE if len(piece) == 1 else nth[rank[piece]] << 26
    rows = [(piece, place(piece) + p.piece_to_id(piece) + 1, late(piece)) for piece in rank]
    return spark.createDataFrame(rows, "known string, code long, late boolean").withColumn("key", F.xxhash64("known"))


def words_of(text: str) -> list[str]:
    """The words of a text in order, in the model's spelling."""
    return WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []


def encode_words(words: DataFrame, model: str) -> DataFrame:
    """(word, n, ids) for ``words``: distinct strings of at most ``LONG`` characters, each with any number.

    Cuts between characters are bits of a long: an edge has one at each end and may have
    others within. Its ``code`` holds, from the top, its rank, its start (6 bits) and its id
    plus one (20), or zero for a character without a piece. Single characters rank last,
    as they need no merge.
    """
    pieces = piece_table(words.sparkSession, model)
    first_byte = processor(model).piece_to_id("<0x00>")
    longest = max(len(processor(model).id_to_piece(i)) for i in range(len(processor(model))))
    size = F.length("word")
    starts = words.select("word", "n", F.explode(F.sequence(F.lit(1), size)).alias("s"))
    ends = starts.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("s") + 1))).alias("len"))
    substrings = ends.withColumn("piece", F.substring("word", F.col("s"), F.col("len"))).withColumn("key", F.xxhash64("piece"))
    # The piece table is as large as the vocabulary, not the corpus. Single characters stay without a piece too.
    met = substrings.join(F.broadcast(pieces), "key", "left").withColumn("code", F.when(F.col("piece") == F.col("known"), F.col("code")))
    edge = F.struct(
        (F.coalesce("code", F.lit(SINGLE)) + F.expr("shiftleft(cast(s as long), 20)")).alias("code"),
        F.expr("shiftleft(1L, s) + shiftleft(1L, s + len)").alias("ends"),
        F.expr("shiftleft(1L, s + len) - shiftleft(2L, s)").alias("within"),
        F.coalesce("late", F.lit(False)).alias("late"),
    )
    lattice = met.filter("code is not null or len = 1").groupBy("word", "n").agg(F.sort_array(F.collect_list(edge)).alias("edges"))
    every_cut = F.expr("shiftleft(1L, length(word) + 2) - 2L")
    merged = lambda cuts, e: cuts.bitwiseAND(F.bitwise_not(e["within"]))
    open_ends = lambda cuts, e: cuts.bitwiseAND(e["ends"]) == e["ends"]
    cuts_within = lambda cuts, e: F.bit_count(cuts.bitwiseAND(e["within"]))
    fits = lambda cuts, e: open_ends(cuts, e) & (cuts_within(cuts, e) == 1)

    def once(cuts: Column, e: Column) -> Column:
        """Take each edge at its rank; bit 0 tells that a late one was passed over which may yet be merged."""
        passed_over = e["late"] & open_ends(cuts, e) & (cuts_within(cuts, e) > 1)
        return F.when(fits(cuts, e), merged(cuts, e)).when(passed_over, cuts.bitwiseOR(F.lit(1))).otherwise(cuts)

    def step_by_step(longer: Column) -> Column:
        """At each step, look for the best edge among all."""

        def merge(cuts: Column, longer: Column) -> Column:
            return F.aggregate(F.slice(F.filter(longer, lambda e: fits(cuts, e)), 1, 1), cuts, merged)

        return F.aggregate(F.array_repeat(longer, F.least(F.length("word") - 1, F.size(longer))), every_cut, merge)

    def segmented(longer: Column) -> Column:
        return bound(F.aggregate(longer, every_cut, once), lambda cuts: F.when(F.getbit(cuts, F.lit(0)) == 0, cuts).otherwise(step_by_step(longer)))

    def spelled_out(cuts: Column) -> Column:
        taken = F.filter("edges", lambda e: cuts.bitwiseAND(e["ends"] + e["within"]) == e["ends"])
        # Without its rank, a code sorts by start.
        in_order = F.sort_array(F.transform(taken, lambda e: e["code"].bitwiseAND(F.lit((1 << 26) - 1))))
        id_of = lambda x: (x.bitwiseAND(F.lit((1 << 20) - 1)) - 1).cast("int")
        with_bytes = lambda x: F.when(id_of(x) >= 0, F.array(id_of(x))).otherwise(in_bytes(F.shiftright(x, 20).cast("int")))
        all_known = lambda found: F.forall(found, lambda x: id_of(x) >= 0)
        return bound(in_order, lambda found: F.when(all_known(found), F.transform(found, id_of)).otherwise(F.flatten(F.transform(found, with_bytes))))

    def in_bytes(at: Column) -> Column:
        spelled = F.hex(F.encode(F.substring(F.col("word"), at, F.lit(1)), "UTF-8"))
        byte = lambda i: F.conv(F.substring(spelled, 2 * i - 1, F.lit(2)), 16, 10).cast("int") + first_byte
        return F.transform(F.sequence(F.lit(1), (F.length(spelled) / 2).cast("int")), byte)

    # There is one edge for each character, behind the longer ones.
    longer = F.slice("edges", F.lit(1), F.size("edges") - F.length("word"))
    return lattice.select("word", "n", bound(bound(longer, segmented), spelled_out).alias("ids"))


def encode_long(word: str, model: str) -> list[int]:
    # The library puts a space of its own before the text; a line break keeps it apart from the word.
    p = processor(model)
    return p.encode("\n" + word.replace(SPACE, " "))[len(p.encode("\n")) :]


def count_words(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """(word, n) for every distinct word of at most ``LONG`` characters; a task adds up ``held`` words before it passes them on."""

    def counted(batches):
        n: Counter[str] = Counter()
        batch_of = lambda: pa.RecordBatch.from_pydict({"word": pa.array(n.keys(), pa.string()), "n": pa.array(n.values(), pa.int64())})
        for batch in batches:
            for part in W.slices(batch.column("text"), SLICE):
                for text in part.to_pylist():
                    n.update(words_of(text))
                if len(n) > held:
                    yield batch_of()
                    n.clear()
        yield batch_of()
        n.clear()
        pa.default_memory_pool().release_unused()

    # Few bytes but much work: a fixed number of parts keeps adaptive execution from joining them.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = docs.select("text").mapInArrow(counted, "word string, n long").filter(F.length("word") <= LONG)
    return counts.repartition(parts, "word").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class WordIds:
    """The ids of many words by the words' hash, in three flat arrays of small numbers: about 20 bytes a word."""

    hashes: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> WordIds:
        """From columns hash and ids."""
        order = np.argsort(table["hash"].to_numpy())
        ids = table["ids"].combine_chunks().take(pa.array(order))
        size = pc.list_value_length(ids).to_numpy(zero_copy_only=False) if len(ids) else np.zeros(0, np.int64)
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        small = lambda values: values.astype(np.min_scalar_type(int(values.max(initial=0))))
        return cls(table["hash"].to_numpy()[order], small(np.append(0, np.cumsum(size))), small(flat))

    def places(self, words: pa.Array) -> np.ndarray:
        """The place of each word, or -1."""
        hashed = np.array([xxhash.xxh64_intdigest(w, 42) for w in words.to_numpy(zero_copy_only=False)], np.uint64).view(np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashed, at, -1) if len(self.hashes) else np.full(len(words), -1)


def least_count(encoded: DataFrame, most: int) -> int:
    """The lowest count that at most ``most`` words reach."""
    least, words = 1, encoded.count()
    if words > most:
        # Few words share a high count; each bin of counts below 2 ** 20 is exact.
        bins = encoded.groupBy(F.least("n", F.lit(1 << 20)).alias("n")).agg(F.count("*").alias("words")).orderBy("n").collect()
        for found in bins:
            if words <= most:
                break
            words, least = words - found.words, found.n + 1
    return least


def encode(docs: DataFrame, model: str, common_words: int = COMMON) -> DataFrame:
    """(doc_id, ids) of every document; at most ``common_words`` encoded words go to every task."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "encoded_words")
    encode_words(count_words(docs), model).write.parquet(path)
    encoded = spark.read.parquet(path)
    least = least_count(encoded, common_words)
    common = spark.sparkContext.broadcast(WordIds.of(encoded.filter(F.col("n") >= least).select(F.xxhash64("word").alias("hash"), "ids").toArrow()))

    def looked_up(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """The number of words of each text; the number of each word, the distinct words and their places."""
        found = [words_of(text) for text in texts.to_pylist()]
        codes, distinct = W.numbered(pa.array(chain.from_iterable(found), pa.string()))
        return np.array([len(f) for f in found], np.int64), codes, distinct, common.value.places(distinct)

    def joined(texts: pa.Array, rare: pa.Array | None) -> pa.Array:
        known = common.value
        words, codes, distinct, place = looked_up(texts)
        is_long = pc.greater(pc.utf8_length(distinct), LONG).to_numpy(zero_copy_only=False)
        # Ids come from the common words, or from those of long words and of the rare ones of these texts in order.
        more, start_of = [np.zeros(0, np.int32)], known.starts[place].astype(np.int64)
        size_of = known.starts[place + 1] - start_of
        at = 0
        for word in np.flatnonzero(is_long):
            more.append(np.array(encode_long(distinct[int(word)].as_py(), model), np.int32))
            start_of[word], size_of[word] = at, len(more[-1])
            at += len(more[-1])
        starts, size, other = start_of[codes], size_of[codes], (place < 0)[codes]
        if rare is not None and (missing := np.flatnonzero(((place < 0) & ~is_long)[codes])).size:
            lists = rare.flatten()
            size[missing] = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            starts[missing] = at + np.cumsum(size[missing]) - size[missing]
            more.append(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int32))
        upto = np.append(0, np.cumsum(size))
        source, other = np.repeat(starts - upto[:-1], size) + np.arange(upto[-1]), np.repeat(other, size)
        ids = np.empty(len(source), np.int32)
        ids[~other], ids[other] = known.ids[source[~other]], np.concatenate(more)[source[other]]
        ends = upto[np.append(0, np.cumsum(words))]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))

    def encoded_slices(batches):
        # A slice at a time, so that neither side holds the ids of a whole batch.
        for batch in batches:
            at = 0
            for part in W.slices(batch.column("text"), SLICE):
                rare = batch.column("rare").slice(at, len(part)) if "rare" in batch.schema.names else None
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), joined(part, rare)], ["doc_id", "ids"])
                at += len(part)
                # Arrow keeps what it has freed, which adds up over the workers of an executor.
                pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, ids array<int>"
    if least == 1:
        return docs.select("doc_id", "text").mapInArrow(encoded_slices, result)

    def others(batches):
        for batch in batches:
            at = 0
            for part in W.slices(batch.column("text"), SLICE):
                words, codes, distinct, place = looked_up(part)
                rare = (place < 0) & pc.less_equal(pc.utf8_length(distinct), LONG).to_numpy(zero_copy_only=False)
                found = np.flatnonzero(rare[codes])
                owner = pa.array(at + np.repeat(np.arange(len(part)), words)[found])
                nth = found - np.repeat(np.cumsum(words) - words, words)[found]
                columns = [batch.column("doc_id").take(owner), batch.column("print").take(owner), pa.array(nth), distinct.take(pa.array(codes[found]))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "print", "nth", "word"])
                at += len(part)

    # Equal rows have equal words, so the id and a hash of the text name a row well enough.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("print"), "text")
    placed = keyed.mapInArrow(others, f"doc_id {id_type}, print long, nth long, word string").join(encoded.filter(F.col("n") < least), "word")
    in_order = F.array_sort(F.collect_set(F.struct("nth", "ids")))
    found = placed.groupBy(F.col("doc_id").alias("of"), F.col("print").alias("of_print")).agg(F.transform(in_order, lambda x: x["ids"]).alias("rare"))
    same = keyed["doc_id"].eqNullSafe(found["of"]) & (keyed["print"] == found["of_print"])
    return keyed.join(found, same, "left").select("doc_id", "text", "rare").mapInArrow(encoded_slices, result)


@lru_cache(maxsize=2)
def spellings(model: str) -> str:
    """What each id stands for, in hexadecimal UTF-8, as a JSON array."""
    p = processor(model)

    def spelled(i: int) -> bytes:
        piece = p.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if p.is_byte(i) else p.decode([i]).encode() if p.is_control(i) or p.is_unknown(i) else piece.replace(SPACE, " ").encode()

    return json.dumps([spelled(i).hex() for i in range(len(p))])


def decode(ids: Column, model: str) -> Column:
    """The text of each array of ids, less the space that encoding puts before a text; null for null.

    Bytes that make no characters are kept as they are; ids outside the vocabulary stand for nothing.
    """
    # One constant, which Spark parses once when it plans the query.
    spelled = F.from_json(F.lit(spellings(model)), "array<string>")
    whole = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(spelled, i)), "")).cast("string")
    return F.regexp_replace(whole, "^ ", "")
