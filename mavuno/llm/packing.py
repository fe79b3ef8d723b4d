"""Pack tokenized documents into training sequences of one size with next to no padding.

Each document becomes its token ids and an end mark; only longer ones are cut
into sequence-sized pieces. The plan needs nothing but how many pieces there are
of each length, a table bounded by the sequence size: the longest piece left
opens a sequence, and the gap is looked up in an index of single lengths, sums
of two and sums of three. An exact complement closes the sequence; failing that,
the largest piece that fits goes in and the smaller gap is looked up again. A
combination is used as often as its lengths last. Pieces then find their place
by their length and their rank among the pieces of that length.

Defined cases: a null or empty text is its end mark alone. Repeated rows are
packed each. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import json
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from mavuno.llm import words as W
from mavuno.llm.groups import cut_lineage

#: Characters before this one are Latin letters, digits and signs without combining marks.
LATIN = 0x130


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space, so that words can be encoded once each."""

    def __init__(self, path: str, remembered: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.remembered = remembered
        whole, halves = self._whole("Ab 1 \n c."), b"".join(map(self._whole, ("Ab", "1", "c.")))
        if whole != halves:
            raise ValueError(f"{path} does not drop white space: its words can't be encoded one by one")
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        # The tokenizer writes each byte of a character as a letter of its own.
        seen = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {b: x for c in range(LATIN) for b, x in zip(chr(c).encode(), seen(chr(c))[0][0])}

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        # Up to here lower case and composed form are the same for every library.
        if ord(max(word)) >= LATIN or any(t in word for t in self.added):
            return self._whole(word)
        ids = []
        for part in self.split(word.lower()):
            if (found := self.parts.get(part)) is None:
                spelled = part.encode().decode("latin-1").translate(self.letters)
                found = self.parts[part] = array("I", [x.id for x in self.tokenizer.model.tokenize(spelled)]).tobytes()
            ids.append(found)
        return b"".join(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        if len(self.words) + len(self.parts) > self.remembered:
            self.words, self.parts = {}, {}
        words, per_text = W.split_words(texts)
        codes, distinct = W.numbered(words)
        ids = []
        for word in distinct.to_numpy(zero_copy_only=False).tolist():
            if (found := self.words.get(word)) is None:
                found = self.words[word] = self._word(word)
            ids.append(found)
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, start = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(size) - size
        n = size[codes]
        ends = np.cumsum(n)
        at = np.arange(n.sum()) + np.repeat(start[codes] - (ends - n), n)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
        return pool[at], np.diff(bounds)


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """One row a piece: doc_id, piece, start, length, ids_crc32, the ids if wanted, and its rank (block, nth).

    ``nth`` counts the pieces of one length within ``block``, the task that made them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, block int, nth long"

    def cut(batches):
        block, before = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            at = 0
            for texts in W.slices(batch.column("text"), 4 * W.SLICE_BYTES):
                ids, n = encoder(tokenizer).encode(texts)
                full = np.full(len(ids) + len(n), end_id, np.uint32)
                full[np.arange(len(ids)) + np.repeat(np.arange(len(n)), n)] = ids
                n = n + 1
                pieces = -(-n // size)
                doc = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(n[doc] - start, size)
                ends = np.cumsum(length)
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - first
                nth += before[length]
                before += np.bincount(length, minlength=size + 1)
                columns = {
                    "doc_id": batch.column("doc_id").slice(at, len(texts)).take(pa.array(doc)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(full[b - k : b].astype("<u4")) for b, k in zip(ends.tolist(), length.tolist())], pa.int64()),
                    "block": pa.array(np.full(len(doc), block, np.int32)),
                    "nth": pa.array(nth),
                }
                if keep_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(full.view(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Combinations of piece lengths, each of at most ``size`` in all, and how often to use them."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    free = left.copy()

    def sums_of_two() -> np.ndarray:
        wave = np.fft.rfft(free > 0, 2 * size + 2)
        return np.fft.irfft(wave * wave, 2 * size + 2) > 0.5

    def two(gap: int) -> list[int]:
        """Two free lengths that add up to ``gap``, as unlike as can be."""
        there = free[1:gap] > 0
        for low in (np.flatnonzero((there & there[::-1])[: gap // 2])[:2] + 1).tolist():
            if 2 * low != gap or free[low] > 1:
                return [gap - low, low]
        return []

    def three(gap: int) -> list[int]:
        nonlocal sums
        for fresh in (False, True):
            if fresh:  # lengths may have run out since the index was made
                sums = sums_of_two()
            for a in (np.flatnonzero((free[1:gap] > 0) & sums[gap - 1 : 0 : -1])[::-1] + 1).tolist():
                free[a] -= 1
                pair = two(gap - a)
                free[a] += 1
                if pair:
                    return [a, *pair]
                if not fresh:
                    break
            else:
                return []
        return []

    sums = sums_of_two()
    plan = []
    while len(there := np.flatnonzero(left)):
        free[:] = left
        items, gap = [int(there[-1])], size - int(there[-1])
        free[items[0]] -= 1
        while gap:
            found = [gap] if free[gap] else (two(gap) or three(gap)) if gap <= 3 * there[-1] else []
            if not found:
                fits = np.flatnonzero(free[: gap + 1])
                if not len(fits):
                    break
                found = [int(fits[-1])]
            for x in found:
                free[x] -= 1
            items += found
            gap -= sum(found)
        lengths, uses = np.unique(items, return_counts=True)
        times = int((left[lengths] // uses).min())
        left[lengths] -= times * uses
        plan.append((sorted(items, reverse=True), times))
    return plan


def place(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each, without the columns block and nth."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, sequence, used = [], 0, dict.fromkeys(counts, 0)
    for items, times in plan_sequences(counts, size):
        offset = 0
        for length in dict.fromkeys(items):
            copies = items.count(length)
            slots.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            offset += copies * length
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    # Length and rank in one number, to find a piece's slot by one search.
    wide = max(counts.values(), default=0) + 1
    keys = table[:, 0] * wide + table[:, 1]

    def found(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (x.to_numpy(zero_copy_only=False) for x in (length, rank))
        slot = table[np.searchsorted(keys, length * wide + rank, side="right") - 1]
        turn = rank - slot[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(slot[:, 3] + turn // slot[:, 2]), pa.array(slot[:, 4] + turn % slot[:, 2] * length)], names=["sequence_id", "offset"]
        )

    found.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    of_block = pieces.groupBy("length", "block").count()
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = of_block.select("length", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rest = [c for c in pieces.columns if c not in ("block", "nth")]
    spot = F.arrow_udf(found, "sequence_id long, offset long")(F.col("length"), F.col("nth") + F.col("before"))
    return pieces.join(before, ["length", "block"]).select(*rest, spot.alias("spot")).select(*rest, "spot.*")


def pack(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return place(cut_lineage(tokenized_pieces(docs, tokenizer, size, end_id, keep_ids)), size)
