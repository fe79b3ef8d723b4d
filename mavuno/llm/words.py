"""Words and lines of text batches, split and numbered with Arrow and numpy.

A word is a run of characters other than ASCII white space. All functions take
whole texts; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of at most ``max_bytes`` each, or one longer text, without nulls."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(at, upto - at)
        at = upto


def flatten(lists: pa.Array, keep_empty: bool = False) -> tuple[pa.Array, np.ndarray]:
    """The strings of all lists in order, and how many belong to each list."""
    parts = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    if not keep_empty:
        full = pc.greater(pc.binary_length(parts), 0)
        parts, owner = parts.filter(full), owner[full.to_numpy(zero_copy_only=False)]
    return parts, np.bincount(owner, minlength=len(lists))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of words of each text."""
    return flatten(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All newline-separated lines of the texts in order, and the number of lines of each text."""
    return flatten(pc.split_pattern(texts, "\n"), keep_empty=True)


def numbered(parts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each string, equal for equal strings, and the distinct strings by number."""
    coded = parts.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def class_counts(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Sum of ``table[byte]`` over the UTF-8 bytes of each text; ``table`` has 256 small integers."""
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or ends[0] == ends[-1]:
        return np.zeros(len(texts), np.int64)
    sums = np.zeros(ends[-1] - ends[0] + 1, np.int64)
    np.cumsum(table[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]], out=sums[1:])
    return np.diff(sums[ends - ends[0]])


def byte_table(chars: str) -> np.ndarray:
    """1 for the bytes of the ASCII characters ``chars``, else 0."""
    table = np.zeros(256, np.int64)
    table[np.frombuffer(chars.encode("ascii"), np.uint8)] = 1
    return table


def repeated(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which codes occur twice or more within their owner, and which of these are not the first.

    ``owner`` must not decrease.
    """
    order = np.argsort(codes, kind="stable")
    same = (np.diff(codes[order]) == 0) & (np.diff(owner[order]) == 0)
    again, later = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    later[order[1:][same]] = True
    again[order[:-1][same]] = True
    return again | later, later


def triples(codes: np.ndarray, distinct: int) -> np.ndarray:
    """One number for each window of three codes, equal for equal windows only."""
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    pairs = codes[:-1] * distinct + codes[1:]
    if distinct > 1 << 21:
        _, pairs = np.unique(pairs, return_inverse=True)
    return pairs[:-1] * distinct + codes[2:]
