"""Count the tokens of texts without encoding them.

Under a byte-level tokenizer every piece between two spaces can be counted by
itself. Most of what the tokenizer splits a text into is in its vocabulary, and
for these strings it is proved once, before any text is read, that they encode
alone as one token: they count as one without a look at the merge rules. Only
the rest is merged, once for each distinct string a worker meets.

Defined cases: a null or empty text has no tokens. A text with the tokenizer's
special strings, or with white space next to a space, is counted as a whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mavuno.llm import words as W

#: A space beside other white space, or at the end: there a piece's tokens depend on its neighbour.
UNEVEN = r" [\s\x0b\x{85}\p{Z}]|[\s\x0b\x{85}\p{Z}] | $"


class TokenCounter:
    def __init__(self, path: str, remembered: int = 1_000_000):
        self.tokenizer = t = Tokenizer.from_file(path)
        self.added = [x.content for x in t.get_added_tokens_decoder().values()]
        self.split = t.pre_tokenizer.pre_tokenize_str
        self.merge = t.model.tokenize
        self.whole = {s for s in t.get_vocab(with_added_tokens=False) if len(self.merge(s)) == 1}
        self.pieces: dict[str, int] = {}
        self.rest: dict[str, int] = {}
        self.remembered = remembered
        parts = lambda text: [p for p, _ in self.split(text)]
        if t.normalizer or parts("Ab, cd.\nEf 12") != parts("Ab,") + parts(" cd.\nEf") + parts(" 12"):
            raise ValueError(f"{path} does not join a space to the word after it: its pieces can't be counted one by one")

    def count(self, text: str) -> int:
        """The tokens of a text without special strings."""
        total = 0
        for part, _ in self.split(text):
            if part in self.whole:
                total += 1
            elif (n := self.rest.get(part)) is not None:
                total += n
            else:
                n = self.rest[part] = len(self.merge(part))
                total += n
        return total

    def count_all(self, texts: pa.Array) -> np.ndarray:
        if len(self.pieces) + len(self.rest) > self.remembered:
            self.pieces, self.rest = {}, {}
        special = np.zeros(len(texts), bool)
        for content in self.added:
            special |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False) & ~special
        even = ~special & ~uneven
        counts = np.zeros(len(texts), np.int64)
        pieces, n = W.flatten(pc.split_pattern(texts.filter(pa.array(even)), " "), keep_empty=True)
        if len(pieces):
            codes, distinct = W.numbered(pieces)
            of_piece = []
            for piece in distinct.to_numpy(zero_copy_only=False).tolist():
                if (found := self.pieces.get(piece)) is None:
                    found = self.pieces[piece] = self.count(" " + piece)
                of_piece.append(found)
            each = np.array(of_piece)[codes]
            # No space stands before a text's first piece.
            first = np.cumsum(n) - n
            each[first] = [self.count(p) for p in pieces.take(pa.array(first)).to_pylist()]
            counts[even] = np.add.reduceat(each, first)
        for at in np.flatnonzero(uneven).tolist():
            counts[at] = self.count(texts[at].as_py())
        for at in np.flatnonzero(special).tolist():
            counts[at] = len(self.tokenizer.encode(texts[at].as_py(), add_special_tokens=False).ids)
        return counts


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter for all tasks of a worker process."""
    return TokenCounter(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of each text."""

    def counted(texts: pa.Array) -> pa.Array:
        parts = [counter(tokenizer).count_all(p) for p in W.slices(texts, 4 * W.SLICE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    counted.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(counted, "long")(text)
