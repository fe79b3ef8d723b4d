"""Personal data in texts: e-mail and network addresses, card and telephone numbers, and numbers known by their shape.

Four kinds have a form of their own and are matched by it. Others, such as
national telephone, account and identity numbers, only differ from prices, dates
and quantities in the shape of their words and of the words around them. A
linear-chain conditional random field over such shapes, fitted on a small
labelled table, marks them along the Viterbi path. Only words with a digit can
be part of such a number, so each run of them on a line is a chain of its own and
the rest of a text costs nothing.

Defined cases: a null or empty text has no spans. Spans count characters from 0,
their end is exclusive. A number marked by its shape that overlaps a match by
form is left out. Repeated rows are judged alike; no other column is read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mavuno.llm import words as W
from mavuno.llm.labelled_numbers import EXAMPLES

FORMS = ("email", "ip", "card", "phone")
SHAPES = ("local_phone", "account", "identity")
KINDS = FORMS + SHAPES
SPANS = "array<struct<start int, end int, kind string>>"

# No part of a match can end inside a run of its characters, so runs are taken whole: long ones cost one pass.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER_WORD = re.compile(r"(?<![^\t-\r ])[^\t-\r 0-9]*+[0-9][^\t-\r ]*+")
WORD_BEFORE = re.compile(r"[^\t-\r ]+ ?$")

#: Upper bounds of the bins of each trait of a word.
TRAITS = {
    "digits": (1, 2, 3, 4, 5, 6, 7, 9, 12),
    "capitals": (0, 1, 2, 4),
    "small_letters": (0, 2),
    "hyphens": (0, 1, 2),
    "dots": (0, 1, 3),
    "brackets": (0, 1),
    "other_marks": (0, 1),
    "digits_in_run": (2, 4, 6, 8, 9, 10, 11, 12, 15, 20),
    "words_in_run": (1, 2, 3, 4, 5, 6, 7),
    "place_in_run": (0, 1),
    "digits_before": (0, 1, 2, 3, 4, 5),
    "digits_after": (0, 1, 2, 3, 4, 5),
    "starts_with_zero": (0,),
    "word_before": (0, 1, 2),
}
BINS = [len(b) + 1 for b in TRAITS.values()]
STARTS = np.concatenate([[0], np.cumsum(BINS)[:-1]]).astype(np.int64)


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            yield start, (done := found.end())
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def by_form(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything matched by its form."""
    found = [(*span, "email") for span in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups()):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 2 * 19 and 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), "phone"))
    return found


@dataclass
class Runs:
    """Words with digits in order: their places, the run each belongs to, and what stands before the run."""

    text: list[int]
    spans: list[tuple[int, int]]
    words: list[str]
    run: list[int]
    before: list[int]

    @classmethod
    def of(cls, texts: Iterable[tuple[int, str]]) -> Runs:
        runs, number = cls([], [], [], [], []), -1
        for at, text in texts:
            last = None
            for m in NUMBER_WORD.finditer(text):
                if last is None or m.start() != last + 1 or text[last] != " ":
                    number += 1
                    word = WORD_BEFORE.search(text, max(0, m.start() - 20), m.start())
                    cue = 0 if word is None else 3 if word[0].rstrip()[-1] in ".:" else 2 if word[0][0].isupper() else 1
                last = m.end()
                runs.text.append(at)
                runs.spans.append(m.span())
                runs.words.append(m[0])
                runs.run.append(number)
                runs.before.append(cue)
        return runs

    def traits(self) -> np.ndarray:
        """The bin of each trait of each word."""
        words, run = pa.array(self.words, pa.large_string()), np.array(self.run, np.int64)
        if not len(run):
            return np.zeros((0, len(BINS)), np.int64)
        count = lambda chars: W.class_counts(words, W.byte_table(chars))
        digits = count("0123456789")
        first = np.flatnonzero(np.append(True, np.diff(run) != 0))
        size = np.diff(np.append(first, len(run)))
        near = lambda shift: np.where(np.roll(run, shift) == run, np.roll(digits, shift), 0) * (len(run) > 1)
        place = np.arange(len(run)) - np.repeat(first, size)
        values = [
            digits,
            count("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            count("abcdefghijklmnopqrstuvwxyz"),
            count("-"),
            count("."),
            count("()"),
            count(",:/%$|=*#_<>&!?'\""),
            np.repeat(np.add.reduceat(digits, first), size),
            np.repeat(size, size),
            place,
            np.where(place > 0, near(1), 0),
            np.where(place < np.repeat(size, size) - 1, near(-1), 0),
            pc.match_substring_regex(words, r"^\(?0").to_numpy(zero_copy_only=False).astype(np.int64),
            np.array(self.before),
        ]
        return np.stack([np.searchsorted(b, v) + s for b, v, s in zip(TRAITS.values(), values, STARTS)], axis=1)


@dataclass(frozen=True)
class Tagger:
    """Log-linear weights: of each trait bin for each label, and of the labels of neighbouring words; label 0 is no kind."""

    traits: np.ndarray
    moves: np.ndarray

    def labels(self, bins: np.ndarray, run: np.ndarray) -> np.ndarray:
        """The most probable labels of each run's words; all runs advance together. Ties go to the lower label."""
        emit = self.traits[bins].sum(axis=1)
        starts = np.flatnonzero(np.append(True, np.diff(run) != 0)) if len(run) else np.zeros(0, np.int64)
        size = np.diff(np.append(starts, len(run)))
        order = np.argsort(-size, kind="stable")
        starts, size = starts[order], size[order]
        came_from, labels = np.zeros(emit.shape, np.int8), np.zeros(len(run), np.int64)
        score = emit[starts]
        for step in range(1, int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -step, side="left"))
            ways = score[:live, :, None] + self.moves
            came_from[starts[:live] + step] = ways.argmax(axis=1)
            score[:live] = ways.max(axis=1) + emit[starts[:live] + step]
        if len(run):
            labels[starts + size - 1] = score.argmax(axis=1)
        for step in range(int(size.max(initial=0)) - 1, 0, -1):
            at = starts[: int(np.searchsorted(-size, -step, side="left"))] + step
            labels[at - 1] = came_from[at, labels[at]]
        return labels


def read_marks(line: str) -> tuple[str, list[tuple[int, int, str]]]:
    """A labelled line without its marks, and the spans they gave."""
    text, spans = "", []
    for part in re.split(r"(\[\w+\|[^]]*\])", line):
        if m := re.fullmatch(r"\[(\w+)\|([^]]*)\]", part):
            spans.append((len(text), len(text) + len(m[2]), m[1]))
            part = m[2]
        text += part
    return text, spans


def fit_tagger(examples: Iterable[str] = EXAMPLES, rounds: int = 300, rate: float = 0.1, decay: float = 0.01) -> Tagger:
    """Maximum-likelihood weights from labelled lines, with gradients from the forward-backward sums and Adam's steps."""
    lines = [read_marks(line) for line in examples]
    runs = Runs.of(enumerate(text for text, _ in lines))
    kind_at = lambda at, span: next((1 + SHAPES.index(k) for a, b, k in lines[at][1] if a < span[1] and span[0] < b), 0)
    gold, bins, run = np.array([kind_at(*w) for w in zip(runs.text, runs.spans)], np.int64), runs.traits(), np.array(runs.run, np.int64)
    kinds, traits = 1 + len(SHAPES), sum(BINS)
    groups = [np.flatnonzero(run == r) for r in np.unique(run)]
    pairs = np.concatenate([g[1:] for g in groups]) if groups else np.zeros(0, np.int64)
    seen = np.zeros((traits + kinds, kinds))
    np.add.at(seen, (bins, gold[:, None]), 1)
    np.add.at(seen, (traits + gold[pairs - 1], gold[pairs]), 1)
    weights, first, second = np.zeros_like(seen), 0.0, 0.0
    for step in range(1, rounds + 1):
        emit, moves = weights[:traits][bins].sum(axis=1), weights[traits:]
        expected = np.zeros_like(seen)
        for group in groups:
            ahead, back = emit[group].copy(), np.zeros((len(group), kinds))
            for t in range(1, len(group)):
                ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + moves, axis=0)
            for t in range(len(group) - 2, -1, -1):
                back[t] = np.logaddexp.reduce(moves + (emit[group[t + 1]] + back[t + 1]), axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            np.add.at(expected, bins[group], np.exp(ahead + back - total)[:, None, :])
            joint = ahead[:-1, :, None] + moves + (emit[group] + back)[1:, None, :] - total
            expected[traits:] += np.exp(joint).sum(axis=0)
        slope = (seen - expected) / max(1, len(groups)) - decay * weights / max(1, len(groups))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Tagger(weights[:traits], weights[traits:])


def by_shape(texts: list[tuple[int, str]], tagger: Tagger) -> Iterator[tuple[int, tuple[int, int, str]]]:
    """The numbered text and span of every number that the tagger marks, without marks around it."""
    runs = Runs.of(texts)
    labels, text_of = tagger.labels(runs.traits(), np.array(runs.run, np.int64)), dict(texts)
    marked = np.flatnonzero(labels)
    same = (np.diff(marked) == 1) & (np.diff(labels[marked]) == 0) & (np.diff(np.array(runs.run, np.int64)[marked]) == 0)
    for group in np.split(marked, np.flatnonzero(~same) + 1) if len(marked) else ():
        text, start, end = runs.text[group[0]], runs.spans[group[0]][0], runs.spans[group[-1]][1]
        inner = re.search(r"[(+]?[^\W_].*[^\W_]|[^\W_]", text_of[text][start:end])
        yield text, (start + inner.start(), start + inner.end(), SHAPES[labels[group[0]] - 1])


def personal_spans(text: Column, tagger: Tagger) -> Column:
    """The spans of personal data of each text (``SPANS``), by start and then in the order of ``KINDS``."""

    def of_part(texts: pa.Array) -> list[list[dict]]:
        spans: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        telling = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
        some = list(zip(telling.tolist(), texts.take(pa.array(telling)).to_pylist()))
        for at, text in some:
            spans[at] = by_form(text)
        forms = {at: sorted(spans[at]) for at, _ in some if spans[at]}
        for at, span in by_shape(some, tagger):
            if not any(a < span[1] and span[0] < b for a, b, _ in forms.get(at, ())):
                spans[at].append(span)
        in_order = lambda s: (s[0], KINDS.index(s[2]))
        return [[dict(zip(("start", "end", "kind"), s)) for s in sorted(found, key=in_order)] for found in spans]

    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array([spans for part in W.slices(texts) for spans in of_part(part)], kind)

    found.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(found, SPANS)(text)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
