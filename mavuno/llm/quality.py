"""Quality rules: which documents are prose worth keeping, by labelling their lines.

Every line with a word is described by a few coarse traits (length, symbols,
capitals, repetition). A linear-chain conditional random field, fitted on
labelled documents, marks each line as content or boilerplate with the Viterbi
path; a document stays when enough of its words stand on content lines. Plain
counts (too few words, mostly repeated passages) reject a document before that.

Defined cases: a null or empty text has no words and fails the word minimum.
Line ties go to content. Without labels of both kinds the model knows nothing
and calls every line content. Repeated rows are judged alike. Columns other
than the text are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mavuno.llm import words as W

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: Upper bounds of the bins of each line trait.
TRAITS = {
    "words": (2, 5, 16),
    "symbols_per_word": (0.02, 0.2, 0.6),
    "capital_share": (0.1, 0.3, 0.6),
    "distinct_share": (0.3, 0.6, 0.9),
    "letters_per_word": (3, 7, 12),
    "digit_share": (0.05, 0.2),
    "seen_before": (0.5,),
    "repeated_share": (0.1, 0.5),
}
BINS = [len(b) + 1 for b in TRAITS.values()]
STARTS = np.concatenate([[0], np.cumsum(BINS)[:-1]]).astype(np.int64)

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, content_lines long, content_words long"
)


@dataclass(frozen=True)
class LineModel:
    """Log-linear weights: of each trait bin for content, and of label pairs of neighbouring lines."""

    traits: np.ndarray
    pairs: np.ndarray

    @classmethod
    def blank(cls) -> LineModel:
        return cls(np.zeros(sum(BINS)), np.zeros((2, 2)))


def describe(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text, and the owner, word count and trait bins of each line that has a word."""
    not_space = 1 - W.byte_table(SPACES)
    not_space[0x80:0xC0] = 0  # continuation bytes belong to the character before them
    lines, per_text = W.split_lines(texts)
    owner = np.repeat(np.arange(len(texts)), per_text)
    words, per_line = W.split_words(lines)
    codes, distinct = W.numbered(words)
    line_of = np.repeat(np.arange(len(lines)), per_line)
    text_of = owner[line_of]

    windows = W.triples(codes, len(distinct))
    # A window that reaches into the next text is none.
    at = np.flatnonzero(text_of[: len(windows)] == text_of[2:]) if len(windows) else np.zeros(0, np.int64)
    found = np.zeros(len(windows), bool)
    found[at], _ = W.repeated(windows[at], text_of[at])
    in_repeat = np.zeros(len(codes), bool)
    for shift in range(3):
        in_repeat[shift : shift + len(found)] |= found

    full = per_line > 0
    line_codes, _ = W.numbered(lines.filter(pa.array(full)))
    _, later = W.repeated(line_codes, owner[full])

    n = np.maximum(per_line, 1)
    chars = np.maximum(W.class_counts(lines, not_space), 1)
    _, word_later = W.repeated(codes, line_of)
    symbols = W.class_counts(lines, W.byte_table(SYMBOLS))
    marks = symbols + W.class_counts(lines, W.byte_table("!?=+_~^@\\/{}[]"))
    of_line = lambda flags: np.bincount(line_of[flags], minlength=len(lines))
    traits = [
        per_line,
        marks / n,
        W.class_counts(lines, W.byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / chars,
        1 - of_line(word_later) / n,
        chars / n,
        W.class_counts(lines, W.byte_table("0123456789")) / chars,
        None,
        of_line(in_repeat) / n,
    ]
    traits = [later.astype(float) if t is None else t[full] for t in traits]
    bins = [np.searchsorted(np.array(b), t, side="right") + s for b, t, s in zip(TRAITS.values(), traits, STARTS)]
    total = lambda values, by: np.bincount(by, weights=values, minlength=len(texts)).astype(np.int64)
    return {
        "n_words": np.bincount(text_of, minlength=len(texts)),
        "word_chars": total(W.class_counts(lines, not_space), owner),
        "n_symbols": total(symbols, owner),
        "n_dup_lines": total(later, owner[full]),
        "n_repeat_words": total(in_repeat, text_of),
        "owner": owner[full],
        "line_words": per_line[full],
        "bins": np.stack(bins, axis=1) if full.any() else np.zeros((0, len(BINS)), np.int64),
    }


def _steps(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each owner's lines start, how many there are, and the owners by falling count."""
    starts = np.flatnonzero(np.concatenate([[True], np.diff(owner) != 0])) if len(owner) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(owner)))
    return starts, counts, np.argsort(-counts, kind="stable")


def label_lines(model: LineModel, bins: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The most probable labels (1 content, 0 boilerplate) of each text's lines; all texts advance together."""
    content = model.traits[bins].sum(axis=1)
    starts, counts, order = _steps(owner)
    came_from = np.zeros((len(owner), 2), np.int8)
    labels = np.ones(len(owner), np.int64)
    starts, counts = starts[order], counts[order]
    score = np.zeros((len(starts), 2))
    for step in range(int(counts.max(initial=0))):
        live = int(np.searchsorted(-counts, -step, side="left"))
        at = starts[:live] + step
        if step:
            # best[t, to] over the label before; a tie goes to content.
            ways = score[:live, :, None] + model.pairs[None]
            came_from[at] = ways[:, 1] >= ways[:, 0]
            score[:live] = ways.max(axis=1)
        score[:live, 1] += content[at]
    if len(starts):
        labels[starts + counts - 1] = score[:, 1] >= score[:, 0]
    for step in range(int(counts.max(initial=0)) - 1, 0, -1):
        live = int(np.searchsorted(-counts, -step, side="left"))
        at = starts[:live] + step
        labels[at - 1] = came_from[at, labels[at]]
    return labels


def fit(sequences: list[np.ndarray], labels: list[int], rounds: int = 200, rate: float = 0.3, decay: float = 1e-3) -> LineModel:
    """Maximum-likelihood weights from line traits whose lines all bear their document's label.

    ``sequences`` holds one (lines, traits) array of bins a document. Gradients
    come from the forward-backward sums; steps are Adam's.
    """
    keep = [i for i, s in enumerate(sequences) if len(s)]
    if len({labels[i] for i in keep}) < 2:
        return LineModel.blank()
    keep.sort(key=lambda i: -len(sequences[i]))
    size = np.array([len(sequences[i]) for i in keep])
    bins = np.zeros((len(keep), size[0], len(BINS)), np.int64)
    for row, i in enumerate(keep):
        bins[row, : size[row]] = sequences[i]
    there = np.arange(size[0])[None] < size[:, None]
    gold = np.array([labels[i] for i in keep])
    live = there.sum(axis=0)
    weights, first, second = np.zeros(sum(BINS) + 4), 0.0, 0.0
    seen = np.bincount(bins[there].ravel(), np.repeat(np.repeat(gold, size), len(BINS)), sum(BINS))
    follow = np.array([[((size - 1) * (gold == 0)).sum(), 0], [0, ((size - 1) * (gold == 1)).sum()]], float)
    for step in range(1, rounds + 1):
        traits, pairs = weights[:-4], weights[-4:].reshape(2, 2)
        emit = np.zeros((*there.shape, 2))
        emit[..., 1] = traits[bins].sum(axis=2)
        ahead, back = emit.copy(), np.zeros_like(emit)
        for t in range(1, size[0]):
            n = live[t]
            ahead[:n, t] += np.logaddexp.reduce(ahead[:n, t - 1, :, None] + pairs, axis=1)
        for t in range(size[0] - 2, -1, -1):
            n = live[t + 1]
            back[:n, t] = np.logaddexp.reduce(pairs + (emit[:n, t + 1] + back[:n, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, 0] + back[:, 0], axis=1)
        chance = np.exp(ahead[..., 1] + back[..., 1] - total[:, None])
        expected = np.bincount(bins[there].ravel(), np.repeat(chance[there], len(BINS)), sum(BINS))
        joint = ahead[:, :-1, :, None] + pairs + (emit + back)[:, 1:, None, :] - total[:, None, None, None]
        slope = np.append(seen - expected, follow - np.exp(joint[there[:, 1:]]).sum(axis=0)) / there.sum() - decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights = weights + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(weights[:-4], weights[-4:].reshape(2, 2))


def fit_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = 2000, max_lines: int = 64) -> LineModel:
    """Fit the line model on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad).
    The traits of the lines are taken on the executors and only they reach the
    driver, in runs of at most ``max_lines`` lines.
    """
    chosen = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def traits(batches):
        for batch in batches:
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            at = 0
            for part in W.slices(batch.column("text")):
                found = describe(part)
                starts, counts, _ = _steps(found["owner"])
                runs = [(s + k, min(s + n, s + k + max_lines), s) for s, n in zip(starts, counts) for k in range(0, n, max_lines)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "quality": pa.array([int(quality[at + found["owner"][s]]) for _, _, s in runs], pa.int32()),
                        "bins": pa.array([found["bins"][a:b].astype(np.uint8).tobytes() for a, b, _ in runs], pa.binary()),
                    }
                )
                at += len(part)

    rows = texts.mapInArrow(traits, "quality int, bins binary").collect()
    # Rows come in no fixed order; sums of floats depend on it.
    rows.sort(key=lambda r: (len(r.bins), bytes(r.bins), r.quality))
    return fit([np.frombuffer(r.bins, np.uint8).reshape(-1, len(BINS)).astype(np.int64) for r in rows], [int(r.quality == 1) for r in rows])


def assess(text: Column, model: LineModel) -> Column:
    """A struct of the counts in ``RESULT`` for each text."""

    def judged(texts: pa.Array) -> pa.Array:
        columns: dict[str, list[np.ndarray]] = {c.split()[0]: [] for c in RESULT.split(", ")}
        for part in W.slices(texts):
            found = describe(part)
            labels = label_lines(model, found["bins"], found["owner"])
            by = lambda values: np.bincount(found["owner"], weights=values, minlength=len(part)).astype(np.int64)
            found |= {"n_lines": by(np.ones(len(labels))), "content_lines": by(labels), "content_words": by(labels * found["line_words"])}
            for name, values in columns.items():
                values.append(found[name])
        flat = [pa.array(np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64)) for v in columns.values()]
        return pa.StructArray.from_arrays(flat, names=list(columns))

    judged.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(judged, RESULT)(text)


def base_failed(found: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in passages that the text repeats."""
    return (found.n_words < min_words) | (100 * found.n_repeat_words > max_repeat_percent * found.n_words)


def kept(found: Column, min_content: float = 0.5) -> Column:
    """Passes the plain counts, and at least ``min_content`` of its words stand on content lines."""
    return ~base_failed(found) & (found.content_words >= min_content * found.n_words)


def keep_good(docs: DataFrame, model: LineModel) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.filter(kept(assess(docs["text"], model)))
