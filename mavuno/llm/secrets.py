"""Find credentials in texts by their form and by how random they look, with Spark SQL functions only.

Three patterns catch the usual forms: an assignment to a telling name, an access
key id, and a long hexadecimal run. Any other long run of key characters is put
to three tests of its inferred encoding (hexadecimal, letters and digits of one
case, base64): are its characters used evenly (chi-squared), does it alternate
between the alphabet's halves as often as chance would (runs), and are
neighbours unrelated (serial correlation)? Generated keys pass by chance alone,
so their p-values spread evenly from 0 to 1, while words and paths fall near 0.
For each range of lengths the share of generated strings is read off the upper
half of the corpus's p-values, and the bar is set where no more than
``false_share`` of what passes is expected to be anything else.

Positions count code points from 0, ends exclusive. Defined cases: a null or
empty text has no spans. Repeated rows get equal spans. Runs of digits alone are
numbers, not keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mavuno.llm.arrays import bound, running

#: Kinds in their order where spans start together.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_LIKE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
MARK, STAND_IN = "", ""

HEX_DIGITS = "0123456789abcdef"
LETTERS_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

#: Lower ends of the length ranges that get a bar of their own.
LENGTHS = (20, 24, 32, 48, 96)
BINS = 100

SPAN = "struct<start:int,end:int,value:string>"


def matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that do not overlap, as an array of (start, end, value)."""
    pieces = F.split(F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(STAND_IN)), pattern, f"{MARK}$0{MARK}"), MARK)

    def placed(pieces: Column) -> Column:
        ends = running(F.transform(pieces, F.length), lambda a, b: a + b, F.lit(0))
        span = lambda piece, end: F.struct((end - F.length(piece)).alias("start"), end.alias("end"), piece.alias("value"))
        # Every second piece is a match.
        return F.filter(F.zip_with(pieces, ends, span), lambda _, at: at % 2 == 1)

    return bound(pieces, lambda p: F.when(F.size(p) > 1, placed(p)).otherwise(F.array().cast(f"array<{SPAN}>")))


def below(z: Column) -> Column:
    """The normal distribution function, to about three digits."""
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), 1.5976 * z + 0.070565988 * z * z * z))))


def randomness(value: Column) -> Column:
    """The chance that a random string of this encoding and length looks less random than ``value``."""
    lower = F.lower(value)
    one_case = (lower == value) | (F.upper(value) == value)
    is_hex = one_case & lower.rlike("^[0-9a-f]+$")
    plain = one_case & lower.rlike("^[a-z0-9]+$")
    alphabet = F.when(is_hex, HEX_DIGITS).when(plain, LETTERS_DIGITS).otherwise(BASE64)
    spelled = F.when(plain, lower).otherwise(F.translate(value, "-_", "+/"))
    codes = F.transform(F.filter(F.split(spelled, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c).cast("double"))
    facts = F.struct(F.length(alphabet).cast("double").alias("k"), F.size(codes).cast("double").alias("n"), codes.alias("x"))

    def tests(s: Column) -> Column:
        k, n, x = s["k"], s["n"], s["x"]
        total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, b: a + b)
        neighbours = lambda f: F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), f)
        squares = total(F.transform(F.array_distinct(x), lambda c: F.pow(F.size(F.filter(x, lambda y: y == c)).cast("double"), F.lit(2.0))))
        free = 2 / (9 * (k - 1))
        even = 1 - below((F.pow(F.greatest(F.lit(0.0), k / n * squares - n) / (k - 1), F.lit(1 / 3)) - (1 - free)) / F.sqrt(free))
        middle = (k + 1) / 2
        high = F.size(F.filter(x, lambda c: c > middle)).cast("double")
        expected = 2 * high * (n - high) / n
        runs = total(neighbours(lambda a, b: F.when((a > middle) != (b > middle), 1.0).otherwise(0.0)))
        spread = F.sqrt(F.greatest(F.lit(1e-9), expected * (expected - 1) / (n - 1)))
        alternate = 2 * (1 - below(F.abs(runs - expected) / spread))
        mean = total(x) / n
        around = total(F.transform(x, lambda c: (c - mean) * (c - mean)))
        together = total(neighbours(lambda a, b: (a - mean) * (b - mean)))
        unrelated = 2 * (1 - below(F.abs(together / F.greatest(around, F.lit(1e-9)) + 1 / n) * F.sqrt(n)))
        # The least of three independent p-values, made even again.
        return 1 - F.pow(1 - F.least(even, alternate, unrelated), F.lit(3.0))

    tested = F.element_at(F.transform(F.array(facts), tests), 1)
    return F.when(value.rlike("^[0-9]+$"), 0.0).otherwise(tested)


def length_range(value: Column) -> Column:
    return sum(((F.length(value) >= n).cast("int") for n in LENGTHS), F.lit(0))


def randomness_bars(docs: DataFrame, false_share: float = 0.05, least: float = 0.01) -> dict[int, float]:
    """For each length range the smallest p-value that passes, from all key-like strings of the corpus.

    Each string counts once, however often it stands in the corpus: copies would
    bend the spread of the p-values. Only a histogram of ``BINS`` counts for each
    range reaches the driver.
    """
    found = docs.select(F.explode(matches(docs["text"], KEY_LIKE)).alias("m")).select(F.col("m.value").alias("value")).distinct()
    tested = found.select(length_range(F.col("value")).alias("range"), F.floor(randomness(F.col("value")) * (BINS - 1e-6)).cast("int").alias("bin"))
    counts: dict[int, list[int]] = {}
    for row in tested.groupBy("range", "bin").count().collect():
        counts.setdefault(row["range"], [0] * BINS)[max(0, row["bin"])] += row["count"]
    bars = {}
    for range_, bins in counts.items():
        # One more than seen, or a single key would never pass.
        generated = 2 * (sum(bins[BINS // 2 :]) + 1)
        for bin_ in range(int(least * BINS), BINS):
            passing = sum(bins[bin_:])
            if passing and 1 - generated * (1 - bin_ / BINS) / passing <= false_share:
                bars[range_] = bin_ / BINS
                break
    return bars


def secret_spans(text: Column, bars: dict[int, float]) -> Column:
    """All spans (start, end, kind) of a text by start, then kind; ``kind`` is a place in ``KINDS``."""
    kind = lambda spans, k: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    assign = F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    base = F.concat(kind(assign, 0), kind(matches(text, ACCESS), 1), kind(matches(text, HEX), 2))
    key_like = kind(matches(text, KEY_LIKE), 3)

    def passes(s: Column) -> Column:
        bar = F.lit(2.0)
        for range_, least in bars.items():
            bar = F.when(length_range(s["value"]) == range_, least).otherwise(bar)
        return randomness(s["value"]) >= bar

    def apart(spans: Column) -> Column:
        """The spans without key-like ones that overlap another kind's. Key-like spans never overlap each other."""
        is_random = lambda s: s["kind"] == 3
        ends = running(F.transform(spans, lambda s: F.when(is_random(s), 0).otherwise(s["end"])), F.greatest, F.lit(0))
        met = F.zip_with(spans, ends, lambda s, end: F.struct(s.alias("span"), (is_random(s) & (end > s["start"])).alias("overlaps")))
        meets_next = lambda s, after: is_random(s) & F.coalesce(~is_random(after) & (after["start"] < s["end"]), F.lit(False))
        following = F.slice(spans, F.lit(2), F.size(spans))
        kept = F.zip_with(met, following, lambda m, after: F.when(~m["overlaps"] & ~meets_next(m["span"], after), m["span"]))
        return F.when(F.exists(spans, is_random), F.array_compact(kept)).otherwise(spans)

    # Only what no other kind has found is tested.
    found = F.filter(bound(F.array_sort(F.concat(base, key_like)), apart), lambda s: (s["kind"] < 3) | passes(s))
    plain = F.transform(found, lambda s: F.struct(*(s[c].alias(c) for c in ("start", "kind", "end"))))
    return F.coalesce(plain, F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document."""
    return docs.select("doc_id", secret_spans(docs["text"], randomness_bars(docs)).alias("spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with each secret replaced by ``mark``; overlapping spans count as one.

    A column n_chars, if there is one, gets the new length where a text changed.
    """

    def uncovered(spans: Column) -> Column:
        """The starts and ends of the joined spans."""

        def step(done: Column, s: Column) -> Column:
            last = F.element_at(done, -1)
            own = F.struct(s["start"].alias("start"), s["end"].alias("end"))
            longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
            return F.when(s["start"] >= last["end"], F.concat(done, F.array(own))).otherwise(
                F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
            )

        none = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))
        return F.aggregate(spans, none, step)

    # The document travels as one value, so that no column of its own can clash with what is worked out here.
    found = docs.select(F.struct("*").alias("doc"), uncovered(secret_spans(docs["text"], randomness_bars(docs))).alias("spans"))
    text, spans = F.col("doc").getField("text"), F.col("spans")
    upto = F.concat(F.transform(F.slice(spans, F.lit(2), F.size(spans) - 1), lambda s: s["start"]), F.array(F.length(text)))
    parts = F.zip_with(spans, upto, lambda s, end: F.substring(text, s["end"] + 1, end - s["end"]))
    changed = F.size(spans) > 1
    found = found.select("doc", changed.alias("changed"), F.when(changed, F.array_join(parts, mark)).otherwise(text).alias("new"))
    columns = {c: F.col("doc").getField(c) for c in docs.columns} | {"text": F.col("new")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("changed"), F.length("new")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*(c.alias(name) for name, c in columns.items()))
