"""Per-market margin kept current by retraction deltas as order lines stream in.

Recomputing the figures from every line version after each micro-batch costs
as much as the whole history. Here a batch costs its own lines, one look-up of
their earlier versions and one pass over the order table:

1. A log keeps what each line version contributes: its version time, order,
   whether it counts towards margin, and its measures. The batch's lines are
   joined to their latest earlier versions. A newer version gives the old
   contribution negated and the new one; older versions and repeats give
   nothing, so replays and late older versions change nothing. The log is
   compacted now and then, and all of it runs in the JVM.
2. Each batch joins its deltas to the qualified orders (static lookup), sums
   them per order, and folds them into one snapshot: the number of counted
   lines of every order (the exact "orders with line items" count moves only
   when an order crosses zero) and the per-market sums. The snapshot is
   written as a single table per batch, so an interrupted or replayed batch
   never mixes attempts.

The figures are derived from the newest snapshot's market rows, with the same
exact rounding as the batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mavuno.config import DEFAULT, Config
from mavuno.functions.numeric import dec, pct, round_half_up, wall_micros
from mavuno.operators.versions import latest_per_key
from mavuno.plans.base import costed_line_filter, qualified_orders
from mavuno.sources.tables import Tables
from mavuno.streaming.batches import append_versions, read_log, read_newest, write_batch

REV, COGS, QTY = T.DecimalType(38, 5), T.DecimalType(38, 2), T.DecimalType(38, 3)

# What the log keeps of each line version.
LINE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("counted", T.BooleanType()),
    T.StructField("rev", REV),
    T.StructField("cogs", COGS),
    T.StructField("rej", QTY),
    T.StructField("qty", QTY),
])

DELTA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("d_lines", T.LongType()),
    T.StructField("rev", REV),
    T.StructField("n_rev", T.LongType()),
    T.StructField("cogs", COGS),
    T.StructField("rej", QTY),
    T.StructField("n_rej", T.LongType()),
    T.StructField("qty", QTY),
])

# One snapshot per batch: order rows (order_id set, ``lines`` counted lines) and
# market rows (order_id null, running sums; ``n_*`` count the non-null terms).
SNAPSHOT = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("rev", REV),
    T.StructField("n_rev", T.LongType()),
    T.StructField("cogs", COGS),
    T.StructField("rej", QTY),
    T.StructField("n_rej", T.LongType()),
    T.StructField("qty", QTY),
])

SUMS = ["rev", "n_rev", "cogs", "rej", "n_rej", "qty"]


def line_contributions(lines: DataFrame) -> DataFrame:
    """Each line version reduced to its id, version time and margin contribution (JVM-side)."""
    counted = F.coalesce(costed_line_filter(), F.lit(False))
    return lines.select(
        "id",
        wall_micros("updated_at").alias("ts"),
        "order_id",
        counted.alias("counted"),
        F.when(counted, F.col("selling_price") * F.col("quantity_dispatched")).cast(REV).alias("rev"),
        F.when(counted, F.col("cogs")).cast(COGS).alias("cogs"),
        F.when(counted, F.col("quantity_rejected")).cast(QTY).alias("rej"),
        F.when(counted, F.col("quantity_dispatched")).cast(QTY).alias("qty"),
    )


def line_deltas(new: DataFrame, known: DataFrame) -> DataFrame:
    """One or two rows (``DELTA``) for each line of ``new`` that is later than its latest version in ``known``.

    ``new`` has one row a line; both are in the form of ``LINE``.
    """
    earlier = latest_per_key(known.join(new.select("id"), "id", "left_semi"), "id", "ts")
    old = earlier.select(F.col("id").alias("old_id"), F.struct(*LINE.fieldNames()[1:]).alias("old"))
    moved = new.join(old, F.col("id") == F.col("old_id"), "left").filter(F.col("old").isNull() | (F.col("ts") > F.col("old.ts")))

    def delta(value, sign: int):
        terms = {"order_id": value("order_id"), "d_lines": F.lit(sign)}
        terms |= {c: sign * value(c) for c in ("rev", "cogs", "rej", "qty")}
        terms |= {f"n_{c}": sign * value(c).isNotNull().cast("long") for c in ("rev", "rej")}
        return F.when(value("counted"), F.struct(*(terms[f.name].cast(f.dataType).alias(f.name) for f in DELTA)))

    both = F.array_compact(F.array(delta(lambda c: F.col(f"old.{c}"), -1), delta(F.col, 1)))
    return moved.select(F.inline(both))


def fold_deltas(prev: DataFrame, deltas: DataFrame, orders: DataFrame) -> DataFrame:
    """The next snapshot: ``prev`` with one batch of line deltas applied.

    ``orders`` holds ``id`` and ``market`` of the qualified orders; deltas of
    other orders do not count.
    """
    q = orders.select(F.col("id").alias("__qid"), "market")
    d = deltas.join(q, deltas.order_id == q.__qid, "inner")
    per_order = d.groupBy("order_id", "market").agg(
        F.sum("d_lines").alias("dn"), *[F.sum(c).alias(c) for c in SUMS]
    )
    old = prev.filter(F.col("order_id").isNotNull()).select("order_id", "market", F.col("lines").alias("n0"))
    j = old.join(per_order.select("order_id", "market", "dn"), ["order_id", "market"], "full_outer")
    n0, n1 = F.coalesce(F.col("n0"), F.lit(0)), F.coalesce(F.col("n0"), F.lit(0)) + F.coalesce(F.col("dn"), F.lit(0))
    new_orders = j.filter(n1 > 0).select("market", "order_id", n1.alias("lines"))
    moved = j.filter(F.col("dn").isNotNull()).groupBy("market").agg(
        F.sum((n1 > 0).cast("long") - (n0 > 0).cast("long")).alias("orders")
    )
    sums = per_order.groupBy("market").agg(*[F.sum(c).alias(c) for c in SUMS]).join(moved, "market", "full_outer")
    was = prev.filter(F.col("order_id").isNull()).select("market", *[F.col(c).alias(f"__p_{c}") for c in ["orders", *SUMS]])
    m = was.join(sums, "market", "full_outer")

    def add(c):
        a, b = F.col(f"__p_{c}"), F.col(c)
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)

    new_markets = m.select(
        "market",
        F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("long").alias("lines"),
        *[add(c).cast(SNAPSHOT[c].dataType).alias(c) for c in ["orders", *SUMS]],
    )
    return new_orders.select(
        "market", "order_id", "lines",
        *[F.lit(None).cast(SNAPSHOT[c].dataType).alias(c) for c in ["orders", *SUMS]],
    ).unionByName(new_markets)


def figures_from(snapshot: DataFrame) -> DataFrame:
    """Per-market figures from a snapshot's market rows, rounded like the batch report."""
    m = snapshot.filter(F.col("order_id").isNull() & (F.col("orders") > 0))
    rev = F.when(F.col("n_rev") > 0, F.col("rev"))
    rej = F.when(F.col("n_rej") > 0, F.col("rej"))
    return m.select(
        "market",
        F.col("orders").alias("orders_with_line_items"),
        round_half_up(rev, 2).alias("gross_revenue"),
        F.col("cogs").cast(dec(38, 2)).alias("total_cogs"),
        pct(rev - F.col("cogs"), rev).alias("gross_margin_pct"),
        pct(rej, "qty").alias("rejection_rate_pct"),
    )


def maintain_market_margin(
    spark: SparkSession,
    source_dir: str,
    lookup_dir: str,
    state_dir: str,
    cfg: Config = DEFAULT,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
):
    """Keep per-market margin figures current as line files stream into ``source_dir``.

    Orders and companies are static lookups read from ``lookup_dir``. Progress
    is kept under ``state_dir/checkpoint``, what lines contribute under
    ``state_dir/lines`` and the snapshots under ``state_dir/snapshots``;
    restarting with the same ``state_dir`` resumes after the last committed batch.
    """
    from mavuno.streaming.jobs import _run, stream_source

    root, log = f"{state_dir}/snapshots", f"{state_dir}/lines"

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Only earlier batches count as known, so a replayed batch gives the same deltas again.
        known = read_log(spark, log, LINE, batch_id)
        new = append_versions(line_contributions(batch), log, LINE, "id", "ts", batch_id, compact_every)
        orders = qualified_orders(Tables(spark, lookup_dir), cfg).select("id", "market")
        write_batch(fold_deltas(read_newest(spark, root, SNAPSHOT, batch_id), line_deltas(new, known), orders), root, batch_id)

    lines = stream_source(spark, source_dir, "order_lines", max_files_per_trigger)
    return _run(lines.writeStream.foreachBatch(fold), f"{state_dir}/checkpoint", trigger)


def read_market_margin(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-market figures maintained under ``state_dir``."""
    return figures_from(read_newest(spark, f"{state_dir}/snapshots", SNAPSHOT))
