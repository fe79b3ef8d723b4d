"""Exact grouped median without gathering a group's values in one task.

A plain exact percentile buffers every distinct value of a group in one
aggregation buffer, so a market with billions of orders lands in one task.
Here an approximate quantile sketch (mergeable, fixed size per group) first
brackets the middle ranks, then only the values inside that narrow bracket
are counted and ranked. The bracket holds about ``6 / accuracy`` of the
group's rows, and the result is exact: the bracket is wide enough for the
sketch's rank-error guarantee, and the ranks below it are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, accuracy: int = 100_000) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and the exact ``median``.

    The median is the middle value, or the mean of the two middle values when
    ``n`` is even, computed in exact decimal arithmetic. Null when ``n`` is 0.
    Meant for few groups, such as markets: their brackets, one row a group, are
    broadcast, so that the rows themselves are not shuffled by group.
    """
    eps = 3.0 / accuracy
    v = F.col(value)
    src = df.select(*keys, v.alias("__v")).filter(F.col("__v").isNotNull())
    stats = src.groupBy(*keys).agg(
        F.count("__v").alias("n"),
        F.percentile_approx("__v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("__b"),
    ).select(*keys, "n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))

    # One pass over the rows: values below the bracket collapse to a single count
    # per group (value null), values inside keep their own count, values above drop.
    v, lo, hi = F.col("__v"), F.col("__lo"), F.col("__hi")
    counted = (
        src.join(F.broadcast(stats), keys, "inner")
        .filter(v <= hi)
        .select(*keys, F.when(v >= lo, v).alias("__iv"))
        .groupBy(*keys, "__iv")
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    below = counted.filter(F.col("__iv").isNull()).select(*keys, F.col("__c").alias("__below"))
    inside = counted.filter(F.col("__iv").isNotNull()).select(*keys, F.col("__iv").alias("__v"), "__c")
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.withColumn("__cum", F.sum("__c").over(w))
        .join(stats.select(*keys, "n"), keys, "inner")
        .join(below, keys, "left")
        .withColumn("__end", F.coalesce(F.col("__below"), F.lit(0)) + F.col("__cum"))
        .withColumn("__start", F.col("__end") - F.col("__c") + 1)
    )
    k1 = (F.col("n") + 1) / 2  # lower middle rank, 1-based
    k1 = F.floor(k1)
    k2 = F.floor(F.col("n") / 2) + 1  # upper middle rank
    picks = ranked.groupBy(*keys).agg(
        F.max(F.when((F.col("__start") <= k1) & (F.col("__end") >= k1), F.col("__v"))).alias("__m1"),
        F.max(F.when((F.col("__start") <= k2) & (F.col("__end") >= k2), F.col("__v"))).alias("__m2"),
    )
    return stats.select(*keys, "n").join(picks, keys, "left").select(
        *keys, "n", ((F.col("__m1") + F.col("__m2")) / F.lit(2)).alias("median")
    )
