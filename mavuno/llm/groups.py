"""Groups at scale: linked components, and buckets dealt out so that no task gets an unbounded one."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mavuno.session import work_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, so that lost executors repeat little."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours,
    then its smaller ones, are linked to the smallest neighbour. Both shrink
    every component towards a star in a few rounds. Nulls and self-links are
    ignored. No neighbourhood is gathered: minima are pre-aggregated, and the
    joins back are plain equi-joins that adaptive execution can split.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(links.dropna().filter("a <> b").select(*larger).distinct())
    state = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        edges = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.filter("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hooked = edges.join(least, "a").filter("b <> m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        edges = cut_lineage(hooked.unionByName(least.withColumnRenamed("m", "b")).distinct())
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def deal_buckets(rows: DataFrame, spread: str, max_rows: int) -> DataFrame:
    """Copies of ``rows`` (with a long column ``bucket``) under ``task`` keys of about ``2 * max_rows`` rows at most.

    Any two rows of a bucket meet in at least one task. A bucket within
    ``max_rows`` is one task; a larger one is cut into parts by ``spread``, a
    long column, and each pair of parts is a task. ``side`` is 0 where a task
    holds one part or bucket, else 1 or 2 by part: pairs of rows of side 0, or of
    two sides, are those that meet in no other task of the bucket.
    """
    large = (
        rows.groupBy("bucket").count().filter(F.col("count") > max_rows).select("bucket", F.ceil(F.col("count") / max_rows).alias("parts"))
    )
    own = F.pmod(F.xxhash64(F.lit(7), spread), F.col("parts"))
    met = rows.join(large, "bucket", "left").select(
        *rows.columns,
        own.alias("_own"),
        F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(F.expr("sequence(0L, parts - 1)"))).alias("_met"),
    )
    pair = F.xxhash64("bucket", F.least("_own", "_met"), F.greatest("_own", "_met"))
    alone = (F.col("_met") < 0) | (F.col("_met") == F.col("_own"))
    return met.select(
        *rows.columns,
        F.when(F.col("_met") < 0, F.col("bucket")).otherwise(pair).alias("task"),
        F.when(alone, 0).when(F.col("_own") < F.col("_met"), 1).otherwise(2).alias("side"),
    )


def by_task(rows: DataFrame) -> DataFrame:
    """Rows of a task together, tasks of a partition one after another."""
    return rows.repartition("task").sortWithinPartitions("task")


def whole_tasks(batches: Iterable[pa.RecordBatch], least_rows: int = 100_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole tasks only, with the task number (from 0) of each row."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held)
        tasks = table.column("task").to_numpy()
        cut = int(np.flatnonzero(np.diff(tasks))[-1]) + 1 if tasks[0] != tasks[-1] else 0
        if cut:
            yield table.slice(0, cut), _numbers(tasks[:cut])
        held, rows = table.slice(cut).to_batches(), len(tasks) - cut
    if held:
        table = pa.Table.from_batches(held)
        if table.num_rows:
            yield table, _numbers(table.column("task").to_numpy())


def _numbers(tasks: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.diff(tasks) != 0)]).astype(np.int64)


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of 0..n-1 that join the same components as ``a`` to ``b`` do: at most one for each member."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(up := root[root], root):
            root = up
    member = np.flatnonzero(root != np.arange(n))
    return member, root[member]
