"""Exact 1-based positions of rows in key order, without a single-task window.

A window ``row_number()`` over a whole table sorts every row in one task.
Here the table is range-partitioned and sorted by key, each row gets its
partition id and its index within the partition, the (tiny) per-partition
counts give each partition its starting offset, and position = offset +
index + 1. The tagged rows are checkpointed first so that re-evaluation can
neither move range boundaries nor renumber rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mavuno.session import work_root


def positions_in_key_order(df: DataFrame, key: str, out: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: the row's 1-based position when ordered by ``key`` ascending.

    Equal keys get consecutive positions in an unspecified order. Requires a
    checkpoint directory on the session.
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col("__mono") - F.shiftleft(F.col("__pid").cast("long"), 33)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: the offsets table is bounded by the partition count.
    offsets = counts.withColumn(
        "__off", F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select(F.col("__pid").alias("__opid"), F.coalesce(F.col("__off"), F.lit(0)).alias("__off"))
    j = tagged.join(F.broadcast(offsets), tagged.__pid == offsets.__opid, "inner")
    return j.withColumn(out, F.col("__off") + local + 1).drop("__pid", "__mono", "__opid", "__off")


def prefix_sums(df: DataFrame, order_cols: list, weight: str, out: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``out``: the running sum of ``weight`` in the global order of ``order_cols`` (inclusive).

    Rows are range-partitioned by the order, each partition is summed within
    itself (a window over one partition, bounded by the partition's size) and
    shifted by the totals of the partitions before it. Requires a checkpoint
    directory on the session (a local session without one gets a temporary folder).
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("__pid").orderBy("__mono").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = tagged.groupBy("__pid").agg(F.sum(weight).alias("__t"))
    # One row per partition: bounded by the partition count.
    offsets = totals.withColumn(
        "__off", F.sum("__t").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select(F.col("__pid").alias("__opid"), F.coalesce(F.col("__off"), F.lit(0)).alias("__off"))
    j = tagged.withColumn("__run", F.sum(weight).over(within)).join(
        F.broadcast(offsets), F.col("__pid") == F.col("__opid"), "inner"
    )
    return j.withColumn(out, F.col("__off") + F.col("__run")).drop("__pid", "__mono", "__opid", "__off", "__run")


def rank_desc_within(df: DataFrame, group_cols: list[str], value: str, out: str) -> DataFrame:
    """``df`` with ``out``: 1 + the number of rows of the same group with a strictly greater ``value``.

    Meant for few groups, such as markets. Ties share a rank (competition ranking); null values rank after all others.
    No group is gathered in one task: distinct values are counted per group,
    a global running count in (group, value descending) order is taken with
    ``prefix_sums``, and each group's starting count (one row per group) is
    subtracted.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("__c"))
    order = [F.col(g).asc_nulls_first() for g in group_cols] + [F.col(value).desc_nulls_last()]
    run = prefix_sums(counts, order, "__c", "__p").withColumn("__before", F.col("__p") - F.col("__c"))
    starts = run.groupBy(*group_cols).agg(F.min("__before").alias("__start"))
    starts = starts.select(*[F.col(g).alias(f"__s{i}") for i, g in enumerate(group_cols)], "__start")
    on_group = [F.col(g).eqNullSafe(F.col(f"__s{i}")) for i, g in enumerate(group_cols)]
    # One row a group; without the broadcast each group's values would meet in one task.
    ranks = run.join(F.broadcast(starts), on_group, "inner").select(
        *group_cols, value, (F.col("__before") - F.col("__start") + 1).cast("int").alias(out)
    )
    keyed = ranks.select(
        *[F.col(g).alias(f"__g{i}") for i, g in enumerate(group_cols)], F.col(value).alias("__rv"), out
    )
    cond = [F.col(g).eqNullSafe(F.col(f"__g{i}")) for i, g in enumerate(group_cols)]
    cond.append(F.col(value).eqNullSafe(F.col("__rv")))
    return df.join(keyed, cond, "left").drop(*[f"__g{i}" for i in range(len(group_cols))], "__rv")
