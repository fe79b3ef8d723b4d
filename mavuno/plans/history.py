"""The history of order lines: every version, when it held, and what it changed.

Extracts repeat lines and bring corrected versions. Reports use the latest one;
to reproduce an earlier report or trace a correction, all versions are kept here
with their periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mavuno.sources.tables import SCHEMAS, Tables

VALUES = [c for c in SCHEMAS["order_lines"].fieldNames() if c not in ("id", "updated_at")]


def order_line_history_from(t: Tables) -> DataFrame:
    """Distinct versions of each line with their period and changed columns.

    The lines are shuffled by id once; removing repeats and numbering versions
    both work within that partitioning. A line has few versions, whatever its SKU.
    """
    versions = t.order_lines.repartition("id").dropDuplicates(["id", "updated_at"])
    by_time = Window.partitionBy("id").orderBy("updated_at")
    ranked = versions.select(
        "*",
        F.row_number().over(by_time).alias("version"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
        F.lag(F.struct(*VALUES)).over(by_time).alias("before"),
    )
    differs = lambda c: ~F.col(c).eqNullSafe(F.col(f"before.{c}"))
    changed = F.array_compact(F.array(*(F.when((F.col("version") > 1) & differs(c), F.lit(c)) for c in VALUES)))
    return ranked.select("id", "version", F.col("updated_at").alias("valid_from"), "valid_to", changed.alias("changed"), *VALUES)


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order line, the period in which it held and the columns it changed."""
    return order_line_history_from(Tables.of(spark, data_dir))


def lines_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The order lines as they stood at ``moment``, in the columns of the line table; reports can run on them."""
    then = F.lit(moment).cast("timestamp_ntz")
    held = (F.col("valid_from") <= then) & (F.col("valid_to").isNull() | (F.col("valid_to") > then))
    return history.filter(held).withColumnRenamed("valid_from", "updated_at").select(*SCHEMAS["order_lines"].fieldNames())
