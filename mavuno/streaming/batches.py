"""Micro-batch output that survives stops, restarts and replays.

``foreachBatch`` is at-least-once: after a failure the last batch may run
again with the same id. Each batch therefore writes to its own folder
``batch=<id>/attempt=<uuid>``; only folders whose write completed are read, and
a replayed batch writes the same rows again. Readers either apply a
"latest version per key" rule, which makes duplicate attempts harmless, or
take one attempt of the newest batch.

A log of row versions is compacted now and then: the latest version of every key
up to a batch goes to ``compacted/upto=<id>/attempt=<uuid>``, and readers start
from the newest such table instead of the whole history. What it replaces is
left in place; a retention job may delete it once no reader uses it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mavuno.operators.versions import latest_per_key
from mavuno.sources.snapshots import finished


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's rows under ``root``; returns the folder written."""
    path = f"{root.rstrip('/')}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def _number(path: str, name: str) -> int:
    """The number in the folder ``<name>=<number>`` of ``path``."""
    return int(path.rsplit(f"{name}=", 1)[1].split("/")[0])


def log_folders(spark: SparkSession, root: str, before: int | None = None) -> list[str]:
    """The completed folders that hold every key's latest version: one compacted table, if any, and the batches after it."""
    root = root.rstrip("/")
    early = lambda n: before is None or n < before
    tables = [p for p in finished(spark, f"{root}/compacted/upto=*/attempt=*") if early(_number(p, "upto"))]
    upto = _number(tables[-1], "upto") if tables else -1
    batches = [p for p in finished(spark, f"{root}/batch=*/attempt=*") if early(_number(p, "batch")) and _number(p, "batch") > upto]
    return tables[-1:] + batches


def read_log(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Row versions under ``root``, every key's latest among them (of batches before ``before``, if given); empty when there is none yet."""
    paths = log_folders(spark, root, before)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def compact_log(spark: SparkSession, root: str, schema: T.StructType, key: str, version: str, upto: int) -> str:
    """Write the latest version of every key of the batches up to ``upto`` as one table; returns its folder."""
    path = f"{root.rstrip('/')}/compacted/upto={upto:012d}/attempt={uuid.uuid4().hex}"
    latest_per_key(read_log(spark, root, schema, upto + 1), key, version).write.mode("errorifexists").parquet(path)
    return path


def append_versions(
    df: DataFrame, root: str, schema: T.StructType, key: str, version: str, batch_id: int, compact_every: int
) -> DataFrame:
    """Log the latest version of each key of a batch, compacting after every ``compact_every`` batches; returns what was written."""
    spark = df.sparkSession
    written = spark.read.schema(schema).parquet(write_batch(latest_per_key(df, key, version), root, batch_id))
    if (batch_id + 1) % compact_every == 0:
        compact_log(spark, root, schema, key, version, batch_id)
    return written


def read_newest(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """One completed attempt of the newest batch under ``root`` (of those before batch ``before``, if given)."""
    paths = finished(spark, f"{root.rstrip('/')}/batch=*/attempt=*")
    if before is not None:
        paths = [p for p in paths if _number(p, "batch") < before]
    return spark.read.schema(schema).parquet(paths[-1]) if paths else spark.createDataFrame([], schema)
