"""Snapshot output: write a DataFrame to a fresh folder and read it back.

Writing cuts the lineage (later stages read files, not the plan that made
them), survives the loss of executors (the files live on shared storage) and
never overwrites what is being read: a snapshot path must be new.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the written table.

    Fails if ``path`` already exists. ``partitions`` optionally coalesces the
    output to fewer, larger files.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write completed (they hold ``_SUCCESS``), in order of their names."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def written_at(spark: SparkSession, path: str) -> str | None:
    """Where the completed write for ``path`` lies: there, or beside it after a stopped attempt."""
    found = finished(spark, path) or finished(spark, f"{path.rstrip('/')}~*")
    return found[0] if found else None


def write_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> str:
    """Write ``make()`` unless a completed write for ``path`` exists; returns the folder that holds it.

    Rows are written to ``<path>~<random name>`` and get their name once they are
    complete, so that a stopped attempt leaves ``path`` free for the next one. If
    something incomplete lies there nevertheless, it is not touched, and the
    result stays beside it.
    """
    if done := written_at(spark, path):
        return done
    attempt, path = f"{path.rstrip('/')}~{uuid.uuid4().hex[:12]}", path.rstrip("/")
    make().write.mode("errorifexists").parquet(attempt)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (attempt, path))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return path if not files.exists(target) and files.rename(source, target) else attempt
