"""Tables stored as folders, writes stopped half-way, drifted schemas and unusual metadata."""

import os

import pytest
from pyspark.sql import functions as F
from mavuno.plans import logistics
from mavuno.sources.snapshots import finished, write_once
from mavuno.sources.tables import Tables, read_table
from mavuno.streaming import jobs
from mavuno.streaming.batches import read_newest, write_batch


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    whole = spark.read.parquet(f"{sf0001}/stock_adjustments.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/stock_adjustments.parquet")
    rows = lambda d: sorted(map(tuple, jobs.stream_wastage_tally(spark, d).collect()))
    expected = rows(sf0001)
    assert expected and rows(str(tmp_path)) == expected


def test_stream_without_a_source_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_source(spark, str(tmp_path), "order_lines")


def _stopped(folder):
    """A folder as a stopped write may leave it: part files, but no mark of success."""
    os.remove(f"{folder.removeprefix('file:')}/_SUCCESS")


def test_only_finished_attempts_are_read(spark, tmp_path):
    root = str(tmp_path / "log")
    write_batch(spark.range(5), root, 1)
    _stopped(write_batch(spark.range(2), root, 1))
    _stopped(write_batch(spark.range(3), root, 2))
    schema = spark.range(1).schema
    assert read_newest(spark, root, schema).count() == 5
    assert read_newest(spark, root, schema, before=1).count() == 0


def test_write_once_goes_on_after_a_stop(spark, tmp_path):
    path = str(tmp_path / "report")
    spark.range(2).write.parquet(path)
    _stopped(path)
    first = write_once(spark, path, lambda: spark.range(7))
    assert spark.read.parquet(first).count() == 7
    assert write_once(spark, path, lambda: spark.range(9)).removeprefix("file:") == first
    assert finished(spark, path) == []


def test_a_drifted_table_is_refused(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    lines.withColumnRenamed("cogs", "cost").write.parquet(f"{tmp_path}/a/order_lines.parquet")
    lines.withColumn("cogs", F.col("cogs").cast("double")).write.parquet(f"{tmp_path}/b/order_lines.parquet")
    for folder, found in (("a", "missing"), ("b", "double")):
        with pytest.raises(ValueError, match=f"order_lines: column cogs is {found}"):
            read_table(spark, f"{tmp_path}/{folder}", "order_lines")


def test_loaded_trips_are_confirmed(spark, sf001):
    loaded = logistics.load_modelled_expenses(spark, sf001)
    t = Tables(spark, sf001)
    before = logistics.tagged_expenses_from(t).count()
    added = loaded.count() - t.fleet_expenses.count()
    assert added > 0
    assert logistics.tagged_expenses_from(t.with_table("fleet_expenses", loaded)).count() == before + added


def test_lead_time_ignores_the_session_time_zone(spark, sf001):
    rows = lambda: sorted(map(tuple, logistics.dispatch_lead_time(spark, sf001).collect()))
    expected = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
