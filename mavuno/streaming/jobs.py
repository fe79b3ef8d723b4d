"""Structured Streaming jobs over appended extract files.

* Line ingest keeps a log of line versions, compacted now and then; the
  current table is "latest version per line id" over the log, so exact repeats,
  replays and late older versions never win.
* The streamed market margin keeps each line's contribution in such a log and
  folds retraction deltas into per-order and per-market sums
  (``streaming.margin``), so a newer version retracts the older one from every
  measure.
* The wastage tally and dispatch-day counts are stateful streaming
  aggregations without a watermark: a late row still updates its key, and the
  state is checkpointed, so a restart neither loses nor double counts rows.

Each job runs with an ``availableNow`` trigger by default (process what has
arrived, then stop); pass ``trigger`` to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mavuno.config import DEFAULT, Config
from mavuno.functions.numeric import dec
from mavuno.operators.filters import live, market_of
from mavuno.operators.versions import latest_per_key
from mavuno.plans.base import qualification
from mavuno.session import new_run_dir
from mavuno.sources.tables import SCHEMAS, Tables
from mavuno.streaming.batches import append_versions, read_log, read_newest, write_batch
from mavuno.streaming.margin import maintain_market_margin, read_market_margin

LINE_SCHEMA = SCHEMAS["order_lines"]


def stream_source(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of ``table`` appended to ``source_dir``.

    Whatever in ``source_dir`` starts with the table name and ends in
    ``.parquet`` is picked up as it arrives, read with the table's declared
    schema: single files (``order_lines.parquet``, ``order_lines-000123.parquet``)
    and folders of part files alike. Fails if there is none at the start.
    """
    source = f"{source_dir.rstrip('/')}/{table}*.parquet"
    spark.read.schema(SCHEMAS[table]).parquet(source)
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def _run(writer, checkpoint: str, trigger: dict | None):
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    q.awaitTermination()
    return q


def _dirs(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir or new_run_dir(spark, job)


# ---------------------------------------------------------------- order lines


def read_current_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained current-lines table: the latest version of each line id seen so far."""
    return latest_per_key(read_log(spark, f"{state_dir}/lines_log", LINE_SCHEMA), "id", "updated_at")


def ingest_order_lines(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
):
    """Stream appended line files into the current-lines table kept under ``state_dir``.

    Each micro-batch is reduced to its latest version per id and appended to
    the line log, which is compacted after every ``compact_every`` batches, so
    that readers never go through the whole history; progress is checkpointed under ``state_dir/checkpoint``.
    Restarting with the same ``state_dir`` resumes where the last committed
    batch ended.
    """
    root = f"{state_dir}/lines_log"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_versions(batch, root, LINE_SCHEMA, "id", "updated_at", batch_id, compact_every)

    src = stream_source(spark, source_dir, "order_lines", max_files_per_trigger)
    return _run(src.writeStream.foreachBatch(upsert), f"{state_dir}/checkpoint", trigger)


def stream_order_lines_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest the line files of ``data_dir`` as a stream; returns the maintained current-lines table."""
    st = _dirs(spark, "stream_order_lines_ingest", state_dir)
    ingest_order_lines(spark, data_dir, st)
    return read_current_lines(spark, st)


def stream_market_margin(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the line files of ``data_dir``; returns the current per-market figures.

    The figures are maintained incrementally from per-line retraction deltas
    (see ``streaming.margin``), not recomputed from the line history.
    """
    st = _dirs(spark, "stream_market_margin", state_dir)
    maintain_market_margin(spark, data_dir, data_dir, st)
    return read_market_margin(spark, st)


# ---------------------------------------------------------------- stateful tallies


def _snapshot_sink(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    return sink


def wastage_tally_stream(stream: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per-SKU tally of live losses over a stock-adjustment stream (no watermark: late rows count)."""
    counted = stream.filter(live("deleted_at") & (F.col("category") == cfg.loss_category))
    return counted.groupBy(F.col("product_unit_variant_id").alias("variant_id")).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("quantity").cast(dec(38, 3)).alias("loss_qty"),
        F.max("created_at").alias("last_loss_at"),
    )


def maintain_wastage_tally(
    spark: SparkSession, source_dir: str, state_dir: str, cfg: Config = DEFAULT,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Run the wastage tally; each batch writes the whole tally (one row per SKU) as a snapshot."""
    agg = wastage_tally_stream(stream_source(spark, source_dir, "stock_adjustments", max_files_per_trigger), cfg)
    w = agg.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(f"{state_dir}/tally"))
    return _run(w, f"{state_dir}/checkpoint", trigger)


def read_wastage_tally(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("variant_id", T.LongType()),
        T.StructField("incidents", T.LongType()),
        T.StructField("loss_qty", T.DecimalType(38, 3)),
        T.StructField("last_loss_at", T.TimestampNTZType()),
    ])
    return read_newest(spark, f"{state_dir}/tally", schema)


def stream_wastage_tally(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the stock-adjustment files of ``data_dir``; returns the per-SKU loss tally."""
    st = _dirs(spark, "stream_wastage_tally", state_dir)
    maintain_wastage_tally(spark, data_dir, st)
    return read_wastage_tally(spark, st)


def dispatch_days_stream(stream: DataFrame, companies: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per market and dispatch day: qualified dispatched orders and their value (stream-static join)."""
    c = companies.select(F.col("id").alias("c_id"), F.col("name").alias("company_name"), "customer_group_id")
    j = stream.join(c, stream.company_id == c.c_id, "inner").filter(
        qualification(cfg) & F.col("dispatched_at").isNotNull()
    )
    return j.groupBy(
        market_of("customer_group_id", cfg).alias("market"), F.to_date("dispatched_at").alias("dispatch_date")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(dec(38, 2)).alias("order_value"))


def maintain_dispatch_days(
    spark: SparkSession, source_dir: str, lookup_dir: str, state_dir: str, cfg: Config = DEFAULT,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
):
    """Run the dispatch-day counts; companies are a static lookup from ``lookup_dir``."""
    stream = stream_source(spark, source_dir, "order_headers", max_files_per_trigger)
    agg = dispatch_days_stream(stream, Tables(spark, lookup_dir).companies, cfg)
    w = agg.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(f"{state_dir}/days"))
    return _run(w, f"{state_dir}/checkpoint", trigger)


def read_dispatch_days(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("market", T.StringType()),
        T.StructField("dispatch_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("order_value", T.DecimalType(38, 2)),
    ])
    return read_newest(spark, f"{state_dir}/days", schema)


def stream_dispatch_days(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the order files of ``data_dir``; returns dispatched orders and value per market and day."""
    st = _dirs(spark, "stream_dispatch_days", state_dir)
    maintain_dispatch_days(spark, data_dir, data_dir, st)
    return read_dispatch_days(spark, st)

