"""Entry points that run a set of reports and publish each to its own folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mavuno.plans import costs, logistics, markets, products
from mavuno.plans.base import current_lines, market_lines, qualified_orders_wide
from mavuno.plans.integrity import apply_pseudonyms, pseudonyms_from
from mavuno.session import new_run_dir
from mavuno.sources.snapshots import write_once, written_at
from mavuno.sources.tables import Tables

# The published report set, in run order.
REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "market_order_metrics": markets.market_order_metrics,
    "market_margin": markets.market_margin,
    "wastage_split": products.wastage_split,
    "sku_performance": products.sku_performance,
    "sku_volatility": products.sku_volatility,
    "route_cost_benchmark": logistics.route_cost_benchmark,
    "tagged_expenses": logistics.tagged_expenses,
    "dispatch_batches": logistics.dispatch_batches,
    "cogs_backfill_scope": costs.cogs_backfill_scope,
    "cogs_backfill_validation": costs.cogs_backfill_validation,
    "sku_tiers": products.sku_tiers,
}


def shared_tables(spark: SparkSession, source: str | Tables, out_dir: str) -> Tables:
    """The tables of ``source`` with what most reports start from written once to ``out_dir``.

    These are the latest version of every order line, the orders that pass the
    business filter and the costed lines of those orders. Writing them saves
    each report the shuffle over every extracted version, the filter and the
    join of lines to orders, and a rerun reuses a completed write.
    """
    t = Tables.of(spark, source)
    for key, make in {"current_lines": current_lines, "qualified_wide": qualified_orders_wide, "market_lines": market_lines}.items():
        rows = make(t)
        path = write_once(spark, f"{out_dir.rstrip('/')}/_{key}", lambda rows=rows: rows)
        t = t.with_derived(key, spark.read.schema(rows.schema).parquet(path))
    return t


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str, reports: dict[str, Callable] | None = None
) -> DataFrame:
    """Write each report to ``out_dir/<report>`` and return (report, rows) for every report.

    A report already written by an earlier, interrupted run is kept and only
    counted, so a rerun completes just the missing ones. Inputs are only
    read. If any report fails, the job fails after the others are attempted.
    """
    return write_reports(spark, shared_tables(spark, data_dir, out_dir), out_dir, reports or REPORTS)


def write_reports(spark: SparkSession, t: Tables, out_dir: str, todo: dict[str, Callable]) -> DataFrame:
    """Write each report over ``t`` to ``out_dir/<report>``, as ``publish_reports`` does."""
    done, failures = [], []
    for name, fn in todo.items():
        try:
            path = write_once(spark, f"{out_dir.rstrip('/')}/{name}", lambda fn=fn: fn(spark, t))
            done.append((name, spark.read.parquet(path).count()))
        except Exception as e:  # collected so every other report still runs
            failures.append((name, e))
    if failures:
        names = ", ".join(n for n, _ in failures)
        raise RuntimeError(f"reports failed: {names}") from failures[0][1]
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(done, schema).select("report", F.col("rows").cast("bigint"))


def publish_report_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the market, product, cost-repair and logistics reports and write each to its own folder."""
    return publish_reports(spark, data_dir, out_dir or new_run_dir(spark, "publish_report_set"))


#: The columns of the published reports that name a customer, driver or vehicle; customers come as a list.
NAME_COLUMNS = {
    "dispatch_batches": ("customers",),
    "tagged_expenses": ("driver_name", "registration_number"),
    "route_cost_benchmark": ("registration_number",),
}


def anonymised(t: Tables, labels: DataFrame) -> Tables:
    """``t`` with the label of each customer, driver and vehicle in place of its name.

    Labels belong to ids, so whatever groups or lists by name then does so by id.
    Customers are renamed after the business filter, which reads their names.
    """
    renamed = lambda df, id_column, name, entity: apply_pseudonyms(df, id_column, name, labels, entity).select(*df.columns)
    drivers = renamed(t.drivers, "id", "name", "driver")
    vehicles = renamed(t.vehicles, "id", "registration_number", "vehicle")
    orders = renamed(qualified_orders_wide(t), "company_id", "company_name", "customer")
    return t.with_table("drivers", drivers).with_table("vehicles", vehicles).with_derived("qualified_wide", orders)


def publish_anonymised_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report set for outside readers, without a stored name; returns how many rows of a report each label is in.

    Orders and their lines, and the table that links labels to ids, are working data: they
    are kept in a folder of their own and never beside the reports.
    """
    out, work = out_dir or new_run_dir(spark, "publish_anonymised_reports"), new_run_dir(spark, "anonymised_work")
    source = Tables.of(spark, data_dir)
    labels = spark.read.parquet(write_once(spark, f"{work}/labels", lambda: pseudonyms_from(source)))
    write_reports(spark, shared_tables(spark, anonymised(source, labels), work), out, REPORTS)
    found = []
    for report, columns in NAME_COLUMNS.items():
        written = spark.read.parquet(written_at(spark, f"{out}/{report}"))
        in_row = F.array_distinct(F.flatten(F.array(*(F.split(F.coalesce(c, F.lit("")), ", ") for c in columns))))
        found.append(written.select(F.lit(report).alias("report"), F.explode(in_row).alias("label")).filter("label <> ''"))
    return reduce(DataFrame.unionByName, found).groupBy("report", "label").agg(F.count("*").alias("rows"))
