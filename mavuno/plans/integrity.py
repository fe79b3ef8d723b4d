"""Data-integrity jobs: referential gaps, validation with quarantine, curation, upserts, pseudonyms.

Validation jobs check every row with column expressions (first failing check
wins, via one ordered ``when`` chain), write passing rows and quarantined rows
to separate tables in one run folder, and return the outcome per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.jsonmeta import is_json_object
from mavuno.operators.ranking import positions_in_key_order
from mavuno.operators.versions import latest_per_key, merge_latest
from mavuno.plans.base import current_lines
from mavuno.session import new_run_dir
from mavuno.sources.snapshots import write_snapshot
from mavuno.sources.tables import SCHEMAS, Tables

# (child table, column, parent table, parent key)
RELATIONS = [
    ("order_headers", "company_id", "companies", "id"),
    ("order_lines", "order_id", "order_headers", "id"),
    ("order_lines", "product_unit_variant_id", "unit_variants", "id"),
    ("stock_adjustments", "product_unit_variant_id", "unit_variants", "id"),
    ("unit_variants", "product_id", "products", "id"),
    ("products", "category_id", "categories", "id"),
    ("route_orders", "id", "order_headers", "id"),
    ("route_orders", "route_id", "routes", "id"),
    ("routes", "vehicle_id", "vehicles", "id"),
    ("fleet_expenses", "vehicle_id", "vehicles", "id"),
    ("fleet_expenses", "driver_id", "drivers", "id"),
]


def referential_gaps_from(t: Tables) -> DataFrame:
    parts = []
    for child, col, parent, key in RELATIONS:
        # One row per referenced key before the join; distinct parent keys never multiply rows.
        refs = getattr(t, child).groupBy(F.col(col).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
        known = getattr(t, parent).select(F.col(key).alias("__p")).distinct()
        rows_if = lambda test: F.coalesce(F.sum(F.when(test, F.col("__n"))), F.lit(0)).cast("bigint")
        parts.append(
            refs.join(known, F.col("__k") == F.col("__p"), "left").agg(
                rows_if(F.lit(True)).alias("child_rows"),
                rows_if(F.col("__k").isNull()).alias("null_rows"),
                rows_if(F.col("__k").isNotNull() & F.col("__p").isNull()).alias("orphan_rows"),
            ).select(F.lit(f"{child}.{col}").alias("relation"), "child_rows", "null_rows", "orphan_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def referential_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per foreign-key relation whose reference is null or points to no parent."""
    return referential_gaps_from(Tables.of(spark, data_dir)).orderBy("relation")


def _flag_present(df: DataFrame, col: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with boolean ``flag``: ``col`` matches a ``key`` of ``parent`` (false for null)."""
    keys = parent.select(F.col(key).alias(f"__{flag}_k")).distinct()
    j = df.join(keys, df[col] == keys[f"__{flag}_k"], "left")
    return j.withColumn(flag, F.col(f"__{flag}_k").isNotNull()).drop(f"__{flag}_k")


def expense_issues(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Every expense row with ``issue``: its first failing check, null when clean."""
    e = _flag_present(t.fleet_expenses, "vehicle_id", t.vehicles, "id", "__registered")
    cost, first, last, total = F.col("cost"), F.col("first_mileage"), F.col("last_mileage"), F.col("total_mileage")
    issue = (
        F.when(~F.col("__registered"), "unregistered_vehicle")
        .when(cost.isNull() | (cost <= 0) | (cost >= cfg.max_plausible_cost), "cost_out_of_range")
        .when(first.isNull() | last.isNull(), "odometer_missing")
        .when(last <= first, "odometer_backwards")
        .when(total.isNotNull() & (total != last - first), "mileage_mismatch")
    )
    return e.withColumn("issue", issue).drop("__registered")


def expense_quality_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate expenses: write clean rows and quarantined rows (with their issue); return id and issue."""
    t = Tables.of(spark, data_dir)
    out = out_dir or new_run_dir(spark, "expense_quality_check")
    checked = write_snapshot(expense_issues(t), f"{out}/checked")
    checked.filter(F.col("issue").isNull()).drop("issue").write.mode("errorifexists").parquet(f"{out}/clean")
    checked.filter(F.col("issue").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked.select("id", "issue")


def line_reasons(t: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Every current line with ``reason``: its first failing check, null when valid."""
    ln = current_lines(t) if lines is None else lines
    ln = _flag_present(ln, "order_id", t.order_headers, "id", "__has_order")
    ln = _flag_present(ln, "product_unit_variant_id", t.unit_variants, "id", "__has_sku")
    q, m = F.col("quantity_dispatched"), F.col("metadata")
    reason = (
        F.when(~F.col("__has_order"), "orphan_order")
        .when(~F.col("__has_sku"), "unknown_sku")
        .when(q.isNull() | (q < 0), "bad_quantity")
        .when(m.isNotNull() & ~F.coalesce(is_json_object(m), F.lit(False)), "bad_metadata")
    )
    return ln.withColumn("reason", reason).drop("__has_order", "__has_sku")


def curate_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pass valid current lines to a curated table and quarantine the rest with a reason."""
    t = Tables.of(spark, data_dir)
    out = out_dir or new_run_dir(spark, "curate_order_lines")
    checked = write_snapshot(line_reasons(t), f"{out}/checked")
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{out}/curated")
    checked.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return checked.select("id", "reason")


def pseudonyms_from(t: Tables) -> DataFrame:
    parts = []
    for entity, table, prefix in (("customer", "companies", "Customer "), ("driver", "drivers", "Driver "),
                                  ("vehicle", "vehicles", "Vehicle ")):
        ids = getattr(t, table).select(F.col("id").cast("bigint").alias("id"))
        ranked = positions_in_key_order(ids, "id", "pos")
        parts.append(ranked.select(F.lit(entity).alias("entity"), "id",
                                   F.concat(F.lit(prefix), F.col("pos").cast("string")).alias("label")))
    return reduce(DataFrame.unionByName, parts)


def pseudonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable anonymous label for every customer, driver and vehicle id."""
    return pseudonyms_from(Tables.of(spark, data_dir))


def apply_pseudonyms(df: DataFrame, id_col: str, name_col: str, labels: DataFrame, entity: str) -> DataFrame:
    """Replace ``name_col`` with the label of ``id_col``'s entity (for published outputs)."""
    lab = labels.filter(F.col("entity") == entity).select(F.col("id").alias("__lid"), F.col("label").alias("__label"))
    j = df.join(lab, df[id_col].cast("bigint") == lab.__lid, "left")
    return j.withColumn(name_col, F.col("__label")).drop("__lid", "__label")


def upsert_lines(stored: DataFrame, incoming: DataFrame, out_path: str) -> DataFrame:
    """Merge an extract into the stored current-lines table by id and persist the result.

    The merged table is written to ``out_path`` (a new folder) and read back.
    Merging the same extract into the result again yields the same rows.
    """
    cols = SCHEMAS["order_lines"].fieldNames()
    merged = merge_latest(stored.select(*cols), incoming.select(*cols), "id", "updated_at")
    return write_snapshot(merged, out_path)


def current_lines_of(lines: DataFrame) -> DataFrame:
    """The latest version of each line id in ``lines``."""
    return latest_per_key(lines, "id", "updated_at")
