"""Shared bases of the reports: qualified orders, current lines and costed market lines.

Each builder takes a ``Tables`` and returns a lazy DataFrame; reports compose
them, and Catalyst prunes the columns each report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.operators.filters import (
    live,
    market_of,
    month_start,
    name_allowed,
    passes_cancellation_test,
    synthetic_flag,
)
from mavuno.operators.versions import latest_per_key
from mavuno.sources.tables import Tables

QUALIFIED_COLUMNS = [
    "id",
    "company_id",
    "order_number",
    "order_date",
    "status",
    "total_amount",
    "shipping_cost",
    "on_time_delivery",
    "dispatched_at",
    "market",
    "synthetic",
]


def orders_with_company(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Every order joined to its company (inner), with the market label.

    Companies grow far more slowly than orders; the planner broadcasts them
    while their measured size is under the broadcast threshold and falls back
    to a shuffled join beyond it.
    """
    c = t.companies.select(
        F.col("id").alias("c_id"),
        F.col("name").alias("company_name"),
        "customer_group_id",
        "zone",
        "latitude",
        "longitude",
    )
    o = t.order_headers
    return o.join(c, o.company_id == c.c_id, "inner").drop("c_id").withColumn(
        "market", market_of("customer_group_id", cfg)
    )


def _sql_text(v: str) -> str:
    """A SQL string literal for ``v``."""
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualification_sql(cfg: Config = DEFAULT) -> str:
    """SQL text of the standard business filter over order and company columns.

    Live orders with a positive total, whose company name is known and matches
    none of the excluded patterns (case-insensitive), and which are not
    customer-preference cancellations; a cancelled order with a null reason
    evaluates to null and is dropped.
    """
    names = " AND ".join(f"NOT company_name ILIKE {_sql_text(p)}" for p in cfg.excluded_name_patterns)
    reasons = ", ".join(_sql_text(r) for r in cfg.preference_reasons)
    return (
        "deleted_at IS NULL AND total_amount > 0 AND company_name IS NOT NULL"
        + (f" AND {names}" if names else "")
        + f" AND NOT (status = {_sql_text(cfg.cancelled_status)} AND cancellation_reason IN ({reasons}))"
    )


def qualification(cfg: Config = DEFAULT):
    """The standard business filter as one predicate, built in a single step from its SQL text."""
    return F.expr(qualification_sql(cfg))


def qualification_columns(cfg: Config = DEFAULT):
    """The same filter assembled from the column helpers (kept to check the SQL text against)."""
    return (
        live("deleted_at")
        & (F.col("total_amount") > 0)
        & name_allowed("company_name", cfg.excluded_name_patterns)
        & passes_cancellation_test("status", "cancellation_reason", cfg)
    )


def qualified_orders_wide(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Qualified orders with every order and company column kept (for reports needing more)."""
    return t.memo(
        "qualified_wide",
        lambda: orders_with_company(t, cfg)
        .filter(qualification(cfg))
        .withColumn("synthetic", synthetic_flag("order_number", cfg)),
    )


def qualified_orders(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Orders passing the standard filter, labelled with market and synthetic origin."""
    return qualified_orders_wide(t, cfg).select(*QUALIFIED_COLUMNS)


def current_lines(t: Tables) -> DataFrame:
    """The latest extracted version of every order line id."""
    return t.memo("current_lines", lambda: latest_per_key(t.order_lines, "id", "updated_at"))


def costed_line_filter():
    """Live lines with positive dispatched quantity and positive cost."""
    return live("deleted_at") & (F.col("quantity_dispatched") > 0) & (F.col("cogs") > 0)


def market_lines(t: Tables, cfg: Config = DEFAULT, lines: DataFrame | None = None) -> DataFrame:
    """Costed current lines of qualified orders, with order date, month, market and company.

    This is the input of the margin reports. ``lines`` overrides the current
    lines (e.g. with a repaired snapshot). Tables that hold these lines ready-made
    (derived table ``market_lines``, for the default settings) are not joined again.
    """
    if lines is None and cfg == DEFAULT and (ready := t.derived("market_lines")) is not None:
        return ready
    src = current_lines(t) if lines is None else lines
    ln = src.filter(costed_line_filter()).select(
        F.col("id").alias("line_id"),
        "order_id",
        F.col("product_unit_variant_id").alias("variant_id"),
        "selling_price",
        "quantity_dispatched",
        "quantity_rejected",
        "cogs",
    )
    q = qualified_orders(t, cfg).select(
        F.col("id").alias("q_id"), "company_id", "order_date", "market", "synthetic"
    )
    return ln.join(q, ln.order_id == q.q_id, "inner").drop("q_id").withColumn("month", month_start("order_date"))


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.of(spark, data_dir)
