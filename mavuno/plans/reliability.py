"""How far the figures can be trusted: late corrections, few customers, and buying prices that differ from recorded costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.numeric import dec, line_revenue
from mavuno.operators.filters import live, month_start
from mavuno.operators.quantiles import exact_median
from mavuno.operators.versions import latest_per_key
from mavuno.plans.base import current_lines, market_lines, qualified_orders
from mavuno.plans.costs import backfilled_tag, repaired_lines
from mavuno.plans.markets import margin_pct, money
from mavuno.sources.tables import Tables

# ---------------------------------------------------------------- late corrections


def month_end_restatement_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Each month's revenue and margin from the line versions known at its end, beside those of the current lines."""
    q = qualified_orders(t, cfg).select(F.col("id").alias("q_id"), "market", month_start("order_date").alias("month"))
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    known = t.order_lines.join(q, F.col("order_id") == F.col("q_id")).filter(F.col("updated_at") < month_end)
    closed = latest_per_key(known, "id", "updated_at")
    was_live = F.col("deleted_at").isNull() | (F.col("deleted_at") >= month_end)
    then = closed.filter(was_live & (F.col("quantity_dispatched") > 0) & (F.col("cogs") > 0))
    now = market_lines(t, cfg).join(closed.select(F.col("id").alias("closed_id")), F.col("line_id") == F.col("closed_id"), "left")
    facts = lambda df, at_close, late: df.select(
        "market", "month", line_revenue().alias("revenue"), "cogs", F.lit(at_close).alias("at_close"), late.alias("late")
    )
    rows = facts(then, True, F.lit(False)).unionByName(facts(now, False, F.col("closed_id").isNull()))
    total = lambda c, at_close: F.sum(F.when(F.col("at_close") == F.lit(at_close), F.col(c)))
    found = rows.groupBy("market", "month").agg(
        total("revenue", True).alias("then_rev"),
        total("cogs", True).alias("then_cogs"),
        total("revenue", False).alias("now_rev"),
        total("cogs", False).alias("now_cogs"),
        F.count_if("late").alias("late_lines"),
    )
    shown = found.select(
        "market",
        "month",
        money("then_rev").alias("reported_revenue"),
        margin_pct("then_rev", "then_cogs").alias("reported_margin_pct"),
        money("now_rev").alias("current_revenue"),
        margin_pct("now_rev", "now_cogs").alias("current_margin_pct"),
        "late_lines",
    )
    change = (F.col("current_margin_pct") - F.col("reported_margin_pct")).cast(dec(38, 2)).alias("change_pts")
    return shown.select(*shown.columns[:-1], change, "late_lines")


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's margin moved after month-end through late and corrected lines."""
    return month_end_restatement_from(Tables.of(spark, data_dir)).orderBy("market", "month")


# ---------------------------------------------------------------- few customers


def market_confidence_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Ratio estimates with intervals that treat customers, not orders or lines, as the independent units.

    Everything is reduced to one row per customer and metric first; the markets'
    ratios, six rows at most, then go back to those rows for the spread.
    """
    real = F.col("synthetic") == F.lit(False)
    number = lambda c: F.coalesce(c, F.lit(0)).cast("double")
    revenue, rejected = line_revenue(), F.col("quantity_rejected")
    lines = market_lines(t, cfg).filter(real).groupBy("market", "company_id").agg(
        F.sum(number(revenue) - number(F.col("cogs"))).alias("profit"),
        F.sum(number(revenue)).alias("revenue"),
        F.sum(number(rejected)).alias("rejected"),
        F.sum(number(F.col("quantity_dispatched"))).alias("dispatched"),
        F.count(rejected).alias("recorded"),
    )
    assessed = qualified_orders(t, cfg).filter(real & F.col("on_time_delivery").isNotNull()).groupBy("market", "company_id").agg(
        F.count_if("on_time_delivery").cast("double").alias("on_time"), F.count("*").alias("n")
    )
    part = lambda metric, a, b, known: F.struct(
        F.lit(metric).alias("metric"), F.col(a).alias("a"), F.col(b).cast("double").alias("b"), F.col(known).cast("double").alias("known")
    )
    of_lines = F.inline(F.array(part("gross_margin_pct", "profit", "revenue", "dispatched"), part("rejection_rate_pct", "rejected", "dispatched", "recorded")))
    parts = lines.select("market", of_lines).unionByName(assessed.select("market", F.inline(F.array(part("otif_pct", "on_time", "n", "n")))))
    ratios = parts.groupBy("market", "metric").agg(
        F.count("*").alias("companies"), F.sum("a").alias("all_a"), F.sum("b").alias("all_b"), F.sum("known").alias("all_known")
    )
    ratio = F.when(F.col("all_known") > 0, F.col("all_a") / F.nullif("all_b", F.lit(0.0)))
    ratios = ratios.select("market", "metric", "companies", "all_b", ratio.alias("r"))
    apart = F.pow(F.col("a") - F.col("r") * F.col("b"), F.lit(2.0))
    spread = parts.join(F.broadcast(ratios), ["market", "metric"]).groupBy("market", "metric", "companies", "r", "all_b").agg(F.sum(apart).alias("squares"))
    n = F.col("companies")
    error = F.when(n > 1, 100 * F.sqrt(n / (n - 1) * F.col("squares")) / F.abs("all_b"))
    shown = spread.select("market", "metric", "companies", (100 * F.col("r")).alias("estimate"), F.when(F.col("r").isNotNull(), error).alias("standard_error"))
    return shown.select(
        "*",
        (F.col("estimate") - 1.96 * F.col("standard_error")).alias("low"),
        (F.col("estimate") + 1.96 * F.col("standard_error")).alias("high"),
    )


def market_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, rejection and on-time rate of each market with a 95% confidence interval."""
    return market_confidence_from(Tables.of(spark, data_dir)).orderBy("market", "metric")


# ---------------------------------------------------------------- buying prices


def buying_price_check_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per SKU: buying price against the median recorded unit cost, and what the cost repair would spread.

    The catalogue has a fixed size, so the median's brackets stay small however
    many lines there are.
    """
    recorded = (
        current_lines(t)
        .filter(live("deleted_at") & (F.col("quantity_dispatched") > 0) & (F.col("cogs") > 0) & ~backfilled_tag(cfg))
        .select(F.col("product_unit_variant_id").alias("sku"), (F.col("cogs").cast("double") / F.col("quantity_dispatched").cast("double")).alias("unit_cost"))
    )
    usual = exact_median(recorded, ["sku"], "unit_cost")
    repaired = (
        repaired_lines(t, cfg)
        .filter("cost_was_missing and cogs is not null")
        .groupBy(F.col("product_unit_variant_id").alias("r_sku"))
        .agg(F.count("*").alias("lines"), F.sum("cogs").alias("cost"), F.sum("quantity_dispatched").cast("double").alias("qty"))
    )
    found = t.unit_variants.join(usual, F.col("id") == F.col("sku"), "left").join(repaired, F.col("id") == F.col("r_sku"), "left")
    return found.select(
        F.col("id").alias("variant_id"),
        "buying_price",
        F.coalesce("n", F.lit(0)).cast("long").alias("recorded_lines"),
        F.col("median").alias("recorded_unit_cost"),
        (F.col("buying_price").cast("double") / F.col("median")).alias("price_ratio"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("repaired_lines"),
        F.coalesce("cost", F.lit(0)).cast(dec(38, 2)).alias("repaired_cost"),
        F.when(F.col("lines").isNull(), 0.0).otherwise(F.col("median") * F.col("qty")).alias("expected_cost"),
    )


def buying_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buying prices beside the costs really recorded, to find wrong ones before the cost repair spreads them."""
    return buying_price_check_from(Tables.of(spark, data_dir))
