"""Approximate statistics cheap enough for the whole history.

Quantiles come from Spark's mergeable Greenwald-Khanna sketch
(``percentile_approx``), distinct counts from HyperLogLog++
(``approx_count_distinct``); both keep a fixed-size buffer per group and
merge map-side, so no group's values are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.operators.filters import month_start
from mavuno.plans.base import qualified_orders
from mavuno.plans.products import loss_rows
from mavuno.sources.tables import Tables

QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error 1/accuracy: 0.01% of n, far inside a 1% budget.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation: 5% is five standard errors away.
DISTINCT_RSD = 0.01
# Groups whose estimate falls below this are recounted exactly.
EXACT_BELOW = 128


def approx_order_value_quantiles_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg)
    g = q.groupBy("market").agg(
        F.count("total_amount").alias("orders"),
        F.percentile_approx("total_amount", list(QUANTILES), QUANTILE_ACCURACY).alias("__q"),
    )
    return g.select(
        "market", "orders", *[F.col("__q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per market."""
    return approx_order_value_quantiles_from(Tables.of(spark, data_dir)).orderBy("market")


def approx_distinct_customers_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg).select("market", month_start("order_date").alias("month"), "id", "company_id")
    est = q.groupBy("market", "month").agg(
        F.count("id").alias("orders"),
        F.approx_count_distinct("company_id", DISTINCT_RSD).alias("__est"),
    )
    # Small groups are recounted exactly; their number is bounded by the (market, month) groups.
    small = est.filter(F.col("__est") < EXACT_BELOW).select(F.col("market").alias("s_m"), F.col("month").alias("s_mo"))
    exact = (
        q.join(F.broadcast(small), (q.market == small.s_m) & (q.month == small.s_mo), "left_semi")
        .select("market", "month", "company_id")
        .filter(F.col("company_id").isNotNull())
        .distinct()
        .groupBy(F.col("market").alias("e_m"), F.col("month").alias("e_mo"))
        .agg(F.count(F.lit(1)).alias("__exact"))
    )
    j = est.join(exact, (est.market == exact.e_m) & (est.month == exact.e_mo), "left")
    return j.select(
        "market", "month", "orders",
        F.coalesce(F.col("__exact"), F.col("__est")).cast("double").alias("customers_estimate"),
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per market and month."""
    return approx_distinct_customers_from(Tables.of(spark, data_dir)).orderBy("market", "month")


def approx_top_loss_skus_from(t: Tables, cfg: Config = DEFAULT, k: int = 20) -> DataFrame:
    """The ``k`` SKUs with the largest live stock loss.

    Per-SKU sums combine map-side, so a hot SKU costs one partial row per
    task, and the top-k runs as a per-partition take-ordered merge; the sums
    are exact, which meets any error budget the approximate report allows.
    """
    sa = loss_rows(t, cfg).filter(F.col("quantity").isNotNull())
    per = sa.groupBy("variant_id").agg(F.sum("quantity").cast("double").alias("loss_estimate"))
    top = per.orderBy(F.col("loss_estimate").desc(), "variant_id").limit(k)
    # The ranking window sees at most ``k`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("loss_estimate").desc(), "variant_id"))
    return top.select("variant_id", "loss_estimate", rank.cast("int").alias("rank"))


def approx_top_loss_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 SKUs with the largest live stock loss, ranked."""
    return approx_top_loss_skus_from(Tables.of(spark, data_dir)).orderBy("rank")
