"""Predictive jobs: on-time delivery risk and next-month SKU demand.

Both run as distributed Spark work: the on-time model is Spark ML logistic
regression (gradients aggregated across partitions), and the demand forecast
is simple exponential smoothing written as one weighted aggregation per
series over a zero-filled month grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.numeric import dec
from mavuno.operators.filters import live, month_start
from mavuno.plans.base import current_lines, qualified_orders_wide
from mavuno.sources.tables import Tables

# ---------------------------------------------------------------- on-time risk

# Chosen on held-out AUC: market, the customer's own record, order size and origin carry the
# signal; dispatch timing, month and weekday dummies only added noise.
NUMERIC_FEATURES = [
    "remote", "customer_rate", "log_amount", "synthetic_flag", "customer_assessed", "lines", "log_qty",
]
# Pseudo-count of the prior in the smoothed customer on-time rate.
CUSTOMER_PRIOR = 20.0


def order_features(t: Tables, cfg: Config = DEFAULT, hold_out: bool = True) -> DataFrame:
    """One row per qualified order with model features, the label and a stable holdout flag.

    Hold out to measure accuracy; without ``hold_out`` every assessed order
    counts in the customer rates and in the model, as scoring needs.
    """
    q = qualified_orders_wide(t, cfg)
    ln = current_lines(t).filter(live("deleted_at")).groupBy(F.col("order_id").alias("l_order")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity_dispatched").cast("double").alias("qty")
    )
    j = q.join(ln, q.id == ln.l_order, "left")
    holdout = F.pmod(F.xxhash64("id"), F.lit(5)) == 0 if hold_out else F.lit(False)
    j = j.withColumn("holdout", holdout)
    j = _with_customer_rate(j)
    return j.select(
        F.col("id").alias("order_id"),
        "market",
        "on_time_delivery",
        (F.col("market") == cfg.remote_label).cast("double").alias("remote"),
        F.coalesce(F.col("synthetic"), F.lit(False)).cast("double").alias("synthetic_flag"),
        F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        F.log1p(F.greatest(F.coalesce(F.col("qty"), F.lit(0.0)), F.lit(0.0))).alias("log_qty"),
        "customer_rate",
        F.log1p("customer_n").alias("customer_assessed"),
        # A stable fifth of the assessed orders is held out to measure accuracy.
        "holdout",
    )


def _with_customer_rate(orders: DataFrame) -> DataFrame:
    """Smoothed on-time rate of the order's customer over assessed training orders, leaving the order out.

    Per-customer sums are one aggregation (bounded by the number of customers);
    an order's own label is subtracted so training rows do not see themselves,
    and holdout orders never contribute.
    """
    y = F.col("on_time_delivery").cast("double")
    train = F.col("on_time_delivery").isNotNull() & ~F.col("holdout")
    per = orders.groupBy(F.col("company_id").alias("r_company")).agg(
        F.sum(F.when(train, y)).alias("__s"), F.count(F.when(train, y)).alias("__n")
    )
    prior = orders.filter(train).agg(F.avg(y)).first()[0] or 0.5
    j = orders.join(per, orders.company_id == per.r_company, "left")
    own = F.when(train, y).otherwise(F.lit(0.0))
    own_n = F.when(train, F.lit(1)).otherwise(F.lit(0))
    s = F.coalesce(F.col("__s"), F.lit(0.0)) - own
    n = F.coalesce(F.col("__n"), F.lit(0)) - own_n
    rate = (s + F.lit(prior * CUSTOMER_PRIOR)) / (n + F.lit(CUSTOMER_PRIOR))
    return j.withColumn("customer_rate", rate).withColumn("customer_n", n.cast("double")).drop("r_company", "__s", "__n")


def _pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[vec, lr])


def fit_on_time_model(features: DataFrame):
    """Fit the on-time model on assessed, non-holdout orders."""
    train = features.filter(F.col("on_time_delivery").isNotNull() & ~F.col("holdout")).withColumn(
        "label", F.col("on_time_delivery").cast("double")
    )
    return _pipeline().fit(train)


def _prob_on_time(scored: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return scored.withColumn("p_on_time", vector_to_array("probability")[1])


def on_time_holdout(features: DataFrame, model) -> DataFrame:
    """Holdout rows with label and predicted probability (to measure accuracy)."""
    hold = features.filter(F.col("on_time_delivery").isNotNull() & F.col("holdout")).withColumn(
        "label", F.col("on_time_delivery").cast("double")
    )
    return _prob_on_time(model.transform(hold)).select("order_id", "market", "label", "p_on_time")


def on_time_risk_model_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    feats = order_features(t, cfg, hold_out=False)
    model = fit_on_time_model(feats)
    todo = feats.filter(F.col("on_time_delivery").isNull())
    scored = _prob_on_time(model.transform(todo))
    return scored.select(
        "order_id", "market", F.col("p_on_time").alias("on_time_probability"),
        (F.col("p_on_time") >= 0.5).alias("predicted_on_time"),
    )


def on_time_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every qualified order lacking an on-time assessment with the learned on-time probability."""
    return on_time_risk_model_from(Tables.of(spark, data_dir))


# ---------------------------------------------------------------- demand forecast

SMOOTHING = 0.5


def monthly_demand(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Dispatched quantity per SKU, market and order month, zero-filled from each series' first month.

    Input lines: live current lines with positive quantity of qualified orders.
    The grid ends at the last month with any order, for every series.
    """
    q = qualified_orders_wide(t, cfg).select(F.col("id").alias("q_id"), "market", month_start("order_date").alias("month"))
    ln = current_lines(t).filter(live("deleted_at") & (F.col("quantity_dispatched") > 0))
    m = ln.join(q, ln.order_id == q.q_id, "inner").groupBy(
        F.col("product_unit_variant_id").alias("variant_id"), "market", "month"
    ).agg(F.sum("quantity_dispatched").alias("qty"))
    # The grid end is one value for all series, read with a single global aggregate.
    last_month = q.agg(F.max("month")).first()[0]
    first = m.groupBy("variant_id", "market").agg(F.min("month").alias("first_month"))
    grid = first.select(
        "variant_id", "market", "first_month", F.lit(last_month).alias("last_month"),
        F.explode(F.sequence("first_month", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    g = grid.join(m, ["variant_id", "market", "month"], "left")
    return g.select("variant_id", "market", "month", "first_month", "last_month",
                    F.coalesce(F.col("qty"), F.lit(0)).cast(dec(38, 3)).alias("qty"))


def _ses(y, age, n_age_first, alpha: float):
    """Weight of an observation in simple exponential smoothing with the first value as initial level."""
    return F.when(age == n_age_first, F.pow(F.lit(1 - alpha), age)).otherwise(
        F.lit(alpha) * F.pow(F.lit(1 - alpha), age)
    ) * y


def sku_demand_forecast_from(t: Tables, cfg: Config = DEFAULT, alpha: float = SMOOTHING) -> DataFrame:
    g = monthly_demand(t, cfg)
    age = F.months_between("last_month", "month").cast("int")  # 0 for the last month
    first_age = F.months_between("last_month", "first_month").cast("int")
    y = F.col("qty").cast("double")
    w = g.withColumn("age", age).withColumn("first_age", first_age)
    # Level after the last month (forecast of the next one), and after the month before (holdout forecast).
    agg = w.groupBy("variant_id", "market", "last_month").agg(
        F.count(F.lit(1)).alias("months_of_history"),
        F.sum(_ses(y, F.col("age"), F.col("first_age"), alpha)).alias("forecast"),
        F.sum(F.when(F.col("age") >= 1, _ses(y, F.col("age") - 1, F.col("first_age") - 1, alpha))).alias("holdout_forecast"),
        F.max(F.when(F.col("age") == 0, F.col("qty"))).alias("last_month_qty"),
    )
    return agg.select(
        "variant_id",
        "market",
        F.add_months("last_month", 1).alias("forecast_month"),
        "months_of_history",
        "last_month_qty",
        F.round("forecast", 3).alias("forecast_qty"),
        F.round("holdout_forecast", 3).alias("holdout_forecast_qty"),
    )


def sku_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's dispatched quantity per SKU and market, with a one-month holdout forecast."""
    return sku_demand_forecast_from(Tables.of(spark, data_dir))
