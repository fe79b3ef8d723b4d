"""Approximate statistics meet their error bounds; models beat chance; publishing resumes."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mavuno.plans import approx, models, runs
from mavuno.plans.base import qualified_orders
from mavuno.plans.products import loss_rows
from mavuno.sources.tables import Tables
from mavuno.testing import diff_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    values = {}
    for r in qualified_orders(Tables(spark, d)).select("market", "total_amount").collect():
        values.setdefault(r["market"], []).append(r["total_amount"])
    got = {r["market"]: r for r in approx.approx_order_value_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[m]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            v = got[m][col]
            assert v in vs
            assert vs[lo - 1] <= v <= vs[hi - 1]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_customers_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    q = qualified_orders(Tables(spark, d)).withColumn("month", F.trunc("order_date", "month"))
    exact = {(r["market"], r["month"]): (r["n"], r["c"]) for r in
             q.groupBy("market", "month").agg(F.count("*").alias("n"), F.countDistinct("company_id").alias("c")).collect()}
    got = {(r["market"], r["month"]): r for r in approx.approx_distinct_customers(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (n, c) in exact.items():
        assert got[k]["orders"] == n
        est = got[k]["customers_estimate"]
        if c < 100:
            assert est == c
        else:
            assert abs(est - c) <= 0.05 * c


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_loss_skus_meet_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    sums = {}
    for r in loss_rows(Tables(spark, d)).filter(F.col("quantity").isNotNull()).select("variant_id", "quantity").collect():
        sums[r["variant_id"]] = sums.get(r["variant_id"], 0) + float(r["quantity"])
    total = sum(sums.values())
    ranked = sorted(sums.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    got = approx.approx_top_loss_skus(spark, d).collect()
    assert len(got) == min(20, len(sums))
    ids = {r["variant_id"] for r in got}
    for v, s in sums.items():
        if s > twentieth + 0.01 * abs(total):
            assert v in ids
    for r in got:
        assert abs(r["loss_estimate"] - sums[r["variant_id"]]) <= 0.01 * abs(total)
    assert [r["rank"] for r in sorted(got, key=lambda r: r["rank"])] == list(range(1, len(got) + 1))
    ordered = sorted(got, key=lambda r: r["rank"])
    assert all(a["loss_estimate"] >= b["loss_estimate"] for a, b in zip(ordered, ordered[1:]))


def _auc(pairs):
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_on_time_model_beats_chance_on_holdout(spark, sf001):
    t = Tables(spark, sf001)
    feats = models.order_features(t)
    model = models.fit_on_time_model(feats)
    hold = models.on_time_holdout(feats, model).collect()
    assert len(hold) > 100
    auc = _auc([(r["label"], r["p_on_time"]) for r in hold])
    # About two standard errors above chance for a holdout of this size.
    assert auc > 0.55
    # Log loss on the holdout is no worse than always predicting the training rate.
    train_rate = feats.filter(F.col("on_time_delivery").isNotNull() & ~F.col("holdout")).agg(
        F.avg(F.col("on_time_delivery").cast("double"))).first()[0]
    ll = -sum(r["label"] * math.log(r["p_on_time"]) + (1 - r["label"]) * math.log(1 - r["p_on_time"]) for r in hold)
    ll0 = -sum(r["label"] * math.log(train_rate) + (1 - r["label"]) * math.log(1 - train_rate) for r in hold)
    assert ll < ll0
    scored = models.on_time_risk_model(spark, sf001)
    unassessed = qualified_orders(t).filter(F.col("on_time_delivery").isNull()).count()
    assert scored.count() == unassessed
    assert scored.filter((F.col("on_time_probability") < 0) | (F.col("on_time_probability") > 1)).count() == 0


def test_on_time_scores_learn_from_every_assessed_order(spark, sf001):
    t = Tables(spark, sf001)
    assessed = Counter(r["company_id"] for r in qualified_orders(t).filter(F.col("on_time_delivery").isNotNull()).select("company_id").collect())
    customer = {r["id"]: r["company_id"] for r in qualified_orders(t).select("id", "company_id").collect()}
    feats = models.order_features(t, hold_out=False).filter(F.col("on_time_delivery").isNull())
    for r in feats.select("order_id", "customer_assessed").collect():
        assert math.expm1(r["customer_assessed"]) == pytest.approx(assessed[customer[r["order_id"]]])

    # Turning the assessments of the orders that measure accuracy must move the scores.
    measured = models.order_features(t).filter("holdout").select(F.col("order_id").alias("id"), F.lit(True).alias("turn"))
    label = F.col("on_time_delivery")
    turned = t.order_headers.join(measured, "id", "left").withColumn("on_time_delivery", F.when(F.col("turn"), ~label).otherwise(label))
    before, after = (
        {r["order_id"]: r["on_time_probability"] for r in models.on_time_risk_model_from(x).collect()}
        for x in (t, t.with_table("order_headers", turned.drop("turn")))
    )
    assert before.keys() == after.keys()
    assert max(abs(before[k] - after[k]) for k in before) > 0.01


def test_demand_forecast_against_brute_force(spark, sf0001):
    t = Tables(spark, sf0001)
    grid = models.monthly_demand(t).collect()
    series = {}
    for r in grid:
        series.setdefault((r["variant_id"], r["market"]), []).append((r["month"], float(r["qty"])))
    a = models.SMOOTHING
    got = {(r["variant_id"], r["market"]): r for r in models.sku_demand_forecast(spark, sf0001).collect()}
    assert set(got) == set(series)
    for k, pts in series.items():
        ys = [y for _, y in sorted(pts)]
        level = ys[0]
        levels = [level]
        for y in ys[1:]:
            level = a * y + (1 - a) * level
            levels.append(level)
        assert got[k]["months_of_history"] == len(ys)
        # Outputs are rounded to 3 places.
        assert got[k]["forecast_qty"] == pytest.approx(levels[-1], abs=5.0001e-4)
        if len(ys) > 1:
            assert got[k]["holdout_forecast_qty"] == pytest.approx(levels[-2], abs=5.0001e-4)
        else:
            assert got[k]["holdout_forecast_qty"] is None


def test_publish_resumes_after_stop(spark, sf0001, tmp_path):
    out = str(tmp_path / "pub")
    first_two = dict(list(runs.REPORTS.items())[:2])
    runs.publish_reports(spark, sf0001, out, first_two)
    full = {r["report"]: r["rows"] for r in runs.publish_reports(spark, sf0001, out).collect()}
    assert set(full) == set(runs.REPORTS)
    for name, fn in runs.REPORTS.items():
        assert full[name] == fn(spark, sf0001).count()
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))
    # Reports read the current lines written once for the run and still match a direct run.
    assert os.path.exists(os.path.join(out, "_current_lines", "_SUCCESS"))
    # The filtered orders and their lines are worked out once for all reports, too.
    assert all(os.path.exists(os.path.join(out, shared, "_SUCCESS")) for shared in ("_qualified_wide", "_market_lines"))
    published = spark.read.parquet(os.path.join(out, "sku_tiers")).collect()
    assert diff_rows(published, runs.REPORTS["sku_tiers"](spark, sf0001).collect()) == ""
