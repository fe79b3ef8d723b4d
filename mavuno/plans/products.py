"""Product reports: SKU demand, margin, price stability, wastage and tiers.

The line-level inputs are large and skewed (one SKU holds about a tenth of
all lines); every per-SKU measure is an aggregation with map-side partial
aggregation, so a hot SKU costs one partial row per task. Lines are first
reduced to one row per (SKU, order) where a report needs distinct orders and
months, which keeps each aggregation to a single distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.numeric import dec, div_round, line_revenue, pct, round_half_up
from mavuno.operators.filters import contains_any_ci, is_remote, live, month_start
from mavuno.plans.base import current_lines, market_lines, qualified_orders
from mavuno.plans.markets import margin_pct, margin_sums, money, rejection_pct, with_grand_total
from mavuno.session import new_run_dir
from mavuno.sources.snapshots import write_snapshot
from mavuno.sources.tables import Tables


# ---------------------------------------------------------------- catalogue


def catalog_from(t: Tables) -> DataFrame:
    """Every SKU with its product and category; missing parents give nulls."""
    uv = t.unit_variants
    p = t.products.select(
        F.col("id").alias("p_id"), F.col("name").alias("product_name"), F.col("category_id").alias("p_cat"),
        "shelf_life_days",
    )
    c = t.categories.select(F.col("id").alias("c_id"), F.col("name").alias("category_name"))
    j = uv.join(p, uv.product_id == p.p_id, "left").join(c, F.col("p_cat") == F.col("c_id"), "left")
    return j.select(
        F.col("id").alias("variant_id"),
        F.col("p_id").alias("product_id"),
        "product_name",
        F.col("c_id").alias("category_id"),
        "category_name",
        "grade",
        "unit",
        "buying_price",
        "shelf_life_days",
    )


def sku_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flattened catalogue, written as a table and read back."""
    path = out_dir or new_run_dir(spark, "sku_catalog")
    return write_snapshot(catalog_from(Tables.of(spark, data_dir)), path)


def _remote_lines(t: Tables, cfg: Config) -> DataFrame:
    return market_lines(t, cfg).filter(F.col("market") == cfg.remote_label)


def _with_sku(lines: DataFrame, t: Tables, need_category: bool) -> DataFrame:
    """Attach product name (and category) to lines; lines whose SKU, product (or category) is missing drop."""
    names = _sku_names(t, need_category).drop("shelf_life_days")
    return lines.join(names, lines.variant_id == names.uv_id, "inner").drop("uv_id")


# ---------------------------------------------------------------- SKU performance


def _remote_sku_stats(t: Tables, cfg: Config) -> DataFrame:
    """One row per SKU id sold in the remote market with every sum the SKU reports need.

    Lines are reduced to one row per SKU and order first, so each SKU needs a
    single distinct count (its months) and a SKU holding a large share of the
    lines costs one partial row per task. The catalogue is joined afterwards,
    onto one row per SKU, instead of onto every line.
    """
    ln = _remote_lines(t, cfg)
    per_order = ln.groupBy("variant_id", "order_id", "month").agg(
        *margin_sums(),
        F.count("quantity_dispatched").alias("__qn"),
        F.min("quantity_dispatched").alias("__qmin"),
        F.max("quantity_dispatched").alias("__qmax"),
        F.min("selling_price").alias("__pmin"),
        F.max("selling_price").alias("__pmax"),
        F.sum("selling_price").alias("__psum"),
        F.count("selling_price").alias("__pn"),
    )
    return per_order.groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("month").alias("months"),
        *[F.sum(c).alias(c) for c in ("__rev", "__cogs", "__rej", "__qty", "__qn", "__psum", "__pn")],
        *[F.min(c).alias(c) for c in ("__pmin", "__qmin")],
        *[F.max(c).alias(c) for c in ("__pmax", "__qmax")],
    )


def _sku_names(t: Tables, need_category: bool) -> DataFrame:
    """SKU id with product name, shelf life (and category); SKUs whose product (or category) is missing drop."""
    uv = t.unit_variants.select(F.col("id").alias("uv_id"), F.col("product_id").alias("uv_product"))
    p = t.products.select(
        F.col("id").alias("p_id"), F.col("name").alias("product_name"), F.col("category_id").alias("p_cat"),
        "shelf_life_days",
    )
    j = uv.join(p, uv.uv_product == p.p_id, "inner")
    if need_category:
        c = t.categories.select(F.col("id").alias("c_id"), F.col("name").alias("category"))
        j = j.join(c, F.col("p_cat") == F.col("c_id"), "inner")
    return j.drop("uv_product", "p_id", "p_cat", "c_id")


def _named(stats: DataFrame, t: Tables, need_category: bool) -> DataFrame:
    names = _sku_names(t, need_category)
    return stats.join(names, stats.variant_id == names.uv_id, "inner").drop("uv_id")


def _performance_columns() -> list[Column]:
    return [
        F.col("orders").alias("times_ordered"),
        F.col("months").alias("months_active"),
        money("__rev").alias("total_revenue"),
        margin_pct().alias("gross_margin_pct"),
        rejection_pct().alias("rejection_rate_pct"),
        div_round("__qty", "__qn").alias("avg_qty_per_order"),
    ]


def sku_performance_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    r = _named(_remote_sku_stats(t, cfg), t, need_category=True)
    return r.select("product_name", "category", "variant_id", *_performance_columns())


def sku_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand, revenue, margin and rejection per SKU sold in the remote market."""
    return sku_performance_from(Tables.of(spark, data_dir)).orderBy(
        F.col("gross_margin_pct").desc_nulls_first(), F.col("total_revenue").desc_nulls_first(), "variant_id"
    )


def _volatility(mx: str, mn: str, s: str, n: str) -> Column:
    # 100 x (max - min) / (sum / count) == 100 x (max - min) x count / sum, exactly.
    return pct((F.col(mx) - F.col(mn)) * F.col(n), s)


def _price_volatility(cfg: Config) -> Column:
    """Price spread over mean price, for SKUs active in enough months; null for the rest."""
    return F.when(F.col("months") >= cfg.min_active_months, _volatility("__pmax", "__pmin", "__psum", "__pn"))


def sku_volatility_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    stats = _remote_sku_stats(t, cfg).filter(F.col("months") >= cfg.min_active_months)
    r = _named(stats, t, need_category=False)
    return r.select(
        "product_name",
        "variant_id",
        F.col("months").alias("months_with_orders"),
        F.col("orders").alias("total_orders"),
        div_round("orders", "months", 1).alias("avg_orders_per_month"),
        round_half_up("__pmin").alias("min_price"),
        round_half_up("__pmax").alias("max_price"),
        _volatility("__pmax", "__pmin", "__psum", "__pn").alias("price_volatility_pct"),
        round_half_up("__qmin").alias("min_qty"),
        round_half_up("__qmax").alias("max_qty"),
        _volatility("__qmax", "__qmin", "__qty", "__qn").alias("qty_volatility_pct"),
    )


def sku_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering regularity and price and quantity spread per remote SKU active 3+ months."""
    return sku_volatility_from(Tables.of(spark, data_dir)).orderBy(
        F.col("months_with_orders").desc(), F.col("total_orders").desc(), "variant_id"
    )


def _flag_columns(cfg: Config) -> list[Column]:
    gm = F.col("gross_margin_pct")
    return [
        (gm < 0).alias("below_cost"),
        (gm > cfg.implausible_margin_pct).alias("implausible_margin"),
        (F.col("price_volatility_pct") > cfg.volatile_price_pct).alias("volatile_price"),
    ]


def _sku_assessment(t: Tables, cfg: Config) -> DataFrame:
    """Performance, price volatility and risk flags of each remote SKU, from one pass over the lines."""
    r = _named(_remote_sku_stats(t, cfg), t, need_category=True)
    r = r.select("variant_id", "product_name", "shelf_life_days", *_performance_columns(),
                 _price_volatility(cfg).alias("price_volatility_pct"))
    return r.select("*", *_flag_columns(cfg))


def sku_risk_flags_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return _sku_assessment(t, cfg).select(
        "variant_id", "gross_margin_pct", "price_volatility_pct", "below_cost", "implausible_margin", "volatile_price"
    )


def sku_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote SKUs selling below cost, with an implausibly high margin or unstable prices."""
    return sku_risk_flags_from(Tables.of(spark, data_dir)).orderBy("variant_id")


def sku_tiers_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    j = _sku_assessment(t, cfg)
    gm = F.col("gross_margin_pct")
    avoid = (gm < cfg.avoid_margin_below) | (F.col("implausible_margin") == F.lit(True))
    launch = (
        (gm > cfg.launch_margin_above)
        & (F.col("shelf_life_days") > cfg.launch_shelf_life_above)
        & (F.col("rejection_rate_pct") < cfg.launch_rejection_below)
        & (F.col("months_active") >= cfg.launch_min_months)
        & (F.col("volatile_price") == F.lit(False))
    )
    tier = F.when(avoid, "avoid").when(launch, "launch").otherwise("pilot")
    return j.select(
        "variant_id", "product_name", "gross_margin_pct", "rejection_rate_pct", "months_active", "shelf_life_days",
        tier.alias("tier"),
    )


def sku_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch, pilot or avoid for each remote-market SKU."""
    return sku_tiers_from(Tables.of(spark, data_dir)).orderBy("tier", "variant_id")


def sku_leaders_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    perf = sku_performance_from(t, cfg)
    # One row per SKU and measure; ``key`` orders candidates so that the greatest key wins.
    measures = [
        ("most_ordered", F.col("times_ordered").cast(dec(38, 2)), 1),
        ("highest_revenue", F.col("total_revenue"), 1),
        ("highest_margin", F.col("gross_margin_pct"), 1),
        ("lowest_rejection", F.col("rejection_rate_pct"), -1),
    ]
    long = perf.select(
        "category",
        "variant_id",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("measure"), v.cast(dec(38, 2)).alias("value"), F.lit(s).alias("sgn"))
                      for n, v, s in measures])
        ).alias("m"),
    ).select("category", "variant_id", "m.measure", "m.value", "m.sgn").filter(F.col("value").isNotNull())
    key = F.struct((F.col("value") * F.col("sgn")).alias("k"), (-F.col("variant_id")).alias("tie"),
                   F.col("variant_id").alias("vid"), F.col("value").alias("val"))
    per_cat = long.groupBy("category", "measure").agg(F.max(key).alias("best"))
    overall = long.groupBy("measure").agg(F.max(key).alias("best")).select(
        F.lit(None).cast("string").alias("category"), "measure", "best"
    )
    return per_cat.unionByName(overall).select(
        "category", "measure", F.col("best.vid").alias("variant_id"), F.col("best.val").alias("value")
    )


def sku_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best remote SKU by orders, revenue and margin, and lowest by rejection, per category and overall."""
    return sku_leaders_from(Tables.of(spark, data_dir)).orderBy(F.col("category").asc_nulls_last(), "measure")


# ---------------------------------------------------------------- wastage


def remote_skus(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """SKUs on a live current line of a live, positive-total remote order (no other filter)."""
    o = t.order_headers.filter(live("deleted_at") & (F.col("total_amount") > 0)).select(
        F.col("id").alias("o_id"), F.col("company_id").alias("o_company")
    )
    c = t.companies.filter(is_remote("customer_group_id", cfg)).select(F.col("id").alias("c_id"))
    ro = o.join(c, o.o_company == c.c_id, "left_semi").select("o_id")
    ln = current_lines(t).filter(live("deleted_at")).select("order_id", "product_unit_variant_id")
    return ln.join(ro, ln.order_id == ro.o_id, "left_semi").select(
        F.col("product_unit_variant_id").alias("sku")
    ).distinct()


def loss_rows(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Live stock adjustments of category exactly 'loss', with warehouse and customer cause flags."""
    return t.stock_adjustments.filter(live("deleted_at") & (F.col("category") == cfg.loss_category)).select(
        "id",
        F.col("product_unit_variant_id").alias("variant_id"),
        "reason",
        "quantity",
        "created_at",
        contains_any_ci("reason", cfg.warehouse_keywords).alias("is_warehouse"),
        contains_any_ci("reason", cfg.customer_keywords).alias("is_customer"),
    )


def wastage_split_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    sa = loss_rows(t, cfg)
    sa = sa.join(remote_skus(t, cfg), sa.variant_id == F.col("sku"), "left_semi")
    uv = t.unit_variants.select(F.col("id").alias("uv_id"), F.col("product_id").alias("uv_product"))
    p = t.products.select(F.col("id").alias("p_id"), F.col("name").alias("product_name"))
    j = sa.join(uv, sa.variant_id == uv.uv_id, "inner").join(p, F.col("uv_product") == F.col("p_id"), "inner")
    q = F.col("quantity")
    agg = j.groupBy("variant_id", "product_name").agg(
        F.sum(F.when(F.col("is_warehouse"), q)).alias("__wq"),
        F.count_if(F.col("is_warehouse")).alias("warehouse_incidents"),
        F.sum(F.when(F.col("is_customer"), q)).alias("__cq"),
        F.count_if(F.col("is_customer")).alias("customer_rejection_incidents"),
        F.sum(q).alias("__total"),
    ).filter(F.col("__total") > 0)
    zero = F.lit(0).cast(dec(38, 3))
    return agg.select(
        "product_name",
        "variant_id",
        F.coalesce(F.col("__wq").cast(dec(38, 3)), zero).alias("warehouse_wastage_qty"),
        "warehouse_incidents",
        F.coalesce(F.col("__cq").cast(dec(38, 3)), zero).alias("customer_rejection_qty"),
        "customer_rejection_incidents",
        round_half_up("__total").alias("total_adjusted_qty"),
    )


def wastage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock losses per remote SKU, split into warehouse causes and customer rejection."""
    return wastage_split_from(Tables.of(spark, data_dir)).orderBy(
        F.col("customer_rejection_qty").desc(), F.col("warehouse_wastage_qty").desc(), "variant_id"
    )


def wastage_summary_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    w = wastage_split_from(t, cfg)
    best = F.struct(
        F.col("customer_rejection_qty").alias("q"), (-F.col("variant_id")).alias("tie"),
        F.col("variant_id").alias("vid"), F.col("product_name").alias("name"),
    )
    agg = w.agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("total_adjusted_qty").alias("__t"),
        F.sum("warehouse_wastage_qty").alias("__w"),
        F.max(best).alias("__best"),
        F.count_if(F.col("customer_rejection_qty") != 0).alias("__nz"),
    )
    has_top = F.col("__nz") > 0
    return agg.select(
        "skus",
        F.col("__t").cast(dec(38, 2)).alias("total_adjusted_qty"),
        pct("__w", "__t").alias("warehouse_share_pct"),
        F.when(has_top, F.col("__best.vid")).alias("top_rejection_variant_id"),
        F.when(has_top, F.col("__best.name")).alias("top_rejection_product"),
        F.when(has_top, F.col("__best.q")).cast(dec(38, 3)).alias("top_rejection_qty"),
    )


def wastage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline of the remote wastage analysis."""
    return wastage_summary_from(Tables.of(spark, data_dir))


def sku_wastage_rate_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg).select(F.col("id").alias("q_id"))
    ln = current_lines(t).filter(live("deleted_at") & (F.col("quantity_dispatched") > 0))
    sold = (
        ln.join(q, ln.order_id == q.q_id, "left_semi")
        .groupBy(F.col("product_unit_variant_id").alias("variant_id"))
        .agg(F.sum("quantity_dispatched").alias("__d"))
        .filter(F.col("__d") > 0)
    )
    loss = loss_rows(t, cfg).groupBy(F.col("variant_id").alias("l_id")).agg(F.sum("quantity").alias("__l"))
    j = sold.join(loss, sold.variant_id == loss.l_id, "left")
    lq = F.coalesce(F.col("__l"), F.lit(0)).cast(dec(38, 3))
    return j.select(
        "variant_id",
        F.col("__d").cast(dec(38, 3)).alias("dispatched_qty"),
        lq.alias("loss_qty"),
        pct(lq, "__d").alias("wastage_rate_pct"),
    )


def sku_wastage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock loss relative to quantity sold per SKU across both markets."""
    return sku_wastage_rate_from(Tables.of(spark, data_dir)).orderBy("variant_id")


def wastage_cause(cfg: Config = DEFAULT) -> Column:
    wh, cu = F.col("is_warehouse"), F.col("is_customer")
    return F.when(wh & cu, "both").when(wh, "warehouse").when(cu, "customer").otherwise("other")


def wastage_by_month_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    sa = loss_rows(t, cfg).select(month_start("created_at").alias("month"), wastage_cause(cfg).alias("cause"), "quantity")
    return sa.groupBy("month", "cause").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").cast(dec(38, 3)).alias("quantity")
    )


def wastage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly stock loss by cause class, across all SKUs."""
    return wastage_by_month_from(Tables.of(spark, data_dir)).orderBy("month", "cause")


# ---------------------------------------------------------------- category and price


def category_margin_rollup_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    ln = _with_sku(market_lines(t, cfg), t, need_category=True)
    # Lines already lie together by order. Marking an order's first line of all, of a category and of a category and
    # market counts distinct orders at each level, without a table of all orders in memory.
    in_order = Window.partitionBy("order_id").orderBy("category", "market")
    again = lambda c: F.lag(c).over(in_order).eqNullSafe(F.col(c))
    marked = ln.withColumn("__first", F.row_number().over(in_order) == 1).withColumn("__same_category", again("category")).withColumn("__same_market", again("market"))
    first = F.col("__first")
    first_of_category = first | ~F.col("__same_category")
    cells = marked.groupBy("category", "market").agg(
        F.count_if(first).alias("__all"),
        F.count_if(first_of_category).alias("__of_category"),
        F.count_if(first_of_category | ~F.col("__same_market")).alias("__of_market"),
        *margin_sums(),
    )
    level = F.grouping_id()
    agg = cells.rollup("category", "market").agg(
        F.when(level == 0, F.sum("__of_market")).when(level == 1, F.sum("__of_category")).otherwise(F.sum("__all")).alias("orders"),
        F.sum("__rev").alias("__rev"),
        F.sum("__cogs").alias("__cogs"),
    )
    # Category names and markets are never null, so nulls in the output mark subtotals.
    agg = agg.select(
        "category",
        "market",
        "orders",
        money("__rev").alias("revenue"),
        F.col("__cogs").cast(dec(38, 2)).alias("cogs"),
        margin_pct().alias("gross_margin_pct"),
    )
    return with_grand_total(agg, ["orders"])


def category_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and margin by category and market, with category subtotals and a grand total."""
    return category_margin_rollup_from(Tables.of(spark, data_dir)).orderBy(
        F.col("category").asc_nulls_last(), F.col("market").asc_nulls_last()
    )


def sku_price_history_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    ln = market_lines(t, cfg).filter(F.col("selling_price").isNotNull())
    agg = ln.groupBy("variant_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("selling_price").alias("min_price"),
        F.max("selling_price").alias("max_price"),
        F.sum("selling_price").alias("__s"),
    )
    return agg.select("variant_id", "month", "lines", "min_price", "max_price", div_round("__s", "lines").alias("avg_price"))


def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly selling-price range and mean per SKU."""
    return sku_price_history_from(Tables.of(spark, data_dir)).orderBy("variant_id", "month")
