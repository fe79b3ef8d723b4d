"""Market comparison reports: the core market against the remote one.

Every report is a lazy DataFrame over the shared bases in ``plans.base``;
each public ``(spark, data_dir)`` function reads one data folder (or a
``Tables`` over one, so that a run can share written intermediate tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.numeric import dec, div_round, line_revenue, pct, round_half_up
from mavuno.operators.filters import live, market_of, month_start, name_allowed, passes_cancellation_test
from mavuno.operators.quantiles import exact_median
from mavuno.operators.ranking import rank_desc_within
from mavuno.plans.base import current_lines, market_lines, orders_with_company, qualified_orders, qualified_orders_wide
from mavuno.sources.tables import Tables
from mavuno.sources.snapshots import write_snapshot


# ---------------------------------------------------------------- measures


def margin_sums() -> list[Column]:
    """Exact sums behind margin and rejection: revenue, cost, rejected and dispatched quantity."""
    return [
        F.sum(line_revenue()).alias("__rev"),
        F.sum("cogs").alias("__cogs"),
        F.sum("quantity_rejected").alias("__rej"),
        F.sum("quantity_dispatched").alias("__qty"),
    ]


def margin_pct(rev="__rev", cogs="__cogs") -> Column:
    """100 x (revenue - cost) / revenue, exact and rounded once; null on zero revenue."""
    return pct(f"{rev} - {cogs}", rev)


def rejection_pct(rej="__rej", qty="__qty") -> Column:
    return pct(rej, qty)


def money(c) -> Column:
    return round_half_up(c, 2)


def with_grand_total(rollup: DataFrame, counts: list[str]) -> DataFrame:
    """A rollup of few rows, with its grand total even without input: counts are 0 there, other measures null."""
    always = rollup.sparkSession.range(1).select()
    return always.join(F.broadcast(rollup), F.lit(True), "left").fillna(0, counts)


# ---------------------------------------------------------------- reports


def market_margin_from(t: Tables, cfg: Config = DEFAULT, lines: DataFrame | None = None) -> DataFrame:
    ml = market_lines(t, cfg, lines)
    agg = ml.groupBy("market").agg(F.count_distinct("order_id").alias("orders_with_line_items"), *margin_sums())
    return agg.select(
        "market",
        "orders_with_line_items",
        money("__rev").alias("gross_revenue"),
        F.col("__cogs").cast(dec(38, 2)).alias("total_cogs"),
        margin_pct().alias("gross_margin_pct"),
        rejection_pct().alias("rejection_rate_pct"),
    )


def market_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue, cost of goods, gross margin and rejection rate per market."""
    return market_margin_from(Tables.of(spark, data_dir)).orderBy("market")


def market_order_metrics_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg)
    agg = q.groupBy("market").agg(
        F.count("id").alias("total_orders"),
        F.count_distinct("company_id").alias("unique_customers"),
        F.sum("total_amount").alias("__tsum"),
        F.count("total_amount").alias("__tn"),
        F.sum("shipping_cost").alias("__ssum"),
        F.count("shipping_cost").alias("__sn"),
        F.count_if(F.col("on_time_delivery")).alias("on_time_orders"),
        F.count("on_time_delivery").alias("__assessed"),
    )
    med = exact_median(q, ["market"], "total_amount").select("market", "median")
    return agg.join(med, "market", "left").select(
        "market",
        "total_orders",
        "unique_customers",
        div_round("__tsum", "__tn").alias("avg_order_value"),
        round_half_up("median").alias("median_order_value"),
        div_round("__ssum", "__sn").alias("avg_shipping_cost"),
        "on_time_orders",
        pct("on_time_orders", "__assessed").alias("otif_pct"),
    )


def market_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order volume, customers, order value, shipping cost and on-time rate per market."""
    return market_order_metrics_from(Tables.of(spark, data_dir)).orderBy("market")


def market_scorecard_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    m = market_order_metrics_from(t, cfg)
    ml = market_lines(t, cfg)
    lm = ml.groupBy("market").agg(F.count_distinct("order_id").alias("__lo"), *margin_sums())
    lm = lm.select(
        "market",
        money("__rev").alias("gross_revenue"),
        margin_pct().alias("gross_margin_pct"),
        rejection_pct().alias("rejection_rate_pct"),
        div_round(money("__rev"), "__lo").alias("revenue_per_order"),
    )
    return m.join(lm, "market", "left").select(
        "market",
        "total_orders",
        "unique_customers",
        "avg_order_value",
        "median_order_value",
        "otif_pct",
        "gross_revenue",
        "gross_margin_pct",
        "rejection_rate_pct",
        "revenue_per_order",
    )


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per market joining order-level metrics with line-level margin and rejection."""
    return market_scorecard_from(Tables.of(spark, data_dir)).orderBy("market")


def market_monthly_margin_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    ml = market_lines(t, cfg)
    agg = ml.groupBy("market", "month").agg(F.count_distinct("order_id").alias("orders"), *margin_sums())
    return agg.select(
        "market",
        "month",
        "orders",
        money("__rev").alias("gross_revenue"),
        F.col("__cogs").cast(dec(38, 2)).alias("total_cogs"),
        margin_pct().alias("gross_margin_pct"),
        rejection_pct().alias("rejection_rate_pct"),
    )


def market_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin, revenue and rejection rate per market and calendar month."""
    return market_monthly_margin_from(Tables.of(spark, data_dir)).orderBy("market", "month")


def data_scope_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg).withColumn(
        "origin",
        F.when(F.col("synthetic"), "synthetic").when(~F.col("synthetic"), "real").otherwise("unknown"),
    )
    agg = q.rollup("market", "origin").agg(
        F.count("id").alias("orders"),
        F.count_distinct("company_id").alias("customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    # A market is never null, so a null in the rollup output always marks a subtotal.
    agg = agg.select("market", "origin", "orders", "customers", "first_order_date", "last_order_date")
    return with_grand_total(agg, ["orders", "customers"])


def data_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and date range per market and origin, with subtotals and a total."""
    return data_scope_from(Tables.of(spark, data_dir)).orderBy(
        F.col("market").asc_nulls_last(), F.col("origin").asc_nulls_last()
    )


def exclusion_audit_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    o = t.order_headers
    c = t.companies.select(
        F.col("id").alias("c_id"), F.col("name").alias("company_name"), F.lit(True).alias("__found")
    )
    j = o.join(c, o.company_id == c.c_id, "left")
    found = F.coalesce(F.col("__found"), F.lit(False))
    rules = {
        "deleted": F.col("deleted_at").isNotNull(),
        "non_positive_total": F.coalesce(F.col("total_amount") <= 0, F.lit(True)),
        "missing_company": ~found,
        "excluded_name": found & ~F.coalesce(name_allowed("company_name", cfg.excluded_name_patterns), F.lit(False)),
        "preference_cancellation": ~F.coalesce(
            passes_cancellation_test("status", "cancellation_reason", cfg), F.lit(False)
        ),
    }
    any_rule = None
    for p in rules.values():
        any_rule = p if any_rule is None else (any_rule | p)
    counts = j.agg(
        *[F.count_if(p).alias(name) for name, p in rules.items()], F.count_if(any_rule).alias("any")
    )
    names = list(rules) + ["any"]
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("count")) for n in names])
        ).alias("r")
    ).select("r.rule", F.lit("orders").alias("subject"), "r.count")
    lost = t.companies.agg(F.count_if(F.col("customer_group_id").isNull()).cast("bigint").alias("count")).select(
        F.lit("null_group_lost_by_not_in").alias("rule"), F.lit("companies").alias("subject"), "count"
    )
    return stacked.unionByName(lost)


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders each standard-filter rule removes, and companies a NOT IN filter loses."""
    return exclusion_audit_from(Tables.of(spark, data_dir))


def field_coverage_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    o = orders_with_company(t, cfg).filter(live("deleted_at")).select(
        F.col("id").alias("order_id"), "market", month_start("order_date").alias("month"), "on_time_delivery"
    )
    oagg = o.groupBy("market", "month").agg(
        F.count("order_id").alias("orders"), F.count("on_time_delivery").alias("assessed_orders")
    )
    ln = current_lines(t).filter(live("deleted_at")).select(F.col("order_id").alias("l_order_id"), "cogs")
    lj = ln.join(o.select("order_id", "market", "month"), ln.l_order_id == o.order_id, "inner")
    lagg = lj.groupBy("market", "month").agg(F.count(F.lit(1)).alias("lines"), F.count("cogs").alias("costed_lines"))
    r = oagg.join(lagg, ["market", "month"], "left").fillna(0, ["lines", "costed_lines"])
    return r.select(
        "market",
        "month",
        "orders",
        "assessed_orders",
        pct("assessed_orders", "orders").alias("on_time_coverage_pct"),
        F.col("lines").cast("bigint").alias("lines"),
        F.col("costed_lines").cast("bigint").alias("costed_lines"),
        pct("costed_lines", "lines").alias("cogs_coverage_pct"),
    )


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders with an on-time assessment and of lines with a cost, per market and month."""
    return field_coverage_from(Tables.of(spark, data_dir)).orderBy("market", "month")


def _rank_within_market(df: DataFrame, measure: str, out: str) -> DataFrame:
    """1 + number of rows of the same market with a strictly greater ``measure``.

    A market is a third or more of all customers, so the rank is not a window
    over the market (one task per market) but a distributed running count.
    """
    return rank_desc_within(df, ["market"], measure, out)


def customer_concentration_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg)
    per = q.groupBy("market", "company_id").agg(
        F.count("id").alias("orders"), F.sum("total_amount").alias("__value")
    )
    tot = per.groupBy("market").agg(F.sum("orders").alias("__mo"), F.sum("__value").alias("__mv"))
    # One row a market.
    r = per.join(F.broadcast(tot), "market", "inner")
    r = _rank_within_market(r, "__value", "value_rank")
    return r.select(
        "market",
        "company_id",
        "orders",
        F.col("__value").cast(dec(38, 2)).alias("order_value"),
        pct("orders", "__mo").alias("order_share_pct"),
        pct("__value", "__mv").alias("value_share_pct"),
        "value_rank",
    )


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's share of its market's orders and order value, ranked."""
    return customer_concentration_from(Tables.of(spark, data_dir)).orderBy("market", "value_rank", "company_id")


def order_value_growth_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg).withColumn("month", month_start("order_date"))
    m = q.groupBy("market", "month").agg(
        F.count("id").alias("orders"), F.sum("total_amount").alias("__s"), F.count("total_amount").alias("__n")
    )
    first = m.groupBy("market").agg(F.min_by(F.struct("__s", "__n"), "month").alias("__f"))
    r = m.join(first, "market", "inner")
    # growth = 100 * (s/n - fs/fn) / (fs/fn) = 100 * (s*fn - fs*n) / (fs*n), exact in decimals.
    num = F.col("__s") * F.col("__f.__n") - F.col("__f.__s") * F.col("__n")
    den = F.col("__f.__s") * F.col("__n")
    return r.select(
        "market",
        "month",
        "orders",
        div_round("__s", "__n").alias("avg_order_value"),
        pct(num, den).alias("growth_pct"),
    )


def order_value_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order value per market and month, and growth since the market's first month."""
    return order_value_growth_from(Tables.of(spark, data_dir)).orderBy("market", "month")


RETENTION_OFFSETS = (1, 3, 6)  # months after the first order at which a cohort is re-counted


def cohort_retention(orders: DataFrame, offsets=RETENTION_OFFSETS) -> DataFrame:
    """Per market and cohort month: new customers and how many still order ``k`` months later.

    ``orders`` holds ``market``, ``company_id`` and ``order_date``. A customer's
    cohort is the calendar month of its first order in the market; it counts as
    retained at ``k`` when it orders in the calendar month ``k`` months after.
    Counts and shares are null where that month lies after the latest order month
    in the data (not yet observable), rather than reported as churn.

    One aggregation per (market, customer) carries the first month and the set of
    active months; the set is bounded by the number of calendar months, not by
    the customer's order count, and combines map-side, so a customer holding a
    large share of all orders sends only a few values through the shuffle.
    """
    per = orders.groupBy("market", "company_id").agg(
        F.min("order_date").alias("__first"), F.collect_set(month_start("order_date")).alias("__months")
    ).withColumn("cohort_month", month_start("__first"))
    flags = [
        F.array_contains("__months", F.add_months("cohort_month", k)).cast("int").alias(f"__r{k}") for k in offsets
    ]
    per = per.select("market", "cohort_month", F.array_max("__months").alias("__last"), *flags)
    g = per.groupBy("market", "cohort_month").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.max("__last").alias("__last"),
        *[F.sum(f"__r{k}").alias(f"__r{k}") for k in offsets],
    )
    # The latest month with any order: a window over the cohort table, whose size
    # is bounded by markets x calendar months.
    horizon = F.max("__last").over(Window.partitionBy())
    g = g.withColumn("__h", horizon)
    out = ["market", "cohort_month", "new_customers"]
    for k in offsets:
        seen = F.add_months("cohort_month", k) <= F.col("__h")
        out.append(F.when(seen, F.col(f"__r{k}")).cast("bigint").alias(f"retained_{k}m"))
    for k in offsets:
        seen = F.add_months("cohort_month", k) <= F.col("__h")
        out.append(F.when(seen, pct(f"__r{k}", "new_customers")).alias(f"retention_{k}m_pct"))
    return g.select(*out)


def customer_cohort_retention_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return cohort_retention(qualified_orders(t, cfg).select("market", "company_id", "order_date"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers per market still ordering 1, 3 and 6 months later."""
    return customer_cohort_retention_from(Tables.of(spark, data_dir)).orderBy("market", "cohort_month")


def weekday_profile(orders: DataFrame) -> DataFrame:
    """Per market and ISO weekday (1 = Monday) of the order date: volume, value and punctuality.

    ``orders`` holds ``market``, ``order_date``, ``total_amount`` and
    ``on_time_delivery``. The share of the market's orders is taken over the
    aggregated table (markets x 7 rows), so no window runs over order rows.
    """
    g = orders.groupBy("market", (F.weekday("order_date") + 1).alias("iso_weekday")).agg(
        F.first(F.date_format("order_date", "EEEE")).alias("weekday"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").alias("__v"),
        F.count("total_amount").alias("__vn"),
        F.count_if(F.col("on_time_delivery")).alias("__ot"),
        F.count("on_time_delivery").alias("__as"),
    )
    g = g.withColumn("__mo", F.sum("orders").over(Window.partitionBy("market")))
    return g.select(
        "market",
        "iso_weekday",
        "weekday",
        "orders",
        F.col("__v").cast(dec(38, 2)).alias("order_value"),
        div_round("__v", "__vn").alias("avg_order_value"),
        pct("orders", "__mo").alias("order_share_pct"),
        pct("__ot", "__as").alias("on_time_pct"),
    )


def market_weekday_profile_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return weekday_profile(qualified_orders(t, cfg))


def market_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, value and on-time rate per market and weekday, to choose dispatch days."""
    return market_weekday_profile_from(Tables.of(spark, data_dir)).orderBy("market", "iso_weekday")


def cancellation_breakdown_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    o = orders_with_company(t, cfg).filter(live("deleted_at"))
    g = o.groupBy("market", "status", "cancellation_reason").agg(F.count(F.lit(1)).alias("orders"))
    return g.withColumn(
        "removed", ~F.coalesce(passes_cancellation_test("status", "cancellation_reason", cfg), F.lit(False))
    )


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by market, status and reason, marking combinations the standard filter removes."""
    return cancellation_breakdown_from(Tables.of(spark, data_dir)).orderBy("market", "status", "cancellation_reason")


def customer_margin_ranking_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    ml = market_lines(t, cfg)
    per = ml.groupBy("market", "company_id").agg(F.count_distinct("order_id").alias("orders"), *margin_sums())
    r = _rank_within_market(per, "__rev", "revenue_rank")
    return r.select(
        "market",
        "company_id",
        "orders",
        money("__rev").alias("revenue"),
        F.col("__cogs").cast(dec(38, 2)).alias("cogs"),
        margin_pct().alias("gross_margin_pct"),
        "revenue_rank",
    )


def customer_margin_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue, cost and margin per customer within its market, ranked by revenue."""
    return customer_margin_ranking_from(Tables.of(spark, data_dir)).orderBy("market", "revenue_rank", "company_id")


def order_total_reconciliation_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg).select(F.col("id").alias("order_id"), "market", "total_amount")
    ln = current_lines(t).filter(live("deleted_at")).select(
        F.col("order_id").alias("l_order_id"), line_revenue().alias("__r")
    )
    per = ln.groupBy("l_order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("__r").alias("__rev"))
    j = q.join(per, q.order_id == per.l_order_id, "inner")
    rev = money("__rev")
    return j.select(
        "order_id",
        "market",
        "lines",
        "total_amount",
        rev.alias("line_revenue"),
        (F.col("total_amount") - rev).cast(dec(38, 2)).alias("difference"),
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each qualified order's invoice total against the revenue of its live lines."""
    return order_total_reconciliation_from(Tables.of(spark, data_dir))


def qualified_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders passing the standard business filter, labelled with market and origin."""
    return qualified_orders(Tables.of(spark, data_dir))


def current_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest version of every order line, written as a new snapshot and read back."""
    from mavuno.session import new_run_dir

    t = Tables.of(spark, data_dir)
    path = out_dir or new_run_dir(spark, "current_order_lines")
    return write_snapshot(current_lines(t), path)


__all__ = [
    "market_margin",
    "market_order_metrics",
    "market_scorecard",
    "market_monthly_margin",
    "data_scope",
    "exclusion_audit",
    "field_coverage",
    "customer_concentration",
    "order_value_growth",
    "cancellation_breakdown",
    "customer_margin_ranking",
    "order_total_reconciliation",
    "qualified_orders_report",
    "current_order_lines",
    "market_of",
    "qualified_orders_wide",
]
