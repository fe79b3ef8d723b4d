"""Reports for the decision on a further remote market.

Would the range suffice, would the trips pay, would joining small runs save
cost, and would a cold-storage hub be used?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.numeric import dec, div_round, line_revenue, pct
from mavuno.operators.filters import contains_any_ci, live
from mavuno.plans.base import current_lines, qualified_orders
from mavuno.plans.logistics import dispatch_days, dispatch_policy_from, remote_dispatches, trip_cost_of
from mavuno.plans.markets import market_margin_from, money
from mavuno.plans.products import loss_rows, sku_tiers_from
from mavuno.sources.tables import Tables

#: The tiers of SKUs that each proposed range takes in.
RANGES = {"launch": ("launch",), "launch_and_pilot": ("launch", "pilot")}


def launch_range_coverage_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per remote customer and range: orders and revenue, in all and as far as the range covers them.

    Lines are first reduced to one row an order, which says for each range whether
    every line is covered; no order's lines are gathered.
    """
    lines = current_lines(t).filter(live("deleted_at") & (F.col("quantity_dispatched") > 0))
    orders = qualified_orders(t, cfg).filter(F.col("market") == cfg.remote_label).select(F.col("id").alias("q_id"), "company_id")
    tiers = sku_tiers_from(t, cfg).select(F.col("variant_id").alias("t_id"), "tier")
    # One row a SKU of the catalogue, whose size is fixed: sent to every task, it spares a shuffle by SKU, where a popular one would be hot.
    sold = lines.join(orders, F.col("order_id") == F.col("q_id")).join(F.broadcast(tiers), F.col("product_unit_variant_id") == F.col("t_id"), "left")
    covers = {name: F.coalesce(F.col("tier").isin(*among), F.lit(False)) for name, among in RANGES.items()}
    per_order = sold.groupBy("company_id", "order_id").agg(
        F.sum(line_revenue()).alias("revenue"),
        *(F.min(c).alias(f"all_{name}") for name, c in covers.items()),
        *(F.sum(F.when(c, line_revenue())).alias(f"revenue_{name}") for name, c in covers.items()),
    )
    per_company = per_order.groupBy("company_id").agg(
        F.count("*").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.array(
            *(
                F.struct(
                    F.lit(name).alias("range"),
                    F.count_if(f"all_{name}").alias("full_orders"),
                    F.coalesce(F.sum(f"revenue_{name}"), F.lit(0)).alias("covered"),
                )
                for name in RANGES
            )
        ).alias("ranges"),
    )
    return per_company.select("company_id", "orders", "revenue", F.inline("ranges")).select(
        "company_id",
        "range",
        "orders",
        "full_orders",
        money("revenue").alias("revenue"),
        money("covered").alias("covered_revenue"),
        pct("covered", "revenue").alias("covered_pct"),
    )


def launch_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each remote customer's past ordering the proposed ranges would have served."""
    return launch_range_coverage_from(Tables.of(spark, data_dir)).orderBy("company_id", "range")


def expansion_stress_test_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Trips, revenue and contribution at each expected trip cost, with and without the account with the most orders.

    One pass over the orders gives each day's orders and revenue, in all and
    without that account; every scenario is then a set of sums over the days.
    """
    per_company = remote_dispatches(t, cfg).groupBy("dispatch_date", "company_id").agg(F.count("*").alias("n"), F.sum("total_amount").alias("revenue"))
    # One row each, so that both can be joined to every day.
    accounts = per_company.groupBy("company_id").agg(F.sum("n").alias("n")).agg(
        F.count("*").alias("accounts"), F.max_by("company_id", F.struct("n", -F.col("company_id"))).alias("anchor")
    )
    margin = market_margin_from(t, cfg).agg(F.max(F.when(F.col("market") == cfg.remote_label, F.col("gross_margin_pct"))).alias("margin"))
    other = F.col("company_id") != F.col("anchor")
    days = per_company.crossJoin(F.broadcast(accounts)).groupBy("dispatch_date", "accounts").agg(
        F.struct(F.sum("n").alias("n"), F.sum("revenue").alias("revenue")).alias("kept"),
        F.struct(F.sum(F.when(other, F.col("n"))).alias("n"), F.sum(F.when(other, F.col("revenue"))).alias("revenue")).alias("lost"),
    )

    def scenario(cost: int, lost: bool):
        day = F.col("lost" if lost else "kept")
        cost = F.lit(cost).cast(dec(18, 2))
        return F.struct(
            cost.alias("route_cost"),
            F.lit(lost).alias("anchor_lost"),
            F.count(day["n"]).alias("trips"),
            F.coalesce(F.sum(day["n"]), F.lit(0)).alias("orders"),
            F.greatest(F.coalesce(F.max("accounts"), F.lit(0)) - int(lost), F.lit(0)).alias("accounts"),
            F.sum(day["revenue"]).cast(dec(38, 2)).alias("revenue"),
            F.count_if(day["revenue"] * F.col("margin") < cost * 100).alias("losing"),
        )

    # A global aggregate gives all scenarios even without a single day.
    scenarios = F.array(*(scenario(c, lost) for c in cfg.expansion_trip_costs for lost in (False, True)))
    found = days.crossJoin(F.broadcast(margin)).agg(scenarios.alias("s"), F.max("margin").alias("margin")).select("margin", F.inline("s"))
    # 100 x contribution, exact.
    scaled = F.col("revenue") * F.col("margin") - F.col("route_cost") * F.col("trips") * 100
    return found.select(
        "route_cost",
        "anchor_lost",
        "trips",
        "orders",
        "accounts",
        "revenue",
        div_round(scaled, F.lit(100)).alias("contribution"),
        pct(scaled, F.col("revenue") * 100).alias("contribution_pct"),
        F.when(F.col("margin").isNotNull() | (F.col("trips") == 0), F.col("losing")).alias("losing_trips"),
        (F.col("accounts") >= cfg.expansion_min_accounts).alias("enough_accounts"),
    )


def expansion_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real remote dispatches replayed at the trip costs of a further market, with and without the largest account."""
    return expansion_stress_test_from(Tables.of(spark, data_dir)).orderBy("route_cost", "anchor_lost")


def coload_dispatches_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Remote runs after small ones below the minimum value have joined the next community run within reach."""
    north = dispatch_days(t, cfg).select(F.col("dispatch_date").alias("n_date"), "any_north")
    days = dispatch_policy_from(t, cfg).join(north, F.col("dispatch_date") == F.col("n_date")).drop("n_date")
    is_community = F.col("run_type") == "community"
    hosts = days.filter(is_community).select(F.col("dispatch_date").alias("host"))
    # Each day is looked up under the few dates on which a run could take it along.
    waits = F.explode(F.sequence(F.lit(1), F.lit(cfg.coload_max_days)))
    small = days.filter(F.col("below_minimum") & ~is_community).select("dispatch_date", waits.alias("wait"))
    moved = (
        small.join(hosts, F.date_add("dispatch_date", F.col("wait")) == F.col("host"))
        .groupBy(F.col("dispatch_date").alias("m_date"))
        .agg(F.min(F.struct("wait", "host")).alias("to"))
    )
    placed = days.join(moved, F.col("dispatch_date") == F.col("m_date"), "left").withColumn("own_cost", trip_cost_of("any_north", cfg))
    runs = placed.groupBy(F.coalesce("to.host", "dispatch_date").alias("dispatch_date")).agg(
        F.count("m_date").alias("joined_days"),
        F.sum("orders_dispatched").cast("long").alias("orders"),
        F.sum("batch_revenue").cast(dec(38, 2)).alias("revenue"),
        F.coalesce(F.max("to.wait"), F.lit(0)).cast("int").alias("longest_wait"),
        F.max("any_north").alias("any_north"),
        F.sum("own_cost").alias("apart"),
    )
    cost = trip_cost_of("any_north", cfg)
    return runs.select(
        "dispatch_date",
        "joined_days",
        "orders",
        "revenue",
        "longest_wait",
        F.when(F.col("any_north"), "combined").otherwise("south_only").alias("trip_type"),
        cost.alias("trip_cost"),
        (F.col("apart") - cost).cast(dec(38, 2)).alias("saved_cost"),
    )


def coload_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote dispatches with small runs co-loaded on the next community run: cost saved, and days waited."""
    return coload_dispatches_from(Tables.of(spark, data_dir)).orderBy("dispatch_date")


def cold_hub_sizing_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Weight dispatched to the remote market and weight lost, per week and kind of storage.

    Both are summed by day and SKU before the catalogue gives them a weight, so
    that a popular SKU takes one row a day.
    """
    orders = remote_dispatches(t, cfg).select(F.col("id").alias("o_id"), F.col("dispatch_date").alias("day"))
    sold = current_lines(t).filter(live("deleted_at") & (F.col("quantity_dispatched") > 0)).join(orders, F.col("order_id") == F.col("o_id"))
    kg = dec(38, 3)
    none = F.lit(0).cast(kg)
    by_day = lambda df, day, sku, demand, loss, cold: df.groupBy(day.alias("day"), F.col(sku).alias("sku")).agg(
        F.sum(demand).cast(kg).alias("demand"), F.sum(loss).cast(kg).alias("loss"), F.sum(cold).cast(kg).alias("cold"), F.count("*").alias("rows")
    )
    demand = by_day(sold, F.col("day"), "product_unit_variant_id", F.col("quantity_dispatched"), none, none)
    lost = loss_rows(t, cfg).filter(F.col("quantity").isNotNull())
    cold = F.when(contains_any_ci("reason", cfg.cold_loss_keywords), F.col("quantity")).otherwise(0)
    losses = by_day(lost, F.to_date("created_at"), "variant_id", none, F.col("quantity"), cold)
    storage = t.product_storage.select(F.col("product_id").alias("s_product"), F.lower(F.trim("storage")).alias("storage"))
    catalogue = t.unit_variants.select(F.col("id").alias("uv_id"), "product_id").join(storage, F.col("product_id") == F.col("s_product"))
    weights = t.unit_weights.filter("weight_kg > 0").select(F.col("product_unit_variant_id").alias("w_id"), "weight_kg")
    weighed = demand.unionByName(losses).join(catalogue, F.col("sku") == F.col("uv_id"), "left").join(weights, F.col("sku") == F.col("w_id"), "left")
    kept = F.when(F.col("storage").isin("chilled", "ambient"), F.col("storage")).otherwise("unknown")
    weight = lambda c: F.sum(F.coalesce(F.col(c).cast(dec(24, 3)) * F.col("weight_kg"), F.lit(0))).cast(dec(38, 6)).alias(c)
    week = lambda day: F.date_sub(day, F.weekday(day)).alias("week")
    per_day = weighed.groupBy("day", kept.alias("storage")).agg(
        *(weight(c) for c in ("demand", "loss", "cold")), F.sum(F.when(F.col("weight_kg").isNull(), F.col("rows")).otherwise(0)).alias("unweighed")
    )
    per_week = per_day.groupBy(week(F.col("day")), "storage").agg(
        F.sum("demand").cast(dec(38, 6)).alias("demand_kg"),
        F.max("demand").alias("peak_day_kg"),
        F.sum("loss").cast(dec(38, 6)).alias("loss_kg"),
        F.sum("cold").cast(dec(38, 6)).alias("cold_loss_kg"),
        F.sum("unweighed").cast("long").alias("unweighed"),
    )
    volume = orders.groupBy(week(F.col("day")).alias("o_week")).agg(F.count("*").alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return per_week.join(volume, F.col("week") == F.col("o_week"), "left").select(
        *per_week.columns, n.alias("week_orders"), (n >= cfg.hub_min_week_orders).alias("hub_viable")
    )


def cold_hub_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly weight dispatched and lost by kind of storage, to size a cold-storage hub, and whether orders justify one."""
    return cold_hub_sizing_from(Tables.of(spark, data_dir)).orderBy("week", "storage")


def sku_affinity_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Pairs of SKUs that share baskets, with how much more often than by chance.

    An order's distinct SKUs are few, whatever the number of orders, so pairs are
    formed within each order's row and counted before they are shuffled.
    """
    orders = qualified_orders(t, cfg).filter(F.col("synthetic") == F.lit(False)).select(F.col("id").alias("q_id"), "market")
    lines = current_lines(t).filter(live("deleted_at") & (F.col("quantity_dispatched") > 0)).select("order_id", F.col("product_unit_variant_id").alias("sku"))
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("skus")).join(orders, F.col("order_id") == F.col("q_id"))
    later = lambda a, at: F.transform(F.slice("skus", at + 2, F.size("skus")), lambda b: F.struct(a.alias("variant_a"), b.alias("variant_b")))
    together = baskets.select("market", F.inline(F.flatten(F.transform("skus", later)))).groupBy("market", "variant_a", "variant_b").agg(F.count("*").alias("both"))
    single = baskets.select("market", F.explode("skus").alias("sku")).groupBy("market", "sku").agg(F.count("*").alias("n"))
    markets = baskets.groupBy("market").agg(F.count("*").alias("baskets"))
    side = lambda name: single.select(F.col("market").alias(f"m_{name}"), F.col("sku").alias(f"sku_{name}"), F.col("n").alias(f"baskets_{name}"))
    on = lambda name: (F.col("market") == F.col(f"m_{name}")) & (F.col(f"variant_{name}") == F.col(f"sku_{name}"))
    found = together.join(side("a"), on("a")).join(side("b"), on("b")).join(F.broadcast(markets), "market")
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return found.select(
        "market", "variant_a", "variant_b", F.col("both").alias("baskets_together"), "baskets_a", "baskets_b",
        (F.col("both").cast("double") * F.col("baskets") / chance).alias("lift"),
    )


def sku_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which SKUs customers order together in each market, so that a range keeps products that sell each other."""
    return sku_affinity_from(Tables.of(spark, data_dir))
