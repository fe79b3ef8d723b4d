"""Logistics reports: route costs, dispatch batches, modelled trips and their economics.

Fleet tables are small next to order facts, but they still grow with the
data; joins are plain equi-joins and the planner picks broadcast or shuffle
from measured sizes. Per-day and per-trip work aggregates first, so no step
gathers more than one day's customers into a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.geo import nearest_neighbour_tour
from mavuno.functions.numeric import dec, div_round, pct, round_half_up, wall_micros
from mavuno.operators.filters import has_prefix, live, month_start, strictly_between
from mavuno.plans.base import market_lines, qualified_orders, qualified_orders_wide
from mavuno.plans.markets import market_margin_from, money
from mavuno.session import new_run_dir
from mavuno.sources import snapshots
from mavuno.sources.snapshots import write_snapshot
from mavuno.sources.tables import SCHEMAS, Tables

RATE_COMPONENTS = ("fuel", "on_demand", "lunch", "parking")


# ---------------------------------------------------------------- recorded routes and expenses


def route_cost_benchmark_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    km = F.col("last_mileage") - F.col("first_mileage")
    e = t.fleet_expenses.filter(
        live("deleted_at")
        & (F.col("type") == cfg.fuel_type)
        & F.col("first_mileage").isNotNull()
        & F.col("last_mileage").isNotNull()
        & (km > cfg.benchmark_min_km)
        & strictly_between("cost", 0, cfg.benchmark_max_cost)
    ).select("vehicle_id", "date", "first_mileage", "last_mileage", "cost")
    v = t.vehicles.filter(F.col("vehicle_type") == cfg.benchmark_vehicle_type).select(
        F.col("id").alias("v_id"), "registration_number", "vehicle_type"
    )
    r = t.routes.filter(live("deleted_at") & (F.col("type") == cfg.benchmark_route_type)).select(
        F.col("id").alias("r_id"), F.col("vehicle_id").alias("r_vehicle"), F.col("date").alias("r_date")
    )
    # Counting orders per route before joining keeps the join to one row per route;
    # routes without orders would only form groups that are dropped anyway.
    per_route = t.route_orders.groupBy(F.col("route_id")).agg(F.count(F.lit(1)).alias("__n"))
    j = (
        e.join(v, e.vehicle_id == v.v_id, "inner")
        .join(r, (F.col("vehicle_id") == F.col("r_vehicle")) & (F.col("date") == F.col("r_date")), "inner")
        .join(per_route, F.col("r_id") == per_route.route_id, "inner")
    )
    g = j.groupBy("date", "registration_number", "vehicle_type", "first_mileage", "last_mileage", "cost").agg(
        F.sum("__n").alias("orders_on_route")
    ).filter(F.col("orders_on_route") > 0)
    km_g = F.col("last_mileage") - F.col("first_mileage")
    return g.select(
        "date",
        "registration_number",
        round_half_up(km_g).alias("actual_trip_km"),
        F.col("cost").alias("route_fuel_cost"),
        div_round("cost", km_g).alias("fuel_cost_per_km"),
        F.col("orders_on_route").cast("bigint").alias("orders_on_route"),
        div_round("cost", "orders_on_route").alias("fuel_cost_per_order"),
    )


def route_cost_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel cost per km and per order on long last-mile truck runs."""
    return route_cost_benchmark_from(Tables.of(spark, data_dir)).orderBy(F.col("orders_on_route").desc(), "date")


def tagged_expenses_from(t: Tables, cfg: Config = DEFAULT, expenses: DataFrame | None = None) -> DataFrame:
    e = (expenses if expenses is not None else t.fleet_expenses).filter(
        has_prefix("reference", cfg.modelled_reference_prefix)
    )
    v = t.vehicles.select(F.col("id").alias("v_id"), "registration_number")
    d = t.drivers.select(F.col("id").alias("d_id"), F.col("name").alias("driver_name"))
    j = e.join(v, e.vehicle_id == v.v_id, "inner").join(d, F.col("driver_id") == d.d_id, "inner")
    return j.select(
        "reference", "date", "type", "registration_number", "driver_name", "total_mileage", "cost", "notes", "status"
    )


def tagged_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled trip-cost records with their vehicle and driver."""
    return tagged_expenses_from(Tables.of(spark, data_dir)).orderBy("date", "reference")


def live_spend(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Monthly recorded logistics spend: total and fuel (live rows with a cost)."""
    e = t.fleet_expenses.filter(live("deleted_at") & F.col("cost").isNotNull())
    return e.groupBy(month_start("date").alias("month")).agg(
        F.sum("cost").cast(dec(38, 2)).alias("logistics_spend"),
        F.coalesce(F.sum(F.when(F.col("type") == cfg.fuel_type, F.col("cost"))), F.lit(0)).cast(dec(38, 2)).alias(
            "fuel_spend"
        ),
    )


def logistics_run_rate_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    spend = live_spend(t, cfg)
    rev = F.col("selling_price") * F.col("quantity_dispatched")
    profit = market_lines(t, cfg).groupBy(F.col("month").alias("p_month")).agg(
        F.sum(rev).alias("__rev"), F.sum("cogs").alias("__cogs")
    ).select("p_month", (F.col("__rev") - F.col("__cogs")).alias("__gp"))
    j = spend.join(profit, spend.month == profit.p_month, "full_outer")
    return j.select(
        F.coalesce("month", "p_month").alias("month"),
        "logistics_spend",
        "fuel_spend",
        round_half_up("__gp").alias("gross_profit"),
        pct("logistics_spend", "__gp").alias("spend_pct_of_profit"),
    )


def logistics_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly logistics spend, total and fuel, against the month's gross profit."""
    return logistics_run_rate_from(Tables.of(spark, data_dir)).orderBy("month")


def shipping_fee_recovery_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    charged = qualified_orders(t, cfg).filter(F.col("shipping_cost").isNotNull())
    fees = charged.groupBy(month_start("order_date").alias("f_month")).agg(
        F.sum("shipping_cost").cast(dec(38, 2)).alias("fees_charged")
    )
    spend = live_spend(t, cfg).select("month", "logistics_spend")
    j = fees.join(spend, fees.f_month == spend.month, "full_outer")
    return j.select(
        F.coalesce("f_month", "month").alias("month"),
        "fees_charged",
        "logistics_spend",
        pct("fees_charged", "logistics_spend").alias("recovery_pct"),
    )


def shipping_fee_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the monthly logistics spend the delivery fees recover."""
    return shipping_fee_recovery_from(Tables.of(spark, data_dir)).orderBy("month")


def vehicle_cost_per_km_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    km = F.col("last_mileage") - F.col("first_mileage")
    e = t.fleet_expenses.filter(
        live("deleted_at")
        & F.col("vehicle_id").isNotNull()
        & (F.col("type") == cfg.fuel_type)
        & F.col("first_mileage").isNotNull()
        & F.col("last_mileage").isNotNull()
        & (F.col("last_mileage") > F.col("first_mileage"))
        & strictly_between("cost", 0, cfg.max_plausible_cost)
    )
    g = e.groupBy("vehicle_id", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("expenses"), F.sum(km).alias("__km"), F.sum("cost").alias("__cost")
    )
    return g.select(
        "vehicle_id",
        "month",
        "expenses",
        F.col("__km").cast(dec(38, 3)).alias("km"),
        F.col("__cost").cast(dec(38, 2)).alias("cost"),
        div_round("__cost", "__km").alias("cost_per_km"),
    )


def vehicle_cost_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel cost per km per vehicle and month from plausible fuel records."""
    return vehicle_cost_per_km_from(Tables.of(spark, data_dir)).orderBy("vehicle_id", "month")


EXPENSE_CONTENT = [
    "reference", "vehicle_id", "driver_id", "date", "type", "cost",
    "first_mileage", "last_mileage", "total_mileage", "notes", "status",
]


def duplicate_expenses_from(t: Tables) -> DataFrame:
    # Grouping treats two nulls as equal, which is the copy rule.
    g = t.fleet_expenses.filter(live("deleted_at")).groupBy(*EXPENSE_CONTENT).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") >= 2)
    return g.select(
        "first_id", "reference", "date", "cost", "copies",
        (F.col("cost") * (F.col("copies") - 1)).cast(dec(38, 2)).alias("excess_cost"),
    )


def duplicate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-entered expense records: live rows identical in everything but their id."""
    return duplicate_expenses_from(Tables.of(spark, data_dir)).orderBy("first_id")


def route_density_from(t: Tables) -> DataFrame:
    r = t.routes.filter(live("deleted_at")).select(
        F.col("id").alias("r_id"), "vehicle_id", month_start("date").alias("month")
    )
    per_route = t.route_orders.groupBy(F.col("route_id")).agg(F.count(F.lit(1)).alias("__n"))
    runs = r.join(per_route, r.r_id == per_route.route_id, "left").groupBy("vehicle_id", "month").agg(
        F.count(F.lit(1)).alias("routes"), F.count_if(F.col("__n").isNull()).alias("empty_routes")
    )
    carried = (
        r.join(t.route_orders.select(F.col("id").alias("o_id"), F.col("route_id").alias("ro_route")),
               F.col("r_id") == F.col("ro_route"), "inner")
        .groupBy(F.col("vehicle_id").alias("c_vehicle"), F.col("month").alias("c_month"))
        .agg(F.count_distinct("o_id").alias("orders"))
    )
    j = runs.join(carried, (runs.vehicle_id == carried.c_vehicle) & (runs.month == carried.c_month), "left")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return j.select(
        "vehicle_id", "month", "routes", "empty_routes", orders.alias("orders"),
        div_round(orders, "routes").alias("orders_per_route"),
    )


def route_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, orders carried and orders per run for each vehicle and month."""
    return route_density_from(Tables.of(spark, data_dir)).orderBy("vehicle_id", "month")


def unlinked_records_from(t: Tables) -> DataFrame:
    o = t.order_headers.filter(live("deleted_at") & F.col("dispatched_at").isNotNull()).select("id")
    ro = t.route_orders.select(F.col("id").alias("ro_id"))
    no_route = o.join(ro, o.id == ro.ro_id, "left_anti").select(
        F.lit("order_without_route").alias("kind"), "id", F.lit(1).cast("bigint").alias("rows")
    )
    used = t.routes.filter(live("deleted_at")).select("vehicle_id").unionAll(
        t.fleet_expenses.filter(live("deleted_at")).select("vehicle_id")
    ).filter(F.col("vehicle_id").isNotNull())
    v = t.vehicles.select(F.col("id").alias("v_id"))
    unreg = (
        used.join(v, used.vehicle_id == v.v_id, "left_anti")
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("unregistered_vehicle").alias("kind"), F.col("vehicle_id").cast("bigint").alias("id"), "rows")
    )
    return no_route.unionByName(unreg)


def unlinked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatched orders on no route, and vehicles in use but missing from the register."""
    return unlinked_records_from(Tables.of(spark, data_dir))


def uncosted_dispatches_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders(t, cfg).filter(F.col("dispatched_at").isNotNull()).select(
        "id", "market", "total_amount", F.to_date("dispatched_at").alias("dispatch_date")
    )
    days = t.fleet_expenses.filter(live("deleted_at")).select(F.col("date").alias("e_date")).distinct()
    u = q.join(days, q.dispatch_date == days.e_date, "left_anti")
    return u.groupBy("market", "dispatch_date").agg(
        F.count("id").alias("orders"), F.sum("total_amount").cast(dec(38, 2)).alias("order_value")
    )


def uncosted_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch days with orders leaving but no expense recorded, per market."""
    return uncosted_dispatches_from(Tables.of(spark, data_dir)).orderBy("market", "dispatch_date")


def dispatch_lead_time_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    q = qualified_orders_wide(t, cfg).filter(F.col("dispatched_at").isNotNull())
    micros = wall_micros("dispatched_at") - wall_micros("created_at")
    early = F.col("dispatched_at") < F.col("created_at")
    g = q.groupBy("market", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("dispatched_orders"),
        F.count_if(early).alias("early_dispatches"),
        F.sum(F.when(~early, micros)).alias("__us"),
        F.count_if(~early).alias("__n"),
    )
    return g.select(
        "market", "month", "dispatched_orders", "early_dispatches",
        div_round("__us", F.col("__n") * F.lit(3_600_000_000)).alias("avg_lead_hours"),
    )


def dispatch_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from order creation to dispatch per market and month; early dispatches apart."""
    return dispatch_lead_time_from(Tables.of(spark, data_dir)).orderBy("market", "month")


# ---------------------------------------------------------------- remote dispatch days and trips


def remote_dispatches(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Real dispatched orders of the remote market with their ``dispatch_date``."""
    real = (F.col("market") == cfg.remote_label) & F.col("dispatched_at").isNotNull() & (F.col("synthetic") == F.lit(False))
    return qualified_orders_wide(t, cfg).filter(real).withColumn("dispatch_date", F.to_date("dispatched_at"))


def dispatch_days(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Real remote dispatch days with orders, invoice revenue, customers and whether any stop is north."""
    g = remote_dispatches(t, cfg).groupBy("dispatch_date").agg(
        F.count("id").alias("orders_dispatched"),
        F.sum("total_amount").alias("__rev"),
        F.count("total_amount").alias("__n"),
        F.array_sort(F.collect_set("company_name")).alias("__names"),
        F.coalesce(F.max(F.col("zone") == cfg.north_zone), F.lit(False)).alias("any_north"),
    )
    return g.select(
        "dispatch_date",
        "orders_dispatched",
        money("__rev").alias("batch_revenue"),
        div_round("__rev", "__n").alias("avg_order_value"),
        F.array_join("__names", ", ").alias("customers"),
        "any_north",
    )


def dispatch_batches_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return dispatch_days(t, cfg).drop("any_north")


def dispatch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real remote orders grouped by dispatch day."""
    return dispatch_batches_from(Tables.of(spark, data_dir)).orderBy(F.col("dispatch_date").desc())


def dispatch_policy_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    d = dispatch_batches_from(t, cfg)
    n = F.col("orders_dispatched")
    run_type = (
        F.when(n >= cfg.community_min_orders, "community")
        .when((n >= 1) & (n <= cfg.standalone_max_orders), "standalone")
        .otherwise("mixed")
    )
    return d.select(
        "dispatch_date", "orders_dispatched", "batch_revenue", run_type.alias("run_type"),
        (F.col("batch_revenue") < F.lit(cfg.minimum_order_value)).alias("below_minimum"),
    )


def dispatch_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community, mixed or standalone label per real remote dispatch day, with the minimum-value flag."""
    return dispatch_policy_from(Tables.of(spark, data_dir)).orderBy(F.col("dispatch_date").desc())


def _rate(cfg: Config, trip_type: Column, component: str) -> Column:
    m = F.create_map(*[x for k, r in cfg.trip_rates.items() for x in (F.lit(k), F.lit(getattr(r, component)))])
    return m[trip_type].cast(dec(18, 2))


def trip_cost_of(any_north: str, cfg: Config = DEFAULT) -> Column:
    """The whole modelled cost of a trip, by whether it has a stop in the north."""
    total = {k: F.lit(r.total).cast(dec(18, 2)) for k, r in cfg.trip_rates.items()}
    return F.when(F.col(any_north), total["combined"]).otherwise(total["south_only"])


def _in_period(c: str, cfg: Config) -> Column:
    return (F.col(c) >= F.lit(cfg.period_start)) & (F.col(c) <= F.lit(cfg.period_end))


def _costed_trips(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Each trip of the period with its cost components, their sum and the revenue it carried."""
    d = dispatch_days(t, cfg).filter(_in_period("dispatch_date", cfg))
    tt = F.when(F.col("any_north"), "combined").otherwise("south_only")
    d = d.select("dispatch_date", tt.alias("trip_type"), F.col("orders_dispatched").alias("orders"), F.col("batch_revenue").alias("revenue"))
    comps = [_rate(cfg, F.col("trip_type"), c).alias(c) for c in RATE_COMPONENTS]
    d = d.select("dispatch_date", "trip_type", "orders", "revenue", *comps)
    total = sum((F.col(c) for c in RATE_COMPONENTS[1:]), F.col(RATE_COMPONENTS[0]))
    return d.withColumn("trip_cost", total.cast(dec(18, 2)))


def trip_costs_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    return _costed_trips(t, cfg).drop("revenue")


def trip_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled cost of each remote dispatch trip in the period, from fixed per-trip rates."""
    return trip_costs_from(Tables.of(spark, data_dir)).orderBy("dispatch_date")


def trip_tours(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per trip in the period: its stops (distinct located customers) and the nearest-neighbour tour."""
    q = remote_dispatches(t, cfg).filter(_in_period("dispatch_date", cfg))
    trips = q.select("dispatch_date").distinct()
    located = q.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "dispatch_date", F.struct(F.col("company_id").alias("id"), F.col("latitude").alias("lat"),
                                  F.col("longitude").alias("lon")).alias("stop")
    ).distinct()
    stops = located.groupBy(F.col("dispatch_date").alias("s_date")).agg(F.array_sort(F.collect_list("stop")).alias("stops"))
    j = trips.join(stops, trips.dispatch_date == stops.s_date, "left").select(
        "dispatch_date", F.coalesce(F.col("stops"), F.array().cast("array<struct<id:bigint,lat:double,lon:double>>")).alias("stops")
    )
    return j.withColumn(
        "tour", nearest_neighbour_tour(F.col("stops"), cfg.depot_latitude, cfg.depot_longitude, cfg.earth_radius_km)
    )


def trip_distances_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    tours = trip_tours(t, cfg)
    legs_sum = F.aggregate(F.col("tour.legs"), F.lit(0.0), lambda acc, x: acc + x["leg_km"])
    return tours.select(
        "dispatch_date",
        F.size("stops").cast("bigint").alias("stops"),
        (F.lit(cfg.circuity_factor) * (legs_sum + F.col("tour.back_km"))).alias("road_km"),
    )


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road km of each modelled remote trip: nearest-neighbour tour from the depot and back."""
    return trip_distances_from(Tables.of(spark, data_dir)).orderBy("dispatch_date")


def trip_stop_sequence_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    tours = trip_tours(t, cfg)
    return tours.select("dispatch_date", F.posexplode("tour.legs").alias("pos", "leg")).select(
        "dispatch_date",
        F.col("leg.id").alias("company_id"),
        (F.col("pos") + 1).cast("int").alias("stop_number"),
        F.col("leg.leg_km").alias("leg_km"),
    )


def trip_stop_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visiting order of customers on each modelled remote trip."""
    return trip_stop_sequence_from(Tables.of(spark, data_dir)).orderBy("dispatch_date", "stop_number")


def remote_margin(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """One row: the remote market's rounded gross margin (no row when it has no costed lines)."""
    return market_margin_from(t, cfg).filter(F.col("market") == cfg.remote_label).select(
        F.col("market").alias("m_market"), F.col("gross_margin_pct").alias("margin_pct")
    )


def break_even_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    # One row per trip type from the rate table, each carrying the remote margin
    # (a global aggregate: exactly one row, null when the remote market has no costed lines).
    types = [
        F.struct(F.lit(k).alias("trip_type"), F.lit(r.total).cast(dec(18, 2)).alias("trip_cost"))
        for k, r in cfg.trip_rates.items()
    ]
    margin = market_margin_from(t, cfg).agg(
        F.max(F.when(F.col("market") == cfg.remote_label, F.col("gross_margin_pct"))).alias("margin_pct")
    )
    rows = margin.select("margin_pct", F.explode(F.array(*types)).alias("r")).select(
        "r.trip_type", "r.trip_cost", "margin_pct"
    )
    return with_break_even(rows, cfg)


def with_break_even(rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Order values that cover ``trip_cost`` at ``margin_pct``, bare and with the buffer; null without a positive margin."""
    ok = F.col("margin_pct") > 0
    tc, mp = F.col("trip_cost"), F.col("margin_pct")
    buffered = F.lit(str(100 + cfg.break_even_buffer_pct)).cast(dec(10, 4))
    # trip_cost / (margin / 100) x (1 + buffer / 100) to the nearest 100 is
    # round(trip_cost x (100 + buffer) / (margin x 100)) x 100, computed exactly.
    return rows.select(
        "trip_type",
        "trip_cost",
        "margin_pct",
        F.when(ok, div_round(tc * 100, mp, 0)).alias("break_even_value"),
        F.when(ok, div_round(tc * buffered, mp * 100, 0) * 100).cast(dec(38, 0)).alias("minimum_order_value"),
    )


def break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum standalone order value per trip type, with the safety buffer."""
    return break_even_from(Tables.of(spark, data_dir)).orderBy("trip_type")


def trip_contribution_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per trip: revenue, cost and contribution at the remote market's margin (kept as ``margin_pct``)."""
    mg = remote_margin(t, cfg)
    j = _costed_trips(t, cfg).withColumn("m_key", F.lit(cfg.remote_label)).join(mg, F.col("m_key") == mg.m_market, "left")
    # contribution = revenue x margin / 100 - trip_cost; ``scaled`` is 100 x contribution, exact.
    scaled = F.col("revenue") * F.col("margin_pct") - F.col("trip_cost") * 100
    return j.select(
        "dispatch_date",
        "trip_type",
        "orders",
        "revenue",
        "trip_cost",
        div_round(scaled, F.lit(100)).alias("contribution"),
        pct(scaled, F.col("revenue") * 100).alias("contribution_pct"),
        "margin_pct",
    )


def trip_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net contribution of each modelled remote trip."""
    return trip_contribution_from(Tables.of(spark, data_dir)).drop("margin_pct").orderBy("dispatch_date")


def contribution_summary_from(t: Tables, cfg: Config = DEFAULT, per_trip: DataFrame | None = None) -> DataFrame:
    tc = per_trip if per_trip is not None else trip_contribution_from(t, cfg)
    day = F.unix_date("dispatch_date")
    g = tc.agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("trip_cost").alias("logistics_cost"),
        F.max("margin_pct").alias("__m"),
        F.max_by("dispatch_date", F.struct(F.col("contribution_pct"), -day)).alias("best_trip_date"),
        F.min_by("dispatch_date", F.struct(F.col("contribution_pct"), day)).alias("weakest_trip_date"),
    )
    scaled = F.col("revenue") * F.col("__m") - F.col("logistics_cost") * 100
    return g.select(
        "trips",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("revenue").cast(dec(38, 2)).alias("revenue"),
        F.col("logistics_cost").cast(dec(38, 2)).alias("logistics_cost"),
        div_round(scaled, F.lit(100)).alias("contribution"),
        pct(scaled, F.col("revenue") * 100, 1).alias("contribution_pct"),
        "best_trip_date",
        "weakest_trip_date",
    )


def contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period totals of modelled remote trips with the best and weakest trip."""
    return contribution_summary_from(Tables.of(spark, data_dir))


def cost_per_km_check_from(t: Tables, cfg: Config = DEFAULT, expenses: DataFrame | None = None) -> DataFrame:
    rec = route_cost_benchmark_from(t, cfg).select(
        F.col("route_fuel_cost").alias("rc"),
        F.col("actual_trip_km").alias("rk"),
        F.lit(None).cast(dec(18, 2)).alias("mc"),
        F.lit(None).cast(dec(14, 3)).alias("mk"),
    )
    mod = tagged_expenses_from(t, cfg, expenses).filter(
        F.col("cost").isNotNull() & F.col("total_mileage").isNotNull() & (F.col("total_mileage") > 0)
    ).select(
        F.lit(None).cast(dec(18, 2)).alias("rc"),
        F.lit(None).cast(dec(38, 2)).alias("rk"),
        F.col("cost").alias("mc"),
        F.col("total_mileage").alias("mk"),
    )
    # Both sides reduce in one global aggregation (one row, no join).
    g = rec.unionByName(mod).agg(
        F.sum("rc").alias("rc"), F.sum("rk").alias("rk"), F.sum("mc").alias("mc"), F.sum("mk").alias("mk")
    )
    # ratio = (mc / mk) / (rc / rk) = (mc x rk) / (mk x rc), rounded once.
    return g.select(
        div_round("rc", "rk").alias("recorded_cost_per_km"),
        div_round("mc", "mk").alias("modelled_cost_per_km"),
        div_round(F.col("mc") * F.col("rk"), F.col("mk") * F.col("rc")).alias("ratio"),
    )


def cost_per_km_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per km of modelled trip records against recorded long truck runs."""
    return cost_per_km_check_from(Tables.of(spark, data_dir))


# ---------------------------------------------------------------- recording modelled trips


def modelled_expense_rows(t: Tables, cfg: Config = DEFAULT, expenses: DataFrame | None = None) -> DataFrame:
    """New modelled expense records: one per modelled trip absent from ``expenses``.

    Following the existing modelled records, a trip is recorded as one fuel-type
    expense carrying the whole modelled trip cost and the modelled road distance
    as mileage, tagged and pending. Vehicle and driver are those of the existing
    tagged records, or null where these disagree or there are none. A trip
    counts as recorded when a tagged record of its date exists, so reruns add
    nothing. New records continue the id sequence and the tagged reference
    numbering (both read with one global aggregate). The batch holds at most one
    row per day of the modelling period, so the single ordered numbering pass is
    bounded by the period, not by the data.
    """
    from pyspark.sql import Window

    exp = expenses if expenses is not None else t.fleet_expenses
    trips = trip_costs_from(t, cfg).select("dispatch_date", "trip_cost")
    dist = trip_distances_from(t, cfg).select(F.col("dispatch_date").alias("d_date"), "road_km")
    rows = trips.join(dist, trips.dispatch_date == dist.d_date, "left").select(
        F.col("dispatch_date").alias("date"),
        F.col("trip_cost").alias("cost"),
        F.round("road_km", 3).cast(dec(14, 3)).alias("total_mileage"),
    )
    tagged = exp.filter(has_prefix("reference", cfg.modelled_reference_prefix)).select(F.col("date").alias("t_date"))
    new = rows.join(tagged, F.col("date") == F.col("t_date"), "left_anti")
    ref_no = F.expr("try_cast(nullif(regexp_extract(reference, '([0-9]+)$', 1), '') AS BIGINT)")
    is_tagged = has_prefix("reference", cfg.modelled_reference_prefix)
    crew = [f(F.when(is_tagged, F.col(c))).alias(f"{name}_{c}") for c in ("vehicle_id", "driver_id") for name, f in (("least", F.min), ("most", F.max))]
    start = exp.agg(
        *crew,
        F.coalesce(F.max("id"), F.lit(0)).alias("max_id"),
        F.coalesce(F.max(F.when(has_prefix("reference", cfg.modelled_reference_prefix), ref_no)), F.lit(0)).alias("max_ref"),
    ).first()
    k = F.row_number().over(Window.orderBy("date"))
    return new.select(
        (F.lit(start["max_id"]) + k).cast("bigint").alias("id"),
        F.format_string(cfg.modelled_reference_prefix + "%03d", F.lit(start["max_ref"]) + k).alias("reference"),
        *(F.lit(start[f"least_{c}"] if start[f"least_{c}"] == start[f"most_{c}"] else None).cast("int").alias(c) for c in ("vehicle_id", "driver_id")),
        "date",
        F.lit(cfg.fuel_type).alias("type"),
        F.col("cost").cast(dec(18, 2)).alias("cost"),
        F.lit(None).cast(dec(14, 3)).alias("first_mileage"),
        F.lit(None).cast(dec(14, 3)).alias("last_mileage"),
        "total_mileage",
        F.lit(cfg.modelled_notes).alias("notes"),
        F.lit(cfg.modelled_status).alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
    )


def load_modelled_expenses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expenses_path: str | None = None,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Append modelled trip-cost records to the expense table, written as a new snapshot.

    ``expenses_path`` appends to an earlier output instead of the raw table;
    records already present (same tagged date and type) are not added again.
    Returns the expense table after the append.
    """
    t = Tables.of(spark, data_dir)
    exp = spark.read.schema(SCHEMAS["fleet_expenses"]).parquet(expenses_path) if expenses_path else t.fleet_expenses
    out = out_dir or new_run_dir(spark, "load_modelled_expenses")
    new = modelled_expense_rows(t, cfg, exp)
    return write_snapshot(exp.unionByName(new), f"{out}/fleet_expenses")


def confirm_modelled_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    expenses_path: str | None = None,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Load the missing modelled trip costs, then match every modelled trip with what was written.

    Returns, per trip, whether its record was added now, how many tagged records
    its day has, how many of these name a known vehicle and driver, and whether
    they add up to the trip's cost. With ``expenses_path`` an earlier output is
    continued, and nothing is added twice.
    """
    t = Tables.of(spark, data_dir)
    tagged = lambda expenses: expenses.filter(has_prefix("reference", cfg.modelled_reference_prefix))
    before = spark.read.schema(SCHEMAS["fleet_expenses"]).parquet(expenses_path) if expenses_path else t.fleet_expenses
    had = tagged(before).select(F.col("date").alias("h_date")).distinct()
    out = out_dir or new_run_dir(spark, "confirm_modelled_trips")
    loaded = load_modelled_expenses(spark, t, out, expenses_path, cfg)
    vehicles = t.vehicles.select(F.col("id").alias("v_id"))
    drivers = t.drivers.select(F.col("id").alias("d_id"))
    recorded = (
        tagged(loaded)
        .join(vehicles, F.col("vehicle_id") == F.col("v_id"), "left")
        .join(drivers, F.col("driver_id") == F.col("d_id"), "left")
        .groupBy("date")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("v_id").isNotNull() & F.col("d_id").isNotNull()).alias("confirmed_records"),
            F.sum("cost").cast(dec(38, 2)).alias("recorded_cost"),
        )
    )
    trips = trip_costs_from(t, cfg).select("dispatch_date", "trip_cost")
    found = trips.join(recorded, F.col("dispatch_date") == F.col("date"), "left").join(had, F.col("dispatch_date") == F.col("h_date"), "left")
    return found.select(
        "dispatch_date",
        "trip_cost",
        F.col("h_date").isNull().alias("added"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("confirmed_records", F.lit(0)).cast("long").alias("confirmed_records"),
        "recorded_cost",
        (F.col("recorded_cost") == F.col("trip_cost")).alias("cost_matches"),
    )


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unless a completed write already exists at ``path``; return the stored table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(snapshots.write_once(spark, path, lambda: df))


def route_economics_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: Config = DEFAULT
) -> DataFrame:
    """End-to-end remote route economics for the modelling period.

    Writes the dispatch batches, the trip costs, the trip contributions, the
    break-even table and the expense table with the modelled trips appended,
    then returns the period summary computed from the written per-trip table.
    Rerunning into the same ``out_dir`` keeps what was written and returns the
    same row.
    """
    t = Tables.of(spark, data_dir)
    out = out_dir or new_run_dir(spark, "route_economics_run")
    write_once(dispatch_batches_from(t, cfg), f"{out}/dispatch_batches")
    write_once(trip_costs_from(t, cfg), f"{out}/trip_costs")
    per_trip = write_once(trip_contribution_from(t, cfg), f"{out}/trip_contribution_with_margin")
    write_once(per_trip.drop("margin_pct"), f"{out}/trip_contribution")
    write_once(break_even_from(t, cfg), f"{out}/break_even")
    write_once(t.fleet_expenses.unionByName(modelled_expense_rows(t, cfg)), f"{out}/fleet_expenses")
    return write_once(contribution_summary_from(t, cfg, per_trip), f"{out}/contribution_summary")
