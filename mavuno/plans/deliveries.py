"""Delivery reports: which run carried what, how it was driven, what was lost on it and what it cost to serve.

They tie orders to vehicle runs, so their joins go by order, by run or by
vehicle and day. Everything shared out (losses, costs) is first summed per day,
so that a popular SKU or vehicle takes one row a day and not one a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mavuno.config import DEFAULT, Config
from mavuno.functions.geo import haversine_km, nearest_neighbour_tour
from mavuno.functions.numeric import dec, line_revenue
from mavuno.operators.filters import live, strictly_between
from mavuno.operators.nearest import nearest_places
from mavuno.operators.quantiles import exact_median
from mavuno.operators.ranking import positions_in_key_order
from mavuno.plans.base import current_lines, market_lines, qualified_orders
from mavuno.plans.logistics import EXPENSE_CONTENT
from mavuno.plans.markets import money
from mavuno.plans.products import loss_rows, wastage_cause
from mavuno.session import new_run_dir
from mavuno.sources.snapshots import write_snapshot
from mavuno.sources.tables import SCHEMAS, Tables


def located_companies(t: Tables) -> DataFrame:
    return t.companies.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("c_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )


def placed_orders(t: Tables) -> DataFrame:
    """Each order on each run once: (order_id, route_id)."""
    return t.route_orders.select(F.col("id").alias("order_id"), "route_id").distinct()


# ---------------------------------------------------------------- runs for orders that sit on none


def link_orders_to_routes_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Proposals per order; distances are worked out once for each company and day, not for each order."""
    on_a_run = t.route_orders.select(F.col("id").alias("ro_id"))
    unlinked = (
        t.order_headers.filter(live("deleted_at") & F.col("dispatched_at").isNotNull())
        .select(F.col("id").alias("order_id"), "company_id", F.to_date("dispatched_at").alias("day"))
        .join(on_a_run, F.col("order_id") == F.col("ro_id"), "left_anti")
    )
    companies = located_companies(t)
    runs = t.routes.filter(live("deleted_at") & (F.col("type") == cfg.benchmark_route_type)).select(F.col("id").alias("r_id"), F.col("date").alias("day"))
    served = (
        placed_orders(t)
        .join(runs, F.col("route_id") == F.col("r_id"))
        .join(t.order_headers.select(F.col("id").alias("o_id"), "company_id"), F.col("order_id") == F.col("o_id"))
        .groupBy("day", "company_id")
        .agg(F.min("route_id").alias("place_id"))
    )
    located = lambda rows: rows.join(companies, F.col("company_id") == F.col("c_id"))
    points = located(unlinked.select("day", "company_id").distinct()).select("day", F.col("company_id").alias("point_id"), "lat", "lon")
    found = nearest_places(points, located(served).select("day", "place_id", "lat", "lon"), "day", radius_km=cfg.earth_radius_km)
    found = found.withColumnRenamed("day", "f_day")
    return unlinked.join(found, (F.col("company_id") == F.col("point_id")) & (F.col("day") == F.col("f_day")), "left").select(
        "order_id", F.col("place_id").alias("route_id"), "distance_km"
    )


def link_orders_to_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run for every dispatched order that sits on none: that day's run with the customer nearest to the order's."""
    return link_orders_to_routes_from(Tables.of(spark, data_dir))


# ---------------------------------------------------------------- runs as driven and as modelled


def route_stop_comparison_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Per run with a usable log: its stops and distance as driven, and as a nearest-neighbour tour of the same customers."""
    runs = t.routes.filter(live("deleted_at") & (F.col("type") == cfg.benchmark_route_type)).select(F.col("id").alias("r_id"), "date")
    stop = F.struct("stop_number", "id", "company_id", "odometer", "lat", "lon")
    logs = (
        t.route_stops.join(runs, F.col("route_id") == F.col("r_id"))
        .join(located_companies(t), F.col("company_id") == F.col("c_id"), "left")
        .groupBy("route_id", "date")
        .agg(F.array_sort(F.collect_list(stop)).alias("log"))
    )
    at_depot = lambda s: s["company_id"].isNull()
    start, end = F.element_at("log", 1), F.element_at("log", -1)
    usable = (
        at_depot(start) & at_depot(end) & start["odometer"].isNotNull() & end["odometer"].isNotNull()
        & F.exists("log", lambda s: ~at_depot(s)) & F.forall("log", lambda s: at_depot(s) | s["lat"].isNotNull())
    )
    depot = {"lat": F.lit(cfg.depot_latitude), "lon": F.lit(cfg.depot_longitude)}
    place = lambda s, c: F.coalesce(s[c], depot[c])
    leg = lambda a, b: haversine_km(place(a, "lat"), place(a, "lon"), place(b, "lat"), place(b, "lon"), cfg.earth_radius_km)
    rest = lambda first: F.slice("log", F.lit(first), F.size("log") - 1)
    total = lambda km: F.aggregate(km, F.lit(0.0), lambda a, b: a + b)
    customer = lambda s: F.struct(s["company_id"].alias("id"), s["lat"].alias("lat"), s["lon"].alias("lon"))
    driven = logs.filter(usable).select(
        "route_id",
        "date",
        (end["odometer"] - start["odometer"]).cast(dec(38, 3)).alias("driven_km"),
        total(F.zip_with(rest(1), rest(2), leg)).alias("driven_order_km"),
        F.array_distinct(F.transform(F.filter("log", lambda s: ~at_depot(s)), customer)).alias("visits"),
    )
    tour = nearest_neighbour_tour(F.col("visits"), cfg.depot_latitude, cfg.depot_longitude, cfg.earth_radius_km)
    modelled = driven.withColumn("tour", tour).withColumn("modelled_km", total(F.transform("tour.legs", lambda x: x["leg_km"])) + F.col("tour.back_km"))
    same = F.zip_with("visits", "tour.legs", lambda visit, leg: visit["id"] == leg["id"])
    return modelled.select(
        "route_id",
        "date",
        F.size("visits").cast("long").alias("stops"),
        "driven_km",
        "driven_order_km",
        "modelled_km",
        (F.col("driven_km").cast("double") / F.nullif("modelled_km", F.lit(0.0))).alias("road_factor"),
        F.size(F.filter(same, lambda x: x)).cast("long").alias("same_position"),
    )


def road_factor(comparison: DataFrame) -> DataFrame:
    """One row: the number of runs with a road factor, and their exact median."""
    return exact_median(comparison.withColumn("all", F.lit(1)), ["all"], "road_factor").select(F.col("n").alias("runs"), F.col("median").alias("road_factor"))


def route_stop_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs as driven beside a modelled tour; also writes ``road_factor``, the factor that turns modelled into driven km."""
    out = out_dir or new_run_dir(spark, "route_stop_comparison")
    compared = write_snapshot(route_stop_comparison_from(Tables.of(spark, data_dir)), f"{out}/comparison")
    road_factor(compared).write.mode("errorifexists").parquet(f"{out}/road_factor")
    return compared


# ---------------------------------------------------------------- losses and costs shared among runs and orders


def stock_loss_per_route_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Losses of a day and SKU, divided among that day's runs in proportion to how much of the SKU each carried."""
    lost = (
        loss_rows(t, cfg)
        .filter(F.col("quantity").isNotNull())
        .groupBy(F.to_date("created_at").alias("loss_date"), "variant_id", wastage_cause(cfg).alias("cause"))
        .agg(F.count("*").alias("losses"), F.sum("quantity").alias("lost"))
    )
    runs = t.routes.filter(live("deleted_at")).select(F.col("id").alias("r_id"), F.col("date").alias("day"))
    lines = current_lines(t).filter(live("deleted_at") & (F.col("quantity_dispatched") > 0))
    # An order's lines are summed by SKU first, so that an order on several runs repeats few rows.
    per_order = lines.groupBy(F.col("order_id").alias("l_order"), F.col("product_unit_variant_id").alias("sku")).agg(F.sum("quantity_dispatched").alias("qty"))
    carried = (
        placed_orders(t)
        .join(runs, F.col("route_id") == F.col("r_id"))
        .join(per_order, F.col("order_id") == F.col("l_order"))
        .groupBy("day", "sku", "route_id")
        .agg(F.sum("qty").alias("qty"))
    )
    whole = carried.groupBy(F.col("day").alias("w_day"), F.col("sku").alias("w_sku")).agg(F.sum("qty").alias("whole"))
    shares = carried.join(whole, (F.col("day") == F.col("w_day")) & (F.col("sku") == F.col("w_sku")))
    part = F.coalesce(F.col("lost").cast("double") * F.col("qty").cast("double") / F.col("whole").cast("double"), F.col("lost").cast("double"))
    return (
        lost.join(shares, (F.col("loss_date") == F.col("day")) & (F.col("variant_id") == F.col("sku")), "left")
        .groupBy("loss_date", "route_id", "cause")
        .agg(F.sum("losses").alias("losses"), F.sum(part).alias("loss_qty"))
    )


def stock_loss_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock losses per day, run and cause; losses of SKUs that no run carried that day have no run."""
    return stock_loss_per_route_from(Tables.of(spark, data_dir))


def route_cost_gaps(t: Tables, cfg: Config = DEFAULT, expenses: DataFrame | None = None) -> DataFrame:
    """Vehicle days with a run but no cost record, with what such a day usually costs.

    The estimate is the exact median day cost of the vehicle, else of its type,
    else of the fleet. Double entries of an expense count once.
    """
    e = (t.fleet_expenses if expenses is None else expenses).filter(live("deleted_at"))
    is_modelled = F.coalesce(F.col("notes") == cfg.modelled_notes, F.lit(False))
    recorded = e.filter(F.col("vehicle_id").isNotNull() & strictly_between("cost", 0, cfg.max_plausible_cost) & ~is_modelled)
    days = recorded.select(*EXPENSE_CONTENT).distinct().groupBy("vehicle_id", "date").agg(F.sum("cost").alias("cost"))
    settled = days.select("vehicle_id", "date").unionByName(e.filter(is_modelled).select("vehicle_id", "date"))
    gaps = t.routes.filter(live("deleted_at")).select("vehicle_id", "date").distinct().join(settled, ["vehicle_id", "date"], "left_anti")
    vehicles = t.vehicles.select("vehicle_type", F.col("id").alias("v_id"))
    with_type = lambda df: df.join(vehicles, F.col("vehicle_id") == F.col("v_id"), "left").withColumn("fleet", F.lit(1))
    known = with_type(days)

    def usual(key: str) -> DataFrame:
        """One row for each vehicle, type or the fleet: days and median."""
        found = exact_median(known.filter(F.col(key).isNotNull()), [key], "cost")
        return found.select(F.col(key).alias(f"k_{key}"), F.struct("median", "n", F.lit("vehicle" if key == "vehicle_id" else key).alias("basis")).alias(f"by_{key}"))

    found = with_type(gaps)
    for key in ("vehicle_id", "vehicle_type", "fleet"):
        # The vehicle register has a fixed size, and there are no more rows than vehicles.
        found = found.join(F.broadcast(usual(key)), F.col(key) == F.col(f"k_{key}"), "left")
    best = F.coalesce("by_vehicle_id", "by_vehicle_type", "by_fleet")
    return found.select(
        "vehicle_id",
        "date",
        money(best["median"]).alias("estimated_cost"),
        best["basis"].alias("basis"),
        F.coalesce(best["n"], F.lit(0)).cast("long").alias("recorded_days"),
    )


def backfill_route_costs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, expenses_path: str | None = None, cfg: Config = DEFAULT
) -> DataFrame:
    """Estimate the missing costs of vehicle runs and write the expense records with one added for each.

    Writes ``gaps`` and ``fleet_expenses`` to a new folder and returns the gaps.
    With ``expenses_path`` an earlier output is continued, and nothing is added twice.
    """
    t = Tables.of(spark, data_dir)
    out = out_dir or new_run_dir(spark, "backfill_route_costs")
    expenses = spark.read.schema(SCHEMAS["fleet_expenses"]).parquet(expenses_path) if expenses_path else t.fleet_expenses
    gaps = write_snapshot(route_cost_gaps(t, cfg, expenses), f"{out}/gaps")
    last = expenses.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = positions_in_key_order(gaps.filter("estimated_cost is not null").withColumn("key", F.struct("date", "vehicle_id")), "key", "position")
    values = {
        "id": F.lit(last) + F.col("position"),
        "reference": F.format_string("EST-%d-%s", F.col("vehicle_id"), F.col("date").cast("string")),
        "vehicle_id": F.col("vehicle_id"),
        "date": F.col("date"),
        "type": F.lit("estimate"),
        "cost": F.col("estimated_cost"),
        "notes": F.lit(cfg.modelled_notes),
        "status": F.lit(cfg.modelled_status),
    }
    added = numbered.select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["fleet_expenses"]))
    expenses.unionByName(added).write.mode("errorifexists").parquet(f"{out}/fleet_expenses")
    return gaps


def cost_to_serve_from(t: Tables, cfg: Config = DEFAULT) -> DataFrame:
    """Contribution after delivery per customer, per market, and what no order carries.

    A vehicle's costs of a day go in equal parts to the qualified orders it
    carried. They are shared out by customer: of ``n`` orders, one with ``k``
    bears ``k / n`` of the day's cost.
    """
    q = qualified_orders(t, cfg).select(F.col("id").alias("q_id"), "market", "company_id")
    costs = (
        t.fleet_expenses.filter(live("deleted_at") & strictly_between("cost", 0, cfg.max_plausible_cost))
        .groupBy(F.col("vehicle_id").alias("e_vehicle"), F.col("date").alias("e_date"))
        .agg(F.sum("cost").cast("double").alias("cost"))
    )
    runs = t.routes.filter(live("deleted_at")).select(F.col("id").alias("r_id"), "vehicle_id", "date")
    carried = (
        placed_orders(t)
        .join(runs, F.col("route_id") == F.col("r_id"))
        .select("vehicle_id", "date", "order_id")
        .distinct()
        .join(q, F.col("order_id") == F.col("q_id"))
        .groupBy("vehicle_id", "date", "market", "company_id")
        .agg(F.count("*").alias("k"))
    )
    loads = carried.groupBy(F.col("vehicle_id").alias("n_vehicle"), F.col("date").alias("n_date")).agg(F.sum("k").alias("n"))
    borne = costs.join(loads, (F.col("e_vehicle") == F.col("n_vehicle")) & (F.col("e_date") == F.col("n_date")), "left")
    shares = (
        carried.join(borne.filter("n is not null"), (F.col("vehicle_id") == F.col("e_vehicle")) & (F.col("date") == F.col("e_date")))
        .select("market", "company_id", (F.col("cost") * F.col("k") / F.col("n")).alias("delivery"))
    )
    unassigned = borne.agg(F.sum(F.when(F.col("n").isNull(), F.col("cost"))).alias("delivery"))

    # All measures meet in one aggregation; each source fills its own and leaves the others null.
    measures = {"orders": "long", "revenue": dec(38, 5), "cogs": dec(38, 2), "delivery": "double"}
    full = lambda df: df.select(
        "market", "company_id", *((F.col(c) if c in df.columns else F.lit(None)).cast(k).alias(c) for c, k in measures.items())
    )
    ordered = q.groupBy("market", "company_id").agg(F.count("*").alias("orders"))
    sold = market_lines(t, cfg).groupBy("market", "company_id").agg(F.sum(line_revenue()).alias("revenue"), F.sum("cogs").alias("cogs"))
    sums = [F.sum(c).alias(c) for c in measures]
    per_company = full(ordered).unionByName(full(sold)).unionByName(full(shares)).groupBy("market", "company_id").agg(*sums)
    nobody = unassigned.select(F.lit(None).cast("string").alias("market"), F.lit(None).cast("long").alias("company_id"), "delivery")
    per_market = per_company.groupBy("market").agg(*sums).withColumn("company_id", F.lit(None).cast("long"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast(dec(38, 2)))
    rows = per_company.unionByName(per_market).unionByName(full(nobody)).select(
        "market",
        "company_id",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        zero(money("revenue")).alias("revenue"),
        zero(F.col("cogs").cast(dec(38, 2))).alias("cogs"),
        F.coalesce("delivery", F.lit(0.0)).alias("delivery_cost"),
    )
    rows = rows.withColumn("contribution", (F.col("revenue") - F.col("cogs")).cast("double") - F.col("delivery_cost"))
    return rows.withColumn("contribution_pct", 100 * F.col("contribution") / F.nullif(F.col("revenue").cast("double"), F.lit(0.0)))


def cost_to_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and contribution after delivery per customer and market, with the vehicle costs no order carries."""
    return cost_to_serve_from(Tables.of(spark, data_dir)).orderBy(F.col("market").asc_nulls_last(), F.col("company_id").asc_nulls_last())
