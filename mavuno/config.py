"""Business rules shared by every report, gathered in one frozen object.

Callers pass a modified copy (``dataclasses.replace``) to study another
market split, filter or threshold without touching report code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TripRates:
    """Fixed per-trip cost components of one trip type, in local currency."""

    fuel: int
    on_demand: int
    lunch: int
    parking: int

    @property
    def total(self) -> int:
        return self.fuel + self.on_demand + self.lunch + self.parking


@dataclass(frozen=True)
class Config:
    # Customer groups of the remote market; every other group, null included, is core.
    remote_groups: tuple[int, ...] = (1, 5)
    remote_label: str = "Maasai Mara"
    core_label: str = "Core (Nairobi)"

    # Company-name patterns of internal, test, tech and staff accounts
    # (case-insensitive LIKE: brackets literal, _ any one character, % any run).
    excluded_name_patterns: tuple[str, ...] = (
        "%[company_internal]%",
        "%[test_account_1]%",
        "%[test_account_2]%",
        "%[tech_account_1]%",
        "%[tech_account_2]%",
        "%[staff_account]%",
    )

    # A cancellation with one of these customer-preference reasons is not a
    # business order; other cancellations stay for operational tracking.
    cancelled_status: str = "Cancelled"
    preference_reasons: tuple[str, ...] = (
        "My plans and requirements have changed",
        "The delivery times no longer work for me",
        "I have concerns with the pricing",
    )

    # Order numbers of modelled (synthetic) remote history.
    synthetic_prefix: str = "SYN-MM-"

    # Stock-loss reason keywords (case-insensitive substrings).
    warehouse_keywords: tuple[str, ...] = (
        "overprocurement",
        "poor storage",
        "cold room",
        "lack of cold",
        "poor sorting",
        "poor handling",
        "forecasting",
        "semi-processing",
    )
    customer_keywords: tuple[str, ...] = (
        "customer rejection",
        "customer order cancellation",
    )
    loss_category: str = "loss"

    # Cost repair audit tag.
    backfill_tag: str = "BACKFILLED_FROM_BUYING_PRICE"
    backfill_tolerance_pts: float = 3.0

    # Product tiers.
    min_active_months: int = 3
    implausible_margin_pct: int = 85
    volatile_price_pct: int = 30
    avoid_margin_below: int = 20
    launch_margin_above: int = 40
    launch_shelf_life_above: int = 7
    launch_rejection_below: int = 1
    launch_min_months: int = 15

    # Logistics.
    fuel_type: str = "fuel"
    benchmark_min_km: int = 400
    benchmark_max_cost: int = 100_000
    benchmark_vehicle_type: str = "closed_box_truck"
    benchmark_route_type: str = "last_mile"
    modelled_reference_prefix: str = "LE-2026-05-"
    modelled_notes: str = "SYNTHETIC"
    modelled_status: str = "pending"
    period_start: dt.date = dt.date(2026, 1, 1)
    period_end: dt.date = dt.date(2026, 3, 31)
    north_zone: str = "north"
    trip_rates: dict = field(
        default_factory=lambda: {
            "combined": TripRates(fuel=18000, on_demand=13000, lunch=2000, parking=750),
            "south_only": TripRates(fuel=15000, on_demand=10000, lunch=2000, parking=500),
        }
    )
    break_even_buffer_pct: float = 5.5
    minimum_order_value: int = 70800
    community_min_orders: int = 13
    standalone_max_orders: int = 2
    depot_latitude: float = -1.30
    depot_longitude: float = 36.80
    earth_radius_km: float = 6371.0
    circuity_factor: float = 1.4

    # A further remote market: expected costs of a trip, and the fewest accounts worth starting with.
    expansion_trip_costs: tuple[int, ...] = (35_000, 40_000)
    expansion_min_accounts: int = 8
    # Cold storage: loss reasons that it would prevent, and the weekly orders that justify a hub.
    cold_loss_keywords: tuple[str, ...] = ("cold room", "lack of cold")
    hub_min_week_orders: int = 400
    # A small run waits at most so many days for a community run to join.
    coload_max_days: int = 7

    # Expense validation.
    max_plausible_cost: int = 100_000


DEFAULT = Config()
