"""Row filters and labels shared by the reports.

All are plain ``Column`` predicates so Catalyst can push them into the Parquet
scan (null tests, ranges and prefixes) and fuse them into whole-stage codegen.
SQL three-valued logic is part of each contract: a predicate that evaluates
to null drops the row in ``filter``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mavuno.config import Config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def live(c="deleted_at") -> Column:
    """True for rows that are not soft-deleted."""
    return _col(c).isNull()


def filter_live(df: DataFrame, c: str = "deleted_at") -> DataFrame:
    return df.filter(live(c))


def strictly_between(c, lo, hi) -> Column:
    """``lo < c < hi``: both bounds exclusive (unlike ``between``)."""
    c = _col(c)
    return (c > F.lit(lo)) & (c < F.lit(hi))


def has_prefix(c, prefix: str) -> Column:
    """Case-sensitive prefix test; null for a null value."""
    return _col(c).startswith(prefix)


def lacks_prefix(c, prefix: str) -> Column:
    """Case-sensitive 'does not start with'; null (row dropped) for a null value."""
    return ~_col(c).startswith(prefix)


def name_allowed(name, patterns) -> Column:
    """True when the name is non-null and matches none of the case-insensitive LIKE patterns."""
    name = _col(name)
    return reduce(lambda acc, p: acc & ~name.ilike(p), patterns, name.isNotNull())


def passes_cancellation_test(status, reason, cfg: Config) -> Column:
    """True unless the order is a customer-preference cancellation.

    Written as NOT(status = 'Cancelled' AND reason IN (...)) under SQL logic:
    a cancelled order with a null reason evaluates to null and is dropped.
    """
    return ~((_col(status) == F.lit(cfg.cancelled_status)) & _col(reason).isin(list(cfg.preference_reasons)))


def market_of(group, cfg: Config) -> Column:
    """Market label from a customer group: remote groups, else core (null group included)."""
    return F.when(_col(group).isin(list(cfg.remote_groups)), F.lit(cfg.remote_label)).otherwise(F.lit(cfg.core_label))


def is_remote(group, cfg: Config) -> Column:
    """Remote-market test; false (not null) for a null group."""
    return F.coalesce(_col(group).isin(list(cfg.remote_groups)), F.lit(False))


def synthetic_flag(order_number, cfg: Config) -> Column:
    """True for modelled orders; null when the order number is null."""
    return _col(order_number).startswith(cfg.synthetic_prefix)


def month_start(c) -> Column:
    """First day of the calendar month (a date, distinct across years)."""
    return F.trunc(_col(c), "month")


def contains_any_ci(text, keywords) -> Column:
    """Case-insensitive substring match against any keyword; false for a null text."""
    low = F.lower(_col(text))
    return F.coalesce(reduce(lambda a, b: a | b, [low.contains(k.lower()) for k in keywords]), F.lit(False))
