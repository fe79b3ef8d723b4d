"""Cohort retention on small hand-built orders, against a brute-force count in Python."""

import datetime as dt

from mavuno.plans.markets import cohort_retention


def _brute(rows, offsets=(1, 3, 6)):
    def month(d):
        return d.year * 12 + d.month - 1

    active = {}
    for market, company, day in rows:
        active.setdefault((market, company), set()).add(month(day))
    horizon = max(month(d) for _, _, d in rows)
    cohorts = {}
    for (market, _), months in active.items():
        c = min(months)
        entry = cohorts.setdefault((market, c), [0] + [0] * len(offsets))
        entry[0] += 1
        for i, k in enumerate(offsets):
            entry[i + 1] += int(c + k in months)
    out = {}
    for (market, c), (n, *kept) in cohorts.items():
        first = dt.date(c // 12, c % 12 + 1, 1)
        out[(market, first)] = (n, [kept[i] if c + k <= horizon else None for i, k in enumerate(offsets)])
    return out


def test_matches_brute_force(spark):
    d = dt.date
    rows = [
        ("core", 1, d(2025, 12, 30)),  # first order in December: one month later is January
        ("core", 1, d(2026, 1, 2)),
        ("core", 1, d(2026, 1, 20)),  # two orders in one month count once
        ("core", 2, d(2025, 12, 1)),
        ("core", 2, d(2026, 3, 15)),  # skips month 1, back at month 3
        ("remote", 2, d(2026, 1, 5)),  # the same customer is new again in another market
        ("remote", 3, d(2026, 1, 31)),
        ("remote", 3, d(2026, 7, 1)),  # six months later
        ("core", 4, d(2026, 6, 10)),  # recent cohort: 1 month observable, 3 and 6 not yet
        ("core", 4, d(2026, 7, 10)),
    ]
    df = spark.createDataFrame(rows, "market string, company_id long, order_date date")
    got = {
        (r.market, r.cohort_month): (r.new_customers, [r.retained_1m, r.retained_3m, r.retained_6m])
        for r in cohort_retention(df).collect()
    }
    assert got == _brute(rows)
    pcts = {(r.market, r.cohort_month): (r.retention_1m_pct, r.retention_3m_pct) for r in cohort_retention(df).collect()}
    assert float(pcts[("core", d(2025, 12, 1))][0]) == 50.0
    assert float(pcts[("core", d(2026, 6, 1))][0]) == 100.0
    assert pcts[("core", d(2026, 6, 1))][1] is None
