"""Distributed ranking operators against brute force on small built rows."""

import random

from mavuno.operators.ranking import positions_in_key_order, prefix_sums, rank_desc_within


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        g = rnd.choice(["a", "a", "a", "b", "c", None])  # one hot group, a null group
        v = rnd.choice([None, 0, 1, 1, 2, 3, 5, 8, 8, 8, rnd.randint(-50, 50)])  # ties and nulls
        rows.append((i, g, v))
    rows.append((400, "d", None))  # a group holding only a null value
    return rows


def test_rank_desc_within_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, g string, v int")
    got = {r["id"]: r["rk"] for r in rank_desc_within(df, ["g"], "v", "rk").collect()}
    assert len(got) == len(rows)
    for i, g, v in rows:
        peers = [pv for _, pg, pv in rows if pg == g]
        if v is None:
            want = 1 + sum(1 for pv in peers if pv is not None)
        else:
            want = 1 + sum(1 for pv in peers if pv is not None and pv > v)
        assert got[i] == want, (i, g, v)


def test_prefix_sums_is_a_running_total(spark):
    rows = [(i, (i * 37) % 101, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k int, w int")
    got = {r["id"]: r["run"] for r in prefix_sums(df, ["k", "id"], "w", "run", partitions=7).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    total = 0
    for i, _, w in ordered:
        total += w
        assert got[i] == total


def test_positions_cover_one_to_n_in_key_order(spark):
    keys = [5, 3, 3, 9, 1, 7, 7, 7, 2, 10, 4]
    df = spark.createDataFrame([(k,) for k in keys], "id int")
    got = sorted((r["pos"], r["id"]) for r in positions_in_key_order(df, "id", "pos", partitions=3).collect())
    assert [p for p, _ in got] == list(range(1, len(keys) + 1))
    assert [k for _, k in got] == sorted(keys)


def test_filter_sql_text_matches_column_form(spark, odd):
    from mavuno.plans.base import orders_with_company, qualification, qualification_columns
    from mavuno.sources.tables import Tables
    from mavuno.testing import diff_rows

    o = orders_with_company(Tables(spark, odd))
    assert diff_rows(o.filter(qualification()).collect(), o.filter(qualification_columns()).collect()) == ""
    assert o.filter(qualification()).count() > 0


def test_grand_total_without_orders(spark, sf0001):
    from mavuno.plans import markets, products
    from mavuno.sources.tables import Tables

    t = Tables(spark, sf0001)
    none = t.with_table("order_headers", t.order_headers.filter("false"))
    assert [tuple(r) for r in markets.data_scope(spark, none).collect()] == [(None, None, 0, 0, None, None)]
    assert [tuple(r) for r in products.category_margin_rollup(spark, none).collect()] == [(None, None, 0, None, None, None)]
