"""Streaming jobs reach the batch result, and a stop and restart loses or duplicates nothing."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mavuno.plans.base import current_lines
from mavuno.plans.markets import market_margin
from mavuno.sources.tables import Tables
from mavuno.streaming import jobs as S
from mavuno.streaming.batches import compact_log, log_folders, read_log, write_batch
from mavuno.testing import diff_rows


def _split(src_file: str, dst_dir: str, table: str, parts: int, shuffle_seed: int | None = None) -> list[str]:
    """Write ``src_file`` as ``parts`` arrival files in ``dst_dir``; returns their paths in arrival order."""
    tab = pq.read_table(src_file)
    n = tab.num_rows
    if shuffle_seed is not None:
        import numpy as np

        order = np.random.default_rng(shuffle_seed).permutation(n)
        tab = tab.take(order)
    os.makedirs(dst_dir, exist_ok=True)
    paths, step = [], (n + parts - 1) // parts
    for i in range(parts):
        p = os.path.join(dst_dir, f"{table}-{i:04d}.parquet")
        pq.write_table(tab.slice(i * step, step), p)
        paths.append(p)
    return paths


def _stage(paths, arrive_dir, upto):
    os.makedirs(arrive_dir, exist_ok=True)
    for p in paths[:upto]:
        dst = os.path.join(arrive_dir, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)


@pytest.fixture()
def lines_arrivals(sf001, tmp_path):
    # Lines arrive in shuffled order so older versions can arrive after newer ones.
    return _split(os.path.join(sf001, "order_lines.parquet"), str(tmp_path / "files"), "order_lines", 4, shuffle_seed=3)


def test_line_ingest_with_restart(spark, sf001, tmp_path, lines_arrivals):
    arrive, state = str(tmp_path / "arrive"), str(tmp_path / "state")
    _stage(lines_arrivals, arrive, 2)
    S.ingest_order_lines(spark, arrive, state, max_files_per_trigger=1, compact_every=3)
    _stage(lines_arrivals, arrive, 4)
    S.ingest_order_lines(spark, arrive, state, max_files_per_trigger=1, compact_every=3)
    got = S.read_current_lines(spark, state)
    assert diff_rows(got.collect(), current_lines(Tables(spark, sf001)).collect()) == ""
    # Three of the four batches are read as one compacted table.
    folders = [p.split("lines_log/")[1].split("/attempt")[0] for p in log_folders(spark, f"{state}/lines_log")]
    assert folders == [f"compacted/upto={2:012d}", f"batch={3:012d}"]


def test_replayed_batch_changes_nothing(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    lines = Tables(spark, sf001).order_lines
    write_batch(lines.filter(F.col("id") % 2 == 0), f"{state}/lines_log", 0)
    write_batch(lines, f"{state}/lines_log", 1)
    write_batch(lines, f"{state}/lines_log", 1)
    got = S.read_current_lines(spark, state)
    assert diff_rows(got.collect(), current_lines(Tables(spark, sf001)).collect()) == ""


def test_compaction_stopped_or_repeated_loses_nothing(spark, tmp_path):
    root, schema = str(tmp_path / "log"), spark.range(1).selectExpr("id", "id as v").schema
    rows = lambda *pairs: spark.createDataFrame(pairs, schema)
    write_batch(rows((1, 1), (2, 1)), root, 0)
    write_batch(rows((1, 2)), root, 1)
    first = compact_log(spark, root, schema, "id", "v", 1)
    compact_log(spark, root, schema, "id", "v", 1)
    write_batch(rows((1, 3), (3, 1)), root, 2)
    os.remove(compact_log(spark, root, schema, "id", "v", 2) + "/_SUCCESS")
    assert sorted(map(tuple, read_log(spark, root, schema).collect())) == [(1, 2), (1, 3), (2, 1), (3, 1)]
    assert sorted(map(tuple, read_log(spark, root, schema, before=1).collect())) == [(1, 1), (2, 1)]
    assert sorted(map(tuple, spark.read.parquet(first).collect())) == [(1, 2), (2, 1)]


def test_late_and_repeated_versions_give_no_delta(spark):
    from decimal import Decimal as D

    from mavuno.streaming.margin import LINE, line_deltas

    line = lambda i, ts, order, counted, rev: (i, ts, order, counted, rev and D(rev), D("1.00") if counted else None, None, D("2.000") if counted else None)
    known = [line(1, 5, 10, True, "4.00000"), line(1, 3, 10, True, "9.00000"), line(2, 5, 10, True, None), line(3, 5, 10, False, None), line(4, 5, 10, True, "1.00000")]
    new = [line(1, 5, 10, True, "4.00000"), line(2, 6, 11, True, "3.00000"), line(3, 4, 10, True, "8.00000"), line(4, 9, 10, False, None), line(5, 1, 12, True, "7.00000")]
    frames = [spark.createDataFrame(rows, LINE) for rows in (new, known)]
    found = {(r.order_id, r.d_lines, r.rev and float(r.rev), r.n_rev) for r in line_deltas(*frames).collect()}
    assert found == {(10, -1, -1.0, -1), (10, -1, None, 0), (11, 1, 3.0, 1), (12, 1, 7.0, 1)}


def test_stream_market_margin_with_restart(spark, sf001, tmp_path, lines_arrivals):
    arrive, state = str(tmp_path / "arrive"), str(tmp_path / "state")
    _stage(lines_arrivals, arrive, 3)
    S.maintain_market_margin(spark, arrive, sf001, state, max_files_per_trigger=1, compact_every=2)
    _stage(lines_arrivals, arrive, 4)
    S.maintain_market_margin(spark, arrive, sf001, state, max_files_per_trigger=1, compact_every=2)
    got = S.read_market_margin(spark, state)
    assert diff_rows(got.collect(), market_margin(spark, sf001).collect()) == ""


def test_wastage_tally_with_late_rows_and_restart(spark, sf001, tmp_path):
    files = _split(os.path.join(sf001, "stock_adjustments.parquet"), str(tmp_path / "files"), "stock_adjustments", 5)
    arrive, state = str(tmp_path / "arrive"), str(tmp_path / "state")
    _stage(files, arrive, 2)
    S.maintain_wastage_tally(spark, arrive, state, max_files_per_trigger=1)
    _stage(files, arrive, 5)
    S.maintain_wastage_tally(spark, arrive, state, max_files_per_trigger=2)
    got = S.read_wastage_tally(spark, state)
    sa = Tables(spark, sf001).stock_adjustments
    want = sa.filter(F.col("deleted_at").isNull() & (F.col("category") == "loss")).groupBy(
        F.col("product_unit_variant_id").alias("variant_id")
    ).agg(F.count(F.lit(1)), F.sum("quantity"), F.max("created_at"))
    assert diff_rows(got.collect(), want.collect()) == ""


def test_dispatch_days_with_restart(spark, sf001, tmp_path):
    from mavuno.plans.base import qualified_orders

    files = _split(os.path.join(sf001, "order_headers.parquet"), str(tmp_path / "files"), "order_headers", 3,
                   shuffle_seed=11)
    arrive, state = str(tmp_path / "arrive"), str(tmp_path / "state")
    _stage(files, arrive, 1)
    S.maintain_dispatch_days(spark, arrive, sf001, state)
    _stage(files, arrive, 3)
    S.maintain_dispatch_days(spark, arrive, sf001, state)
    got = S.read_dispatch_days(spark, state)
    q = qualified_orders(Tables(spark, sf001)).filter(F.col("dispatched_at").isNotNull())
    want = q.groupBy("market", F.to_date("dispatched_at")).agg(F.count(F.lit(1)), F.sum("total_amount"))
    assert diff_rows(got.collect(), want.collect()) == ""


def test_registered_stream_jobs_match_batch(spark, sf001):
    assert diff_rows(S.stream_order_lines_ingest(spark, sf001).collect(),
                     current_lines(Tables(spark, sf001)).collect()) == ""
    assert diff_rows(S.stream_market_margin(spark, sf001).collect(), market_margin(spark, sf001).collect()) == ""


def test_fold_deltas_moves_order_count_across_zero(spark):
    from decimal import Decimal as D

    from mavuno.streaming.batches import read_newest
    from mavuno.streaming.margin import DELTA, fold_deltas, SNAPSHOT, figures_from

    orders = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "id long, market string")
    empty = read_newest(spark, "/nonexistent-snapshots", SNAPSHOT)
    first = spark.createDataFrame([
        (1, 1, D("10.00000"), 1, D("6.00"), D("0.500"), 1, D("2.000")),
        (1, 1, D("5.00000"), 1, D("1.00"), None, 0, D("1.000")),  # no rejected quantity recorded
        (2, 1, D("4.00000"), 1, D("2.00"), D("0.000"), 1, D("1.000")),
        (9, 1, D("7.00000"), 1, D("1.00"), D("0.000"), 1, D("1.000")),  # order outside the filter
    ], DELTA)
    s1 = fold_deltas(empty, first, orders)
    f1 = {r.market: r for r in figures_from(s1).collect()}
    assert set(f1) == {"A"}
    assert f1["A"].orders_with_line_items == 2
    assert f1["A"].gross_revenue == D("19.00") and f1["A"].total_cogs == D("9.00")
    assert f1["A"].rejection_rate_pct == D("12.50")  # 0.5 of 4 dispatched

    # The only line of order 2 is retracted; order 3 of market B gets its first line.
    second = spark.createDataFrame([
        (2, -1, D("-4.00000"), -1, D("-2.00"), D("0.000"), -1, D("-1.000")),
        (3, 1, D("8.00000"), 1, D("2.00"), D("1.000"), 1, D("4.000")),
    ], DELTA)
    s2 = fold_deltas(s1, second, orders)
    f2 = {r.market: r for r in figures_from(s2).collect()}
    assert f2["A"].orders_with_line_items == 1 and f2["A"].gross_revenue == D("15.00")
    assert f2["B"].orders_with_line_items == 1 and f2["B"].gross_margin_pct == D("75.00")
    assert s2.filter("order_id = 2").count() == 0


def test_stream_market_margin_on_odd_rows(spark, odd):
    # Nulls in prices and quantities, exact repeats and several versions per line id.
    assert diff_rows(S.stream_market_margin(spark, odd).collect(), market_margin(spark, odd).collect()) == ""
