"""Integrity jobs: reference SQL agreement, quarantine completeness, ranking and upsert laws."""

import os

import pytest
from pyspark.sql import functions as F

from mavuno.operators.ranking import positions_in_key_order
from mavuno.plans import integrity as I
from mavuno.plans import integrity_sql as sql
from mavuno.plans.base import current_lines
from mavuno.sources.tables import Tables
from mavuno.testing import diff_rows, run_sql

CASES = [
    (I.referential_gaps, sql.REFERENTIAL_GAPS_SQL),
    (I.expense_quality_check, sql.EXPENSE_QUALITY_CHECK_SQL),
    (I.curate_order_lines, sql.CURATE_ORDER_LINES_SQL),
    (I.pseudonymise, sql.PSEUDONYMISE_SQL),
]


@pytest.mark.parametrize("fn,ref", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, fn, ref):
    d = request.getfixturevalue(folder)
    df = fn(spark, d)
    cols, expected = run_sql(d, ref)
    assert df.columns == cols
    assert diff_rows(df.collect(), expected) == ""


def test_curation_splits_every_line_once(spark, sf001, tmp_path):
    out = str(tmp_path / "cur")
    verdicts = I.curate_order_lines(spark, sf001, out_dir=out)
    curated = spark.read.parquet(os.path.join(out, "curated"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    n = current_lines(Tables(spark, sf001)).count()
    assert curated.count() + quarantine.count() == n == verdicts.count()
    assert curated.join(quarantine, "id").count() == 0
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert set(curated.columns) == set(Tables(spark, sf001).order_lines.columns)


def test_expense_quarantine_holds_failing_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "exp")
    verdicts = I.expense_quality_check(spark, sf001, out_dir=out)
    clean = spark.read.parquet(os.path.join(out, "clean"))
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert clean.count() + bad.count() == verdicts.count() == Tables(spark, sf001).fleet_expenses.count()
    assert bad.filter(F.col("issue").isNull()).count() == 0


def test_positions_are_exact_with_many_partitions(spark):
    # Keys with gaps and a duplicate, spread over more partitions than rows in some ranges.
    keys = [5, 3, 99, 1_000_000_000_000_000_007, 42, 7, 7, 8]
    df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    got = sorted((r["k"], r["pos"]) for r in positions_in_key_order(df, "k", "pos", partitions=5).collect())
    assert [p for _, p in got] == list(range(1, len(keys) + 1))
    assert [k for k, _ in got] == sorted(keys)


def test_upsert_laws(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).order_lines
    cut = F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    stored = I.current_lines_of(lines.filter(F.col("updated_at") < cut))
    incoming = lines.filter(F.col("updated_at") >= cut)
    merged = I.upsert_lines(stored, incoming, str(tmp_path / "m1"))
    whole = I.current_lines_of(lines)
    assert diff_rows(merged.collect(), whole.collect()) == ""
    again = I.upsert_lines(merged, incoming, str(tmp_path / "m2"))
    assert diff_rows(again.collect(), merged.collect()) == ""
    # Order of the input does not matter, and the operation is idempotent.
    shuffled = I.current_lines_of(lines.orderBy(F.rand(7)))
    assert diff_rows(shuffled.collect(), whole.collect()) == ""
    assert diff_rows(I.current_lines_of(whole).collect(), whole.collect()) == ""
