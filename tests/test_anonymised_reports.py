"""Reports for outside readers: labels instead of names, grouped by the ids behind them, and no name written anywhere."""

import os
import re

import pytest
from pyspark.sql import functions as F

from mavuno.plans import runs
from mavuno.plans.runs_sql import PUBLISH_ANONYMISED_REPORTS_SQL
from mavuno.sources.tables import Tables
from mavuno.testing import diff_rows, run_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_labels_replace_every_name(spark, request, folder, tmp_path):
    d, out = request.getfixturevalue(folder), str(tmp_path / "public")
    found = runs.publish_anonymised_reports(spark, d, out)
    cols, expected = run_sql(d, PUBLISH_ANONYMISED_REPORTS_SQL)
    assert found.columns == cols and diff_rows(found.collect(), expected) == ""

    assert sorted(os.listdir(out)) == sorted(runs.REPORTS)
    t = Tables(spark, d)
    names = {r[0] for table, c in ((t.companies, "name"), (t.drivers, "name"), (t.vehicles, "registration_number")) for r in table.select(c).distinct().collect()}
    for report in runs.REPORTS:
        written = spark.read.parquet(f"{out}/{report}")
        texts = [c for c, kind in written.dtypes if kind == "string" and c not in ("product_name", "category")]
        for row in written.select(*texts).collect() if texts else ():
            assert not names & {part for value in row if value for part in (value, *value.split(", "))}

    # Everything but the names is as in the plain report.
    plain = runs.REPORTS["dispatch_batches"](spark, d).drop("customers")
    assert diff_rows(spark.read.parquet(f"{out}/dispatch_batches").drop("customers").collect(), plain.collect()) == ""


def test_records_that_share_a_name_stay_apart(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    # Made up for the test: all vehicles bear one registration, and no driver has a name.
    t = t.with_table("vehicles", t.vehicles.withColumn("registration_number", F.lit("KAA 001A")))
    t = t.with_table("drivers", t.drivers.withColumn("name", F.lit(None).cast("string")))
    runs.publish_anonymised_reports(spark, t, str(tmp_path / "public"))
    written = spark.read.parquet(str(tmp_path / "public" / "tagged_expenses")).collect()
    assert written and all(re.fullmatch(r"Driver \d+", r.driver_name) and re.fullmatch(r"Vehicle \d+", r.registration_number) for r in written)
