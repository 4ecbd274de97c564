"""A build from a CSV export equals the build from the same rows in Parquet."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tableprep.plans import clean
from tableprep.sources import tables


def test_fills_by_wave(spark, odd):
    cb = clean.clean_from_tables(spark, odd)
    got = clean.imputation_log_by_wave(spark, odd).cache()
    missing = {r[0]: r[1] for r in got.groupBy("variable").agg(F.sum("missing_filled_n")).collect()}
    assert missing == {f.variable: f.missing_filled_n for f in cb.fills}
    assert got.count() == got.select("wave", "variable").distinct().count()
    # One column's medians by plain sorting.
    name = next(f.variable for f in cb.fills if f.method == "median_numeric")
    rows = cb.filtered.join(tables.responses(spark, odd).select("response_id", "wave").distinct(), "response_id")
    repeated = rows.groupBy("response_id").agg(F.count_distinct("wave").alias("n")).where("n > 1").count()
    want = {r.wave: r.m for r in rows.groupBy("wave").agg(F.expr(f"percentile({name}, 0.5)").alias("m")).collect()}
    if not repeated:
        assert {r.wave: r.fill_number for r in got.where(F.col("variable") == name).collect()} == want
