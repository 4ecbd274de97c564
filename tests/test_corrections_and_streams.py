"""Corrections and streaming jobs on small tables written by the tests.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tableprep.config import DEFAULT_CONFIG
from tableprep.operators.rows import one_of_each
from tableprep.streaming import jobs

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
RESPONSES = "response_id long, respondent_id long, wave int, submitted_at timestamp, fwb_score int, distress int, region string"
CORRECTIONS = "correction_id long, response_id long, variable string, new_value double, corrected_at timestamp, source string"


def responses_rows():
    return [
        (1, 10, 1, T0, 50, 3, "South"),
        (1, 10, 1, T0, 50, 3, "South"),
        (2, 11, 1, T0 + dt.timedelta(days=1), -1, None, None),
        (3, 10, 2, T0 + dt.timedelta(days=1, hours=3), 70, 2, " West"),
    ]


def corrections_rows():
    later = T0 + dt.timedelta(days=5)
    return [
        (100, 1, "distress", 4.0, later, "callback"),
        (101, 1, " Distress ", 5.0, later, "web_edit"),
        (101, 1, " Distress ", 5.0, later, "web_edit"),
        (99, 1, "distress", 1.0, later - dt.timedelta(days=1), "supervisor"),
        (102, 2, "fwb_score", None, later, "callback"),
        (103, 9, "distress", 2.0, later, "callback"),
        (104, 3, "paycheck", 1.0, later, "Callback"),
    ]


def test_one_row_of_each_key_remains_and_single_rows_are_not_shuffled(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, "c"), (3, None)], "k long, v string")
    kept = one_of_each(rows, "k")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a"), (2, "b"), (3, None), (None, "c")]
    assert "Union" in kept._jdf.queryExecution().toString()


def _write_parts(spark, rows, schema, folder, parts):
    """Write the rows as one file per chunk, in chunk order, into one table folder."""
    for chunk in parts:
        spark.createDataFrame([rows[j] for j in chunk], schema).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def stream_root(spark, tmp_path):
    """A delivery folder whose responses and corrections arrive as several files."""
    root = str(tmp_path / "delivery")
    resp = responses_rows()
    corr_rows = corrections_rows()
    spark.createDataFrame(resp, RESPONSES).write.parquet(os.path.join(root, "responses.parquet"))
    corr_dir = os.path.join(root, "response_corrections.parquet")
    _write_parts(spark, corr_rows, CORRECTIONS, corr_dir, [[0, 1], [3, 2], [4, 5, 6]])
    spark.createDataFrame([(-1, "refused", None), (98, "don't know", None), (99, "no answer", None)],
                          "code int, meaning string, applies_to string").write.parquet(os.path.join(root, "missing_codes.parquet"))
    spark.createDataFrame([(1, "fwb_score", "outcome"), (2, "distress", "stress"), (3, "region", "demo"), (4, "track", "x")],
                          "position int, variable string, family string").write.parquet(os.path.join(root, "variable_catalog.parquet"))
    return root


def test_streamed_daily_counts_and_missing_profile(spark, stream_root):
    days = {r["day"]: (r["responses"], r["respondents"]) for r in jobs.daily_submissions_stream(spark, stream_root).collect()}
    assert days == {dt.date(2025, 1, 1): (1, 1), dt.date(2025, 1, 2): (2, 2)}
    prof = {(r["wave"], r["variable"]): (r["responses"], r["missing_n"])
            for r in jobs.missing_profile_stream(spark, stream_root).collect()}
    assert prof[(1, "fwb_score")] == (2, 1)
    assert prof[(1, "distress")] == (2, 1)
    assert prof[(1, "region")] == (2, 1)
    assert prof[(2, "distress")] == (1, 0)
    assert (1, "track") not in prof
