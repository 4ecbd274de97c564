"""Operators on small tables built here, checked against worked examples and brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableprep.functions import sqltext as sq
from tableprep.functions.missing import MissingCodes
from tableprep.operators import colstats, derive
from tableprep.operators import profile as prof
from tableprep.operators.impute import apply_fills, approx_median_table, plan_fills
from tableprep.operators.rows import row_filter_log

CODES = MissingCodes()


def test_missing_percent_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 8), (1, 800)], "m long, n long")
    got = [r[0] for r in df.select(prof.pct_half_even(F.col("m"), F.col("n"))).collect()]
    assert got == [12.5, 0.12]


def test_value_counts_send_one_array_per_slot_to_python(spark):
    df = spark.createDataFrame([(1, 7, "b", 1.5, "u"), (-1, 7, None, 1.5, "u")], "x int, y long, s string, w double, t string")
    counts = prof.value_counts(df, ["s", "x", "w", "y", "t"], CODES, group_cols=["y"])
    plan = counts._jdf.queryExecution().analyzed().toString().split("\n")
    entering = plan[next(i for i, line in enumerate(plan) if "MapInArrow" in line) + 1]
    assert [f" AS {slot}#" in entering for slot in ("_g0", "lng", "num", "txt", "_v0")] == [True] * 4 + [False]
    got = {(r["variable"], r["lng"], r["num"], r["txt"]): (r["y"], r["n"]) for r in counts.collect()}
    assert got == {
        ("s", None, None, "b"): (7, 1), ("s", None, None, None): (7, 1), ("x", 1, None, None): (7, 1), ("x", None, None, None): (7, 1),
        ("w", None, 1.5, None): (7, 2), ("y", 7, None, None): (7, 2), ("t", None, None, "u"): (7, 2),
    }


def test_close_and_distant_integers_are_counted_alike():
    rng = np.random.default_rng(3)
    # Answers, keys far apart, and the ends of the type.
    drawn = [rng.integers(-5, 100, 4000), rng.integers(0, 1 << 40, 4000), rng.choice([-(1 << 63), 0, (1 << 63) - 1], 4000)]
    rows = [[None if rng.random() < 0.1 else int(v) for v in row] for row in zip(*drawn)]
    groups = [None if g == 2 else int(g) for g in rng.integers(0, 4, 4000)]
    batch = pa.RecordBatch.from_pydict({"g": pa.array(groups, pa.int32()), "lng": pa.array(rows, pa.list_(pa.int64()))})
    got: Counter = Counter()
    for found in prof._counted(["lng"] * 3, [[-1.0, 98.0], [], []], ["g"])([batch]):
        for r in found.to_pylist():
            got[r["g"], r["_column"], r["lng"]] += r["n"]
    assert got == Counter((g, i, None if i == 0 and v in (-1, 98) else v) for g, row in zip(groups, rows) for i, v in enumerate(row))


def test_column_stats_mode_median_and_domains(spark):
    rows = [(1, 0, "b", 1.0), (2, 1, "a", float("nan")), (3, 1, "b", None), (4, 0, "a", 2.0), (-1, None, None, 98.0)]
    df = spark.createDataFrame(rows, "x int, flag int, txt string, w double")
    got = {r["variable"]: r for r in colstats.column_stats(df, ["x", "flag", "txt", "w"], CODES).collect()}
    assert got["x"]["median"] == 2.5 and got["x"]["missing_n"] == 1 and got["x"]["n_unique"] == 4
    assert got["x"]["mode_number"] == 1.0 and got["x"]["mode_count"] == 1
    assert got["flag"]["in_01"] and got["flag"]["mode_number"] == 0.0
    assert got["txt"]["mode_text"] == "a" and got["txt"]["mode_count"] == 2 and got["txt"]["missing_n"] == 1
    assert got["w"]["missing_n"] == 3 and got["w"]["median"] == 1.5


def test_values_of_every_type_are_counted_without_a_row_for_each_cell(spark):
    df = spark.sql("""
        select * from values
            (1, 98, 98BD, 98F, true, date'1970-01-03', timestamp'1970-01-01 00:00:01Z', 'b', binary('x')),
            (1, 3, 1.5BD, float('nan'), null, null, null, '98', null),
            (null, 3, null, -0F, true, date'1970-01-03', null, null, null),
            (null, 98, 98BD, 0F, false, null, timestamp'1970-01-01 00:00:01Z', 'b', binary('x'))
        as t(g, i, d, f, b, day, at, txt, raw)""")
    columns = ["i", "d", "f", "b", "day", "at", "txt", "raw"]
    counts = prof.value_counts(df, columns, CODES, no_recode=["i"], group_cols=["g"])
    assert counts.columns == ["g", "variable", "lng", "num", "txt", "n"]
    got = {(r["variable"], r["g"], next((v for v in r[2:5] if v is not None), None)): r["n"] for r in counts.collect()}
    assert got == {
        ("i", 1, 98): 1, ("i", 1, 3): 1, ("i", None, 3): 1, ("i", None, 98): 1,
        ("d", 1, None): 1, ("d", 1, 1.5): 1, ("d", None, None): 2, ("f", 1, None): 2, ("f", None, 0.0): 2,
        ("b", 1, 1): 1, ("b", 1, None): 1, ("b", None, 1): 1, ("b", None, 0): 1,
        ("day", 1, 2): 1, ("day", 1, None): 1, ("day", None, 2): 1, ("day", None, None): 1,
        ("at", 1, 1_000_000): 1, ("at", 1, None): 1, ("at", None, None): 1, ("at", None, 1_000_000): 1,
        ("txt", 1, "b"): 1, ("txt", 1, "98"): 1, ("txt", None, None): 1, ("txt", None, "b"): 1,
        ("raw", 1, "x"): 1, ("raw", 1, None): 1, ("raw", None, None): 1, ("raw", None, "x"): 1,
    }
    assert "Generate" not in counts._jdf.queryExecution().toString()


def test_steps_over_wide_tables_are_compiled(spark):
    sq.select(spark.range(1), ["id"])
    assert int(spark.conf.get(sq.METHOD_LIMIT)) <= 8000  # the JVM only interprets larger methods


def test_approximate_medians_keep_one_sketch_for_each_column(spark):
    df = spark.createDataFrame([(1, 5.0, None), (2, float("nan"), None), (98, 7.0, None), (4, 6.0, None)], "a int, b double, c int")
    found = approx_median_table(df, ["a", "b", "c"], CODES)
    assert sorted(map(tuple, found.collect())) == [("a", 2.0, 1), ("b", 6.0, 1), ("c", None, 4)]
    assert "inline" not in found._jdf.queryExecution().toString()
    assert approx_median_table(df.where("a > 98"), ["a", "b"], CODES).count() == 0


def test_exact_median_of_many_values_matches_numpy(spark):
    values = np.random.default_rng(7).normal(size=5001)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = colstats.column_stats(df, ["v"], MissingCodes(())).first()["median"]
    assert got == pytest.approx(float(np.median(values)), abs=0)


def test_decision_rules_take_the_first_that_holds(spark):
    profile = spark.createDataFrame(
        [("fwb_score", 0, 90.0, 1), ("same", 0, 0.0, 1), ("few", 3, 15.0, 4),
         ("mid_high", 9, 40.0, 4), ("mid_low", 9, 40.0, 4), ("lots", 9, 40.01, 4)],
        "variable string, missing_n long, missing_pct double, n_unique long",
    )
    tags = spark.createDataFrame(
        [("fwb_score", "outcome", "critical", 1), ("same", "g", "high", 2), ("few", "g", "low", 3),
         ("mid_high", "g", "high", 4), ("mid_low", "g", "medium", 5), ("lots", "g", "critical", 6)],
        "variable string, group string, priority string, position int",
    )
    got = {r["variable"]: (r["decision"], r["reason"]) for r in prof.column_decisions(profile, tags, "fwb_score").collect()}
    assert got == {
        "fwb_score": ("keep", "outcome"),
        "same": ("drop", "no variation"),
        "few": ("keep", "missing <= 15%"),
        "mid_high": ("keep_with_imputation", "high-priority with moderate missingness"),
        "mid_low": ("drop", "high missingness and lower priority"),
        "lots": ("drop", "high missingness and lower priority"),
    }


def test_fills_choose_method_by_observed_values(spark):
    df = spark.createDataFrame(
        [(0, 1, "x", 1), (1, 2, "y", 1), (1, 3, "y", 2), (None, None, None, None)],
        "b int, n int, t string, twolevel int",
    )
    fills = {f.variable: f for f in plan_fills(df, ["b", "n", "t", "twolevel"], MissingCodes(()))}
    assert (fills["b"].method, fills["b"].fill_number) == ("mode_binary", 1.0)
    assert (fills["n"].method, fills["n"].fill_number) == ("median_numeric", 2.0)
    assert (fills["t"].method, fills["t"].fill_text) == ("mode_categorical", "y")
    filled = apply_fills(df, list(fills.values())).collect()
    assert filled[3]["n"] == 2.0 and filled[0]["n"] == 1.0
    assert filled[3]["twolevel"] == 1


def test_item_rules_and_total(spark):
    df = spark.createDataFrame([(0, 1, 1, 1.0), (1, 2, 3, 1.5)], "a int, b int, c int, d double")
    rules = derive.item_domains(df, ["a", "b", "c", "d"])
    assert rules == {"a": "as_is", "b": "one_is_yes", "c": "at_least_one", "d": "at_least_one"}
    totals = [r[0] for r in df.select(derive.item_total(rules)).collect()]
    assert totals == [3, 3]


def test_bands_and_flags_at_their_edges(spark):
    df = spark.createDataFrame([(43,), (44,), (53,), (54,), (55,), (56,), (61,), (62,)], "s int")
    out = df.select(derive.score_band("s"), *derive.threshold_flags("s", [54, 56], ["f54", "f56"])).collect()
    assert [r["fwb_cat"] for r in out] == ["Low", "Medium", "Medium", "Medium", "Medium", "Medium", "Medium", "High"]
    assert [(r["f54"], r["f56"]) for r in out] == [(0, 0), (0, 0), (0, 0), (1, 0), (1, 0), (1, 1), (1, 1), (1, 1)]


def test_row_filter_log_counts_each_row_once(spark):
    df = spark.createDataFrame(
        [(None, None, None), (50, None, None), (50, 1, None), (60, 1, 2), (-1, 1, 1)], "o int, a int, b int",
    )
    log = {r["step"]: r for r in row_filter_log(df, "o", ["a", "b"], 0.3, CODES).collect()}
    assert log["start_rows"]["rows"] == 5
    assert log["drop_missing_outcome"]["rows_removed"] == 2
    assert log["drop_row_missing_core_gt_30pct"]["rows_removed"] == 2
    assert log["final_rows"]["rows"] == 1
