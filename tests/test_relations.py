"""Correlated answers, moves between waves and the effect of corrections, against plain computations."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from tableprep.functions.missing import MissingCodes
from tableprep.operators.colstats import revised_profile
from tableprep.operators.correlation import pairwise_correlations
from tableprep.plans import quality, relations

MISSING = (-5, -4, -3, -2, -1, 98, 99)


def test_correlations_match_numpy_on_gaps(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + [0, 1e6, 0, 0, 0, -3]
    x[rng.random(x.shape) < 0.3] = np.nan
    x[:, 3] = np.where(np.isnan(x[:, 3]), np.nan, 0.1)  # a single value
    x[:, 4] = np.where(np.isnan(x[:, 0]), 1.0, np.nan)  # never present with the first column
    x[:, 5] = np.where(np.isnan(x[:, 2]), x[:, 5], 0.3)  # a single value wherever the third is present
    names = list("abcdef")
    rows = [tuple(None if np.isnan(v) and i % 2 else float(v) for v in row) for i, row in enumerate(x)]
    got = pairwise_correlations(spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(4), names).collect()
    assert [(r.variable_a, r.variable_b) for r in got] == list(itertools.combinations(names, 2))
    for r in got:
        pair = x[:, [names.index(r.variable_a), names.index(r.variable_b)]]
        pair = pair[~np.isnan(pair).any(axis=1)]
        assert r.n == len(pair)
        if len(pair) < 2 or min(len(set(column)) for column in pair.T) < 2:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(pair.T)[0, 1], abs=1e-9)


def test_correlation_example_and_single_columns(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 4), (None, 9)], "a int, b int")
    assert pairwise_correlations(df, ["a", "b"]).first().correlation == pytest.approx(0.981981, abs=1e-6)
    assert pairwise_correlations(df, ["a"]).count() == 0
    assert tuple(pairwise_correlations(df.limit(0), ["a", "b"]).first()) == ("a", "b", 0, None)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_redundancy_check_covers_every_retained_pair(spark, request, folder):
    root = request.getfixturevalue(folder)
    report = {r.variable: r for r in quality.quality_report_job(spark, root).collect()}
    raw = pd.read_parquet(f"{root}/responses.parquet")
    order = list(dict.fromkeys(pd.read_parquet(f"{root}/variable_catalog.parquet").sort_values("position").variable))
    numeric = [v for v in order if v in report and report[v].decision != "drop" and pd.api.types.is_numeric_dtype(raw[v])]
    got = relations.redundancy_check(spark, root).collect()
    assert sorted((r.variable_a, r.variable_b) for r in got) == sorted(itertools.combinations(numeric, 2))
    assert all(r.same_group == (report[r.variable_a].group == report[r.variable_b].group) for r in got)
    codes = raw[numeric].where(~raw[numeric].isin(MISSING))
    core = [c for c in quality.DEFAULT_CONFIG.core_columns if c in report and report[c].decision != "drop"]
    kept = codes[codes.fwb_score.notna() & (codes[core].isna().mean(axis=1) <= 0.30)]
    want = kept.corr(min_periods=2)
    for r in got:
        other = want.loc[r.variable_a, r.variable_b]
        assert r.correlation == pytest.approx(other, abs=1e-8) if r.correlation is not None else np.isnan(other)


def test_transitions_example(spark, tmp_path):
    rows = [(1, 1, 1, 40), (2, 1, 2, 50), (3, 1, 5, 65), (3, 1, 5, 65), (4, 1, 3, 98), (5, 2, 1, 70)]
    df = spark.createDataFrame(rows, "response_id long, respondent_id long, wave int, fwb_score int")
    df.selectExpr("*", "timestamp_seconds(response_id) as submitted_at").write.parquet(str(tmp_path / "responses.parquet"))
    got = relations.wellbeing_transitions(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, "Low", "Medium", 1, 1.0, 10.0), (2, 5, "Medium", "High", 1, 1.0, 15.0)]


def profiled(values):
    """Missing answers, distinct values and mean of a list."""
    seen = [v for v in values if v is not None and v == v and v not in MISSING]
    return len(values) - len(seen), len(set(seen)), sum(seen) / len(seen) if seen else None


def test_revised_profile_equals_profiling_both_tables(spark):
    rng = np.random.default_rng(8)
    before = {c: [None if v == 0 else float(v) for v in rng.choice([0, -1, 98, 1, 2, 3, 4], 60)] for c in "ab"}
    before["c"] = [None] * 60
    after = {c: list(v) for c, v in before.items()}
    edits = []
    for row, column in {(int(rng.integers(60)), str(rng.choice(["a", "b"]))) for _ in range(40)}:
        new = [None, float("nan"), 98.0, 2.5, 3.0][int(rng.integers(5))]
        edits.append((column, before[column][row], new))
        after[column][row] = new
    df = spark.createDataFrame(list(zip(*before.values())), "a double, b double, c double")
    changes = spark.createDataFrame(edits, "variable string, value_before double, value_after double")
    for r in revised_profile(df, ["a", "b", "c"], MissingCodes(), changes).collect():
        assert (r.missing_n_before, r.n_unique_before, r.mean_before) == pytest.approx(profiled(before[r.variable]))
        assert (r.missing_n_after, r.n_unique_after, r.mean_after) == pytest.approx(profiled(after[r.variable]))
        assert r.corrected == sum(column == r.variable for column, _, _ in edits)
        assert r.changed == sum(column == r.variable and profiled([old]) != profiled([new]) for column, old, new in edits)
