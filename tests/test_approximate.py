"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np
import pytest
from tableprep.plans import clean, quality
from tableprep.plans.clean import clean_from_tables


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_profile_is_close_to_exact(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {r["variable"]: r for r in quality.response_column_profile(spark, root).collect()}
    approx = {r["variable"]: r for r in quality.approx_quality_profile(spark, root).collect()}
    assert approx
    for name, r in approx.items():
        e = exact[name]
        assert r["missing_n"] == e["missing_n"] and r["missing_pct"] == e["missing_pct"]
        if e["n_unique"] < 100:
            assert r["n_unique_approx"] == e["n_unique"]
        else:
            assert abs(r["n_unique_approx"] - e["n_unique"]) <= 0.05 * e["n_unique"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_median_is_within_one_percent_of_the_middle_rank(spark, request, folder):
    root = request.getfixturevalue(folder)
    approx = {r["variable"]: r for r in clean.approx_median_job(spark, root).collect()}
    exact = {r["variable"]: r for r in clean.impute_median_job(spark, root).collect()}
    for name, r in approx.items():
        assert r["missing_n"] == exact[name]["missing_n"]
        if exact[name]["median"] is None:
            assert r["median_approx"] is None
            continue
        values = np.array(
            [x[0] for x in spark.read.parquet(f"{root}/responses.parquet").select(name).collect()], dtype=float,
        )
        values = values[~np.isnan(values) & ~np.isin(values, [-5, -4, -3, -2, -1, 98, 99])]
        n = len(values)
        below = (values < r["median_approx"]).sum()
        upto = (values <= r["median_approx"]).sum()
        middle = (n + 1) / 2
        assert below - 0.01 * n <= middle <= upto + 0.01 * n


def plain_boosting(x, y, tests, rounds, depth, rate):
    """Probabilities by gradient boosting with exact splits on all rows."""
    def grow(rows, held, level):
        """Add the leaf values for ``rows`` of x and ``held`` of tests."""
        best = None
        for j in range(x.shape[1]) if level < depth and len(rows) > 1 else ():
            order = rows[np.argsort(x[rows, j], kind="stable")]
            left, n = np.cumsum(slope[order])[:-1], np.arange(1, len(order))
            gain = left**2 / n + (slope[rows].sum() - left) ** 2 / n[::-1]
            gain[x[order[1:], j] == x[order[:-1], j]] = -1
            at = int(np.argmax(gain))
            if best is None or gain[at] > best[0]:
                best = gain[at], j, (x[order[at], j] + x[order[at + 1], j]) / 2
        if best is None or best[0] < 0:
            value = slope[rows].sum() / max((p * (1 - p))[rows].sum(), 1e-9)
            score[rows] += rate * value
            out[held] += rate * value
            return
        _, j, cut = best
        grow(rows[x[rows, j] <= cut], held[tests[held, j] <= cut], level + 1)
        grow(rows[x[rows, j] > cut], held[tests[held, j] > cut], level + 1)

    score, out = np.zeros(len(x)), np.zeros(len(tests))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        slope = y - p
        grow(np.arange(len(x)), np.arange(len(tests)), 0)
    return 1 / (1 + np.exp(-out))
