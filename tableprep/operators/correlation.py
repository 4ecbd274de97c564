"""Pearson correlation of every pair of columns in one pass over the rows.

Answers are missing here and there, so each pair has rows of its own. The sums that
its correlation needs are products of matrices: with X for the values (0 where
missing) and P for which are present, the products of X, its square and P with each
other hold the sums of every pair. Each task multiplies its batches and returns one
row per pair, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions import sqltext as sq

SUMS = ("n", "a", "b", "aa", "bb", "ab")
#: Below this share of its mean square, a variance may be rounding alone, and the values are compared.
DOUBTFUL = 1e-9


def _pair_sums(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    first, second = np.triu_indices(width, 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(SUMS), width, width))
        for batch in batches:
            values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            present = ~np.isnan(values)
            x, p = np.where(present, values, 0.0), present.astype(float)
            n, a, aa, ab = p.T @ p, x.T @ p, (x * x).T @ p, x.T @ x
            total += np.stack([n, a, a.T, aa, aa.T, ab])
        if total[0].any():
            sums = [pa.array(part[first, second]) for part in total]
            yield pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()), *sums], ["i", "j", *SUMS])

    return run


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``variable_a``, ``variable_b``, ``n`` and ``correlation`` of each pair of numeric ``columns``.

    ``variable_a`` comes first in ``columns``. ``n`` counts the rows where both are
    present (not null or NaN). The correlation is null where ``n`` is below 2 or one
    of them has a single value in these rows.
    """
    spark = df.sparkSession
    columns = list(columns)
    names = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j],
        "i int, j int, variable_a string, variable_b string",
    )
    if len(columns) < 2:
        return names.selectExpr("variable_a", "variable_b", "0L as n", "cast(null as double) as correlation")
    values = [f"nanvl(CAST({sq.ident(c)} AS DOUBLE), CAST(NULL AS DOUBLE))" for c in columns]
    # Values are taken from their column's mean, which leaves correlations as they are and sums small.
    means = sq.aggregate(df, [f"avg({v}) AS m{i}" for i, v in enumerate(values)]).first()
    centred = [f"coalesce({v} - {sq.number(m or 0.0)}, CAST('NaN' AS DOUBLE))" for v, m in zip(values, means)]
    points = sq.select(df, [f"array({', '.join(centred)}) AS x"])
    sums = points.mapInArrow(_pair_sums(len(columns)), "i int, j int, " + ", ".join(f"{name} double" for name in SUMS))
    sums = sums.groupBy("i", "j").agg(*[F.sum(name).alias(name) for name in SUMS])
    spread = "aa - a * a / n as va", "bb - b * b / n as vb"
    pairs = sums.selectExpr("i", "j", "cast(n as bigint) as n", "(ab - a * b / n) as vab", *spread, f"aa * {DOUBTFUL} as la", f"bb * {DOUBTFUL} as lb")
    found = {(r.i, r.j): r for r in pairs.where("n > 0").collect()}  # one row per pair of columns

    doubtful = [(k, c, other) for k, r in found.items() for c, other, v, least in ((k[0], k[1], r.va, r.la), (k[1], k[0], r.vb, r.lb)) if v <= least]
    constant = set()
    if doubtful:
        ranges = [f"min({values[c]}) FILTER (WHERE {values[o]} IS NOT NULL) = max({values[c]}) FILTER (WHERE {values[o]} IS NOT NULL)" for _, c, o in doubtful]
        same = sq.aggregate(df, [f"{r} AS r{i}" for i, r in enumerate(ranges)]).first()
        constant = {k for (k, _, _), single in zip(doubtful, same) if single}

    def correlation(k: tuple[int, int]) -> float | None:
        r = found.get(k)
        if r is None or r.n < 2 or k in constant or r.va <= 0 or r.vb <= 0:
            return None
        return max(-1.0, min(1.0, r.vab / (r.va * r.vb) ** 0.5))

    rows = [(a, b, found[i, j].n if (i, j) in found else 0, correlation((i, j))) for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j]
    return spark.createDataFrame(rows, "variable_a string, variable_b string, n bigint, correlation double")
