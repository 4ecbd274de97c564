"""Imputation: per-column fill values and a log of what was filled.

All statistics come from the value-count table of the filtered rows (see
``profile.value_counts``): missing cells, the observed domain, the mode and the
exact median. Fill values are computed first and applied in one ``select``
afterwards, so a caller can compute them on training rows and apply them to
any table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tableprep.functions import sqltext as sq
from tableprep.functions.missing import MissingCodes, is_numeric
from tableprep.operators.profile import is_observed, value_counts
from tableprep.session import cut_lineage, spread

MODE_BINARY = "mode_binary"
MEDIAN_NUMERIC = "median_numeric"
MODE_CATEGORICAL = "mode_categorical"


def _value() -> F.Column:
    return F.coalesce(F.col("num"), F.col("lng").cast("double"))


def modes(counts: DataFrame) -> DataFrame:
    """Most frequent observed value per variable; the smallest wins a tie.

    ``min_by`` over ``(-rows, value)`` is a partial aggregate, so the counts
    never gather in one task.
    """
    obs = counts.filter(is_observed())
    order = F.struct((-F.col("n")).alias("neg"), F.col("lng"), F.col("num"), F.col("txt"))
    best = F.min_by(F.struct("lng", "num", "txt", "n"), order)
    return obs.groupBy("variable").agg(best.alias("_m")).select(
        "variable",
        F.coalesce(F.col("_m.num"), F.col("_m.lng").cast("double")).alias("mode_number"),
        F.col("_m.txt").alias("mode_text"),
        F.col("_m.n").cast("bigint").alias("mode_count"),
    )


def exact_medians(
    counts: DataFrame,
    distinct_limit: int = 200_000,
    buckets: int = 1024,
    max_rounds: int = 1100,  # enough to part any two doubles
) -> DataFrame:
    """Exact median per numeric variable: the mean of the two middle values.

    A distributed selection: each middle rank is first narrowed down by
    equal-width histograms of the value range (one small aggregate per round,
    for all variables at once) until its range holds at most
    ``distinct_limit`` distinct values. A running count over that range,
    offset by the rows below it, then finds the value at the rank. Coded
    answers need no narrowing, so they take a single pass. Only per-variable
    bounds and bucket counts return to the driver.
    """
    spark = counts.sparkSession
    vals = counts.filter(F.col("lng").isNotNull() | F.col("num").isNotNull()).select(
        "variable", _value().alias("v"), "n",
    )
    totals = vals.groupBy("variable").agg(
        F.sum("n").alias("c"), F.count(F.lit(1)).alias("d"), F.min("v").alias("lo"), F.max("v").alias("hi"),
    ).collect()
    targets = []
    for r in totals:
        c = int(r["c"])
        for rank in sorted({(c + 1) // 2, c // 2 + 1}):
            targets.append({"variable": r["variable"], "rank": rank, "lo": float(r["lo"]),
                            "hi": float(r["hi"]), "below": 0, "d": int(r["d"])})
    schema = "variable string, tid int, rank bigint, lo double, hi double, below bigint"

    def frame(ts: list[dict]) -> DataFrame:
        rows = [(t["variable"], i, t["rank"], t["lo"], t["hi"], t["below"]) for i, t in ts]
        return spark.createDataFrame(rows, schema)

    def in_range(tdf: DataFrame) -> DataFrame:
        return vals.join(
            F.broadcast(tdf),
            (vals["variable"] == tdf["variable"]) & (vals["v"] >= tdf["lo"]) & (vals["v"] <= tdf["hi"]),
        ).select(vals["variable"], "tid", "rank", "lo", "hi", "below", "v", "n")

    indexed = list(enumerate(targets))
    for _ in range(max_rounds):
        wide = [(i, t) for i, t in indexed if t["d"] > distinct_limit and t["hi"] > t["lo"]]
        if not wide:
            break
        scaled = (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(float(buckets))
        bucket = F.least(F.floor(scaled).cast("int"), F.lit(buckets - 1))
        hist = in_range(frame(wide)).groupBy("tid", bucket.alias("b")).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("d"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        ).collect()
        by_tid: dict[int, list] = {}
        for h in hist:
            by_tid.setdefault(h["tid"], []).append(h)
        for i, t in wide:
            run = t["below"]
            for h in sorted(by_tid.get(i, []), key=lambda x: x["b"]):
                if run + h["n"] >= t["rank"]:
                    t.update(lo=float(h["lo"]), hi=float(h["hi"]), below=run, d=int(h["d"]))
                    break
                run += h["n"]
    if not indexed:
        return spark.createDataFrame([], "variable string, median double")
    ranged = in_range(frame(indexed))
    w = Window.partitionBy("tid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = (
        ranged.withColumn("cum", F.col("below") + F.sum("n").over(w))
        .filter(F.col("cum") >= F.col("rank"))
        .groupBy("variable", "tid").agg(F.min("v").alias("v"))
    )
    return picked.groupBy("variable").agg(F.avg("v").alias("median"))


@dataclass(frozen=True)
class ColumnFill:
    variable: str
    method: str
    fill_number: float | None
    fill_text: str | None
    missing_filled_n: int


def plan_fills(
    df: DataFrame,
    columns: Sequence[str],
    codes: MissingCodes,
    fill_all: bool = False,
) -> list[ColumnFill]:
    """Choose a method and fill value for each column that has gaps, or with ``fill_all`` for every column.

    ``mode_binary`` when the observed values are a non-empty subset of {0, 1};
    else ``median_numeric`` for a numeric column; else ``mode_categorical``.
    The result has one entry per column, so it is collected to the driver.
    """
    from tableprep.operators.colstats import column_stats

    stats = {r["variable"]: r for r in column_stats(df, columns, codes).collect()}
    return choose_fills(stats, {c: df.schema[c].dataType for c in columns}, fill_all)


def choose_fills(stats: Mapping[str, Row], types: Mapping[str, DataType], fill_all: bool = False) -> list[ColumnFill]:
    """The fills of ``plan_fills`` for the columns in ``types``, from their statistics."""
    fills = []
    for c in types:
        s = stats.get(c)
        if s is None or (s["missing_n"] == 0 and not fill_all):
            continue
        seen = s["n_unique"] > 0
        if seen and s["in_01"] and is_numeric(types[c]):
            fills.append(ColumnFill(c, MODE_BINARY, s["mode_number"], None, s["missing_n"]))
        elif is_numeric(types[c]):
            fills.append(ColumnFill(c, MEDIAN_NUMERIC, s["median"] if seen else None, None, s["missing_n"]))
        else:
            text = s["mode_text"] if isinstance(types[c], StringType) else None
            fills.append(ColumnFill(c, MODE_CATEGORICAL, None, text if seen else None, s["missing_n"]))
    return fills


def imputation_log(spark, fills: Sequence[ColumnFill]) -> DataFrame:
    """The fills as a table: variable, method, fill_number, fill_text, missing_filled_n."""
    rows = [(f.variable, f.method, f.fill_number, f.fill_text, f.missing_filled_n) for f in fills]
    return spark.createDataFrame(
        rows, "variable string, method string, fill_number double, fill_text string, missing_filled_n bigint",
    )


def fills_by_group(df: DataFrame, fills: Sequence[ColumnFill], codes: MissingCodes, group: str) -> DataFrame:
    """For each fill and group, the value that its method gives on the group's rows alone.

    Returns the group, variable, method, fill_number and fill_text (null when
    the group has no observed value), the pooled fill and the group's missing cells.
    """
    pooled = imputation_log(df.sparkSession, fills).select(
        "variable", "method", F.col("fill_number").alias("pooled_fill_number"), F.col("fill_text").alias("pooled_fill_text"),
    )
    names = [f.variable for f in fills]
    if not names:
        return pooled.selectExpr(
            f"cast(null as {df.schema[group].dataType.simpleString()}) as {sq.ident(group)}", "variable", "method",
            "0D as fill_number", "'' as fill_text", "pooled_fill_number", "pooled_fill_text", "0L as missing_filled_n",
        )
    # Modes and medians are taken per variable; here each group's column counts as one.
    counts = value_counts(df, names, codes, group_cols=[group]).withColumnRenamed("variable", "_column")
    counts = cut_lineage(counts.withColumn("variable", F.concat_ws(":", F.xxhash64(group), "_column")))
    numeric = [f.variable for f in fills if f.method == MEDIAN_NUMERIC]
    missing = F.coalesce(F.sum(F.when(~is_observed(), F.col("n"))), F.lit(0)).cast("bigint")
    found = counts.groupBy("variable", group, "_column").agg(missing.alias("missing_filled_n"))
    found = found.join(modes(counts), "variable", "left")
    found = found.join(exact_medians(counts.filter(sq.name_in("_column", numeric))), "variable", "left")
    number = F.when(F.col("method") == MODE_BINARY, F.col("mode_number")).when(F.col("method") == MEDIAN_NUMERIC, F.col("median"))
    return found.drop("variable").withColumnRenamed("_column", "variable").join(F.broadcast(pooled), "variable").select(
        group, "variable", "method", number.alias("fill_number"),
        F.when(F.col("method") == MODE_CATEGORICAL, F.col("mode_text")).alias("fill_text"),
        "pooled_fill_number", "pooled_fill_text", "missing_filled_n",
    )


def apply_fills(df: DataFrame, fills: Sequence[ColumnFill]) -> DataFrame:
    """Fill the gaps in one ``select``; a median fill widens the column to double."""
    by_name = {f.variable: f for f in fills}
    out = []
    for f in df.schema.fields:
        fill = by_name.get(f.name)
        c = sq.ident(f.name)
        if fill is None:
            out.append(c)
        elif fill.method == MEDIAN_NUMERIC:
            value = "CAST(NULL AS DOUBLE)" if fill.fill_number is None else sq.number(fill.fill_number)
            out.append(f"coalesce(CAST({c} AS DOUBLE), {value}) AS {c}")
        elif fill.method == MODE_BINARY:
            value = "NULL" if fill.fill_number is None else sq.number(fill.fill_number)
            out.append(f"coalesce({c}, CAST({value} AS {f.dataType.simpleString()})) AS {c}")
        else:
            value = "NULL" if fill.fill_text is None else sq.text(fill.fill_text)
            out.append(f"coalesce({c}, CAST({value} AS {f.dataType.simpleString()})) AS {c}")
    return sq.select(df, out)


def mode_table(df: DataFrame, columns: Sequence[str], codes: MissingCodes) -> DataFrame:
    """Mode, its row count and the missing cells of every column."""
    from tableprep.operators.colstats import column_stats

    return column_stats(df, columns, codes).select(
        "variable", "mode_number", "mode_text", "mode_count", "missing_n",
    )


def median_table(df: DataFrame, columns: Sequence[str], codes: MissingCodes) -> DataFrame:
    """Exact median and missing cells of every numeric column."""
    from tableprep.operators.colstats import column_stats

    return column_stats(df, columns, codes).select("variable", "median", "missing_n")


def approx_median_table(
    df: DataFrame, columns: Sequence[str], codes: MissingCodes, accuracy: int = 10_000,
) -> DataFrame:
    """Approximate median (rank error at most n/accuracy) and exact missing cells.

    One pass keeps a mergeable quantile sketch and a count for each column, so no
    cell becomes a row and no values are sorted or shuffled.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    size = min(65_535, 7 * accuracy)  # the largest sketches have a rank error of n / 10,000
    aggs = ["count(1) AS _rows"]
    for i, name in enumerate(columns):
        lng, num, _ = sq.value_slots(name, types[name], codes.general)
        value = f"coalesce({num}, CAST({lng} AS DOUBLE))"
        aggs += [f"kll_sketch_agg_double({value}, {size}) AS _m{i}", f"count({value}) AS _n{i}"]
    wide = sq.aggregate(spread(sq.select(df, [sq.ident(c) for c in columns])), aggs)
    rows = ", ".join(f"{sq.text(c)}, CASE WHEN _n{i} > 0 THEN kll_sketch_get_quantile_double(_m{i}, 0.5D) END, _rows - _n{i}" for i, c in enumerate(columns))
    return sq.select(wide, [f"stack({len(columns)}, {rows}) AS (variable, median_approx, missing_n)"], where="_rows > 0")
