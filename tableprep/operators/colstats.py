"""Per-column statistics from one distributed value-count table.

Every statistic that selection and imputation need (rows, missing cells,
distinct values, value domain, mode, exact median) follows from the counts of
each column's values. In ``profile.value_counts`` each task counts the values of
whole columns, which collapses coded answers to a few rows, so the shuffle
carries distinct values, not cells.

The counts are persisted once and every statistic is an aggregate over them:
modes by ``min_by``, medians by a running count over sorted distinct values
(narrowed first for columns with very many values, see
``impute.exact_medians``). The number of Spark jobs does not grow with the
number of columns, and only one result row per column reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tableprep.functions import sqltext as sq
from tableprep.functions.missing import MissingCodes, is_numeric
from tableprep.functions.numeric import pct_half_even
from tableprep.operators import profile as prof
from tableprep.session import spread

STATS_SCHEMA = (
    "variable string, rows bigint, missing_n bigint, n_unique bigint, mode_number double, "
    "mode_text string, mode_count bigint, median double, in_01 boolean, in_12 boolean"
)


def column_stats(
    df: DataFrame,
    columns: Sequence[str],
    codes: MissingCodes,
    no_recode: Iterable[str] = (),
    want_centre: bool = True,
) -> DataFrame:
    """One row per column: rows, missing_n, n_unique and, with ``want_centre``,
    the mode (smallest on a tie) with its row count, the exact median of a
    numeric column, and whether the observed values lie in {0, 1} or {1, 2}."""
    cols = list(columns)
    if not cols:
        return df.sparkSession.createDataFrame([], STATS_SCHEMA)
    narrow = spread(sq.select(df, [sq.ident(c) for c in cols]))
    counts = prof.value_counts(narrow, cols, codes, no_recode=no_recode).persist()
    return stats_of_counts(counts, {c: df.schema[c].dataType for c in cols}, want_centre)


def stats_of_counts(counts: DataFrame, types: Mapping[str, DataType], want_centre: bool = True) -> DataFrame:
    """The figures of ``column_stats`` for the columns in ``types``, from the counts of their values."""
    from tableprep.operators.impute import exact_medians, modes

    spark, cols = counts.sparkSession, list(types)
    obs = prof.is_observed()
    val = F.coalesce(F.col("num"), F.col("lng").cast("double"))
    numeric = [c for c in cols if is_numeric(types[c])]
    is_num = sq.name_in("variable", numeric)
    # An empty table has no values to count, yet each of its columns has a row.
    listed = spark.createDataFrame([(c,) for c in cols], "variable string")
    base = counts.groupBy("variable").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~obs, F.col("n"))), F.lit(0)).cast("bigint").alias("missing_n"),
        F.count_if(obs).cast("bigint").alias("n_unique"),
        F.coalesce(F.bool_and(F.when(obs, val.isin(0.0, 1.0))), F.lit(True)).alias("in_01"),
        F.coalesce(F.bool_and(F.when(obs, val.isin(1.0, 2.0))), F.lit(True)).alias("in_12"),
    )
    base = F.broadcast(listed).join(base, "variable", "left").fillna(0).fillna(True)
    if not want_centre:
        return base.select(
            "variable", "rows", "missing_n", "n_unique",
            F.lit(None).cast("double").alias("mode_number"), F.lit(None).cast("string").alias("mode_text"),
            F.lit(0).cast("bigint").alias("mode_count"), F.lit(None).cast("double").alias("median"),
            (is_num & F.col("in_01")).alias("in_01"), (is_num & F.col("in_12")).alias("in_12"),
        )
    strings = [c for c in cols if isinstance(types[c], StringType)]
    is_str = sq.name_in("variable", strings)
    out = base.join(modes(counts), "variable", "left")
    if numeric:
        out = out.join(exact_medians(counts.filter(sq.name_in("variable", numeric))), "variable", "left")
    else:
        out = out.withColumn("median", F.lit(None).cast("double"))
    return out.select(
        "variable", "rows", "missing_n", "n_unique",
        F.when(is_num, F.col("mode_number")).alias("mode_number"),
        F.when(is_str, F.col("mode_text")).alias("mode_text"),
        F.coalesce("mode_count", F.lit(0)).cast("bigint").alias("mode_count"),
        F.when(is_num, F.col("median")).alias("median"),
        (is_num & F.col("in_01")).alias("in_01"), (is_num & F.col("in_12")).alias("in_12"),
    )


def with_pct(stats: DataFrame) -> DataFrame:
    return stats.withColumn("missing_pct", pct_half_even(F.col("missing_n"), F.col("rows")))


def revised_profile(
    df: DataFrame, columns: Sequence[str], codes: MissingCodes, edits: DataFrame, no_recode: Iterable[str] = (),
) -> DataFrame:
    """Profiles of numeric columns before and after ``edits`` (variable, value_before, value_after).

    The values of ``df`` are counted once. An edit takes one row from the count of
    its old value and adds one to that of the new value, so the edited table is
    never built. Returns per column corrected (edits), changed (edits to another
    value; all kinds of missing are one), and before and after: missing_n,
    missing_pct, n_unique and mean (null without values).
    """
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "variable string")
    kept = sq.name_in("variable", list(no_recode))

    def recoded(value: str) -> Column:
        number = F.nanvl(F.col(value), F.lit(None).cast("double"))
        return F.when(kept | ~F.coalesce(number.isin(*codes.general), F.lit(False)), number)

    counts = prof.value_counts(df, columns, codes, no_recode).select(
        "variable", F.coalesce("num", F.col("lng").cast("double")).alias("value"), F.col("n").alias("before"), F.col("n").alias("after"),
    )
    edited = edits.where(sq.name_in("variable", list(columns))).select("variable", recoded("value_before").alias("old"), recoded("value_after").alias("new"))
    edited = edited.groupBy("variable", "old", "new").agg(F.count("*").alias("n"))
    shifts = edited.selectExpr("variable", "inline(array(struct(old as value, -n as after), struct(new as value, n as after)))")
    merged = counts.unionByName(shifts.withColumn("before", F.lit(0))).groupBy("variable", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))

    def figures(n: str) -> list[Column]:
        present = F.when(F.col("value").isNotNull(), F.col(n))
        return [
            F.sum(F.when(F.col("value").isNull(), F.col(n))).alias(f"missing_n_{n}"),
            F.count_if(present > 0).alias(f"n_unique_{n}"), F.try_divide(F.sum(F.col("value") * F.col(n)), F.sum(present)).alias(f"mean_{n}"),
        ]

    profile = merged.groupBy("variable").agg(F.sum("before").alias("rows"), *figures("before"), *figures("after"))
    totals = edited.groupBy("variable").agg(F.sum("n").alias("corrected"), F.coalesce(F.sum(F.when(~F.col("old").eqNullSafe(F.col("new")), F.col("n"))), F.lit(0)).alias("changed"))
    out = listed.join(profile, "variable", "left").join(totals, "variable", "left").fillna(
        0, ["rows", "corrected", "changed", *(f"{c}_{n}" for c in ("missing_n", "n_unique") for n in ("before", "after"))],
    )
    return out.withColumns({f"missing_pct_{n}": pct_half_even(F.col(f"missing_n_{n}"), F.col("rows")) for n in ("before", "after")})
