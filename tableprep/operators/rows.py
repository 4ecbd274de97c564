"""Row filters: missing outcome, too many missing core answers, and their log; copies and keys without wide shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions import sqltext as sq
from tableprep.functions.missing import MissingCodes

SHARE_COLUMN = "row_missing_core_pct"
#: Size of the bitmap for keys of responses (8 MB).
KEY_BITS = 26


def _missing(df: DataFrame, name: str, codes: MissingCodes | None) -> str:
    return sq.missing(name, df.schema[name].dataType, codes.general if codes else ())


def outcome_present(df: DataFrame, outcome: str, codes: MissingCodes | None = None) -> Column:
    return F.expr(f"NOT {_missing(df, outcome, codes)}")


def missing_fraction_sql(df: DataFrame, core: Sequence[str], codes: MissingCodes | None = None) -> str:
    """SQL for the share of the core columns missing in a row; 0.0 when there are none."""
    cols = [c for c in core if c in df.columns]
    if not cols:
        return "0.0D"
    total = " + ".join(f"CAST({_missing(df, c, codes)} AS INT)" for c in cols)
    return f"CAST({total} AS DOUBLE) / {float(len(cols))}D"


def row_missing_fraction(
    df: DataFrame, core: Sequence[str], codes: MissingCodes | None = None, name: str = SHARE_COLUMN,
) -> Column:
    """Share of the core columns missing in a row, 0.0 when there are none.

    ``codes`` recodes on the fly; pass None for a table already recoded.
    """
    return F.expr(missing_fraction_sql(df, core, codes)).alias(name)


def drop_missing_outcome(df: DataFrame, outcome: str, codes: MissingCodes | None = None) -> DataFrame:
    """Keep rows whose outcome is present (not null, NaN or a code)."""
    return df.filter(outcome_present(df, outcome, codes))


def drop_sparse_rows(
    df: DataFrame, core: Sequence[str], limit: float = 0.30,
    codes: MissingCodes | None = None, name: str = SHARE_COLUMN,
) -> DataFrame:
    """Add the missing core share and keep rows at or under the limit."""
    return df.withColumn(name, row_missing_fraction(df, core, codes, name)).filter(F.col(name) <= F.lit(limit))


def row_filter_log(
    df: DataFrame, outcome: str, core: Sequence[str], limit: float = 0.30,
    codes: MissingCodes | None = None,
) -> DataFrame:
    """Four log steps from one aggregate: start, both removals, and rows kept.

    A row failing both filters counts under the outcome filter, as the filters
    run in that order.
    """
    no_outcome = _missing(df, outcome, codes)
    share = missing_fraction_sql(df, core, codes)
    counts = sq.aggregate(df, [
        "count(1) AS start", f"count_if({no_outcome}) AS no_outcome",
        f"count_if(NOT {no_outcome} AND {share} > {float(limit)}D) AS sparse",
    ])
    return counts.selectExpr(
        "stack(4, 'start_rows', start, CAST(NULL AS BIGINT), "
        "'drop_missing_outcome', CAST(NULL AS BIGINT), no_outcome, "
        "'drop_row_missing_core_gt_30pct', CAST(NULL AS BIGINT), sparse, "
        "'final_rows', start - no_outcome - sparse, CAST(NULL AS BIGINT)) as (step, rows, rows_removed)"
    ).selectExpr("step", "CAST(rows AS BIGINT) AS rows", "CAST(rows_removed AS BIGINT) AS rows_removed")


def marked_among(rows: DataFrame, column: str, keys: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """``rows`` with ``__among``, which is false only where ``column`` is not among the integers ``key``.

    The keys leave marks in a bitmap of fixed size (2 MB for 24 ``bits``), which is
    broadcast. It is mostly right for up to half as many keys as it has bits. Null counts as a key.
    """

    def place(name: str) -> str:
        return f"pmod(xxhash64(bigint({name})), {1 << bits}) + 1"

    marks = keys.selectExpr(f"{place(key)} as at").groupBy(F.expr("bitmap_bucket_number(at)").alias("__bucket"))
    marks = marks.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at))").alias("__marks"))
    named = rows.selectExpr("*", f"bitmap_bucket_number({place(column)}) as __bucket", f"bitmap_bit_position({place(column)}) as __bit")
    marked = "getbit(int(conv(hex(substring(__marks, int(__bit div 8) + 1, 1)), 16, 10)), int(__bit % 8)) = 1"
    return named.join(F.broadcast(marks), "__bucket", "left").select(*rows.columns, F.expr(f"coalesce({marked}, false)").alias("__among"))


def maybe_among(rows: DataFrame, column: str, keys: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not among the integers ``key``, before a join that shuffles them.

    It never holds back a row that a null-safe join would keep.
    """
    return marked_among(rows, column, keys, key, bits).where("__among").drop("__among")


def one_of_each(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` (an integer), where rows of one key are copies.

    Keys are counted first, so only rows whose key repeats are shuffled whole.
    """
    repeated = df.groupBy(key).count().where("count > 1")
    marked = marked_among(df, key, repeated, key, KEY_BITS)
    return marked.where("not __among").unionByName(marked.where("__among").dropDuplicates([key])).drop("__among")


def dedupe_responses(df: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """One row per key with the given columns and ``copies``, the rows it had.

    Copies of a key are identical, so any value of a column represents it;
    ``any_value`` keeps the aggregation partial (map-side) and the shuffle to
    one row per key and task.
    """
    return df.groupBy(key).agg(
        *[F.any_value(c).alias(c) for c in keep if c != key],
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    ).select(key, *[c for c in keep if c != key], "copies")
