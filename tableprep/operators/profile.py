"""Column profiling from one value-count table.

Every statistic a column needs for selection and imputation (missing cells,
distinct values, value domain, mode, median) follows from the counts of its
values. Each task counts the values of its columns as Arrow arrays, and one
aggregation adds the counts up; coded answers have few values, so little is
left to shuffle. The number of Spark jobs does not grow with the number of
columns.

A value is carried in one of three typed slots so that no precision is lost:
``lng`` for integral and timestamp columns, ``num`` for fractional ones and
``txt`` for everything else. A missing value has all three slots null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableprep.config import HIGH_PRIORITIES
from tableprep.functions import sqltext as sq
from tableprep.functions.missing import MissingCodes, is_numeric
from tableprep.functions.numeric import pct_half_even
from tableprep.session import spread

VALUE_SLOTS = ("lng", "num", "txt")
#: Rows whose values a task counts at a time.
COUNTED_ROWS = 1 << 15

# 100 * part / whole, rounded half to even at two places (see numeric.pct_half_even).
PCT_SQL = "rint(try_divide(CAST({part} AS DOUBLE) * 100.0D, CAST({whole} AS DOUBLE)) * 100.0D) / 100.0D"


def _grouped(rows: pa.Table, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's group, and one row of each group."""
    group = np.zeros(rows.num_rows, np.int64)
    for k in keys:
        found = pa.concat_arrays(rows.column(k).chunks).dictionary_encode(null_encoding="encode")
        group = np.unique(group * len(found.dictionary) + found.indices.to_numpy(), return_inverse=True)[1]
    return group, np.unique(group, return_index=True)[1]


def _tallied(cells: pa.Array, width: int, group: np.ndarray, groups: int) -> tuple[list[int], tuple[np.ndarray, ...]]:
    """Count the columns of integers that lie close together, each value by its place in one array.

    Returns these columns, and the group, column, value, emptiness and number of their distinct values.
    """
    values = cells.fill_null(0).to_numpy().reshape(-1, width)
    low, high = values.min(0), values.max(0)
    close = np.flatnonzero(high.astype(float) - low < len(values) / groups)
    low, span = low[close], high[close] - low[close] + 2  # the last place is for missing cells
    first = np.concatenate([[0], np.cumsum(span)])
    place = (values if len(close) == width else values[:, close]) - (low - first[:-1])
    if cells.null_count:
        empty = cells.is_null().to_numpy(zero_copy_only=False).reshape(-1, width)[:, close]
        np.copyto(place, first[1:] - 1, where=empty)
    if groups > 1:
        place += (group * first[-1])[:, None]
    times = np.bincount(place.ravel(), minlength=groups * first[-1])
    found = np.flatnonzero(times)
    of, at = np.divmod(found, first[-1]) if len(close) else (found, found)
    column = np.searchsorted(first, at, "right") - 1
    return close.tolist(), (of, close[column], at - first[column] + low[column], at == first[column + 1] - 1, times[found])


def _counted(slots: Sequence[str], missing: Sequence[list], keys: Sequence[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the values of each column, ``COUNTED_ROWS`` rows at a time.

    The columns of a slot arrive as one array per row, in their order in ``slots``.
    Integers that lie close together, as coded answers do, are counted by their place
    in an array; other values are hashed, which takes many times as long.
    """
    types = {"lng": pa.int64(), "num": pa.float64(), "txt": pa.string()}
    width = {s: slots.count(s) for s in types}
    integers = [i for i, slot in enumerate(slots) if slot == "lng"]

    def counts(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cells = {s: pa.concat_arrays([x.flatten() for x in rows.column(s).chunks]) for s in types if width[s]}
        taken = dict.fromkeys(types, 0)
        close: list[int] = []
        if width["lng"]:
            group, members = _grouped(rows, keys)
            close, (of, at, value, lost, n) = _tallied(cells["lng"], width["lng"], group, len(members))
            for i in close:
                lost |= (at == i) & np.isin(value, missing[integers[i]])
            columns = [
                *(rows.column(k).take(members[of]) for k in keys), np.asarray(integers, np.int32)[at],
                pa.array(value, mask=lost), *(pa.nulls(len(n), types[s]) for s in ("num", "txt")), n,
            ]
            yield from pa.table(columns, [*keys, "_column", *types, "n"]).combine_chunks().to_batches()
        for i, slot in enumerate(slots):
            at, taken[slot] = taken[slot], taken[slot] + 1
            if slot == "lng" and at in close:
                continue
            column = cells[slot].take(np.arange(at, len(cells[slot]), width[slot]))
            found = pa.table([*(rows.column(k) for k in keys), column], [*keys, "value"])
            found = found.group_by([*keys, "value"], use_threads=False).aggregate([([], "count_all")])
            value = found.column("value")
            lost = pc.is_in(value, pa.array(missing[i], types[slot]))
            if slot == "num":
                lost = pc.or_(lost, pc.fill_null(pc.is_nan(value), False))
            value = pc.if_else(lost, pa.scalar(None, types[slot]), value)
            filled = [value if s == slot else pa.nulls(len(found), t) for s, t in types.items()]
            columns = [*(found.column(k) for k in keys), pa.array([i] * len(found), pa.int32()), *filled, found.column("count_all")]
            yield from pa.table(columns, [*keys, "_column", *types, "n"]).combine_chunks().to_batches()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= COUNTED_ROWS:
                yield from counts(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from counts(pa.Table.from_batches(held))

    return run


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    codes: MissingCodes,
    no_recode: Iterable[str] = (),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """``(*group_cols, variable, lng, num, txt, n)``: rows per distinct value.

    The missing cells of a column form the one row whose slots are all null.
    Tasks count whole columns at a time, so no cell becomes a row. The cells of a row
    reach them as one array per slot: Spark measures a batch after every row, which
    takes as long as it has columns.
    """
    keep = set(no_recode)
    types = {f.name: f.dataType for f in df.schema.fields}
    slots, values = zip(*(sq.value_slot(c, types[c]) for c in columns))
    missing = [sq.codes_for(types[c], codes.general) if is_numeric(types[c]) and c not in keep else [] for c in columns]
    keys = [f"_g{i}" for i in range(len(group_cols))]
    kinds = {"lng": "BIGINT", "num": "DOUBLE", "txt": "STRING"}
    cells = [f"array({', '.join(f'CAST({v} AS {t})' for s, v in zip(slots, values) if s == slot)}) AS {slot}" for slot, t in kinds.items() if slot in slots]
    plain = sq.select(df, [f"{sq.ident(g)} AS {k}" for g, k in zip(group_cols, keys)] + cells)
    schema = StructType([plain.schema[k] for k in keys])
    for name, kind in (("_column", "integer"), ("lng", "long"), ("num", "double"), ("txt", "string"), ("n", "long")):
        schema = schema.add(name, kind)
    counts = sq.aggregate(plain.mapInArrow(_counted(slots, missing, keys), schema), ["sum(n) AS n"], [*keys, "_column", *VALUE_SLOTS])
    names = f"array({', '.join(map(sq.text, columns))})[_column] AS variable"
    return sq.select(counts, [*(f"{k} AS {sq.ident(g)}" for g, k in zip(group_cols, keys)), names, *VALUE_SLOTS, "n"])


def is_observed() -> Column:
    return F.col("lng").isNotNull() | F.col("num").isNotNull() | F.col("txt").isNotNull()


def profile_from_counts(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, missing cells, missing percent and distinct values per variable."""
    obs = is_observed()
    return (
        counts.groupBy(*group_cols, "variable")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~obs, F.col("n"))), F.lit(0)).cast("bigint").alias("missing_n"),
            F.count_if(obs).cast("bigint").alias("n_unique"),
        )
        .withColumn("missing_pct", pct_half_even(F.col("missing_n"), F.col("rows")))
    )


def column_profile(
    df: DataFrame,
    columns: Sequence[str],
    codes: MissingCodes,
    no_recode: Iterable[str] = (),
) -> DataFrame:
    """Missing cells, missing percent (half to even, two places) and distinct values per column."""
    prof = profile_from_counts(value_counts(df, columns, codes, no_recode))
    return prof.select("variable", "missing_n", "missing_pct", "n_unique")


def missing_by_group(
    df: DataFrame,
    columns: Sequence[str],
    codes: MissingCodes,
    group_col: str,
) -> DataFrame:
    """Rows, missing cells and missing percent of every column per group value.

    Only missing flags are needed, so the table is aggregated once with a
    ``count_if`` per column grouped by ``group_col`` (partial aggregation keeps
    the shuffle to one row per group and task), then stacked into rows.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = ["count(1) AS _rows"] + [
        f"count_if({sq.missing(name, types[name], codes.general)}) AS _m{i}" for i, name in enumerate(columns)
    ]
    wide = sq.aggregate(spread(sq.select(df, [sq.ident(c) for c in (group_col, *columns)])), aggs, [group_col])
    stack = "stack({n}, {items}) AS (variable, missing_n)".format(
        n=len(columns), items=", ".join(f"{sq.text(c)}, _m{i}" for i, c in enumerate(columns)),
    )
    stacked = sq.select(wide, [sq.ident(group_col), "_rows", stack])
    return sq.select(stacked, [
        sq.ident(group_col), "variable", "CAST(_rows AS BIGINT) AS rows", "CAST(missing_n AS BIGINT) AS missing_n",
        f"{PCT_SQL.format(part='missing_n', whole='_rows')} AS missing_pct",
    ])


def column_decisions(
    profile: DataFrame,
    tags: DataFrame,
    outcome: str,
    keep_pct: float = 15.0,
    impute_pct: float = 40.0,
    high_priorities: Sequence[str] = HIGH_PRIORITIES,
) -> DataFrame:
    """Keep or drop each profiled variable; the first rule that holds decides.

    The rules use the rounded percent: the outcome is kept; at most one distinct
    value is dropped; missing at most ``keep_pct`` is kept; a critical or high
    priority column missing at most ``impute_pct`` is kept with imputation;
    anything else is dropped.
    """
    t = tags.select("variable", "group", "priority", "position")
    p = profile.join(F.broadcast(t), "variable", "left")
    rules = decision(F.col("missing_pct"), F.col("n_unique"), outcome, keep_pct, impute_pct, high_priorities)
    return p.withColumn("_d", rules).select(
        "variable", "group", "missing_n", "missing_pct", "n_unique", "_d.decision", "_d.reason", "priority", "position",
    )


def decision(
    missing_pct: Column, n_unique: Column, outcome: str, keep_pct: float, impute_pct: float,
    high_priorities: Sequence[str] = HIGH_PRIORITIES,
) -> Column:
    """A struct of decision and reason, for a row with variable and priority."""
    def rule(d: str, r: str) -> Column:
        return F.struct(F.lit(d).alias("decision"), F.lit(r).alias("reason"))

    high = F.col("priority").isin(*high_priorities)
    return (
        F.when(F.col("variable") == outcome, rule("keep", "outcome"))
        .when(n_unique <= 1, rule("drop", "no variation"))
        .when(missing_pct <= keep_pct, rule("keep", f"missing <= {_fmt_limit(keep_pct)}%"))
        .when(high & (missing_pct <= impute_pct), rule("keep_with_imputation", "high-priority with moderate missingness"))
        .otherwise(rule("drop", "high missingness and lower priority"))
    )


def _fmt_limit(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def quality_report(decisions: DataFrame) -> DataFrame:
    """The quality report: profile, family, decision and reason per variable."""
    return decisions.select(
        "variable", "group", "missing_n", "missing_pct", "n_unique", "decision", "reason",
    )


def selection_audit(tags: DataFrame, decisions: DataFrame) -> DataFrame:
    """Audit record per variable with a sentence on missingness, variation and decision."""
    d = decisions.select("variable", "missing_pct", "n_unique", "decision", "reason")
    sentence = F.concat(
        F.lit("missing="), F.col("missing_pct").cast("string"), F.lit("%; unique="),
        F.col("n_unique").cast("string"), F.lit("; "), F.col("decision"),
        F.lit(" ("), F.col("reason"), F.lit(")"),
    )
    return tags.join(d, "variable", "inner").select(
        "variable", "group", "criterion_theoretical_relevance", "criterion_direct_link_to_rq",
        sentence.alias("criterion_data_quality_variation"), "criterion_non_redundancy", "priority",
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Row count, column count and ordered column names of a table."""
    cols = df.columns
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "rows", F.lit(len(cols)).cast("bigint").alias("cols"),
        F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("columns"),
    )


def approx_column_profile(df: DataFrame, columns: Sequence[str], codes: MissingCodes, precision: int = 14) -> DataFrame:
    """Exact missing counts and approximate distinct counts per column.

    One pass over the rows keeps a HyperLogLog sketch and a count for each column,
    so no cell becomes a row and no value is shuffled. The standard error is 0.8% at
    a ``precision`` of 14; a few hundred values are counted exactly.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "variable string, missing_n bigint, missing_pct double, n_unique_approx bigint")
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = ["count(1) AS _rows"]
    for i, name in enumerate(columns):
        lng, num, txt = sq.value_slots(name, types[name], codes.general)
        # Only one of the slots can hold a value; -0.0 and 0.0 are one.
        value = f"CASE WHEN NOT {sq.missing(name, types[name], codes.general)} THEN xxhash64({lng}, {num} + 0.0D, {txt}) END"
        aggs += [f"count({value}) AS _n{i}", f"hll_sketch_estimate(hll_sketch_agg({value}, {precision})) AS _d{i}"]
    wide = sq.aggregate(spread(sq.select(df, [sq.ident(c) for c in columns])), aggs)
    rows = ", ".join(f"{sq.text(c)}, _rows - _n{i}, _d{i}" for i, c in enumerate(columns))
    stacked = sq.select(wide, ["_rows", f"stack({len(columns)}, {rows}) AS (variable, missing_n, n)"])
    return sq.select(stacked, [
        "variable", "missing_n", f"{PCT_SQL.format(part='missing_n', whole='_rows')} AS missing_pct", "coalesce(n, 0L) AS n_unique_approx",
    ])
