"""Recoding of missing-value codes, and a census of the kinds of missing cells."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tableprep.functions import sqltext as sq
from tableprep.functions.missing import FRACTIONAL_TYPES, MissingCodes, is_numeric
from tableprep.session import spread


def null_special_codes(
    df: DataFrame,
    codes: MissingCodes | Iterable[float],
    columns: Sequence[str] | None = None,
    keep: Iterable[str] = (),
    include_named: bool = False,
) -> DataFrame:
    """Turn missing codes and NaN into null in the numeric columns, in one select.

    ``columns`` limits the recode (default: every column); ``keep`` names
    columns that are never recoded, such as identifiers. Text columns are left
    alone. With ``include_named`` a column also loses the codes that the code
    table restricts to it.
    """
    mc = codes if isinstance(codes, MissingCodes) else MissingCodes(tuple(float(c) for c in codes))
    targets = set(df.columns if columns is None else columns) - set(keep)
    out = []
    for f in df.schema.fields:
        if f.name in targets and is_numeric(f.dataType):
            out.append(f"{sq.recoded(f.name, f.dataType, mc.for_column(f.name, include_named))} AS {sq.ident(f.name)}")
        else:
            out.append(sq.ident(f.name))
    return sq.select(df, out)


def missing_code_breakdown(
    df: DataFrame, codes: MissingCodes, exclude: Iterable[str] = (),
) -> DataFrame:
    """Cells per numeric column and kind of missing value: null, NaN or a code.

    Codes apply to a column when they are general or named for it. All counts
    come from one aggregate over the table (a ``count_if`` per column and
    kind), then one ``stack`` turns the result into rows.
    """
    skip = set(exclude)
    fields = [f for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]
    aggs, specs = [], []
    for i, f in enumerate(fields):
        c = sq.ident(f.name)
        aggs.append(f"count_if({c} IS NULL) AS n{i}_null")
        specs.append((f.name, "null", None, f"n{i}_null"))
        if isinstance(f.dataType, FRACTIONAL_TYPES):
            aggs.append(f"count_if(isnan({c})) AS n{i}_nan")
            specs.append((f.name, "nan", None, f"n{i}_nan"))
        for code in mc_codes(codes, f.name):
            lit = sq.code_list(f.dataType, [code])
            if not lit:
                continue
            alias = f"n{i}_c{len(specs)}"
            aggs.append(f"count_if({c} = {lit[0]}) AS {alias}")
            specs.append((f.name, "code", int(code), alias))
    aggs.append("count(1) AS _rows")
    counts = sq.aggregate(spread(sq.select(df, [sq.ident(f.name) for f in fields])), aggs)
    stack = "stack({n}, {items}) AS (variable, kind, code, cells)".format(
        n=len(specs),
        items=", ".join(
            f"{sq.text(v)}, {sq.text(k)}, {('CAST(NULL AS INT)' if c is None else f'CAST({c} AS INT)')}, {a}"
            for v, k, c, a in specs
        ),
    )
    stacked = sq.select(counts, [stack, "_rows"])
    return sq.select(
        stacked,
        ["variable", "kind", "code", "CAST(cells AS BIGINT) AS cells", "CAST(cells AS DOUBLE) / _rows AS share"],
        where="cells > 0",
    )


def mc_codes(codes: MissingCodes, name: str) -> list[float]:
    return sorted(set(codes.general) | set(codes.per_column.get(name, ())))
