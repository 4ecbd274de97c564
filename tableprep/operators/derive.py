"""Derived columns: hardship indicators and index, outcome flags and bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.functions import sqltext as sq

AS_IS = "as_is"
ONE_IS_YES = "one_is_yes"
AT_LEAST_ONE = "at_least_one"


def rule_from_flags(in_01: bool, in_12: bool) -> str:
    if in_01:
        return AS_IS
    if in_12:
        return ONE_IS_YES
    return AT_LEAST_ONE


def indicator_sql(name: str, rule: str) -> str:
    """SQL for the 0/1 indicator of an item under its rule."""
    c = sq.ident(name)
    if rule == AS_IS:
        return f"CAST({c} AS INT)"
    if rule == ONE_IS_YES:
        return f"CAST({c} = 1 AS INT)"
    return f"CAST({c} >= 1 AS INT)"


def indicator(col: Column, rule: str) -> Column:
    if rule == AS_IS:
        return col.cast("int")
    if rule == ONE_IS_YES:
        return (col == 1).cast("int")
    return (col >= 1).cast("int")


def item_domains(df: DataFrame, items: Sequence[str]) -> dict[str, str]:
    """The rule of each item from its values, found in one aggregate."""
    if not items:
        return {}
    aggs = []
    for i, c in enumerate(items):
        v = f"CAST({sq.ident(c)} AS DOUBLE)"
        aggs.append(f"coalesce(bool_and(CASE WHEN {v} IS NOT NULL THEN {v} IN (0.0D, 1.0D) END), true) AS a{i}")
        aggs.append(f"coalesce(bool_and(CASE WHEN {v} IS NOT NULL THEN {v} IN (1.0D, 2.0D) END), true) AS b{i}")
    row = sq.aggregate(df, aggs).first()
    return {c: rule_from_flags(row[f"a{i}"], row[f"b{i}"]) for i, c in enumerate(items)}


def binarize_items(df: DataFrame, rules: Mapping[str, str], prefix: str = "_ind_") -> DataFrame:
    """Add one 0/1 indicator column per item, named ``prefix + item``."""
    return sq.select(df, ["*"] + [f"{indicator_sql(c, r)} AS {sq.ident(prefix + c)}" for c, r in rules.items()])


def item_total(rules: Mapping[str, str], name: str = "hardship_total") -> Column:
    """Row sum of the item indicators; null when no item is given."""
    if not rules:
        return F.lit(None).cast("int").alias(name)
    total = " + ".join(f"coalesce({indicator_sql(c, r)}, 0)" for c, r in rules.items())
    return F.expr(f"CAST({total} AS INT)").alias(name)


def threshold_flags(column: str, thresholds: Sequence[float], names: Sequence[str]) -> list[Column]:
    """One 0/1 column per threshold, 1 at or above it."""
    return [(F.col(column) >= F.lit(t)).cast("int").alias(n) for t, n in zip(thresholds, names)]


def score_band(column: str, low: float = 44, high: float = 61, name: str = "fwb_cat") -> Column:
    """``Low`` below ``low``, ``Medium`` from ``low`` through ``high``, else ``High``."""
    c = F.col(column)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c < F.lit(low), "Low").when(c <= F.lit(high), "Medium").otherwise("High").alias(name)
    )
