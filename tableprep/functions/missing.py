"""Column expressions that decide what counts as a missing answer.

A numeric answer is missing when it is null, NaN or one of the missing codes;
a text answer only when it is null. The expressions are plain Catalyst
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType,
    LongType, NumericType, ShortType,
)

from tableprep.config import DEFAULT_MISSING_CODES

INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)
FRACTIONAL_TYPES = (FloatType, DoubleType)


@dataclass(frozen=True)
class MissingCodes:
    """Codes that mean "missing": some for every numeric column, some per column."""

    general: tuple[float, ...] = tuple(float(c) for c in DEFAULT_MISSING_CODES)
    per_column: Mapping[str, tuple[float, ...]] = field(default_factory=dict)

    def for_column(self, name: str, include_named: bool = False) -> tuple[float, ...]:
        codes = list(self.general)
        if include_named:
            codes += [c for c in self.per_column.get(name, ()) if c not in codes]
        return tuple(codes)


def load_missing_codes(codes_df: DataFrame) -> MissingCodes:
    """Read a small code table ``(code, meaning, applies_to)`` into a MissingCodes.

    The table is a fixed reference list of a handful of rows, so it is
    collected to the driver once and used as literals in every expression.
    """
    rows = codes_df.select("code", "applies_to").distinct().collect()
    general = sorted({float(r["code"]) for r in rows if r["code"] is not None and r["applies_to"] is None})
    per: dict[str, set[float]] = {}
    for r in rows:
        if r["code"] is not None and r["applies_to"] is not None:
            per.setdefault(r["applies_to"], set()).add(float(r["code"]))
    return MissingCodes(tuple(general), {k: tuple(sorted(v)) for k, v in per.items()})


def is_numeric(dtype: DataType) -> bool:
    return isinstance(dtype, NumericType)


def _code_literals(dtype: DataType, codes: Iterable[float]) -> list:
    if isinstance(dtype, INTEGRAL_TYPES) or isinstance(dtype, DecimalType):
        return [int(c) for c in codes if float(c).is_integer()]
    return [float(c) for c in codes]


def missing_expr(col: Column, dtype: DataType, codes: Iterable[float]) -> Column:
    """True when the value counts as missing for a column of this type."""
    if not is_numeric(dtype):
        return col.isNull()
    lits = _code_literals(dtype, codes)
    cond = col.isNull()
    if isinstance(dtype, FRACTIONAL_TYPES):
        cond = cond | F.isnan(col)
    if lits:
        cond = cond | col.isin(*lits)
    return cond


def recode_expr(col: Column, dtype: DataType, codes: Iterable[float]) -> Column:
    """The value, or null when it counts as missing; the type is kept."""
    if not is_numeric(dtype):
        return col
    return F.when(~missing_expr(col, dtype, codes), col)
