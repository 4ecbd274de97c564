"""SQL text for per-column expressions over wide tables.

Cleaning a survey applies the same small expression to dozens of columns.
Written as SQL text, a whole projection or aggregate reaches Catalyst as one
statement, so planning cost does not grow with a client-side expression tree
per column. The resulting plans are the same Catalyst plans the Column API
would build.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, StringType, TimestampNTZType, TimestampType,
)

from tableprep.functions.missing import FRACTIONAL_TYPES, INTEGRAL_TYPES, is_numeric

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
#: Bytecodes up to which the JVM compiles methods well; it never compiles those of more than 8,000.
COMPILED_BYTES = 3000


def ident(name: str) -> str:
    """A quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A quoted string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """A double literal."""
    v = float(value)
    if v != v:
        return "CAST('NaN' AS DOUBLE)"
    if v in (float("inf"), float("-inf")):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return repr(v) + "D"


def codes_for(dtype: DataType, codes: Iterable[float]) -> list[float]:
    """The codes that a column of this type can hold."""
    whole = isinstance(dtype, INTEGRAL_TYPES) or isinstance(dtype, DecimalType)
    return [float(c) for c in codes if not whole or float(c).is_integer()]


def code_list(dtype: DataType, codes: Iterable[float]) -> list[str]:
    """Code literals that a column of this type can hold."""
    whole = isinstance(dtype, INTEGRAL_TYPES) or isinstance(dtype, DecimalType)
    return [str(int(c)) if whole else number(c) for c in codes_for(dtype, codes)]


def missing(name: str, dtype: DataType, codes: Iterable[float]) -> str:
    """True when the value counts as missing: null, NaN or a code for numbers, null for text."""
    c = ident(name)
    parts = [f"{c} IS NULL"]
    if is_numeric(dtype):
        if isinstance(dtype, FRACTIONAL_TYPES):
            parts.append(f"isnan({c})")
        lits = code_list(dtype, codes)
        if lits:
            parts.append(f"{c} IN ({', '.join(lits)})")
    return "(" + " OR ".join(parts) + ")"


def recoded(name: str, dtype: DataType, codes: Iterable[float]) -> str:
    """The value, or null when it counts as missing; the type is kept."""
    if not is_numeric(dtype):
        return ident(name)
    return f"CASE WHEN NOT {missing(name, dtype, codes)} THEN {ident(name)} END"


def value_slot(name: str, dtype: DataType) -> tuple[str, str]:
    """The slot (``lng``, ``num`` or ``txt``) that holds a column's values, and the value as that slot takes it."""
    c = ident(name)
    if isinstance(dtype, INTEGRAL_TYPES):
        return "lng", c
    if isinstance(dtype, BooleanType):
        return "lng", f"CAST({c} AS BIGINT)"
    if is_numeric(dtype):
        return "num", f"CAST({c} AS DOUBLE)"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "lng", f"unix_micros(CAST({c} AS TIMESTAMP))"
    if isinstance(dtype, DateType):
        return "lng", f"unix_date({c})"
    return "txt", c if isinstance(dtype, StringType) else f"CAST({c} AS STRING)"


def value_slots(name: str, dtype: DataType, codes: Iterable[float]) -> tuple[str, str, str]:
    """``(lng, num, txt)`` slot expressions of an observed value; all null when missing."""
    slot, value = value_slot(name, dtype)
    observed = f"CASE WHEN NOT {missing(name, dtype, codes)} THEN {value} END"
    lng, num, txt = (
        f"CAST({observed if s == slot else 'NULL'} AS {t})" for s, t in (("lng", "BIGINT"), ("num", "DOUBLE"), ("txt", "STRING"))
    )
    return lng, num, txt


def name_in(column: str, names: Sequence[str]):
    """A Column that is true when ``column`` is one of ``names``, as one expression."""
    from pyspark.sql import functions as F

    if not names:
        return F.lit(False)
    return F.expr(f"{ident(column)} IN ({', '.join(text(n) for n in names)})")


def query(df: DataFrame, sql: str) -> DataFrame:
    """Run ``sql`` with ``{src}`` standing for ``df``.

    Spark fuses the expressions of a wide table into one method. The JVM interprets
    very large methods, which takes several times as long as compiled ones. So the
    session is told to leave such steps unfused, unless it has a limit of its own.
    """
    spark = df.sparkSession
    if spark.conf.get(METHOD_LIMIT) == "65535":
        spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))
    return spark.sql(sql, src=df)


def select(df: DataFrame, exprs: Sequence[str], where: str | None = None) -> DataFrame:
    """``SELECT exprs FROM df [WHERE where]`` as one statement."""
    sql = "SELECT " + ", ".join(exprs) + " FROM {src}"
    if where:
        sql += " WHERE " + where
    return query(df, sql)


def aggregate(df: DataFrame, aggs: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """``SELECT group, aggs FROM df GROUP BY group`` as one statement."""
    keys = [ident(g) for g in group]
    sql = "SELECT " + ", ".join(keys + list(aggs)) + " FROM {src}"
    if keys:
        sql += " GROUP BY " + ", ".join(keys)
    return query(df, sql)
