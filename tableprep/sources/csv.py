"""CSV input with missing-value tokens and numeric type inference.

Spark's own inference types a column holding ``NA`` as text and turns date
strings into dates. Survey exports instead mark gaps with tokens such as
``NA`` or ``N/A`` and keep dates as text. Without a schema this reader reads
every column as text, turns the tokens into null, and types each column in
one aggregate pass: a column whose non-null values are all whole numbers
becomes BIGINT, else DOUBLE when they all cast to DOUBLE (an all-missing
column too), else it stays text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableprep.functions import sqltext as sq

# Cell texts read as missing, following the usual data-frame reader defaults.
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Read a CSV with a header; with ``schema`` as declared, else inferred as above."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    raw = reader.option("inferSchema", False).csv(path)
    tokens = ", ".join(sq.text(t) for t in missing_tokens)
    cleaned = sq.select(raw, [
        f"CASE WHEN {sq.ident(c)} IN ({tokens}) THEN NULL ELSE {sq.ident(c)} END AS {sq.ident(c)}"
        for c in raw.columns
    ])
    if not raw.columns:
        return cleaned
    checks = []
    for i, c in enumerate(raw.columns):
        col = sq.ident(c)
        checks.append(
            f"(count({col}) > 0 AND coalesce(bool_and(({col} RLIKE '^\\\\s*[-+]?[0-9]+\\\\s*$' AND try_cast({col} AS BIGINT) IS NOT NULL) OR {col} IS NULL), true)) AS i{i}"
        )
        checks.append(f"coalesce(bool_and(try_cast({col} AS DOUBLE) IS NOT NULL OR {col} IS NULL), true) AS d{i}")
    flags = sq.aggregate(cleaned, checks).first()
    out = []
    for i, c in enumerate(raw.columns):
        col = sq.ident(c)
        if flags[f"i{i}"]:
            out.append(f"CAST({col} AS BIGINT) AS {col}")
        elif flags[f"d{i}"]:
            out.append(f"CAST({col} AS DOUBLE) AS {col}")
        else:
            out.append(col)
    return sq.select(cleaned, out)
