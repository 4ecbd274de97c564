"""Panel members over time: one row per member and period, and the steps from each row to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_period(df: DataFrame, member: str, period: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``values`` of each member's last row in each period, by ``order``.

    A partial aggregate, so a member with very many rows does not gather in one task.
    """
    last = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(member, period).agg(last.alias("_last")).select(member, period, *[f"_last.{v}" for v in values])


def steps(rows: DataFrame, member: str, period: str, values: Sequence[str]) -> DataFrame:
    """From each row of a member to the next by period: ``from_`` and ``to_`` columns of period and values.

    ``rows`` has one row per member and period, so a window holds no more rows than there are periods.
    """
    path = Window.partitionBy(member).orderBy(period)
    columns = [period, *values]
    ahead = rows.withColumn("_next", F.lead(F.struct(*columns)).over(path)).where("_next is not null")
    return ahead.select(member, *[F.col(c).alias(f"from_{c}") for c in columns], *[F.col(f"_next.{c}").alias(f"to_{c}") for c in columns])
