"""Variable catalog: which requested variables exist, where, and how they rank.

The catalog is an ordered list of ``(position, variable, family)`` rows. A name
may be listed more than once; it keeps its first position and the family of
its last listing. All name comparisons are exact (case and spaces count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.functions import sqltext as sq
from tableprep.session import broadcast_if_small
from tableprep.config import DEFAULT_PRIORITY, DEFAULT_RESEARCH_QUESTIONS

CRITERION_RELEVANCE = "Yes"
CRITERION_PENDING = "pending quality check"
CRITERION_NON_REDUNDANCY = "checked by variable-family design"


def reconcile_schema(catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct catalog name: first position, last family, presence.

    ``columns`` are the column names of the table being cleaned; only the names
    matter, never its rows.
    """
    present = sq.name_in("variable", list(columns))
    return (
        catalog.groupBy("variable")
        .agg(
            F.min("position").cast("int").alias("position"),
            F.max_by("family", "position").alias("family"),
        )
        .select("variable", "position", "family", present.alias("present"))
    )


def present_variables(reconciled: DataFrame) -> list[str]:
    """Names of the present catalog variables in catalog order.

    The reconciled catalog has one row per requested variable, so it is
    bounded by the width of the table and safe to collect.
    """
    rows = reconciled.filter("present").orderBy("position").select("variable").collect()
    return [r[0] for r in rows]


def missing_variables(reconciled: DataFrame) -> list[str]:
    rows = reconciled.filter(~F.col("present")).orderBy("position").select("variable").collect()
    return [r[0] for r in rows]


def tag_variables(
    reconciled: DataFrame,
    policy: DataFrame,
    default_priority: str = DEFAULT_PRIORITY,
    default_questions: str = DEFAULT_RESEARCH_QUESTIONS,
) -> DataFrame:
    """Priority, research questions and fixed selection criteria per present variable."""
    pol = policy.select(
        F.col("family").alias("_pfamily"), "priority", "research_questions",
    )
    return (
        reconciled.filter("present")
        .join(broadcast_if_small(pol), F.col("family") == F.col("_pfamily"), "left")
        .select(
            "variable",
            F.col("family").alias("group"),
            F.lit(CRITERION_RELEVANCE).alias("criterion_theoretical_relevance"),
            F.coalesce("research_questions", F.lit(default_questions)).alias("criterion_direct_link_to_rq"),
            F.lit(CRITERION_PENDING).alias("criterion_data_quality_variation"),
            F.lit(CRITERION_NON_REDUNDANCY).alias("criterion_non_redundancy"),
            F.coalesce("priority", F.lit(default_priority)).alias("priority"),
            "position",
        )
    )


def select_variables(df: DataFrame, variables: Sequence[str], key: str | None = None) -> DataFrame:
    """Project to the key and the given variables, in the given order."""
    cols = ([key] if key else []) + [v for v in variables if v != key]
    return df.select(*cols)


def retain_columns(df: DataFrame, decisions: DataFrame, key: str | None = None) -> DataFrame:
    """Project to the key and the variables decided keep or keep_with_imputation."""
    return select_variables(df, retained_variables(decisions), key)


def retained_variables(decisions: DataFrame) -> list[str]:
    """Retained names in catalog order; the decision table has one row per variable."""
    order = "position" if "position" in decisions.columns else "variable"
    rows = (
        decisions.filter(F.col("decision").isin("keep", "keep_with_imputation"))
        .orderBy(order).select("variable").collect()
    )
    return [r[0] for r in rows]
