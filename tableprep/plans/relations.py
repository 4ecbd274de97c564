"""How the survey's variables and waves relate: redundant answers, and movement between waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.config import DEFAULT_CONFIG, BuildConfig
from tableprep.functions.missing import MissingCodes, is_numeric
from tableprep.operators.correlation import pairwise_correlations
from tableprep.operators.derive import score_band
from tableprep.operators.panel import latest_per_period, steps
from tableprep.operators.rows import drop_missing_outcome
from tableprep.plans.clean import kept_rows
from tableprep.plans.quality import quality_from_tables
from tableprep.session import spread
from tableprep.sources import tables


def redundancy_check(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The correlation of every pair of retained numeric variables, over the rows that hold both.

    It shows which answers nearly repeat each other and which go with well-being.
    ``same_group`` tells whether both variables belong to one family.
    """
    qb = quality_from_tables(spark, root, config)
    _, rows = kept_rows(qb)
    numeric = [c for c in qb.retained if is_numeric(rows.schema[c].dataType)]

    def family(side: str) -> DataFrame:
        return qb.decisions.selectExpr(f"variable as variable_{side}", f"`group` as group_{side}")

    pairs = pairwise_correlations(spread(rows.select(numeric)), numeric)
    return pairs.join(family("a"), "variable_a").join(family("b"), "variable_b").selectExpr(
        "variable_a", "variable_b", "group_a = group_b as same_group", "n", "correlation",
    )


def wellbeing_transitions(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many panel members move between well-being bands from one answered wave to the next, and how far.

    A member's last submission of a wave counts, if its score is present. ``share``
    is taken over the moves that start in the same band between the same waves.
    """
    scored = drop_missing_outcome(tables.responses(spark, root), config.outcome, MissingCodes())
    answers = latest_per_period(scored, "respondent_id", "wave", ["submitted_at", config.key], [config.outcome])
    banded = answers.select("respondent_id", "wave", config.outcome, score_band(config.outcome, config.band_low, config.band_high, "band"))
    moved = steps(banded, "respondent_id", "wave", [config.outcome, "band"])
    change = F.col(f"to_{config.outcome}").cast("double") - F.col(f"from_{config.outcome}")
    cells = moved.groupBy("from_wave", "to_wave", "from_band", "to_band").agg(F.count("*").alias("moves"), F.avg(change).alias("mean_change"))
    started = F.sum("moves").over(Window.partitionBy("from_wave", "to_wave", "from_band"))
    return cells.select("from_wave", "to_wave", "from_band", "to_band", "moves", (F.col("moves") / started).alias("share"), "mean_change")
