"""Well-being summaries over the response table: means, shares, moments, ANOVA.

Each function takes ``(spark, root)``, reads the delivery tables under
``root`` and returns a lazy DataFrame. Rows count as they were delivered,
exact repeats included, unless a summary says it counts distinct responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprep.config import DEFAULT_CONFIG, BuildConfig
from tableprep.functions.missing import MissingCodes, load_missing_codes
from tableprep.functions.text import normalise_label
from tableprep.operators import stats
from tableprep.operators.derive import score_band
from tableprep.operators.rows import drop_missing_outcome
from tableprep.sources import tables

SUMMARY_COLUMNS = (
    "unweighted_mean_fwb_score", "weighted_mean_fwb_score",
    "unweighted_high54_rate", "weighted_high54_rate",
    "unweighted_high56_rate", "weighted_high56_rate",
)


def _codes(spark: SparkSession, root: str) -> MissingCodes:
    return load_missing_codes(tables.missing_codes_table(spark, root))


def scored_responses(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULT_CONFIG) -> tuple[DataFrame, MissingCodes]:
    """Responses whose outcome is present, with the codes used to decide it."""
    codes = _codes(spark, root)
    return drop_missing_outcome(tables.responses(spark, root), cfg.outcome, codes), codes


def weighted_summary(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Plain and survey-weighted mean score and shares at or above each threshold."""
    df, codes = scored_responses(spark, root, cfg)
    out = stats.weighted_summary(df, cfg.outcome, cfg.flag_thresholds, cfg.weight, codes)
    return out.select(*SUMMARY_COLUMNS)


def weighted_summary_by_wave(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The weighted summary per fielding wave, with the wave's row count."""
    df, codes = scored_responses(spark, root, cfg)
    out = stats.weighted_summary(df, cfg.outcome, cfg.flag_thresholds, cfg.weight, codes, by=["wave"])
    return out.select("wave", "n", *SUMMARY_COLUMNS)


def group_stats_by_wave(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count, mean and sample deviation of the score per fielding wave."""
    df, _ = scored_responses(spark, root, cfg)
    return stats.group_stats(df, "wave", cfg.outcome)


def anova_by_collector(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """One-way ANOVA of the score across field teams."""
    df, _ = scored_responses(spark, root, cfg)
    return stats.anova_oneway(df, "collector_id", cfg.outcome)


def distinct_responses(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per response; copies are identical, so any copy stands for it.

    ``any_value`` keeps the aggregation partial, so copies collapse map-side
    before the shuffle.
    """
    return df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in columns if c != key])


def band_shares_by_region(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted share of each score band within each region, spellings unified."""
    codes = _codes(spark, root)
    raw = tables.responses(spark, root).select(cfg.key, cfg.outcome, cfg.weight, "region")
    uniq = distinct_responses(raw, cfg.key, [cfg.outcome, cfg.weight, "region"])
    scored = drop_missing_outcome(uniq, cfg.outcome, codes)
    w = stats.weight_or_one(scored, cfg.weight, codes)
    banded = scored.select(
        normalise_label(F.col("region")).alias("region"),
        score_band(cfg.outcome, cfg.band_low, cfg.band_high, "fwb_cat"), w.alias("_w"),
    )
    cells = banded.groupBy("region", "fwb_cat").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"), F.sum("_w").alias("weight_sum"),
    )
    total = F.sum("weight_sum").over(Window.partitionBy("region"))
    return cells.select(
        "region", "fwb_cat", "responses", "weight_sum", F.try_divide(F.col("weight_sum"), total).alias("share"),
    )
