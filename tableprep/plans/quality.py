"""File to quality report: which requested variables are fit to analyse, and why."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.config import DEFAULT_CONFIG, BuildConfig
from tableprep.functions import sqltext as sq
from tableprep.functions.missing import MissingCodes, load_missing_codes
from tableprep.operators import catalog as cat
from tableprep.operators import colstats
from tableprep.operators import profile as prof
from tableprep.operators.recode import null_special_codes
from tableprep.operators.rows import missing_fraction_sql
from tableprep.session import spread
from tableprep.sources import tables

COMPLETE = "_complete"


@dataclass
class QualityBuild:
    """The recoded table and the per-variable decisions of one build.

    ``counts`` holds how often each value occurs, apart for the rows (``COMPLETE``) that
    have an outcome and enough answers to ``core``, the present core columns.
    """

    raw: DataFrame
    codes: MissingCodes
    reconciled: DataFrame
    variables: list[str]
    absent: list[str]
    tags: DataFrame
    work: DataFrame
    decisions: DataFrame
    retained: list[str]
    config: BuildConfig
    core: list[str]
    counts: DataFrame | None

    @property
    def quality(self) -> DataFrame:
        return prof.quality_report(self.decisions)

    @property
    def audit(self) -> DataFrame:
        return prof.selection_audit(self.tags, self.decisions)


def build_quality(
    raw: DataFrame,
    catalog_df: DataFrame,
    policy_df: DataFrame,
    codes: MissingCodes,
    config: BuildConfig = DEFAULT_CONFIG,
) -> QualityBuild:
    """Reconcile the catalog, recode codes to null, profile and decide per variable."""
    reconciled = cat.reconcile_schema(catalog_df, raw.columns).persist()
    variables = cat.present_variables(reconciled)
    absent = cat.missing_variables(reconciled)
    tags = cat.tag_variables(reconciled, policy_df)
    key = config.key if config.key in raw.columns else None
    selected = cat.select_variables(raw, variables, key)
    work = null_special_codes(selected, codes, keep=config.id_columns)
    core = [c for c in config.core_columns if c in variables]
    counts = None
    if config.outcome in variables:
        # The cleaning that follows needs the same counts for complete rows, so one pass takes both.
        complete = f"{missing_fraction_sql(selected, core, codes)} <= {sq.number(config.row_missing_limit)}"
        outcome = sq.missing(config.outcome, selected.schema[config.outcome].dataType, codes.general)
        marked = sq.select(selected, [*map(sq.ident, variables), f"NOT {outcome} AND {complete} AS {COMPLETE}"])
        counts = prof.value_counts(spread(marked), variables, codes, config.id_columns, [COMPLETE]).persist()
        total = counts.groupBy("variable", *prof.VALUE_SLOTS).agg(F.sum("n").alias("n"))
        stats = colstats.stats_of_counts(total, {c: selected.schema[c].dataType for c in variables}, want_centre=False)
    else:
        stats = colstats.column_stats(selected, variables, codes, config.id_columns, want_centre=False)
    profile = colstats.with_pct(stats)
    decisions = prof.column_decisions(
        profile, tags, config.outcome, config.keep_missing_pct, config.impute_missing_pct,
    ).persist()
    retained = cat.retained_variables(decisions)
    return QualityBuild(raw, codes, reconciled, variables, absent, tags, work, decisions, retained, config, core, counts)


def quality_from_tables(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> QualityBuild:
    """Run the quality stage over the delivery tables under ``root``."""
    codes = load_missing_codes(tables.missing_codes_table(spark, root))
    return build_quality(
        tables.responses(spark, root), tables.variable_catalog(spark, root),
        tables.family_policy(spark, root), codes, config,
    )


def _responses_and_codes(spark: SparkSession, root: str) -> tuple[DataFrame, MissingCodes]:
    return tables.responses(spark, root), load_missing_codes(tables.missing_codes_table(spark, root))


def quality_report_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Profile, family, decision and reason of every present requested variable."""
    return quality_from_tables(spark, root, config).quality


def selection_audit_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Audit record of criteria per present requested variable."""
    return quality_from_tables(spark, root, config).audit


def reconcile_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requested variables with first position, last family and presence."""
    cols = spark.read.parquet(tables.table_path(root, "responses")).columns
    return cat.reconcile_schema(tables.variable_catalog(spark, root), cols)


def tag_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Priority, research questions and fixed criteria of each present variable."""
    tags = cat.tag_variables(reconcile_catalog(spark, root), tables.family_policy(spark, root))
    return tags.drop("position")


def select_catalog_variables(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The response table projected to its key and the present variables, in catalog order."""
    df = tables.responses(spark, root)
    variables = cat.present_variables(cat.reconcile_schema(tables.variable_catalog(spark, root), df.columns))
    return cat.select_variables(df, variables, config.key)


def retain_decided_columns(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The recoded response table projected to the key and the retained variables."""
    qb = quality_from_tables(spark, root, config)
    return cat.select_variables(qb.work, qb.retained, config.key)


def response_column_profile(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Missing cells, percent and distinct values of every response column but the key."""
    df, codes = _responses_and_codes(spark, root)
    cols = [c for c in df.columns if c != config.key]
    stats = colstats.with_pct(colstats.column_stats(df, cols, codes, config.id_columns, want_centre=False))
    return stats.select("variable", "missing_n", "missing_pct", "n_unique")


def missing_code_census(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cells per numeric column and kind of missing value (null, NaN, each code)."""
    from tableprep.operators.recode import missing_code_breakdown

    skip = [c for c in config.id_columns if c != "submitted_at"]
    df, codes = _responses_and_codes(spark, root)
    return missing_code_breakdown(df, codes, exclude=skip)


def requested_present(spark: SparkSession, root: str, df: DataFrame) -> list[str]:
    return cat.present_variables(cat.reconcile_schema(tables.variable_catalog(spark, root), df.columns))


def quality_by(spark: SparkSession, root: str, group_col: str) -> DataFrame:
    """Missing counts and shares of every present requested variable per group value."""
    df, codes = _responses_and_codes(spark, root)
    return prof.missing_by_group(df, requested_present(spark, root, df), codes, group_col)


def quality_by_collector(spark: SparkSession, root: str) -> DataFrame:
    return quality_by(spark, root, "collector_id")


def quality_by_wave(spark: SparkSession, root: str) -> DataFrame:
    return quality_by(spark, root, "wave")


def approx_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact missing counts and approximate distinct counts of the present variables."""
    df, codes = _responses_and_codes(spark, root)
    return prof.approx_column_profile(df, requested_present(spark, root, df), codes)
