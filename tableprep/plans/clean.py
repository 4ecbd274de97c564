"""Recoded table to cleaned dataset: retain, filter, impute, derive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableprep.config import DEFAULT_CONFIG, BuildConfig
from tableprep.functions.missing import is_numeric
from tableprep.operators import colstats, derive, impute
from tableprep.operators.recode import null_special_codes
from tableprep.operators.rows import SHARE_COLUMN, row_filter_log, row_missing_fraction
from tableprep.plans.quality import COMPLETE, QualityBuild, quality_from_tables

HARDSHIP_COLUMN = "hardship_total"
BAND_COLUMN = "fwb_cat"
CLUSTER_COLUMN = "behavior_cluster"


@dataclass
class CleanBuild:
    """The cleaned table and everything logged on the way."""

    quality: QualityBuild
    core: list[str]
    filtered: DataFrame
    fills: list[impute.ColumnFill]
    item_rules: dict[str, str]
    table: DataFrame

    @property
    def config(self) -> BuildConfig:
        return self.quality.config

    @property
    def retained(self) -> list[str]:
        return self.quality.retained

    def imputation_log(self) -> DataFrame:
        return impute.imputation_log(self.table.sparkSession, self.fills)

    def row_filter_log(self) -> DataFrame:
        q = self.quality
        retained = q.work.select(*self.key_cols(), *q.retained)
        return row_filter_log(retained, q.config.outcome, self.core, q.config.row_missing_limit)

    def key_cols(self) -> list[str]:
        key = self.quality.config.key
        return [key] if key in self.quality.work.columns else []


def item_rules_after_fill(qb: QualityBuild, filled: DataFrame, items: list[str]) -> dict[str, str]:
    return derive.item_domains(filled, items)


def item_rules(stats: Mapping[str, Row], fills: Sequence[impute.ColumnFill], items: Sequence[str]) -> dict[str, str]:
    """The rule of each numeric item after its gaps are filled, from the statistics of its answers."""
    filled = {f.variable: f.fill_number for f in fills if f.missing_filled_n and f.fill_number is not None}
    return {
        c: derive.rule_from_flags(stats[c]["in_01"] and filled.get(c, 1) in (0, 1), stats[c]["in_12"] and filled.get(c, 1) in (1, 2))
        for c in items
    }


def complete_rows(table: DataFrame, core: list[str], cfg: BuildConfig) -> DataFrame:
    """Rows with an outcome and enough core answers, with the share of those missing."""
    return (
        table.filter(F.col(cfg.outcome).isNotNull())
        .withColumn(SHARE_COLUMN, row_missing_fraction(table, core))
        .filter(F.col(SHARE_COLUMN) <= F.lit(cfg.row_missing_limit))
    )


def kept_rows(qb: QualityBuild) -> tuple[list[str], DataFrame]:
    """The retained core columns, and the retained columns of the rows that pass both filters."""
    cfg = qb.config
    keys = [cfg.key] if cfg.key in qb.work.columns else []
    core = [c for c in cfg.core_columns if c in qb.retained]
    return core, complete_rows(qb.work.select(*keys, *qb.retained), core, cfg)


def build_clean(qb: QualityBuild, fill_all: bool = False) -> CleanBuild:
    """Apply the two row filters, impute and add the derived columns.

    Fill values are unweighted and computed on the rows that pass both filters.
    With ``fill_all``, columns without gaps get one too, for rows still to come.
    """
    cfg = qb.config
    retained = qb.retained
    core, filtered = kept_rows(qb)
    to_fill = [c for c in retained if c not in (cfg.outcome, SHARE_COLUMN)]
    types = {c: filtered.schema[c].dataType for c in to_fill}
    if qb.counts is not None and core == qb.core and not {cfg.outcome, *core, *to_fill} & set(cfg.id_columns):
        found = colstats.stats_of_counts(qb.counts.where(COMPLETE), types)
    else:  # a core column was dropped, so other rows are complete
        found = colstats.column_stats(filtered, to_fill, qb.codes)
    stats = {r["variable"]: r for r in found.collect()}
    fills = impute.choose_fills(stats, types, fill_all)
    filled = impute.apply_fills(filtered, fills)
    items = [c for c in cfg.hardship_items if c in retained]
    rules = item_rules(stats, fills, items) if all(c in types and is_numeric(types[c]) for c in items) else derive.item_domains(filled, items)
    flags = derive.threshold_flags(cfg.outcome, cfg.flag_thresholds, cfg.targets)
    final = filled.select(
        "*", derive.item_total(rules, HARDSHIP_COLUMN), *flags,
        derive.score_band(cfg.outcome, cfg.band_low, cfg.band_high, BAND_COLUMN),
    )
    return CleanBuild(qb, core, filtered, fills, rules, final)


def clean_from_tables(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> CleanBuild:
    return build_clean(quality_from_tables(spark, root, config))


def _codes_and_responses(spark: SparkSession, root: str):
    from tableprep.functions.missing import load_missing_codes
    from tableprep.sources import tables

    return tables.responses(spark, root), load_missing_codes(tables.missing_codes_table(spark, root))


def clean_dataset_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned analysis table, before segment labels are attached."""
    return clean_from_tables(spark, root, config).table


def row_filter_log_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Start rows, the two removals and the rows kept, as four log steps."""
    return clean_from_tables(spark, root, config).row_filter_log()


def imputation_log_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Method, fill value and filled cells per retained column with gaps."""
    return clean_from_tables(spark, root, config).imputation_log()


def imputation_log_by_wave(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fill values computed within each fielding wave beside the pooled ones, to show drift between waves."""
    cb = clean_from_tables(spark, root, config)
    q = cb.quality
    columns = ["wave", *[c for c in cb.retained if c != "wave"]]
    rows = complete_rows(null_special_codes(q.raw.select(columns), q.codes, keep=config.id_columns), cb.core, config)
    return impute.fills_by_group(rows, cb.fills, q.codes, "wave")


def impute_auto_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The filtered table with every gap filled by its column's method."""
    cb = clean_from_tables(spark, root, config)
    return impute.apply_fills(cb.filtered, cb.fills)


def binarize_items_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per hardship item: the rule that turns its filled answers into yes/no, and the yes rows."""
    cb = clean_from_tables(spark, root, config)
    if not cb.item_rules:
        return spark.createDataFrame([], "variable string, rule string, yes_rows bigint")
    items = list(cb.item_rules)
    counts = cb.table.agg(*[
        F.count_if(derive.indicator(F.col(c), r) == 1).alias(f"y{i}") for i, (c, r) in enumerate(cb.item_rules.items())
    ])
    stack = "stack({n}, {items}) as (variable, rule, yes_rows)".format(
        n=len(items),
        items=", ".join(f"'{c}', '{cb.item_rules[c]}', `y{i}`" for i, c in enumerate(items)),
    )
    return counts.selectExpr(stack).select("variable", "rule", F.col("yes_rows").cast("bigint"))


def hardship_total_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """The material-hardship index of every cleaned response."""
    return clean_from_tables(spark, root, config).table.select(config.key, HARDSHIP_COLUMN)


def drop_missing_outcome_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Responses whose outcome is present, with the outcome unchanged."""
    from tableprep.operators.rows import drop_missing_outcome

    df, codes = _codes_and_responses(spark, root)
    return drop_missing_outcome(df, config.outcome, codes).select(config.key, config.outcome)


def row_missing_fraction_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of the core answers missing in each response."""
    df, codes = _codes_and_responses(spark, root)
    return df.select(config.key, row_missing_fraction(df, config.core_columns, codes))


def drop_sparse_rows_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Responses missing at most the row limit of their core answers, with that share."""
    from tableprep.operators.rows import drop_sparse_rows

    df, codes = _codes_and_responses(spark, root)
    kept = drop_sparse_rows(df, config.core_columns, config.row_missing_limit, codes)
    return kept.select(config.key, SHARE_COLUMN)


def threshold_flags_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outcome flags at each threshold for every response with an outcome."""
    from tableprep.operators.rows import drop_missing_outcome

    df, codes = _codes_and_responses(spark, root)
    scored = drop_missing_outcome(df, config.outcome, codes)
    return scored.select(config.key, *derive.threshold_flags(config.outcome, config.flag_thresholds, config.targets))


def score_bands_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Low, Medium or High band of every response with an outcome."""
    from tableprep.operators.rows import drop_missing_outcome

    df, codes = _codes_and_responses(spark, root)
    scored = drop_missing_outcome(df, config.outcome, codes)
    return scored.select(config.key, derive.score_band(config.outcome, config.band_low, config.band_high, BAND_COLUMN))


def _answer_columns(df: DataFrame, config: BuildConfig, numeric_only: bool) -> list[str]:
    from tableprep.functions.missing import is_numeric

    skip = set(config.id_columns)
    return [f.name for f in df.schema.fields
            if f.name not in skip and (is_numeric(f.dataType) or not numeric_only)]


def impute_mode_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mode, its rows and the missing cells of every answer column."""
    df, codes = _codes_and_responses(spark, root)
    out = impute.mode_table(df, _answer_columns(df, config, False), codes)
    types = {f.name: f.dataType for f in df.schema.fields}
    from tableprep.functions.missing import is_numeric

    numeric = [c for c, t in types.items() if is_numeric(t)]
    num = F.col("variable").isin(numeric)
    return out.select(
        "variable", F.when(num, F.col("mode_number")).alias("mode_number"),
        F.when(~num, F.col("mode_text")).alias("mode_text"), "mode_count", "missing_n",
    )


def impute_median_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact median and missing cells of every numeric answer column."""
    df, codes = _codes_and_responses(spark, root)
    return impute.median_table(df, _answer_columns(df, config, True), codes)


def approx_median_job(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and exact missing cells of every numeric answer column."""
    df, codes = _codes_and_responses(spark, root)
    return impute.approx_median_table(df, _answer_columns(df, config, True), codes)
