"""Whole cleaning and modelling chains on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from tableprep.config import BuildConfig
from tableprep.functions.missing import load_missing_codes
from tableprep.operators import derive, impute
from tableprep.operators import profile as prof
from tableprep.plans import clean
from tableprep.plans.quality import build_quality
from tableprep.sources import tables

SMALL_MODELS = BuildConfig(forest_trees=10, boost_rounds=10, kmeans_restarts=3, cluster_ks=(3, 4))


@pytest.fixture(scope="module")
def cleaned(spark, odd):
    return clean.clean_from_tables(spark, odd)


def test_row_log_balances_and_matches_the_table(cleaned):
    log = {r["step"]: r for r in cleaned.row_filter_log().collect()}
    start = log["start_rows"]["rows"]
    removed = log["drop_missing_outcome"]["rows_removed"] + log["drop_row_missing_core_gt_30pct"]["rows_removed"]
    assert start - removed == log["final_rows"]["rows"] == cleaned.table.count()


def test_imputation_fills_every_gap_and_keeps_observed_values(cleaned):
    filled = [f.variable for f in cleaned.fills if f.fill_number is not None or f.fill_text is not None]
    gaps = cleaned.table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in filled]).first()
    assert all(gaps[c] == 0 for c in filled)
    key = cleaned.config.key
    before = cleaned.filtered.select(key, F.col("distress").alias("b")).filter(F.col("b").isNotNull())
    after = cleaned.table.select(key, F.col("distress").alias("a"))
    changed = before.join(after, key).filter(F.col("a") != F.col("b")).count()
    assert changed == 0


def test_derived_columns_follow_the_outcome(cleaned):
    t = cleaned.table
    wrong = t.filter(
        ((F.col("fwb_score") >= 54).cast("int") != F.col("fwb_high_54"))
        | ((F.col("fwb_score") >= 56).cast("int") != F.col("fwb_high_56"))
        | (F.col("fwb_high_56") > F.col("fwb_high_54"))
        | F.col("fwb_cat").isNull()
    ).count()
    assert wrong == 0


def test_one_pass_counts_the_answers_of_all_and_of_complete_rows(spark, small, monkeypatch):
    passes = []
    count = prof.value_counts
    monkeypatch.setattr(prof, "value_counts", lambda *args, **kwargs: passes.append(1) or count(*args, **kwargs))
    cb = clean.clean_from_tables(spark, small)
    assert len(passes) == 1
    columns = [c for c in cb.retained if c != cb.config.outcome]
    assert cb.fills == impute.plan_fills(cb.filtered, columns, cb.quality.codes)
    assert cb.item_rules == derive.item_domains(impute.apply_fills(cb.filtered, cb.fills), list(cb.item_rules))


def test_dropping_a_core_column_changes_which_rows_are_complete(spark, small):
    raw = tables.responses(spark, small).withColumn("distress", F.lit(None).cast("int"))
    codes = load_missing_codes(tables.missing_codes_table(spark, small))
    cb = clean.build_clean(build_quality(raw, tables.variable_catalog(spark, small), tables.family_policy(spark, small), codes))
    assert "distress" in cb.quality.core and "distress" not in cb.core
    columns = [c for c in cb.retained if c != cb.config.outcome]
    assert cb.fills == impute.plan_fills(cb.filtered, columns, codes)
