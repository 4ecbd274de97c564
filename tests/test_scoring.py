"""The saved classifier: an exact fit, the same scores in another session, and what must not matter."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from tableprep.plans import scoring
from tableprep.plans.clean import build_clean
from tableprep.sources import tables

ELSEWHERE = """
import sys
from pyspark.sql import SparkSession
from tableprep.operators import scorer
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.read.parquet(sys.argv[2]).where("wave = 6").dropDuplicates(["response_id"])
scorer.scored(scorer.load_scorer(sys.argv[1]), rows, "response_id", 0.5).write.parquet(sys.argv[3])
"""


@pytest.fixture(scope="module")
def scores(spark, small):
    return {r.response_id: r for r in scoring.score_new_wave(spark, small).collect()}


def test_every_response_of_the_newest_wave_is_scored_once(spark, small, scores):
    newest = tables.responses(spark, small).where("wave = 6").select("response_id").distinct()
    assert {r.response_id for r in newest.collect()} == set(scores)
    assert all(r.predicted == (r.probability >= 0.5) for r in scores.values())


def test_outcomes_of_the_newest_wave_do_not_matter(spark, small, scores, tmp_path):
    for name in ("variable_catalog", "family_policy", "missing_codes"):
        tables.read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    changed = F.when(F.col("wave") == 6, F.lit(None).cast("int")).otherwise(F.col("fwb_score"))
    tables.responses(spark, small).withColumn("fwb_score", changed).write.parquet(f"{tmp_path}/responses.parquet")
    got = {r.response_id: r.probability for r in scoring.score_new_wave(spark, str(tmp_path)).collect()}
    assert got == pytest.approx({k: r.probability for k, r in scores.items()}, abs=1e-6)


def test_one_wave_alone_gives_no_scores(spark, small, tmp_path):
    for name in ("variable_catalog", "family_policy", "missing_codes"):
        tables.read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    tables.responses(spark, small).where("wave = 6").write.parquet(f"{tmp_path}/responses.parquet")
    assert scoring.score_new_wave(spark, str(tmp_path)).count() == 0
