"""Score a new wave with a model of the earlier ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.config import DEFAULT_CONFIG, BuildConfig
from tableprep.functions.missing import MissingCodes, load_missing_codes
from tableprep.operators import scorer
from tableprep.plans import models as pm
from tableprep.plans.clean import build_clean
from tableprep.plans.quality import build_quality
from tableprep.sources import tables
from tableprep.streaming.upsert import stream_location

FEATURE_SET = "set_b"


def train_scorer(
    responses: DataFrame, catalog: DataFrame, policy: DataFrame, codes: MissingCodes, path: str, config: BuildConfig = DEFAULT_CONFIG,
) -> bool:
    """Clean ``responses``, fit the classifier of the first outcome flag on them and save it below ``path``.

    Returns False, and writes nothing, when the responses do not allow a fit: too
    few features, or one class only.
    """
    cb = build_clean(build_quality(responses, catalog, policy, codes, config), fill_all=True)
    inputs = pm.model_inputs(cb)
    target = config.targets[0]
    if (target, FEATURE_SET, pm.OK) not in [(t, s, status) for t, s, _, _, status in pm.preconditions(inputs)]:
        return False
    fills = {f.variable: f for f in cb.fills if f.fill_number is not None or f.fill_text is not None}
    features = [fills[c] for c in inputs.sets[FEATURE_SET] if c in fills]
    model = scorer.fit_scorer(inputs.table, responses, features, codes, target, config)
    scorer.save_scorer(responses.sparkSession, model, features, path)
    return True


def score_new_wave(spark: SparkSession, root: str, config: BuildConfig = DEFAULT_CONFIG) -> DataFrame:
    """How likely each response of the newest wave is to reach the first well-being threshold.

    The model is trained on the earlier waves alone and saved; the scores come from
    the saved files. Responses without an outcome or with many gaps are scored too.
    No earlier wave, or none that allows a fit: no rows.
    """
    raw = tables.responses(spark, root)
    newest = raw.agg(F.max("wave")).first()[0]
    path = f"{stream_location(spark, 'wave_scorer', root)}/model-{uuid.uuid4().hex[:12]}"
    earlier = raw.where(F.col("wave") < newest)
    codes = load_missing_codes(tables.missing_codes_table(spark, root))
    catalog, policy = tables.variable_catalog(spark, root), tables.family_policy(spark, root)
    if newest is None or earlier.isEmpty() or not train_scorer(earlier, catalog, policy, codes, path, config):
        return spark.createDataFrame([], f"{config.key} bigint, probability double, predicted int")
    answers = raw.where(F.col("wave") == newest).dropDuplicates([config.key])
    return scorer.scored(scorer.load_scorer(path), answers, config.key, config.probability_cut)
