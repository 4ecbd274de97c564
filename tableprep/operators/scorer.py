"""A classifier that can be saved and later score raw answers.

The saved pipeline does everything from raw answer to probability: it blanks missing
codes, fills gaps with the values found in training, and applies the model. Beside it
lies a table of the features and their fill values, for people to read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.config import BuildConfig
from tableprep.functions import sqltext as sq
from tableprep.functions.missing import MissingCodes
from tableprep.operators import models
from tableprep.operators.impute import ColumnFill, imputation_log
from tableprep.operators.metrics import predict_labels


def fit_scorer(
    train: DataFrame, raw: DataFrame, features: Sequence[ColumnFill], codes: MissingCodes, label: str, config: BuildConfig,
) -> PipelineModel:
    """Fit the penalised logistic regression of ``label`` on all rows of ``train``, a cleaned table.

    ``features`` are the columns to use, each with a fill value. Their types come
    from ``raw``, whose rows the pipeline takes.
    """
    answers = []
    for i, fill in enumerate(features):
        value = sq.number(fill.fill_number) if fill.fill_number is not None else sq.text(fill.fill_text)
        present = sq.recoded(fill.variable, raw.schema[fill.variable].dataType, codes.general)
        answers.append(f"coalesce(CAST({present} AS DOUBLE), CAST({value} AS DOUBLE)) AS _x{i}")
    prepare = SQLTransformer(statement=f"SELECT *, {', '.join(answers)} FROM __THIS__")
    gather = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(features))], outputCol=models.FEATURES)
    rows = train.withColumn(models.LABEL, F.col(label).cast("double"))
    return Pipeline(stages=[prepare, gather, *models.estimators(models.LOGISTIC, config, train.count())]).fit(rows)


def save_scorer(spark: SparkSession, model: PipelineModel, features: Sequence[ColumnFill], path: str) -> None:
    """Write the pipeline and the table of its features below ``path``, a new folder."""
    model.save(f"{path}/pipeline")
    imputation_log(spark, features).select("variable", "method", "fill_number", "fill_text").coalesce(1).write.parquet(f"{path}/features")


def load_scorer(path: str) -> PipelineModel:
    return PipelineModel.load(f"{path}/pipeline")


def scored(model: PipelineModel, rows: DataFrame, key: str, cut: float) -> DataFrame:
    """``key``, the probability of class 1 and the prediction for each of ``rows``, raw answers."""
    chance = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(rows).select(key, chance).select(key, "probability", predict_labels("probability", cut))
