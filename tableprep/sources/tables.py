"""Readers for the survey delivery tables.

Every table of a delivery is one Parquet dataset under a common root folder,
``<root>/<name>.parquet``. Readers return lazy DataFrames so that Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivery table by name."""
    return spark.read.parquet(table_path(root, name))


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def variable_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "variable_catalog")


def family_policy(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "family_policy")


def missing_codes_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "missing_codes")
