"""Feature lists for the models and the segmentation, from the catalog and decisions.

A feature set is an ordered, distinct list of retained columns. The catalog
and the decision table have one row per requested variable, so they are small
and bounded by the width of the table; they are read once on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tableprep.config import BuildConfig

FEATURE_SET_SCHEMA = "feature_set string, position int, feature string"


def ordered_distinct(names: Sequence[str]) -> list[str]:
    seen: set[str] = set()
    out = []
    for n in names:
        if n not in seen:
            seen.add(n)
            out.append(n)
    return out


def feature_sets(reconciled: DataFrame, retained: Sequence[str], config: BuildConfig) -> dict[str, list[str]]:
    """``baseline``, ``set_a``, ``set_b`` and ``cluster``, each limited to retained columns."""
    keep = set(retained)
    members = {r["variable"]: r["family"] for r in reconciled.filter("present").collect()}
    ordered = [r["variable"] for r in reconciled.filter("present").orderBy("position").select("variable").collect()]
    def in_families(fams: Sequence[str]) -> list[str]:
        wanted = set(fams)
        return [v for v in ordered if members.get(v) in wanted]

    baseline = list(config.baseline_features)
    set_a = baseline + list(config.set_a_extra)
    set_b = set_a + in_families(config.set_b_families)
    cluster = in_families(config.cluster_families)
    sets = {"baseline": baseline, "set_a": set_a, "set_b": set_b, "cluster": cluster}
    return {name: [c for c in ordered_distinct(cols) if c in keep] for name, cols in sets.items()}


def feature_table(spark: SparkSession, sets: dict[str, list[str]]) -> DataFrame:
    """One row per set and feature, with its position from 1 within the set."""
    rows = [(name, i + 1, f) for name, cols in sets.items() for i, f in enumerate(cols)]
    return spark.createDataFrame(rows, FEATURE_SET_SCHEMA)
