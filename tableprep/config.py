"""Settings of one cleaning build.

Every operator takes its column roles and limits as arguments; this module
holds the defaults for the household financial well-being survey, gathered in
one frozen object so a build can be re-run with other names or limits.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Numeric answers that mean "missing" when no code table is given.
DEFAULT_MISSING_CODES: tuple[int, ...] = (-5, -4, -3, -2, -1, 98, 99)

# Core answers that decide whether a response is too sparse to keep.
DEFAULT_CORE_COLUMNS: tuple[str, ...] = (
    "save_habit", "scf_horizon", "act1_1", "act1_2", "fingoals", "goalconf",
    "distress", "absorbshock", "volatility", "endsmeet",
    "agecat", "ppincimp", "ppeduc", "employ", "lmscore", "khscore", "fsscore",
)

# Material-hardship items summed into the hardship index.
DEFAULT_HARDSHIP_ITEMS: tuple[str, ...] = (
    "mathardship_1", "mathardship_2", "mathardship_3",
    "mathardship_4", "mathardship_5", "mathardship_6",
)

# Model feature sets: the baseline, and set A which extends it.
DEFAULT_BASELINE_FEATURES: tuple[str, ...] = ("agecat", "ppincimp", "ppeduc")
DEFAULT_SET_A_EXTRA: tuple[str, ...] = ("employ", "lmscore", "khscore", "fsscore")

# Families whose variables join set B, and those that feed the clustering.
DEFAULT_SET_B_FAMILIES: tuple[str, ...] = (
    "behavioral", "stress_hardship", "major_life_events",
    "family_social_background", "psychological_values",
)
DEFAULT_CLUSTER_FAMILIES: tuple[str, ...] = (
    "behavioral", "stress_hardship", "major_life_events", "psychological_values",
)

# Columns that identify a response or time it; they are never recoded.
DEFAULT_ID_COLUMNS: tuple[str, ...] = (
    "response_id", "respondent_id", "collector_id", "wave", "submitted_at",
)

# Priority and research questions of a family without a policy row.
DEFAULT_PRIORITY = "medium"
DEFAULT_RESEARCH_QUESTIONS = "RQ1,RQ3,RQ4"
HIGH_PRIORITIES: tuple[str, ...] = ("critical", "high")


@dataclass(frozen=True)
class BuildConfig:
    """Column roles, limits and model settings of one build."""

    key: str = "response_id"
    outcome: str = "fwb_score"
    weight: str = "finalwt"
    id_columns: tuple[str, ...] = DEFAULT_ID_COLUMNS
    missing_codes: tuple[int, ...] = DEFAULT_MISSING_CODES
    keep_missing_pct: float = 15.0
    impute_missing_pct: float = 40.0
    row_missing_limit: float = 0.30
    core_columns: tuple[str, ...] = DEFAULT_CORE_COLUMNS
    hardship_items: tuple[str, ...] = DEFAULT_HARDSHIP_ITEMS
    flag_thresholds: tuple[int, ...] = (54, 56)
    band_low: float = 44.0
    band_high: float = 61.0
    baseline_features: tuple[str, ...] = DEFAULT_BASELINE_FEATURES
    set_a_extra: tuple[str, ...] = DEFAULT_SET_A_EXTRA
    set_b_families: tuple[str, ...] = DEFAULT_SET_B_FAMILIES
    cluster_families: tuple[str, ...] = DEFAULT_CLUSTER_FAMILIES
    probability_cut: float = 0.5
    test_share: float = 0.25
    seed: int = 42
    min_model_features: int = 2
    min_cluster_features: int = 3
    cluster_ks: tuple[int, ...] = (3, 4, 5, 6)
    kmeans_restarts: int = 20
    kmeans_max_iter: int = 300
    silhouette_sample: int = 3000
    logistic_max_iter: int = 3000
    forest_trees: int = 350
    grove_trees: int = 50  # trees of a forest that are fit together
    forest_min_leaf: int = 2
    forest_max_depth: int = 30  # the deepest trees that MLlib grows
    tree_memory_mb: int = 512
    tree_bins: int = 128
    parallel_fits: int = 12
    boost_rounds: int = 300
    boost_depth: int = 4
    boost_rate: float = 0.05
    boost_subsample: float = 0.85
    boost_colsample: float = 0.85
    models: tuple[str, ...] = ("logistic_regression", "random_forest", "gradient_boosting")
    extra: dict = field(default_factory=dict)

    def flag_name(self, threshold: int) -> str:
        return f"fwb_high_{threshold}"

    @property
    def targets(self) -> tuple[str, ...]:
        return tuple(self.flag_name(t) for t in self.flag_thresholds)


DEFAULT_CONFIG = BuildConfig()
