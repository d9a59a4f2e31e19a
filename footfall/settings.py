"""Tunable pipeline parameters and their defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Hyperparameter grids for random search. A depth of None means unlimited.
FOREST_GRID = {
    "trees": (100, 200, 300),
    "max_depth": (6, 8, 10, None),
    "min_split": (2, 5, 10),
    "max_features": ("sqrt", "log2"),
}
BOOSTING_GRID = {
    "rounds": (100, 200, 300),
    "max_depth": (4, 5, 6, 7),
    "learning_rate": (0.05, 0.1, 0.15, 0.2),
    "row_share": (0.7, 0.8, 0.9),
    "column_share": (0.7, 0.8, 0.9),
    "l1": (0.0, 0.1, 0.5),
    "l2": (1.0, 1.5, 2.0),
}


@dataclass(frozen=True)
class Settings:
    """Parameters of the jobs in `footfall.plans`. Operators take the ones they need as arguments."""

    seed: int = 42

    # Cleaning and features
    bot_threshold: int = 200
    session_gap_seconds: int = 1800
    excluded_features: Sequence[str] = ("total_trans", "c2p", "trans_rate")

    # Diagnostics and dimensionality reduction
    high_correlation: float = 0.85
    high_vif: float = 10.0
    variance_threshold: float = 0.90

    # Segmentation
    cluster_counts: Sequence[int] = (2, 3, 4, 5, 6, 7, 8)
    scan_restarts: int = 5
    final_restarts: int = 10
    silhouette_probes: int = 10_000

    # Training sets
    negatives_kept: int = 150_000
    test_share: float = 0.20
    smote_neighbours: int = 5
    neighbour_reach: float = 1.0

    # Tuning and evaluation
    search_draws: int = 20
    search_folds: int = 3
    forest_grid: Mapping[str, Sequence] = field(default_factory=FOREST_GRID.copy)
    boosting_grid: Mapping[str, Sequence] = field(default_factory=BOOSTING_GRID.copy)
    stacking_folds: int = 3
    cv_folds: int = 5
    curve_steps: int = 8
    curve_folds: int = 3
    sweep_steps: int = 200
    sweep_beta: float = 2.0
    calibration_bins: int = 10


DEFAULTS = Settings()
