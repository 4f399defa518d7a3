"""Model specifications: the target, features and hyperparameter candidates of each model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from matchcast.schemas import (
    HALFTIME_DIFFERENCES,
    PLAYER_SOG,
    TEAM_OUTCOME,
    TEAM_SOG,
    home_away_columns,
)

RELEASE_VERSION = "1.0.0"

BOOSTED = "boosted"
POISSON = "poisson"
MAX_BINS = 256


@dataclass(frozen=True)
class Candidate:
    """One hyperparameter configuration. ``number`` is its 1-based index in its family's grid.

    A feature with up to ``max_bins`` distinct values can be split between any two of them; other
    features are split at ``max_bins`` quantiles. With ``overlap``, tree growth is pipelined: every
    pass over the examples starts a new tree while earlier trees are still growing their lowest
    levels. Without it, trees are grown sequentially, which takes ``depth`` times as many passes.
    """

    family: str
    number: int
    learning_rate: float | None = None
    depth: int | None = None
    trees: int | None = None
    max_bins: int = MAX_BINS
    overlap: bool = True


@dataclass(frozen=True)
class QualityGate:
    """Thresholds that a model's mean cross-validation scores should meet."""

    min_r2: float
    max_mae: float


@dataclass(frozen=True)
class ModelSpec:
    """A model definition. Its inputs are ``features`` plus one indicator per competition type."""

    name: str
    granularity: str
    target: str
    features: tuple[str, ...]
    metric: str
    candidates: tuple[Candidate, ...]
    gate: QualityGate | None = None
    optional: bool = False

    @property
    def is_classifier(self) -> bool:
        return self.metric == "accuracy"

    def without_tuning(self) -> ModelSpec:
        """Return a copy with only the first candidate in the grid."""
        return replace(self, candidates=self.candidates[:1])

    def with_growth(self, max_bins: int = MAX_BINS, overlap: bool = True) -> ModelSpec:
        """Return a copy with these tree growth settings on every candidate; see ``Candidate``."""
        updated_candidates = (
            replace(candidate, max_bins=max_bins, overlap=overlap)
            for candidate in self.candidates
        )
        return replace(self, candidates=tuple(updated_candidates))


def build_boosting_grid(
    learning_rates: Sequence[float], depths: Sequence[int], tree_counts: Sequence[int]
) -> tuple[Candidate, ...]:
    """Return a candidate for every combination of the given hyperparameters."""
    combinations = enumerate(product(learning_rates, depths, tree_counts), start=1)
    return tuple(Candidate(BOOSTED, number, *params) for number, params in combinations)


# Hyperparameter grids: learning rates, tree depths and tree counts.
CLASSIFIER_GRID = build_boosting_grid([0.05], [3, 5], [100, 200])
REGRESSOR_GRID = build_boosting_grid([0.05, 0.1], [3, 5], [100, 200])
COUNT_CANDIDATES = (*REGRESSOR_GRID, Candidate(POISSON, 1))

# Baseline scores from the first exploratory player model.
PLAYER_GATE = QualityGate(min_r2=0.26, max_mae=0.24)

# The numeric features of the models, in training order.
SHOT_FEATURES = home_away_columns("ht_shots", "ht_sog", "ht_goals")
CORNER_FEATURES = home_away_columns("ht_shots", "ht_fouls", "ht_corners")
CARD_FEATURES = home_away_columns("ht_fouls", "ht_yellow_cards")
PLAYER_FEATURES = ("ht_passes", "ht_touches", "ht_dribbles", "player_id_x_world_cup")

MATCH_OUTCOME = ModelSpec(
    "match_outcome",
    TEAM_OUTCOME,
    "outcome",
    HALFTIME_DIFFERENCES,
    "accuracy",
    CLASSIFIER_GRID,
)
TOTAL_GOALS = ModelSpec(
    "total_goals", TEAM_SOG, "total_goals", SHOT_FEATURES, "mae", REGRESSOR_GRID
)
GOALS_DISTRIBUTION = replace(
    TOTAL_GOALS, name="goals_distribution", target="goals_home_frac", optional=True
)
CORNERS = ModelSpec(
    "corners", TEAM_OUTCOME, "total_corners", CORNER_FEATURES, "mae", COUNT_CANDIDATES
)
YELLOW_CARDS = ModelSpec(
    "yellow_cards",
    TEAM_OUTCOME,
    "total_yellow_cards",
    CARD_FEATURES,
    "mae",
    COUNT_CANDIDATES,
)
RED_CARDS = replace(YELLOW_CARDS, name="red_cards", target="total_red_cards")
PLAYER_SHOTS = ModelSpec(
    "player_sog",
    PLAYER_SOG,
    "total_sog",
    PLAYER_FEATURES,
    "r2",
    REGRESSOR_GRID,
    gate=PLAYER_GATE,
)

MODEL_SPECS = {
    spec.name: spec
    for spec in (
        MATCH_OUTCOME,
        TOTAL_GOALS,
        GOALS_DISTRIBUTION,
        CORNERS,
        YELLOW_CARDS,
        RED_CARDS,
        PLAYER_SHOTS,
    )
}
COUNT_MODELS = (CORNERS, YELLOW_CARDS, RED_CARDS)


def get_specs_for_granularity(granularity: str) -> list[ModelSpec]:
    """Return the specs of the models trained on the feature table with this granularity."""
    return [spec for spec in MODEL_SPECS.values() if spec.granularity == granularity]
