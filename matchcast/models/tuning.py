"""Hyperparameter tuning and model selection by cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchcast.models.boosting import SweepResult, Trial, boost
from matchcast.models.ensembles import BoostedTrees
from matchcast.models.examples import NO_FOLD, ExampleTable
from matchcast.models.growth import ErrorSums
from matchcast.models.poisson import PoissonRegression, fit_poisson_folds
from matchcast.models.specs import BOOSTED, Candidate, ModelSpec
from matchcast.operators import evaluation
from matchcast.operators.curves import learning_curves
from matchcast.operators.frames import map_values, create_local_dataframe
from matchcast.session import run_concurrently

Predictor = BoostedTrees | PoissonRegression

_FOLD_SCORES_SCHEMA = (
    "model string, family string, candidate_no int, fold int, row_count bigint, mae double, "
    "r2 double, accuracy double, metric string, score double"
)
_CURVE_SCORES_SCHEMA = (
    "model string, metric string, learning_rate double, depth int, trees int, fold int, "
    "score double"
)


class _Scores(NamedTuple):
    row_count: int
    mae: float
    r2: float | None
    accuracy: float


@dataclass(frozen=True)
class CandidateResult:
    """One candidate's cross-validation scores on the model's tuning metric."""

    candidate: Candidate
    fold_scores: list[float]
    mean_score: float | None
    std_score: float | None

    def to_document(self) -> dict[str, Any]:
        fields = asdict(self)
        return {**fields.pop("candidate"), **fields}


@dataclass(frozen=True)
class TuningResult:
    """The result of one model's hyperparameter search.

    ``per_fold`` holds each candidate's scores per fold. ``refit`` returns the best candidate
    fitted on all folds, and ``curves`` returns the learning curves of the boosted candidates.
    """

    results: list[CandidateResult]
    winner: CandidateResult
    per_fold: DataFrame
    refit: Callable[[], Predictor]
    curves: Callable[[], DataFrame]


def tune(
    tables: Mapping[ModelSpec, ExampleTable], checkpoint_dir: str | None = None
) -> dict[str, TuningResult]:
    """Cross-validate each model's candidates on its table, using the model name as the target.

    The boosted candidates of all models are trained in a single sweep, with the refit on all folds
    treated as one more fold. Extra candidates, extra folds and the refit therefore add no passes
    over the data. A model's Poisson fits share passes in the same way. If only one fold has rows,
    validation is impossible and the first candidate wins. See ``boost`` for ``checkpoint_dir``.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).rows.sparkSession
    trials_by_model = run_concurrently(
        spark, *(partial(_build_trials, *item) for item in tables.items())
    )
    boosted = [
        trial for trial in chain(*trials_by_model) if trial.candidate.family == BOOSTED
    ]
    poisson_groups = (
        [trial for trial in trials if trial.candidate.family != BOOSTED]
        for trials in trials_by_model
    )
    sweep, *poisson_results = run_concurrently(
        spark,
        partial(boost, boosted, checkpoint_dir),
        *(
            partial(_cross_validate_poisson, trials)
            for trials in poisson_groups
            if trials
        ),
    )
    scores = {
        t: _compute_boosted_scores(sweep.errors(t), t)
        for t in boosted
        if t.held_out != NO_FOLD
    }
    poisson_fits = {}
    for fits, poisson_scores in poisson_results:
        poisson_fits |= fits
        scores |= poisson_scores

    metric_by_model = {spec.name: spec.metric for spec in tables}
    rows = [
        (
            *_candidate_key(trial.target, trial.candidate),
            trial.held_out,
            *values,
            metric,
            getattr(values, metric),
        )
        for trial, values in scores.items()
        for metric in [metric_by_model[trial.target]]
    ]
    per_fold_df = create_local_dataframe(spark, rows, _FOLD_SCORES_SCHEMA).coalesce(1)
    summaries = {
        row[:3]: row for row in evaluation.select_best_candidates(per_fold_df).collect()
    }

    def build_result(spec: ModelSpec) -> TuningResult:
        results, winner = [], None
        for candidate in spec.candidates:
            key = _candidate_key(spec.name, candidate)
            summary = summaries.get(key)
            fold_scores = [row[-1] for row in rows if row[:3] == key]
            mean_and_std = (
                (summary.mean_score, summary.std_score) if summary else (None, None)
            )
            results.append(CandidateResult(candidate, fold_scores, *mean_and_std))
            if winner is None or (summary and summary.is_selected):
                winner = results[-1]
        refit_trial = Trial(tables[spec], spec.name, winner.candidate)
        refit = partial(
            poisson_fits.get if refit_trial in poisson_fits else sweep.model,
            refit_trial,
        )
        curves = partial(_build_learning_curves, spark, sweep, spec, boosted)
        return TuningResult(
            results,
            winner,
            per_fold_df.filter(col("model") == spec.name),
            refit,
            curves,
        )

    return {spec.name: build_result(spec) for spec in tables}


def _candidate_key(model_name: str, candidate: Candidate) -> tuple[str, str, int]:
    return model_name, candidate.family, candidate.number


def _build_trials(spec: ModelSpec, table: ExampleTable) -> list[Trial]:
    folds = table.by_target[spec.name].folds
    if not folds:
        raise ValueError(f"{spec.name} has no labelled training rows")
    held_out = [*folds, NO_FOLD] if len(folds) > 1 else [NO_FOLD]
    return [
        Trial(table, spec.name, candidate, fold)
        for candidate in spec.candidates
        for fold in held_out
    ]


def _build_learning_curves(
    spark: SparkSession, sweep: SweepResult, spec: ModelSpec, boosted: Sequence[Trial]
) -> DataFrame:
    """Build a model's learning curves. Candidates differing only in tree count share a curve."""
    points = {
        (
            t.candidate.learning_rate,
            t.candidate.depth,
            num_trees,
            t.held_out,
        ): _compute_boosted_scores(sums, t)
        for t in boosted
        if t.target == spec.name and t.held_out != NO_FOLD
        for num_trees, sums in sweep.curve(t).items()
    }
    rows = [
        (spec.name, spec.metric, *key, getattr(scores, spec.metric))
        for key, scores in points.items()
    ]
    return learning_curves(
        create_local_dataframe(spark, rows, _CURVE_SCORES_SCHEMA).coalesce(1)
    )


def _compute_boosted_scores(sums: ErrorSums, trial: Trial) -> _Scores:
    """Compute the ``evaluation.scores`` metrics from error sums accumulated during the sweep."""
    r2 = None
    if trial.table.classes is None:
        variance = trial.table.by_target[trial.target].label_variance(trial.held_out)
        r2 = (
            1 - sums.squared / sums.weight / variance
            if variance
            else float(sums.squared == 0)
        )
    return _Scores(
        round(sums.weight), sums.absolute / sums.weight, r2, sums.hits / sums.weight
    )


def _cross_validate_poisson(
    trials: Sequence[Trial],
) -> tuple[dict[Trial, PoissonRegression], dict[Trial, _Scores]]:
    """Fit one model's Poisson trials and score those that hold out a fold."""
    examples = trials[0].table.by_target[trials[0].target]
    fits = fit_poisson_folds(examples, (trial.held_out for trial in trials))
    features, scores_by_fold = list(map(col, examples.columns)), {}
    if predictions := {
        fold: fit.expected(features) for fold, fit in fits.items() if fold != NO_FOLD
    }:
        outputs = {
            "actual": col("label"),
            "predicted": map_values(col("fold"), predictions),
        }
        scores_df = evaluation.scores(
            examples.rows.withColumns(outputs), ["fold"], "weight"
        )
        scores_by_fold = {
            fold: _Scores(*values)
            for fold, *values in scores_df["fold", *_Scores._fields].collect()
        }
    return (
        {trial: fits[trial.held_out] for trial in trials},
        {
            trial: scores_by_fold[trial.held_out]
            for trial in trials
            if trial.held_out != NO_FOLD
        },
    )
