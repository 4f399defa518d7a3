"""Distributed gradient boosting that shares each pass across all models, hyperparameters and folds.

Examples are binned once and grouped into patterns (distinct bin combinations). The patterns stay
partitioned, each with its margin (running prediction) for every fit. A pass aggregates gradient
histograms by fit, node, feature and bin, and executors select the splits from them. Only the splits
are collected to the driver; their size depends on the hyperparameters, not on the number of rows or
bins. The number of passes depends only on the largest tree count and depth.

Each pass first applies the trees missing from the cached margins, so the cache is refreshed every
few trees. Every ``TREES_PER_CHECKPOINT`` trees the margins are checkpointed to shared storage, which
lets Spark recover from executor loss. If the trees are saved at the same time, an application
failure loses only the passes since the last checkpoint.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    count,
    lit,
    pmod,
    substring,
    xxhash64,
)

from matchcast.models import histograms, patterns
from matchcast.models.binning import Bins
from matchcast.models.ensembles import BoostedTrees, PlainTree
from matchcast.models.examples import NO_FOLD, ExampleTable
from matchcast.models.growth import Cohort, ErrorSums, FitSpec, gradient_grain
from matchcast.models.histograms import HistogramRequest
from matchcast.models.patterns import TableLayout
from matchcast.models.progress import TrainingCheckpoint, nested, get_substate
from matchcast.models.specs import Candidate
from matchcast.models.splits import PassResult, answer_requests
from matchcast.operators.frames import union_sources
from matchcast.session import run_concurrently
from matchcast.sources.workspace import cached_blocks, materialize, scratch_scope

TREES_PER_CHECKPOINT = 16
# Cache refresh interval in trees, and the minimum cells per task that justify the extra copy.
TREES_PER_RENEWAL, MIN_RENEWED_CELLS = 4, 2**20
# Interval in trees between learning curve points. Scoring the held-out rows needs no extra pass.
TREES_PER_CURVE_POINT = 10
# Maximum number of partial histograms that one task merges per request.
FAN_IN = 16
# Bounds on task size in cells (lanes * patterns + examples). Below the minimum, a task is not
# worth the cost of merging its histograms.
MIN_TASK_CELLS, MAX_TASK_CELLS = 2**16, 2**24


class Trial(NamedTuple):
    """One candidate for one target of a table, trained on all rows unless a fold is held out."""

    table: ExampleTable
    target: str
    candidate: Candidate
    held_out: int = NO_FOLD

    @property
    def fit(self) -> FitSpec:
        """The fit spec, shared by trials that differ only in their number of trees."""
        return FitSpec(self.target, self.candidate.learning_rate, self.held_out)


@dataclass(frozen=True)
class SweepResult:
    """The trees and validation errors of trials that were trained together."""

    _cohorts: dict[Trial, Cohort] = field(default_factory=dict)

    def errors(self, trial: Trial) -> ErrorSums:
        return self.curve(trial)[trial.candidate.trees]

    def curve(self, trial: Trial) -> dict[int, ErrorSums]:
        """Return validation errors by ascending tree count, up to the trial's tree count."""
        cohort = self._cohorts[trial]
        fit_idx = cohort.fits.index(trial.fit)
        max_trees = trial.candidate.trees
        return {
            n: errors[fit_idx]
            for n, errors in sorted(cohort.errors.items())
            if n <= max_trees
        }

    def model(self, trial: Trial) -> BoostedTrees:
        cohort = self._cohorts[trial]
        num_trees = trial.candidate.trees
        bins = cohort.bins
        first_lane = cohort.fits.index(trial.fit) * cohort.outputs
        lanes = slice(first_lane, first_lane + cohort.outputs)
        splits = np.stack(
            [tree.splits[lanes] for tree in cohort.trees[:num_trees]], axis=1
        )
        leaves = np.stack(
            [tree.leaves[lanes] for tree in cohort.trees[:num_trees]], axis=1
        )
        leaves[:, 0] += cohort.starts[lanes]
        features = bins.features[splits]
        thresholds = bins.upper_edges[splits]
        chains = zip(features.tolist(), thresholds.tolist(), leaves.tolist())

        gains = np.stack(
            [tree_gains[lanes] for tree_gains in cohort.gains[:num_trees]], axis=1
        )
        return BoostedTrees.of(
            trial.table.rows.sparkSession,
            [list(map(PlainTree, *chain)) for chain in chains],
            np.bincount(features.ravel(), gains.ravel(), len(bins.cuts)).tolist(),
        )


def boost(trials: Sequence[Trial], progress_folder: str | None = None) -> SweepResult:
    """Train all trials in lockstep, evaluating each on its held-out fold during training.

    Regressors start from the label mean and minimize squared error. Classifiers start from the
    class priors and take Newton steps on the softmax loss, with one tree per class per iteration.
    Each trial requires at least one labelled example outside its held-out fold.

    If ``progress_folder`` is set, a rerun with the same trials and examples resumes from the last
    checkpoint and produces exactly the same trees as an uninterrupted run.
    """
    if not trials:
        return SweepResult()
    spark = trials[0].table.rows.sparkSession
    trial_groups = _group_trials(
        trials, lambda trial: (trial.table, trial.candidate.max_bins)
    )
    binning_jobs = (
        partial(_BinnedTable, *args, progress_folder)
        for args in enumerate(trial_groups)
    )
    with scratch_scope():
        tables = run_concurrently(spark, *binning_jobs)
        margins = _MarginStore(tables)
    cohorts = [cohort for table in tables for cohort in table.cohorts]

    with closing(margins):
        while not all(cohort.is_done for cohort in cohorts):
            backlog = max(cohort.backlog for cohort in cohorts)
            if backlog + margins.unwritten_trees > TREES_PER_CHECKPOINT:
                margins.checkpoint(_build_requests(tables))
                for cohort in cohorts:
                    cohort.margins_were_stored()
                for table in tables:
                    table.save_progress()
            elif backlog >= TREES_PER_RENEWAL and margins.are_worth_renewing:
                margins.renew(_build_requests(tables))
                for cohort in cohorts:
                    cohort.margins_were_stored()
            requests = _build_requests(tables)
            for request_id, result in margins.summed(requests).items():
                cohorts[request_id].advance(requests[request_id], result)
    for table in tables:
        table.save_progress()
    return SweepResult(
        {trial: cohort for table in tables for trial, cohort in table.cohort_of.items()}
    )


def fit_boosted(table: ExampleTable, candidate: Candidate) -> dict[str, BoostedTrees]:
    """Fit one candidate on all examples and return a model for each target of the table."""
    trials = [Trial(table, target, candidate) for target in table.targets]
    sweep = boost(trials)
    return {trial.target: sweep.model(trial) for trial in trials}


def _group_trials(
    trials: Sequence[Trial], key: Callable[[Trial], Hashable]
) -> list[list[Trial]]:
    groups = defaultdict(list)
    for trial in trials:
        groups[key(trial)].append(trial)
    return list(groups.values())


class _BinnedTable:
    """The binned ``rows`` shared by a group of trials, and the cohorts trained on them."""

    def __init__(
        self, table_id: int, trials: Sequence[Trial], progress_folder: str | None
    ):
        table = trials[0].table
        settings = [trial[1:] for trial in trials]
        self._progress = (
            TrainingCheckpoint.of(progress_folder, table, settings)
            if progress_folder
            else None
        )
        if saved_state := self._progress.load() if self._progress else {}:
            # Reuse the saved bin edges: refitting them from a sketch could give slightly different ones.
            bins = Bins(tuple(saved_state[f"cuts/{name}"] for name in table.columns))
        else:
            bins = Bins.fit(table.rows, table.columns, trials[0].candidate.max_bins)
        self._cuts = dict(zip(table.columns, bins.cuts))
        self.number = table_id
        self.cohorts = []
        self.cohort_of = {}
        for group in _group_trials(
            trials, lambda t: (t.candidate.depth, t.candidate.overlap)
        ):
            fits = list(dict.fromkeys(trial.fit for trial in group))
            candidate = group[0].candidate
            eval_points = {trial.candidate.trees for trial in group}
            eval_points.update(
                range(TREES_PER_CURVE_POINT, max(eval_points), TREES_PER_CURVE_POINT)
            )
            self.cohorts.append(
                Cohort(
                    table, bins, fits, candidate.depth, candidate.overlap, eval_points
                )
            )
            self.cohort_of.update(dict.fromkeys(group, self.cohorts[-1]))
        for i, cohort in enumerate(self.cohorts if saved_state else []):
            cohort.resume(get_substate(saved_state, f"cohort{i}"))

        views = table.by_target.values()
        self.layout = TableLayout(
            bins.starts,
            sum(cohort.lanes for cohort in self.cohorts),
            table.classes or 1,
            np.array([gradient_grain(view) if view.folds else 1.0 for view in views]),
            np.array([view.lowest_label if view.folds else 0.0 for view in views]),
            np.unique([trial.held_out for trial in trials]),
        )
        # Spark transfers a single array column to Python faster than the equivalent scalar columns.
        values = array(*table.columns, *table.label_columns).alias("values")
        examples_df = table.rows.select("fold", "weight", values)
        bin_fn = partial(patterns.bin_examples, table_id, bins.cuts, self.layout)
        self.rows = materialize(examples_df.mapInArrow(bin_fn, patterns.BINNED_SCHEMA))
        self.bins_key = substring("pattern", 1, self.layout.bin_bytes)
        cell_count = approx_count_distinct(self.bins_key) * self.layout.lanes + count(
            "*"
        )
        (self.cells,) = self.rows.agg(cell_count).first()

    def save_progress(self) -> None:
        if self._progress:
            state = nested("cuts", self._cuts)
            for i, cohort in enumerate(self.cohorts):
                state |= nested(f"cohort{i}", cohort.state())
            self._progress.save(state)


def _build_requests(tables: Sequence[_BinnedTable]) -> list[HistogramRequest]:
    return [
        cohort.request(table.number, end - cohort.lanes)
        for table in tables
        for cohort, end in zip(
            table.cohorts, accumulate(c.lanes for c in table.cohorts)
        )
    ]


def _partition_examples(
    tables: Sequence[_BinnedTable], num_partitions: int
) -> DataFrame:
    """Repartition all binned examples so that each task gets an equal workload.

    Rows with the same pattern are co-located, and each partition spans only a few tables.
    """
    end_offsets = list(accumulate(table.cells for table in tables))
    dfs = []
    for table, end in zip(tables, end_offsets):
        cell = end - 1 - pmod(xxhash64(table.bins_key), lit(table.cells))
        dfs.append(
            table.rows.withColumn(
                "task", (cell * num_partitions / end_offsets[-1]).cast("int")
            )
        )
    return union_sources(dfs).repartitionById(num_partitions, "task").drop("task")


def _merge_partition_sums(sums: RDD, parts: int, num_requests: int) -> RDD:
    """Merge histograms in groups of ``FAN_IN`` partitions, with one task per group and request."""
    keyed_rdd = sums.mapPartitionsWithIndex(
        lambda index, records: (
            (index // FAN_IN * num_requests + r[0], r) for r in records
        )
    )
    return (
        keyed_rdd.partitionBy(parts * num_requests, int)
        .values()
        .mapPartitions(histograms.merge_sums)
    )


class _MarginStore:
    """The checkpointed and cached blocks of all tables, including their margins.

    The cached margins are ``unwritten_trees`` trees ahead of the last checkpoint.
    """

    def __init__(self, tables: Sequence[_BinnedTable]):
        self._layouts = [table.layout for table in tables]
        self._copy = ExitStack()
        total_cells = sum(table.cells for table in tables)
        num_cores = tables[0].rows.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(total_cells / (num_cores * MAX_TASK_CELLS))
        self._partitions = min(
            num_waves * num_cores, math.ceil(total_cells / MIN_TASK_CELLS)
        )
        self.are_worth_renewing = total_cells >= self._partitions * MIN_RENEWED_CELLS
        self._outdated: list[RDD] = []
        sorted_df = _partition_examples(tables, self._partitions).sortWithinPartitions(
            "table", "pattern"
        )
        pack_fn = partial(patterns.pack_blocks, self._layouts)
        self._replace(sorted_df.mapInArrow(pack_fn, patterns.BLOCK_SCHEMA))

    def summed(self, requests: Sequence[HistogramRequest]) -> dict[int, PassResult]:
        """Run one pass, using tree aggregation to limit the histograms any one process receives."""
        sum_fn = partial(histograms.sum_partition, self._layouts, requests)
        parts = self._partitions
        sums = self._blocks.mapPartitions(sum_fn)
        while parts > FAN_IN:
            parts = math.ceil(parts / FAN_IN)
            sums = _merge_partition_sums(sums, parts, len(requests))
        if parts > 1:
            sums = sums.partitionBy(min(len(requests), self._partitions), int)
        stripped_requests = [request._replace(recent=()) for request in requests]
        results_rdd = sums.mapPartitions(
            partial(answer_requests, self._layouts, stripped_requests)
        )
        results = {
            request_id: PassResult.unpacked(data)
            for request_id, data in results_rdd.collect()
        }
        while self._outdated:
            self._outdated.pop().unpersist()
        return results

    def renew(self, requests: Sequence[HistogramRequest]) -> None:
        """Lazily apply the recent trees to the margins; the next pass replaces the old cache."""
        update_fn = partial(histograms.apply_recent_trees, self._layouts, requests)
        self._outdated.append(self._blocks)
        self._blocks = self._blocks.mapPartitions(update_fn).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._copy.callback(self._blocks.unpersist)
        self.unwritten_trees += max(len(request.recent) for request in requests)

    def checkpoint(self, requests: Sequence[HistogramRequest]) -> None:
        update_fn = partial(histograms.apply_recent_trees, self._layouts, requests)
        spark = self._rows.sparkSession
        schema = self._rows.schema
        self._replace(
            spark.createDataFrame(self._blocks.mapPartitions(update_fn), schema)
        )

    def close(self) -> None:
        self._copy.close()

    def _replace(self, rows: DataFrame) -> None:
        with self._copy:
            self._copy = ExitStack()
            cache_context = cached_blocks(rows, self._partitions)
            self._rows, self._blocks = self._copy.enter_context(cache_context)
        self.unwritten_trees = 0
