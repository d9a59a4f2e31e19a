"""Fit many models in shared passes over one training set.

Tuning, cross-validation, stacking and learning curves fit hundreds of models on subsets of the same
rows. Fitting them one by one would take hundreds of times as many scans. Instead, the rows are randomly
partitioned into shards of bounded size and cached, and every pass updates all models.

Subsets are SQL conditions on the label and on grouping columns such as fold numbers. Each distinct combination
of their values is a cell, so conditions are evaluated once per cell and each row stores only its cell ID.
"""

from __future__ import annotations

import math
import pickle
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.draws import random_key
from footfall.functions.vectors import to_matrix
from footfall.models.base import (
    Learner,
    Model,
    Trial,
    distinct_fits,
    require_both_classes,
    training_columns,
)
from footfall.operators.passes import (
    PARTIAL_SUM_SCHEMA,
    reduce_partial_sums,
    partial_sum,
)
from footfall.operators.sampling import row_key
from footfall.runtime import checkpoint, cache_isolated, ship_package
from footfall.settings import DEFAULTS

Job = TypeVar("Job")

ALL_ROWS, NO_ROWS = "true", "false"

# Each task holds one shard in memory. Every pass sums over all shards, so shard size does not affect the models.
SHARD_ROWS = 50_000

MAX_CELLS = 100_000

# Models are fitted in batches of about this many tree nodes (roughly 400 MB) to limit the broadcast size.
WAVE_SIZE = 10**7


class Shard:
    """The rows processed by one task. `keys` holds a hash of each row's key, which seeds its random draws."""

    def __init__(self, table: pa.Table, cell_masks: Mapping[str, np.ndarray]) -> None:
        self.table = table
        self.number = table["shard"][0].as_py()
        self.lane = table["lane"][0].as_py()
        self.keys = table["random_key"].to_numpy()
        self.vectors = to_matrix(table["components"])
        self.labels = table["purchased"].to_numpy()
        self._cells = table["cell"].to_numpy()
        self._cells_in = cell_masks

    def members(self, condition: str) -> np.ndarray:
        """Return the indices of the rows matching `condition`, which must have been passed to `Shards`."""
        return np.flatnonzero(self._cells_in[condition][self._cells])

    def subset(self, condition: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature vectors and labels of the rows matching `condition`."""
        indices = self.members(condition)
        return self.vectors[indices], self.labels[indices]


class _CellCounts:
    """Row counts per cell, computed in one pass, and a mask of the matching cells for each condition."""

    def __init__(self, df: DataFrame, conditions: Sequence[str]) -> None:
        self.marks = [
            name for name in df.columns if name not in (*row_key(df), "components")
        ]
        counts_df = df.groupBy(*self.marks).agg(
            F.expr("count(*) AS n"), F.expr("max(size(components)) AS width")
        )
        cell_counts = counts_df.limit(MAX_CELLS + 1).toArrow()
        if len(cell_counts) > MAX_CELLS:
            raise ValueError(
                f"the columns {', '.join(self.marks)} have too many values to define subsets by"
            )
        self.width = max(cell_counts["width"].to_pylist(), default=0)
        self._rows = cell_counts["n"].to_numpy()
        self._labels = cell_counts["purchased"].to_numpy()
        cell_lookup = cell_counts.select(self.marks).append_column(
            "cell", [np.arange(len(cell_counts))]
        )
        self.frame = df.sparkSession.createDataFrame(cell_lookup)

        predicates = ", ".join(f"({condition}) IS TRUE" for condition in conditions)
        matches = [
            flags
            for _, flags in sorted(
                self.frame.selectExpr("cell", f"array({predicates})").collect()
            )
        ]
        cell_masks = (
            np.array(matches, bool).reshape(len(cell_counts), len(conditions)).T
        )
        self.included = dict(zip(conditions, cell_masks, strict=True))

    def class_sizes(self, condition: str) -> list[int]:
        return [
            int(self._rows[self.included[condition] & (self._labels == label)].sum())
            for label in (0, 1)
        ]


class Shards:
    """Training rows randomly assigned to cached partitions, in an order that depends only on their keys.

    When there are fewer shards than cores, each shard is replicated and the `jobs` are split across the
    replicas (`lanes`). `sizes` holds the non-buyer and buyer counts of each subset, and `width` the
    number of components. Tree learners cache each subset's `bin_edges` here for later fits.
    """

    def __init__(self, df: DataFrame, conditions: Iterable[str], jobs: int = 1) -> None:
        ship_package(df.sparkSession)
        self._context = df.sparkSession.sparkContext
        self._cells = _CellCounts(df, list(dict.fromkeys([ALL_ROWS, *conditions])))
        self.sizes = {
            condition: self._cells.class_sizes(condition)
            for condition in self._cells.included
        }
        self.width = self._cells.width
        self.count = max(1, math.ceil(sum(self.sizes[ALL_ROWS]) / SHARD_ROWS))
        self.lanes = max(1, min(jobs, self._context.defaultParallelism // self.count))
        self.bin_edges: dict[str, np.ndarray] = {}

        key_cols = row_key(df)
        self.frame = (
            df.join(F.broadcast(self._cells.frame), self._cells.marks)
            .withColumn(
                "random_key",
                random_key(
                    DEFAULTS.seed, "shards", *key_cols, *map(F.isnull, key_cols)
                ),
            )
            .withColumn("shard", F.pmod("random_key", F.lit(self.count)))
            .withColumn("lane", F.expr(f"explode(sequence(0, {self.lanes - 1}))"))
            .repartitionById(
                self.count * self.lanes, F.expr(f"int(shard * {self.lanes} + lane)")
            )
            .sortWithinPartitions(*key_cols, *self._cells.marks)
            .select(
                *key_cols,
                "components",
                "purchased",
                "cell",
                "random_key",
                "shard",
                "lane",
            )
        )

    def __enter__(self) -> Shards:
        self.frame = cache_isolated(self.frame)
        return self

    def __exit__(self, *_: object) -> None:
        self.frame.unpersist()

    @contextmanager
    def sent(
        self, jobs: Mapping[int, Job]
    ) -> Iterator[Callable[[int], dict[int, Job]]]:
        """Broadcast the jobs and yield a per-lane job lookup that tasks can call inside the `with` block."""
        jobs_by_lane = (
            {i: job for i, job in jobs.items() if i % self.lanes == lane}
            for lane in range(self.lanes)
        )
        broadcast_jobs = self._context.broadcast(
            [pickle.dumps(lane_jobs) for lane_jobs in jobs_by_lane]
        )
        cache = {}

        def get_lane_jobs(lane: int) -> dict[int, Job]:
            if lane not in cache:
                cache[lane] = pickle.loads(broadcast_jobs.value[lane])
            return cache[lane]

        try:
            yield get_lane_jobs
        finally:
            broadcast_jobs.destroy()

    @contextmanager
    def each(
        self,
        jobs: Mapping[int, Job],
        map_fn: Callable[[Shard, dict[int, Job]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Apply `map_fn` to each shard and its lane's jobs. The result is only valid inside the `with` block."""
        cell_masks = self._cells.included
        with self.sent(jobs) as get_lane_jobs:

            def process_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                if shard_batches := list(batches):
                    shard = Shard(
                        pa.Table.from_batches(shard_batches).combine_chunks(),
                        cell_masks,
                    )
                    yield from map_fn(shard, get_lane_jobs(shard.lane))

            yield self.frame.mapInArrow(process_partition, schema)

    def total(
        self,
        jobs: Mapping[int, Job],
        stats_fn: Callable[[Shard, Job], np.ndarray],
        size: int,
    ) -> dict[int, np.ndarray]:
        """Sum `stats_fn` over all shards into one flat array per job. `size` is the arrays' combined length."""

        def compute_partial_sums(
            shard: Shard, lane_jobs: Mapping[int, Job]
        ) -> Iterator[pa.RecordBatch]:
            return (
                partial_sum(job_id, stats_fn(shard, job))
                for job_id, job in lane_jobs.items()
            )

        with self.each(
            jobs, compute_partial_sums, PARTIAL_SUM_SCHEMA
        ) as partial_sums_df:
            return reduce_partial_sums(partial_sums_df, size * self.count)


class ArrayModel(Model):
    """A model that can also score a NumPy matrix inside a task."""

    @abstractmethod
    def probability(self, vectors: np.ndarray) -> np.ndarray:
        """Return the purchase probability of each row."""


class ShardedLearner(Learner):
    """A learner that fits multiple models in shared passes over `Shards`."""

    @classmethod
    @abstractmethod
    def fit_together(
        cls, shards: Shards, fits: Sequence[tuple[ShardedLearner, str]]
    ) -> list[ArrayModel]:
        """Fit one model for each (learner, subset condition) pair."""

    def busy_cores(self) -> int:
        """Return how many cores one fit can use on a small dataset, or 0 if it is too cheap to parallelize."""
        return 0

    def expected_nodes(self, num_rows: int) -> float:
        """Return an upper estimate of the node count of a model fitted on `num_rows` rows."""
        return 1

    def covers(self, other: ShardedLearner, num_components: int) -> bool:
        """Return whether this learner's model contains that of `other` on any data with this many components."""
        return self == other

    def cut_from(self, model: ArrayModel) -> ArrayModel:
        """Extract, from a covering learner's `model`, a submodel that scores exactly like this learner's own."""
        return model

    def fit(self, df: DataFrame) -> ArrayModel:
        with Shards(training_columns(df), [], self.busy_cores()) as shards:
            require_both_classes(shards.sizes[ALL_ROWS])
            return self.fit_together(shards, [(self, ALL_ROWS)])[0]

    @classmethod
    def score_trials(cls, df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
        passthrough_cols = [*row_key(df), "purchased"]
        schema = (
            f"{df.select(*passthrough_cols).schema.toDDL()}, trial int, prob double"
        )

        def score_shard(
            shard: Shard, jobs: Mapping[int, tuple[ArrayModel, list]]
        ) -> Iterator[pa.RecordBatch]:
            for model, model_trials in jobs.values():
                for trial_id, trial in model_trials:
                    prob = trial.learner.cut_from(model).probability(
                        shard.subset(trial.score_on)[0]
                    )
                    table = shard.table.select(passthrough_cols).take(
                        shard.members(trial.score_on)
                    )
                    table = table.append_column(
                        "trial", [np.full(len(prob), trial_id, np.int32)]
                    )
                    yield from table.append_column("prob", [prob]).to_batches()

        conditions = [
            condition
            for trial in trials
            for condition in (trial.fit_on, trial.score_on)
        ]
        score_dfs = []
        with Shards(
            df,
            conditions,
            sum(learner.busy_cores() for learner, _ in distinct_fits(trials)),
        ) as shards:
            trials_by_fit = _covering_fits(trials, shards.width)
            for batch in _broadcast_batches(shards, list(trials_by_fit)):
                jobs = zip(
                    cls.fit_together(shards, batch),
                    map(trials_by_fit.get, batch),
                    strict=True,
                )
                with shards.each(
                    dict(enumerate(jobs)), score_shard, schema
                ) as scored_df:
                    score_dfs.append(checkpoint(scored_df))
        return reduce(DataFrame.union, score_dfs)


def _covering_fits(
    trials: Sequence[Trial], num_components: int
) -> dict[tuple[ShardedLearner, str], list]:
    """Map each fit not covered by another on the same subset to the (index, trial) pairs that use its model."""
    fits, trials_by_fit = distinct_fits(trials), {}
    for trial_id, trial in enumerate(trials):
        covering_learner = trial.learner
        for learner, condition in fits:
            if condition == trial.fit_on and learner.covers(
                covering_learner, num_components
            ):
                covering_learner = learner
        trials_by_fit.setdefault((covering_learner, trial.fit_on), []).append(
            (trial_id, trial)
        )
    return trials_by_fit


def _broadcast_batches(
    shards: Shards, fits: Sequence[tuple[ShardedLearner, str]]
) -> Iterator[list]:
    """Split the fits into batches whose models are small enough to broadcast together."""
    batch, batch_nodes = [], 0.0
    for learner, condition in fits:
        num_nodes = learner.expected_nodes(sum(shards.sizes[condition]))
        if batch and batch_nodes + num_nodes > WAVE_SIZE:
            yield batch
            batch, batch_nodes = [], 0.0
        batch.append((learner, condition))
        batch_nodes += num_nodes
    yield batch
