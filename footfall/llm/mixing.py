"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker 1989).

Each source queues its shuffled documents, epoch by epoch, until it reaches its target. A document's virtual
finish time is its source's cumulative word count, including that document, divided by the source's share of the
budget. Sorting all queues by finish time interleaves them proportionally, so every prefix has the target weights.
The final mix is the prefix that fits the budget.

Only ids and sizes are sorted. Running totals are range-partitioned on the sort key, so neither a skewed source
nor a large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.draws import random_key
from footfall.llm.documents import WORD, dedupe_by_key, coalesce_empty
from footfall.operators.running import running_totals
from footfall.settings import DEFAULTS
from footfall.sources.tables import materialize_table

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """The result of `mix_sources`.

    - `documents`: the input, deduplicated by id.
    - `sizes`: `doc_id`, `source` and `size` in words.
    - `sources`: `source`, `source_no`, `weight`, `source_size` and `target` in words.
    - `schedule`: one row per occurrence of a document, with `doc_id`, `epoch`, `size`, `finish` and `position`
      (its word offset in the mix).
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, `source_size`, `target`, `taken` (words, including repeats) and `copies`."""
        copy_counts = self.schedule.groupBy("doc_id").agg(F.count("*").alias("copies"))
        with_counts = (
            _join_sources(self.sizes, self.sources)
            .join(copy_counts, "doc_id", "left")
            .fillna(0, "copies")
        )
        return with_counts.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )

    def mixed(self, position: str | None = None) -> DataFrame:
        """Return the input rows, once per occurrence. `position` names a sort key column to add or replace."""
        doc_rows = self.documents.select("doc_id", F.struct("*").alias("row"))
        scheduled = doc_rows.join(
            self.schedule.select("doc_id", "position").hint("shuffle_hash"), "doc_id"
        )
        row = (
            F.col("row").withField(position, F.col("position"))
            if position
            else F.col("row")
        )
        return scheduled.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = DEFAULTS.seed,
) -> Mix:
    """Sample whole documents up to `budget_share` of the total word count, allocated to each `source` by weight.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a list assigned round-robin to
    the sources in code point order. A document is sampled at most `max_epochs` times, and a source's shortfall is
    redistributed to the others by weight. The result is deterministic regardless of row order and partitioning.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are never sampled.
    Documents are not split, so a source misses its target by less than its longest document. Ties in finish time
    are broken by source order. Rows with a null id are dropped and the rest are deduplicated by id (see
    `dedupe_by_key`). Empty input produces an empty mix. Other columns pass through `Mix.mixed` unchanged.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights and a budget that are not negative, and at least one epoch"
        )
    docs = dedupe_by_key(docs)
    word_count = F.regexp_count(coalesce_empty("text"), F.lit(WORD)).cast("bigint")
    sizes = materialize_table(
        docs.select("doc_id", "source", word_count.alias("size")), "sizes"
    )

    sources = _with_weights(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    sources = materialize_table(_with_targets(sources, budget, max_epochs), "sources")
    eligible_docs = _join_sources(sizes.where("size > 0"), sources.where("target > 0"))
    return Mix(docs, sizes, sources, _schedule(eligible_docs, budget, max_epochs, seed))


def _join_sources(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = sources.withColumnRenamed("source", "known")
    return sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("known"))).drop(
        "known"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add `source_no` (zero-based, in code point order) and `weight`."""
    ranked = running_totals(
        sources.selectExpr("*", "0 AS mix", "1 AS n"),
        ["mix"],
        F.asc_nulls_last("source"),
        ["n"],
    )
    source_no = F.col("n_so_far") - 1
    if isinstance(weights, Mapping):
        matches = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*matches, F.lit(0.0))
    else:
        weight = F.get(
            F.lit([float(value) for value in weights]),
            (source_no % len(weights)).cast("int"),
        )
    return ranked.select(
        "source", source_no.alias("source_no"), weight.alias("weight"), "source_size"
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: the source's weight times a common scale factor, capped at its supply.

    Sources are exhausted in order of supply / weight. Assuming that the first k are exhausted and the rest share
    the remaining budget never overestimates the scale factor, so the maximum over all k is the exact value.
    """
    supply = F.col("source_size") * max_epochs
    active = sources.where("weight > 0").select(
        "source_no", "weight", supply.alias("supply"), F.lit(0).alias("mix")
    )
    totals = running_totals(
        active,
        ["mix"],
        F.struct(F.expr("supply / weight"), "source_no"),
        ["supply", "weight"],
    )
    remaining_budget = budget - F.expr("supply_so_far - supply")
    remaining_weight = F.expr("greatest(weight_total - weight_so_far, 0) + weight")
    scale = totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(supply.cast("double"), F.col("weight") * scale)
    )


def _schedule(
    eligible_docs: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    doc_epochs = eligible_docs.selectExpr(
        "doc_id",
        "source_no",
        "size",
        "target",
        f"explode(sequence(0, {max_epochs - 1})) AS epoch",
    )
    sort_key = F.struct(
        "epoch", random_key(seed, "mixing", "doc_id", "epoch"), "doc_id"
    )
    queues = running_totals(doc_epochs, ["source_no"], sort_key, ["size"]).where(
        "size_so_far - size < target"
    )
    with_finish_time = queues.select(
        "doc_id",
        "epoch",
        "size",
        "source_no",
        (F.col("size_so_far") / F.col("target") * budget).alias("finish"),
        F.lit(0).alias("mix"),
    )
    merged = running_totals(
        with_finish_time,
        ["mix"],
        F.struct("finish", "source_no", "epoch", "doc_id"),
        ["size"],
    )
    within_budget = merged.where(F.col("size_so_far") <= budget)
    return within_budget.selectExpr(
        "doc_id", "epoch", "size", "finish", "size_so_far - size AS position"
    )
