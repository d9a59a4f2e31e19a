"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad using features of the line, its neighbours and its document. A document's
score is the length-weighted mean of its lines' forward-backward probabilities of being good. Labels exist only
at document level, so each line inherits its document's label during training.

The model is fitted on a sample of bounded size. Scoring covers every line of every row and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.draws import random_key
from footfall.llm.arrays import (
    binary_slices,
    bounded_batches,
    flatten_to_bytes,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
)
from footfall.llm.chain_crf import ChainCrf
from footfall.llm.documents import dedupe_by_key
from footfall.llm.line_features import FEATURES, extract_line_features
from footfall.runtime import create_local_dataframe
from footfall.settings import DEFAULTS

# Training labels are constant within a document, so an unregularized model would forbid label changes. This
# penalty per training line keeps transition weights moderate, so bad spans in good documents remain detectable.
_TRANSITION_PENALTY = 0.05

_TEXT_BATCH_BYTES = 2**20


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_lines: int = 32,
    penalty: float = 0.3,
    iterations: int = 150,
    seed: int = DEFAULTS.seed,
) -> ChainCrf:
    """Fit the CRF on documents that have a `quality` of 1 (good) or 0 (bad) in `labels`.

    Randomly samples up to `max_documents` labelled documents and up to `max_lines` consecutive lines from each.
    Their product bounds the data collected to the driver, at about 200 bytes per line. Features are computed on
    the full text.

    Null and other labels are ignored, a document with both labels counts as good, and rows are deduplicated by
    id. With no labelled lines, the model scores every non-blank document 0.5.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("good"))
    )
    candidates = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    candidates = candidates.withColumn("draw", random_key(seed, "line model", "doc_id"))
    sample = candidates.orderBy("draw", "doc_id").limit(max_documents)

    def sample_line_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _TEXT_BATCH_BYTES):
            lines = extract_line_features(batch["text"])
            counts = np.minimum(lines.counts, max_lines)
            starts = lengths_to_offsets(lines.counts)[:-1] + batch[
                "draw"
            ].to_numpy() % (lines.counts - counts + 1)
            features = binary_slices(
                lines.features[concat_ranges(starts, counts)].ravel(),
                lengths_to_offsets(counts * FEATURES),
            )
            yield batch.select(["draw", "good"]).append_column("features", features)

    labelled = dedupe_by_key(docs.select("doc_id", "text")).join(
        F.broadcast(sample), "doc_id"
    )
    sequences = (
        map_batches(
            labelled, sample_line_features, "draw bigint, good int, features binary"
        )
        .toArrow()
        .sort_by("draw")
    )
    data, offsets = flatten_to_bytes(sequences["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, FEATURES)
    counts = np.diff(offsets) // (FEATURES * features.itemsize)
    line_labels = sequences["good"].to_numpy().repeat(counts)
    penalties = ChainCrf(
        np.full(FEATURES, penalty),
        penalty,
        np.full((2, 2), 1 + _TRANSITION_PENALTY * len(line_labels)),
    )
    return ChainCrf.fit(
        features.astype(float), counts, line_labels, penalties.parameters, iterations
    )


def score_documents(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if `score` >= 0.5) and `line_scores` for each row.

    `line_scores` holds the probability that each non-blank line is good, in order. The score depends only on
    `text`; null, empty and blank texts score 0. Rows are scored independently, so duplicate rows and null ids
    are preserved. Empty input produces empty output, and other columns are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _TEXT_BATCH_BYTES):
            lines = extract_line_features(batch["text"])
            line_scores = model.marginals(lines.features, lines.counts)
            doc_indices = np.arange(len(batch)).repeat(lines.counts)
            good_bytes, total_bytes = (
                np.bincount(doc_indices, lines.lengths * weight, len(batch))
                for weight in (line_scores, 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": good_bytes / np.maximum(total_bytes, 1),
                    "line_scores": pa.ListArray.from_arrays(
                        lengths_to_offsets(lines.counts), line_scores
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    scored = map_batches(
        texts, score_batches, "doc_id bigint, score double, line_scores array<double>"
    )
    return scored.selectExpr(
        "doc_id", "score", "int(score >= 0.5) AS predicted", "line_scores"
    )


def line_model_table(spark: SparkSession, model: ChainCrf) -> DataFrame:
    """Serialize the model to a single-row DataFrame that can be saved and reloaded with `load_line_model`."""
    return create_local_dataframe(
        spark, [(model.parameters.tolist(),)], "parameters array<double>"
    )


def load_line_model(table: DataFrame) -> ChainCrf:
    return ChainCrf.from_parameters(np.array(table.first()["parameters"]))
