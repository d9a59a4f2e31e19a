"""Exact substring deduplication across a corpus using suffix arrays (Lee et al. 2022).

A suffix array over the whole corpus is too large for one task, so byte windows are partitioned by content:

1. Split each text into segments, runs of windows that share an anchor (see `footfall.llm.segments`). Identical
   windows have the same anchor, so segments with a unique anchor are pruned. This step shuffles only hashes.
2. Count and deduplicate identical segments, so each is processed once regardless of how many copies exist.
3. Fetch the distinct segments of each anchor and build a suffix array over them to find the repeated windows.
4. Handle skew. An anchor with too many distinct segments, such as one at the edge of a very common passage, is a
   hot key. Its segments are reprocessed recursively with longer anchors, which spreads them across tasks.

Windows are compared byte by byte. Two segments are treated as identical if both their anchor hashes and their
content hashes match (64 bits each).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import map_batches
from footfall.llm.documents import dedupe_by_key, coalesce_empty
from footfall.llm.segments import SEGMENT_COLUMNS, Anchoring
from footfall.operators.joins import bloom_filter_rows, split_by_bloom_filter
from footfall.sources.tables import materialize_table

# Maximum number of segments per suffix array. Affects the query plan, not the result.
SEGMENTS_PER_ARRAY = 500

# Factor by which the margin (window size minus anchor size) shrinks each time hot anchors are re-segmented.
_NARROWING = 16

_KIND = ["anchor", "digest"]
_SPANS = "array<struct<first: bigint, last: bigint>>"


def find_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Find and remove every byte covered by a substring of `min_bytes` that also occurs elsewhere in the corpus.

    Returns one row per document: `doc_id`, `n_bytes`, `spans` (the sorted, maximal byte ranges [`first`, `last`)
    that were removed) and `kept`, the remaining bytes. Texts are encoded as UTF-8. All occurrences are removed,
    including overlapping ones and those within a single document. Matches never cross document boundaries.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Rows with a null id are dropped
    and the rest are deduplicated by id (see `dedupe_by_key`), so a duplicate row does not match itself. Empty
    input returns an empty result, and other columns are ignored.
    """
    annotated = _with_spans(docs.select("doc_id", "text"), min_bytes)
    remaining = _remove_spans(F.col("spans")).cast("binary")
    return annotated.select(
        "row.doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        remaining.alias("kept"),
    )


def strip_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`. Other columns pass through.

    Spans are expanded to character boundaries so that the text stays valid UTF-8. Null text stays null.
    """

    def expand_span(span: Column) -> Column:
        return F.struct(
            _snap_to_char_boundary(span["first"], -1).alias("first"),
            _snap_to_char_boundary(span["last"], 1).alias("last"),
        )

    text = F.when(
        F.size("spans") > 0, _remove_spans(F.transform("spans", expand_span))
    ).otherwise(F.col("row.text"))
    return (
        _with_spans(docs, min_bytes)
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document as a `row` struct, with its text as `bytes` and the `spans` to remove."""
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    docs = dedupe_by_key(docs)
    texts = docs.select(
        F.col("doc_id").alias("key"),
        coalesce_empty("text").cast("binary").alias("bytes"),
    )
    spans = materialize_table(
        _merge_ranges(
            _repeated_ranges(texts, Anchoring(min_bytes, (min_bytes + 1) // 2))
        ),
        "spans",
    )

    # Most documents have no spans, and the Bloom filter lets them skip the shuffle join.
    keyed = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(keyed, spans, ["key"])
    annotated = candidates.join(spans.hint("shuffle_hash"), "key", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    spans_or_empty = F.coalesce("spans", F.array().cast(_SPANS))
    return annotated.select(
        "row",
        coalesce_empty("row.text").cast("binary").alias("bytes"),
        spans_or_empty.alias("spans"),
    )


def _repeated_ranges(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return byte ranges [`first`, `last`) covering the repeated windows in rows of `key` and `bytes`.

    Aggregates are materialized before being joined back so that Spark can apply skew join optimization.
    """
    schema = ", ".join(
        [
            texts.select("key").schema.toDDL(),
            *(f"{name} bigint" for name in SEGMENT_COLUMNS),
        ]
    )
    segments = materialize_table(
        map_batches(texts, anchoring.segments, schema), "segments"
    )
    anchors = (
        segments.groupBy("anchor")
        .agg(F.sum("copies").alias("uses"))
        .where("uses > 1")
        .select("anchor")
    )
    anchors = materialize_table(anchors, "anchors")
    candidates = materialize_table(
        segments.join(anchors.hint("shuffle_hash"), "anchor", "left_semi"), "shared"
    )

    representative = F.min(F.struct("key", "start", "windows", "lead")).alias("example")
    distinct_segments = candidates.groupBy(*_KIND).agg(
        (F.sum("copies") > 1).alias("copied"), representative
    )
    distinct_segments = distinct_segments.select(
        *_KIND, "copied", "example.*"
    ).withColumn("length", F.col("windows") + (anchoring.window - 1))
    distinct_segments = materialize_table(distinct_segments, "kinds")

    full_matches = distinct_segments.where("copied").selectExpr(
        *_KIND, "0L AS first", "length AS last"
    )
    matches = materialize_table(
        full_matches.union(_partial_match_ranges(texts, distinct_segments, anchoring)),
        "found",
    )
    return candidates.join(matches, _KIND).selectExpr(
        "key", "start + first AS first", "start + last + windows * (copies - 1) AS last"
    )


def _partial_match_ranges(
    texts: DataFrame, distinct_segments: DataFrame, anchoring: Anchoring
) -> DataFrame:
    """Return the byte ranges of each distinct segment covered by windows that also occur in another segment."""
    anchor_stats = distinct_segments.groupBy("anchor").agg(
        F.count("*").alias("rivals"), F.bool_and("copied").alias("settled")
    )
    anchor_stats = materialize_table(
        anchor_stats.where("rivals > 1 AND NOT settled"), "rivalries"
    )
    candidates = materialize_table(
        distinct_segments.join(anchor_stats, "anchor"), "wanted"
    )

    def extract_segment(segment_ref: Column) -> Column:
        segment_bytes = F.col("bytes").substr(
            (segment_ref["start"] + 1).cast("int"), segment_ref["length"].cast("int")
        )
        return segment_ref.dropFields("start", "length").withField(
            "bytes", segment_bytes
        )

    segment_ref = F.struct(*_KIND, "lead", "rivals", "start", "length")
    refs_by_key = candidates.groupBy("key").agg(
        F.collect_list(segment_ref).alias("requests")
    )
    source_texts = bloom_filter_rows(texts, candidates, ["key"]).join(
        refs_by_key.hint("shuffle_hash"), "key"
    )
    segments = materialize_table(
        source_texts.select(F.inline(F.transform("requests", extract_segment))),
        "pieces",
    )

    margin = anchoring.window - anchoring.anchor
    is_hot_anchor = (F.col("rivals") > SEGMENTS_PER_ARRAY) & F.lit(margin > 0)
    partitioned = (
        segments.where(~is_hot_anchor)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    matches = map_batches(
        partitioned,
        anchoring.compare,
        "anchor bigint, digest bigint, first bigint, last bigint",
    )
    if anchor_stats.where(is_hot_anchor).count() == 0:
        return matches
    hot_segments = segments.where(is_hot_anchor).select(
        F.struct(*_KIND).alias("key"), "bytes"
    )
    finer_anchoring = Anchoring(
        anchoring.window, anchoring.window - margin // _NARROWING
    )
    return matches.union(
        _repeated_ranges(hot_segments, finer_anchoring).select("key.*", "first", "last")
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted `spans` array for each `key`."""
    key_window = Window.partitionBy("key").orderBy("first", "last")
    prev_max_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if(F.col("first") > F.col("reached")).over(key_window)
    runs = (
        ranges.withColumn("reached", prev_max_end)
        .withColumn("run", run_id)
        .groupBy("key", "run")
    )
    spans = runs.agg(
        F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
            "span"
        )
    )
    return spans.groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _remove_spans(spans: Column) -> Column:
    """Return `bytes` with the spans removed, as a string that may not be valid UTF-8."""
    starts = F.array_prepend(spans["last"].cast("array<int>"), 0)
    ends = F.array_append(spans["first"].cast("array<int>"), F.length("bytes"))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.col("bytes").substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "")


def _snap_to_char_boundary(position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in `bytes`, searching from `position` in the given direction."""

    def is_boundary(offset: Column) -> Column:
        return (
            ~F.col("bytes")
            .substr((offset + 1).cast("int"), F.lit(1))
            .between(b"\x80", b"\xbf")
        )

    return F.get(
        F.filter(F.sequence(position, position + 3 * direction), is_boundary), 0
    )
