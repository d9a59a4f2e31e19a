"""Candidate generation for set similarity joins: prefix filtering over an inverted index with skippable postings.

With shingles in a global order, rarest first, two similar sets must share a shingle in their prefixes. The later
it appears in one set, the earlier it must appear in the other. Sets that already collide on the same shingle are
grouped into a family. The index pairs families, so a large group of near duplicates collapses into one entry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.llm.arrays import bounded_batches, map_batches, lengths_to_offsets
from footfall.llm.shingles import shingle_sets
from footfall.operators.joins import Lookup
from footfall.sources.tables import materialize_table

# Approximate maximum number of entries per posting list block. Affects the query plan, not the result.
BLOCK_ENTRIES = 1_024

# Prefix candidates are the lowest-hash shingles, about this many times the prefix length. Frequencies are computed
# only for those. The remaining shingles sort last, by hash; any global order finds every link.
_PREFIX_CANDIDATE_FACTOR = Fraction(4, 3)

_TEXT_BATCH_BYTES = 2 * 2**20


def sketch_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the `size`, `digest` and prefix candidates (`front`) of each text's shingle set.

    The first `counted` candidates are the ones to be ranked by frequency. An empty set has a null digest.
    """
    max_counted_hash = (
        min(int(2**64 * (1 - threshold) * _PREFIX_CANDIDATE_FACTOR), 2**64 - 1) - 2**63
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _TEXT_BATCH_BYTES):
            sets = shingle_sets(batch["text"], width)
            counted_sizes = [
                int(shingles.searchsorted(max_counted_hash, "right"))
                for shingles in sets
            ]
            candidates = [
                shingles[
                    : max(
                        counted_size,
                        len(shingles) - math.ceil(threshold * len(shingles)) + 1,
                    )
                ]
                for shingles, counted_size in zip(sets, counted_sizes, strict=True)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": [*map(len, sets)],
                    "digest": pa.array(
                        [xxh3_128_digest(s) if len(s) else None for s in sets],
                        pa.binary(),
                    ),
                    "counted": counted_sizes,
                    "front": pa.ListArray.from_arrays(
                        lengths_to_offsets([*map(len, candidates)]),
                        np.concatenate(candidates),
                    ),
                }
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id bigint, size bigint, digest binary, counted bigint, front array<bigint>",
    )


def prefix_entries(
    sketches: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per set and prefix `shingle` shared with another set, with its `position` in the set.

    `sets` has one `doc_id` per distinct set, with `size`, `counted` and `copies`. An entry is `indexed` if it is
    early enough to be the first shingle shared with a similar set of equal or greater size.
    """
    candidates = sketches.select(
        "doc_id", "counted", F.posexplode("front").alias("place", "shingle")
    )
    candidates = candidates.selectExpr(
        "doc_id", "shingle", "if(place >= counted, place, NULL) AS place"
    )
    frequencies = materialize_table(
        candidates.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1"),
        "shingle_uses",
    )
    shared = candidates.join(frequencies.hint("shuffle_hash"), "shingle").join(
        sets.hint("shuffle_hash"), "doc_id"
    )

    # Counted shingles unique to one set are the rarest, so shared shingles occupy the last counted positions.
    reverse_window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_first("place"), F.desc("uses"), F.desc("shingle")
    )
    position = F.coalesce(
        "place", F.col("counted") - F.row_number().over(reverse_window)
    )
    entries = shared.where("uses > copies").select(
        "doc_id", "size", "shingle", "uses", position.alias("position")
    )
    suffix_length = F.col("size") - F.col("position")
    in_prefix = (
        suffix_length * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return entries.where(in_prefix).withColumn(
        "indexed", suffix_length >= _min_overlap(2 * F.col("size"), threshold)
    )


def assign_families(entries: DataFrame) -> DataFrame:
    """Return each set in `entries` with its `size` and `family`, a struct of a shingle and an `indexed` flag.

    Each set proposes the earliest of its most frequent shingles, then adopts the most common proposal among the
    sets containing that shingle. Any grouping yields the same links; this one keeps near duplicates together.
    Members of a non-indexed family cannot link to each other.
    """
    priority = F.struct(
        "indexed", F.floor(F.log2("uses")), -F.col("position"), "shingle"
    )
    proposals = entries.groupBy("doc_id", "size").agg(F.max(priority).alias("best"))
    proposals = proposals.select(
        "doc_id", "size", F.struct("best.shingle", "best.indexed").alias("proposal")
    )

    shingle_proposals = entries.select("doc_id", "shingle").join(proposals, "doc_id")
    votes = shingle_proposals.groupBy("shingle", "proposal").agg(
        F.count("*").alias("votes")
    )
    votes = votes.selectExpr(
        "struct(shingle, proposal.indexed) AS proposal",
        "struct(votes, proposal AS family) AS vote",
    )
    family_lookup = materialize_table(
        votes.groupBy("proposal").agg(F.max("vote")["family"].alias("family")),
        "leaders",
    )
    return proposals.join(family_lookup, "proposal").select("doc_id", "size", "family")


def candidate_family_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (`family` < `partner`) that may contain links, given `entries` with a `family` column.

    Each shingle's posting list is split into blocks by set size, and each block is sorted by position. A probe
    prunes blocks by size and minimum position. In the remaining blocks, it uses a lookup table to read entries
    only up to the last position that allows enough overlap.
    """
    by_family = entries.groupBy("shingle", "size", "family")
    probes = by_family.agg(
        F.min("position").alias("position"), F.bool_or("indexed").alias("indexed")
    )
    probes = materialize_table(probes, "probes")
    blocks = materialize_table(
        _build_posting_blocks(probes.where("indexed")), "index_blocks"
    )

    min_overlap = _min_overlap(F.col("size") + F.col("block_size"), threshold)
    max_offset = F.col("block_size") - min_overlap - F.col("earliest")
    candidate_blocks = probes.join(blocks, "shingle").where(
        (F.col("block_size") <= F.col("size"))
        & (F.col("size") - F.col("position") >= min_overlap)
        & (max_offset >= 0)
        & (F.col("families") != F.array("family"))
    )
    num_matches = F.get("up_to", F.least(max_offset, F.size("up_to") - 1).cast("int"))
    matches = candidate_blocks.select(
        "family", F.explode(F.slice("families", 1, num_matches)).alias("partner")
    )
    pairs = matches.selectExpr(
        "least(family, partner) AS family", "greatest(family, partner) AS partner"
    )
    return pairs.where("family != partner").distinct()


def _build_posting_blocks(entries: DataFrame) -> DataFrame:
    """Build blocks per shingle and size: `families` sorted by position, and cumulative counts per position (`up_to`).

    Entries are counted first, so a posting list too long for one row can be hash-partitioned into several blocks.
    """
    block_counts = entries.groupBy("shingle", "size").agg(
        F.ceil(F.count("*") / BLOCK_ENTRIES).alias("parts")
    )
    with_counts = Lookup.of(block_counts.where("parts > 1")).join(
        entries, ["shingle", "size"], "left"
    )
    bucket = F.expr("pmod(xxhash64(family), coalesce(parts, 1)) AS part")
    postings = F.sort_array(F.collect_list(F.struct("position", "family"))).alias(
        "listed"
    )
    blocks = with_counts.groupBy("shingle", F.col("size").alias("block_size"), bucket)
    blocks = blocks.agg(
        postings, F.min("position").alias("earliest"), F.max("position").alias("latest")
    )
    cumulative_counts = "transform(sequence(earliest, latest), last -> size(filter(listed, entry -> entry.position <= last)))"
    return blocks.selectExpr(
        "shingle",
        "block_size",
        "earliest",
        "listed.family AS families",
        f"{cumulative_counts} AS up_to",
    )


def _min_overlap(total_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap two sets need to meet `threshold`, given the sum of their sizes."""
    divisor = threshold.numerator + threshold.denominator
    return F.call_function(
        "div", total_size * threshold.numerator + (divisor - 1), F.lit(divisor)
    )
