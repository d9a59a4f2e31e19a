"""Exact Jaccard self-join on word shingles, sharing work between related sets (Wang et al. 2017).

1. Deduplicate identical shingle sets, keeping one representative document and a count for each.
2. Use the positional index in `footfall.llm.prefix_index` to group related sets into families and generate
   candidate family pairs.
3. Delta-encode each family as a pivot (its consensus set) plus each member's differences from it. Only pivots
   are intersected; member overlaps are derived from the pivot overlap and the deltas.
4. Link all members of a family's core, meaning those within half the maximum distance of the pivot. They match
   by the triangle inequality and need no pairwise comparison, so a huge group of near duplicates takes linear time.
5. Compare the remaining sets in bounded blocks, emitting link counts and spanning edges instead of all pairs.

Shingles are compared by 64-bit hash and whole sets by 128-bit hash; everything else is exact. Counting links is
quadratic in the number of non-core members of a family. Near-duplicate removal needs no counts, so it skips
comparisons between sets that are already known to be connected.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import bounded_batches, map_batches
from footfall.llm.components import connected_components
from footfall.llm.documents import dedupe_by_key
from footfall.llm.prefix_index import (
    candidate_family_pairs,
    assign_families,
    prefix_entries,
    sketch_sets,
)
from footfall.llm.shingles import (
    Block,
    majority_shingles,
    contains,
    shingle_sets,
    meets_jaccard_threshold,
)
from footfall.operators.joins import bloom_filter_rows, split_by_bloom_filter
from footfall.sources.tables import materialize_table

# Approximate block size limits; whichever is reached first applies. Neither affects the result.
BLOCK_SHINGLES = 2**18
BLOCK_SETS = 512

# Number of blocks per family to compare against in the first pass when only connected components are needed.
# Does not affect the resulting components.
LEADING_BLOCKS = 4

# All blocks of a large family compute their pivot from the same sample of members.
_PIVOT_SAMPLE_SIZE = 9

_BATCH_BYTES = 4 * 2**20

_BLOCK_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "number": pa.int64(),
        "is_core": pa.bool_(),
        "ids": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the minimum id in its connected
    component) and `n_links` (the number of other documents it links to directly). ASCII letters are lowercased.

    A text shorter than `shingle_words` has one shingle. A text that is null or has no words has no shingles or
    links. The threshold is inclusive. Rows with a null id are dropped and the rest are deduplicated by id (see
    `dedupe_by_key`). Empty input produces empty output, and other columns are ignored.
    """
    index = _Index.of(docs, shingle_words, threshold)
    links = index.all_links(index.members, index.pairs)
    return _summarise_by_document(index.sketches, index.sets, links)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each `jaccard_join` component, preserving all columns."""
    index = _Index.of(docs, shingle_words, threshold)
    components = index.sets.join(_find_component_roots(index), "doc_id", "left").where(
        "copies > 1 OR root IS NOT NULL"
    )
    components = materialize_table(
        components.selectExpr("digest", "coalesce(root, doc_id) AS root"), "components"
    )
    duplicate_ids = materialize_table(
        index.sketches.join(components, "digest")
        .where("doc_id != root")
        .select("doc_id"),
        "copies",
    )
    rows = dedupe_by_key(docs).select(
        F.col("doc_id").cast("bigint"), F.struct("*").alias("row")
    )
    candidates, unmatched = split_by_bloom_filter(rows, duplicate_ids, ["doc_id"])
    return unmatched.union(
        candidates.join(duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti")
    ).select("row.*")


@dataclass(frozen=True)
class _Index:
    """Intermediate join tables: `texts`, `sketches`, distinct `sets`, family `members` and candidate `pairs`."""

    width: int
    threshold: Fraction
    texts: DataFrame
    sketches: DataFrame
    sets: DataFrame
    members: DataFrame
    pairs: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, width: int, threshold: float) -> _Index:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)
        texts = dedupe_by_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
        sketches = materialize_table(sketch_sets(texts, width, ratio), "sketches")
        sets = sketches.where("size > 0").groupBy("digest", "size", "counted")
        sets = materialize_table(
            sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")),
            "sets",
        )

        entries = materialize_table(prefix_entries(sketches, sets, ratio), "entries")
        members = _assign_blocks(
            materialize_table(assign_families(entries), "families")
        )
        pairs = candidate_family_pairs(
            entries.join(members.select("doc_id", "family"), "doc_id"), ratio
        )
        pairs = materialize_table(
            pairs.union(
                members.where("has_pairs").select("family", "family").distinct()
            ),
            "pairs",
        )
        return cls(width, ratio, texts, sketches, sets, members, pairs)

    def blocks(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Build and materialize the blocks of every family that appears in `pairs`."""
        paired_members = members.join(
            pairs.select("family").union(pairs.select("partner")), "family", "left_semi"
        )
        paired_members = materialize_table(
            paired_members.join(self.sets.select("doc_id", "copies"), "doc_id"),
            "involved",
        )
        return materialize_table(
            _build_blocks(self.texts, paired_members, self.width, self.threshold),
            "blocks",
        )

    def links(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Compute and materialize the links within family cores and within the given block pairs."""
        return materialize_table(
            _compare_blocks(blocks, block_pairs, self.threshold).union(
                _links_in_cores(blocks)
            ),
            "links",
        )

    def all_links(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        blocks = self.blocks(members, pairs)
        return self.links(blocks, _candidate_block_pairs(pairs, blocks, blocks))


def _find_component_roots(index: _Index) -> DataFrame:
    """Map each set's `doc_id` to its `root`, the minimum id in its component. Roots themselves are omitted.

    The first pass compares each block only with the leading blocks of its own and its partner families, which
    connects most of a large group in linear time. The second pass compares members of the remaining blocks, but
    only where a link could still merge components.
    """
    blocks = index.blocks(index.members, index.pairs)
    is_leading = F.col("number") < LEADING_BLOCKS
    leading = blocks.where(is_leading)
    remaining = blocks.where(~is_leading)
    links = index.links(
        blocks,
        _candidate_block_pairs(index.pairs, leading, blocks).union(
            _candidate_block_pairs(index.pairs, remaining, leading)
        ),
    )
    roots = connected_components(links.select("doc_id", "reaches")).toDF(
        "doc_id", "root"
    )

    remaining_members = index.members.where(F.col("block") >= LEADING_BLOCKS)
    if remaining_members.count() == 0:
        return roots
    regrouped = materialize_table(
        _split_by_main_component(remaining_members, roots), "regrouped"
    )
    unresolved_pairs = materialize_table(
        _unresolved_pairs(index.pairs, regrouped), "open_pairs"
    )
    if unresolved_pairs.count() == 0:
        return roots
    links = index.all_links(_assign_blocks(regrouped), unresolved_pairs)
    return connected_components(roots.union(links.select("doc_id", "reaches"))).toDF(
        "doc_id", "root"
    )


def _split_by_main_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Split each family into the members of its largest component (`main`) and the rest.

    The new `family` struct records the original family as `origin`. Only members outside the main component are
    marked `indexed`, since only they still need to be compared with each other.
    """
    with_roots = members.join(roots, "doc_id", "left").withColumn(
        "root", F.coalesce("root", "doc_id")
    )
    main_components = with_roots.groupBy("family", "root").count().groupBy("family")
    main_components = materialize_table(
        main_components.agg(F.max(F.struct("count", "root"))["root"].alias("main")),
        "mains",
    )
    return with_roots.join(main_components, "family").selectExpr(
        "doc_id",
        "size",
        "struct(family AS origin, main, root != main AS indexed) AS family",
    )


def _unresolved_pairs(pairs: DataFrame, regrouped: DataFrame) -> DataFrame:
    """Map `pairs` onto the split families, dropping pairs that are already within one component."""
    subfamilies = (
        regrouped.groupBy("family")
        .agg(F.min("doc_id").alias("eldest"))
        .select("family.*", "eldest")
    )
    subfamilies = materialize_table(subfamilies, "parts")
    joined = pairs.join(
        subfamilies.selectExpr("origin AS family", "struct(*) AS ours"), "family"
    )
    joined = joined.join(
        subfamilies.selectExpr("origin AS partner", "struct(*) AS theirs"), "partner"
    )
    return (
        joined.where("ours.indexed OR theirs.indexed OR ours.main != theirs.main")
        .selectExpr(
            "least(ours.eldest, theirs.eldest) AS family",
            "greatest(ours.eldest, theirs.eldest) AS partner",
        )
        .distinct()
    )


def _assign_blocks(families: DataFrame) -> DataFrame:
    """Assign each `doc_id` a `block` out of its family's `blocks`, and re-key `family` by its minimum id."""
    load = F.sum(F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS)))
    family_stats = families.groupBy("family").agg(
        F.min("doc_id").alias("eldest"),
        F.ceil(load).alias("blocks"),
        ((F.count("*") > 1) & F.col("family.indexed")).alias("has_pairs"),
    )
    members = families.join(materialize_table(family_stats, "census"), "family")
    block_expr = "if(doc_id = eldest, 0, pmod(xxhash64(doc_id), blocks)) AS block"
    members = members.selectExpr(
        "doc_id", "size", "eldest AS family", block_expr, "blocks", "has_pairs"
    )
    return materialize_table(members, "members")


def _build_blocks(
    texts: DataFrame, members: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    with_text = bloom_filter_rows(texts, members, ["doc_id"]).join(
        members.hint("shuffle_hash"), "doc_id"
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct("doc_id", "copies", "text"))
    ).alias("members")
    grouped = with_text.groupBy("family", "block", "blocks").agg(sorted_members)
    pivot_samples = grouped.where("block = 0 AND blocks > 1").select(
        "family",
        F.slice("members.text", 1, _PIVOT_SAMPLE_SIZE).alias("voters"),
        F.expr("explode(sequence(0L, blocks - 1)) AS block"),
    )
    rows = grouped.join(pivot_samples.hint("shuffle_hash"), ["family", "block"], "left")
    return map_batches(
        rows,
        partial(_encode_blocks, width, threshold),
        from_arrow_schema(_BLOCK_SCHEMA),
    )


def _encode_blocks(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each group of members as up to two blocks: one for core members and one for the rest."""
    encoded, buffered_bytes = [], 0
    for batch in batches:
        block_keys = (
            batch.select(["family", "block"])
            .rename_columns(["family", "number"])
            .to_pylist()
        )
        for block_key, members, pivot_sample in zip(
            block_keys, batch["members"], batch["voters"], strict=True
        ):
            ids, copies = (
                members.values.field(name).to_numpy() for name in ("doc_id", "copies")
            )
            sets = shingle_sets(members.values.field("text"), width)
            pivot = majority_shingles(
                shingle_sets(pivot_sample.values, width)
                if pivot_sample.is_valid
                else sets
            )
            overlaps, sizes = np.array(
                [(contains(pivot, shingles).sum(), len(shingles)) for shingles in sets]
            ).T
            in_core = meets_jaccard_threshold(
                overlaps, sizes + len(pivot), (1 + threshold) / 2
            )
            for is_core in set(in_core.tolist()):
                indices = np.flatnonzero(in_core == is_core)
                block = Block.around(
                    pivot, [sets[i] for i in indices], ids[indices], copies[indices]
                )
                row = block_key | {
                    "is_core": is_core,
                    "ids": block.ids,
                    "copies": block.copies,
                }
                encoded.append(row | {"block": pickle.dumps(block)})
                buffered_bytes += len(encoded[-1]["block"])
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(encoded, _BLOCK_SCHEMA)
                encoded, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(encoded, _BLOCK_SCHEMA)


def _candidate_block_pairs(
    pairs: DataFrame, left_blocks: DataFrame, right_blocks: DataFrame
) -> DataFrame:
    """Pair each family's `left_blocks` with its partner's `right_blocks`, identifying blocks by their first id.

    Within a family, each block pair appears once and core blocks are not paired with each other.
    """
    block_pairs = pairs.join(
        left_blocks.selectExpr("family", "is_core", "ids[0] AS ours"), "family"
    )
    block_pairs = block_pairs.where("family != partner OR NOT is_core").drop("is_core")
    block_pairs = block_pairs.join(
        right_blocks.selectExpr("family AS partner", "is_core", "ids[0] AS theirs"),
        "partner",
    )
    return block_pairs.where("family != partner OR is_core OR ours <= theirs").select(
        "ours", "theirs"
    )


def _compare_blocks(
    blocks: DataFrame, block_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare each block pair, returning `doc_id`, a link count (`links`) and a connected id (`reaches`)."""
    block_pairs = block_pairs.join(
        blocks.selectExpr("ids[0] AS ours", "block AS our_block"), "ours"
    )
    # Shuffle the pairs with one block attached, so they are spread across tasks by size even with few blocks.
    block_pairs = block_pairs.join(
        blocks.selectExpr("ids[0] AS theirs", "block").hint("merge"), "theirs"
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "block", _BATCH_BYTES):
            links = []
            for left_payload, right_payload in zip(
                batch["our_block"], batch["block"], strict=True
            ):
                left_block = pickle.loads(left_payload.as_py())
                right_block = (
                    left_block
                    if right_payload == left_payload
                    else pickle.loads(right_payload.as_py())
                )
                links.append(left_block.links(right_block, threshold))
            yield pa.record_batch(
                list(np.hstack(links)), names=["doc_id", "links", "reaches"]
            )

    return map_batches(
        block_pairs, compare_batches, "doc_id bigint, links bigint, reaches bigint"
    )


def _links_in_cores(blocks: DataFrame) -> DataFrame:
    core_members = blocks.where("is_core").select(
        "family", F.inline(F.arrays_zip("ids", "copies"))
    )
    totals = core_members.groupBy("family").agg(
        F.sum("copies").alias("documents"), F.min("ids").alias("reaches")
    )
    linked = core_members.join(materialize_table(totals, "cores"), "family").where(
        "documents > copies"
    )
    return linked.selectExpr("ids AS doc_id", "documents - copies AS links", "reaches")


def _summarise_by_document(
    sketches: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(links.select("doc_id", "reaches")).toDF(
        "doc_id", "root"
    )
    degrees = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    by_set = (
        sets.join(roots, "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .where("copies > 1 OR links > 0")
    )
    by_set = by_set.selectExpr(
        "digest",
        "coalesce(root, doc_id) AS root",
        "zeroifnull(links) + copies - 1 AS links",
    )
    return sketches.join(
        materialize_table(by_set, "components"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "zeroifnull(links) AS n_links",
    )
