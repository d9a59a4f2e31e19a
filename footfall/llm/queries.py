"""Predefined corpus queries. Each applies one operator to a full table under `sf_dir` and reports the result.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `pages` (page_id,
url, html) and `embeddings` (vec_id, embedding). Output files go to a new subdirectory of the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.jaccard_join import jaccard_join
from footfall.llm.mixing import Mix, mix_sources
from footfall.llm.packing import pack_documents
from footfall.llm.quality_classifier import fit_line_model, score_documents
from footfall.llm.quality_rules import choose_cutoffs, apply_quality_rules
from footfall.llm.repeats import find_repeated_spans
from footfall.llm.token_store import (
    read_token_store,
    with_corpus_start,
    write_token_store,
)
from footfall.llm.tokens import tokenizer_path
from footfall.llm.top_k import quantize, top_matches
from footfall.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from footfall.llm.warc import read_warc, write_warc
from footfall.runtime import new_shared_path
from footfall.sources.tables import materialize_table, read_table

# Site rules as (host, path prefix, verdict).
SITES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# URL blocklist: gambling, adult, pharma, spam and advertising hostnames, plus non-content paths.
BLOCKED_PATTERNS = (
    "||casino^",
    "||poker^",
    "||betting^",
    "||free-bets^",
    "||adult^",
    "||porn^",
    "||xxx^",
    "||viagra^",
    "-pills.",
    "||spam^",
    "||ads^",
    "||adserver^",
    "/wp-login.php^",
    "/wp-admin/",
    "/cart/*?add=",
    ".exe|",
)


def token_store_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents as grammar-compressed token ids, then read them back and return offsets and checksums."""
    output_dir = new_shared_path(spark, "token_store")
    write_token_store(
        read_table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    stored = (
        read_token_store(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return with_corpus_start(stored, output_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and return each chunk's position and checksum."""
    return standard_packing(read_table(spark, sf_dir, "documents")).drop("copy", "ids")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, sf_dir, "documents"), shingle_words=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a line-level quality model, holding a third of the labels out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, sf_dir, "documents")
    model = fit_line_model(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes, and return per-document removal stats and a hash of the rest."""
    return find_repeated_spans(
        read_table(spark, sf_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.last - span.first) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to every document, with cutoffs calibrated per language on the labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    verdicts = apply_quality_rules(
        docs, choose_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    )
    return verdicts.drop(
        "n_lines", "n_capitals", "n_digits", "n_exclamations", "failed_rules"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights, and return the number of words taken from each document."""
    return standard_mix(read_table(spark, sf_dir, "documents")).usage()


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page using the site rules, falling back to the pattern blocklist."""
    sites = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, site)) for site in SITES)))
    )
    patterns = spark.range(1).select(
        F.explode(F.lit(list(BLOCKED_PATTERNS))), F.lit(BLOCK)
    )
    rules = compile_site_rules(sites.toDF("host", "path", "verdict")).union(
        compile_pattern_rules(patterns.toDF("pattern", "verdict"))
    )
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = materialize_table(
        quantize(read_table(spark, sf_dir, "embeddings"), scale=256), "vectors"
    )
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    output_dir = new_shared_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Mix sources with repeating weights 3, 1, 2, a budget of 1.5x the corpus and at most two epochs."""
    return mix_sources(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def standard_packing(docs: DataFrame) -> DataFrame:
    """Pack byte-level BPE ids into 1,024-token sequences, with end-of-document id 0 and a checksum per chunk."""
    chunks = pack_documents(
        docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=1024
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )
