"""Five-stage pipeline that turns raw documents into packed training sequences using `footfall.llm` operators.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its result is
checkpointed as Parquet on shared storage before the next stage reads it, so a failure recomputes at most one
stage. Every stage except the last preserves its input columns, including any extra ones.

Every stage returns an empty result for empty input. Rows with a null id are dropped and ids are deduplicated
by the end of the second stage; only the mixing stage intentionally reintroduces duplicate ids.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.documents import WORD
from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.quality_rules import choose_cutoffs, filter_documents
from footfall.llm.queries import standard_mix, standard_packing
from footfall.llm.repeats import strip_repeated_spans
from footfall.runtime import new_shared_path, session_builder
from footfall.sources.tables import read_table

# Fifty words of prose are about 300 bytes. This threshold allows for short words but is well above a common phrase.
MIN_PASSAGE_BYTES = 240


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_documents(
        docs, choose_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts with no words are never grouped."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, recompute `n_chars`, and drop documents with no words left."""
    trimmed_df = strip_repeated_spans(docs, MIN_PASSAGE_BYTES).where(
        F.col("text").rlike(WORD)
    )
    return trimmed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target mix, emitting each document 0, 1 or 2 times. Texts with no words are excluded."""
    return standard_mix(docs).mixed()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, and return each chunk with its ids and position."""
    return standard_packing(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, write each result under `output_dir`, and return the final one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = f"{output_dir}/{name}.parquet"
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline in a new directory on shared storage and return the packed chunks."""
    return run_stages(spark, sf_dir, new_shared_path(spark, "corpus"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for every stage's result; packing.parquet is the last",
    )
    args = parser.parse_args()
    run_stages(session_builder("corpus").getOrCreate(), args.tables, args.output)


if __name__ == "__main__":
    main()
