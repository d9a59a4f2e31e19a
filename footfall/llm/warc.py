"""Write web pages to sharded WARC archives that are byte-identical across runs, and read them back.

1. A narrow table of digests and sizes is used to find revisits and to split the pages into `page_id` ranges of
   equal byte size. Spark's own range partitioning relies on sampling, so it would not be deterministic.
2. Pages are shuffled once, into one partition per range. Each task streams its range into files, rolling over
   to a new file whenever the next compressed record would not fit.
3. Each file is written under a temporary name and renamed once complete. Retried tasks produce the same files.
4. The manifest is written last. Readers open only the files it lists, so they never see a partial archive.

The folder may be on any file system that both Spark and PyArrow can reach from every executor.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import batches_by_group, bounded_batches, map_batches
from footfall.llm.documents import dedupe_by_key, coalesce_empty
from footfall.llm.warc_format import info_record, page_record, read_pages
from footfall.operators.joins import Lookup
from footfall.operators.running import running_totals
from footfall.sources.tables import materialize_table

# Capped because every task receives the range boundaries. At the cap, ranges grow and span more files instead.
MAX_RANGES = 1_000_000

# This many ranges give enough parallelism for a cluster, so from here ranges grow until each fills a few files.
_TARGET_RANGES = 4_096
_FILES_PER_RANGE = 8

_HEADER_BYTES = 500
_BATCH_BYTES = 4 * 2**20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "target_uri": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Settings for writing a WARC archive.

    `file_bytes` is the maximum compressed file size, and `range_bytes` is the minimum uncompressed size per task.
    Payloads under `min_revisit_bytes` are never deduplicated. All records use the fixed `date`, since wall-clock
    timestamps would make the output nondeterministic.
    """

    file_bytes: int = 2**30
    range_bytes: int = 16 * 2**20
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: WarcLayout = WarcLayout()
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to a new archive, and return its manifest.

    The payload is the UTF-8 encoded html. Among pages with identical payloads, the one with the smallest id is
    written as a response and the others as revisits of it. File names sort in page order.

    Null html becomes an empty payload, and a null or empty URL becomes `urn:page:<id>`. Whitespace, control and
    non-ASCII characters in a URL are percent-encoded. A record larger than `file_bytes` gets its own file. Rows
    with a null id are dropped, and the rest are deduplicated by id (see `dedupe_by_key`). Empty input produces
    an empty manifest. Other columns are ignored. The write fails if the folder already has a manifest.
    """
    spark = pages.sparkSession
    pages = dedupe_by_key(
        pages.select(F.col("page_id").cast("bigint"), "url", "html"), "page_id", "html"
    )
    pages = pages.select(
        "page_id", "url", coalesce_empty("html").cast("binary").alias("payload")
    )
    digests = pages.selectExpr(
        "page_id",
        "unhex(sha2(payload, 256)) AS digest",
        "bigint(length(payload)) AS bytes",
    )
    digests = materialize_table(digests, "digests")
    range_boundaries = _range_starts(digests, layout)[1:]

    @F.arrow_udf("int")
    def get_range_id(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(range_boundaries, page_ids.to_numpy(), side="right"),
            pa.int32(),
        )

    (
        Lookup.of(_find_revisits(digests, layout.min_revisit_bytes))
        .join(pages, ["page_id"], "left")
        .withColumn("range", get_range_id("page_id"))
        .repartitionById(len(range_boundaries) + 1, F.col("range"))
        .sortWithinPartitions("page_id")
        .transform(
            map_batches,
            partial(_write_ranges, _resolve_uri(spark, folder), layout),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
        .write.json(f"{folder}/manifest")
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per `file`, with `first_page_id`, `last_page_id`, counts of `records` and `bytes`, and `sha256`."""
    return spark.read.json(
        f"{folder}/manifest", from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per page, raising an error if a digest or a manifest count does not match.

    The columns are `page_id`, `payload_bytes`, `payload_digest` (SHA-256), `record_type`, `refers_to`,
    `target_uri`, `file` and `payload`. A revisit has a null payload, which is stored with the page it refers to.
    """
    manifest = read_manifest(spark, folder)
    files = manifest.repartitionByRange(max(1, manifest.count()), "file")
    return map_batches(
        files,
        partial(_read_files, _resolve_uri(spark, folder)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    eligible = digests.where(F.col("bytes") >= min_bytes)
    originals = eligible.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("pages")
    )
    duplicates = eligible.join(
        materialize_table(originals.where("pages > 1"), "originals"), "digest"
    ).where("page_id != refers_to")
    return duplicates.select("page_id", "refers_to")


def _range_starts(digests: DataFrame, layout: WarcLayout) -> np.ndarray:
    """Return the first page id of each range in ascending order. There are at most `MAX_RANGES` ranges."""
    sizes = digests.selectExpr(
        "page_id", f"bytes + {_HEADER_BYTES} AS bytes", "0 AS archive"
    )
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    target_bytes = min(
        total_bytes // _TARGET_RANGES, _FILES_PER_RANGE * layout.file_bytes
    )
    range_bytes = max(
        layout.range_bytes, target_bytes, math.ceil(total_bytes / MAX_RANGES)
    )
    cumulative = running_totals(sizes, ["archive"], F.asc("page_id"), ["bytes"])
    starts = cumulative.groupBy(
        F.expr(f"(bytes_so_far - bytes) div {range_bytes}")
    ).agg(F.min("page_id").alias("page_id"))
    return np.sort(starts.select("page_id").toArrow()["page_id"].to_numpy())


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve `folder` as Spark does and return a URI for PyArrow, which would treat a bare path as local."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return re.sub("^s3a:", "s3:", qualified.toUri().toASCIIString())


def _write_ranges(
    uri: str, layout: WarcLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path)
    for range_id, range_batches in batches_by_group(batches, "range"):
        for file_name, records in groupby(
            _assign_records_to_files(range_id, range_batches, layout), itemgetter(0)
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_file(filesystem, path, file_name, records)], _MANIFEST_SCHEMA
            )


def _assign_records_to_files(
    range_id: int, batches: Iterable[pa.RecordBatch], layout: WarcLayout
) -> Iterator[tuple[str, int | None, bytes]]:
    """Yield (file name, page id, compressed record) for a range. Each file's leading warcinfo record has no page id."""
    file_name, file_count, file_size = "", 0, 0
    for batch in bounded_batches(batches, "payload", _BATCH_BYTES):
        for page in batch.to_pylist():
            record = page_record(
                page["page_id"],
                page["url"],
                page["payload"],
                page["refers_to"],
                layout.date,
            )
            if not file_count or file_size + len(record) > layout.file_bytes:
                file_name = f"pages-{range_id:07d}-{file_count:06d}.warc.gz"
                warcinfo = info_record(file_name, layout.date)
                file_count = file_count + 1
                file_size = len(warcinfo)
                yield file_name, None, warcinfo
            file_size += len(record)
            yield file_name, page["page_id"], record


def _write_file(
    filesystem: fs.FileSystem,
    path: str,
    file_name: str,
    records: Iterable[tuple[str, int | None, bytes]],
) -> dict:
    """Write one file under a temporary name, rename it, and return its manifest entry."""
    temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}.tmp"
    entry = {"file": file_name, "records": 0, "bytes": 0}
    digest = hashlib.sha256()
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for _, page_id, record in records:
            stream.write(record)
            digest.update(record)
            entry["bytes"] += len(record)
            if page_id is not None:
                entry.setdefault("first_page_id", page_id)
                entry |= {"last_page_id": page_id, "records": entry["records"] + 1}
    filesystem.move(temp_path, f"{path}/{file_name}")
    return entry | {"sha256": digest.hexdigest()}


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        pages, buffered_bytes, record_count = [], 0, 0
        with filesystem.open_input_file(f"{path}/{entry['file']}") as archive:
            for record_count, page in enumerate(read_pages(archive), 1):
                pages.append(page | {"file": entry["file"]})
                buffered_bytes += len(page.get("payload", b"")) + _HEADER_BYTES
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
                    pages, buffered_bytes = [], 0
            if (record_count, archive.size()) != (entry["records"], entry["bytes"]):
                raise ValueError(f"{entry['file']} does not match the manifest")
        yield pa.RecordBatch.from_pylist(pages, _RECORD_SCHEMA)
