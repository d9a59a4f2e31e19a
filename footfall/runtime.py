"""Spark runtime helpers: session setup, shared storage and shipping this package to executors."""

from __future__ import annotations

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

CONCURRENT_JOBS = 8

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def session_builder(app_name: str = "footfall") -> SparkSession.Builder:
    """Return a session builder with the recommended options, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="footfall-"))
    return configured_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the plan, so reading them launches no tasks."""
    rows, struct_type = list(rows), StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def cache_isolated(df: DataFrame) -> DataFrame:
    """Cache `df` for repeated passes. Lost blocks are recomputed; the caller must unpersist the result.

    Spark shares one cache entry among equivalent plans. An always-true filter makes this plan unique,
    so a concurrent job neither blocks on the entry nor unpersists it.
    """
    return df.where(f"'{uuid.uuid4().hex}' IS NOT NULL").persist()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps in a thread pool, so that short Spark jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the application's Python tasks, even where it is not installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            # Write directly to the SparkFiles root; otherwise running tasks race to copy the archive in local mode.
            archive_path = Path(
                SparkFiles.getRootDirectory(),
                f"{package_dir.name}-{uuid.uuid4().hex}.zip",
            )
            with zipfile.ZipFile(archive_path, "w") as archive:
                for source_path in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        str(source_path.relative_to(package_dir.parent)),
                        source_path.read_bytes(),
                    )
            sc.addPyFile(str(archive_path))
        _shipped_app_ids.add(sc.applicationId)
