"""Read and write Parquet tables and CSV exports, each stored by `name` directly under `folder`."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.runtime import new_shared_path, run_concurrently

logger = logging.getLogger(__name__)

# Quotes inside a field are doubled, as spreadsheets expect, and text is never trimmed.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    path = f"{folder}/{name}.parquet"
    frame.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    logger.info("wrote %s", path)
    stored_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return stored_df.selectExpr(*(f"`{column}`" for column in frame.columns))


def materialize_table(frame: DataFrame, name: str) -> DataFrame:
    """Materialize a large intermediate result in shared storage so downstream reads can prune columns."""
    return write_table(frame, new_shared_path(frame.sparkSession, "scratch"), name)


def write_csv(frame: DataFrame, folder: str, name: str) -> None:
    """Write CSV part files with a header in overwrite mode. Null and NaN become empty fields."""
    select_exprs = (
        f"nanvl(`{column}`, NULL) AS `{column}`" if dtype == "double" else f"`{column}`"
        for column, dtype in frame.dtypes
    )
    frame.selectExpr(*select_exprs).write.csv(
        f"{folder}/{name}", mode="overwrite", **_CSV_DIALECT
    )
    logger.info("wrote %s/%s", folder, name)


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on any header or value that does not match it."""
    return spark.read.csv(
        f"{folder}/{name}", schema, mode="FAILFAST", enforceSchema=False, **_CSV_DIALECT
    )


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each report as CSV under `folder`/reports."""
    write_tasks = (
        partial(write_csv, report_df, f"{folder}/reports", name)
        for name, report_df in reports.items()
    )
    run_concurrently(spark, write_tasks)
