"""Tests for reading CSV files and writing exports."""

import gzip

import pytest
from footfall.plans.scorecards import write_model_results
from footfall.sources.tables import read_csv, write_csv

HEADER = "timestamp,visitorid,event,itemid"


def test_csv_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    schema = "id bigint, text string, value double"
    write_csv(spark.createDataFrame([(9, "old", 9.0)], schema), str(tmp_path), "table")
    rows = [(1, ' a,"b" µ ', 0.1 + 0.2), (2, None, 5e-324), (3, "\\", None)]
    write_csv(
        spark.createDataFrame([*rows, (4, "x", float("nan"))], schema),
        str(tmp_path),
        "table",
    )
    assert sorted(
        map(tuple, read_csv(spark, str(tmp_path), "table", schema).collect())
    ) == [*rows, (4, "x", None)]


def test_model_results_are_written_to_single_file_with_four_decimals(spark, tmp_path):
    rows = [("b, c", 0.00012, None), ("a", 1.0, -0.56789)]
    results = spark.createDataFrame(rows, "model string, f1 double, mcc double")
    write_model_results(results, str(tmp_path))
    (csv_path,) = (tmp_path / "model_results").glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        "model,f1,mcc",
        "a,1.0000,-0.5679",
        '"b, c",0.0001,',
    ]
