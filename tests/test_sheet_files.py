"""Worksheet grids stored as JSON lines, and CSV type inference."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.cells import normalize_numeric_columns
from ledgerspark.plans import steps
from ledgerspark.schema import LEDGER_SCHEMA
from ledgerspark.sources import sheets as S
from ledgerspark.sources import snapshot_files as SF

# Made-up exported worksheets: a ledger sheet in three workbooks and a notes sheet.
GRIDS = [
    {"workbook": "a", "sheet": "data", "values": [["year", "item", "cost"], ["2023", "007", "1,200.50"], ["2023", "1_000"]]},
    {"workbook": "b", "sheet": "data", "values": [["cost", "year", "item"], ["1e3", "2024", "12d"]]},
    {"workbook": "c", "sheet": "data", "values": [["year", "item", "cost"]]},
    {"workbook": "a", "sheet": "notes", "values": [["text"], ["not ledger data"]]},
]


@pytest.fixture()
def grid_file(scratch):
    path = f"{scratch}/exports.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        for grid in GRIDS:
            fh.write(json.dumps(grid) + "\n")
    return path


def test_records_of_one_sheet(spark, grid_file):
    grids = S.sheet_grids(S.read_grid_files(spark, grid_file), "data")
    records = S.grid_records(grids, columns=["year", "item", "cost"], keep=["workbook"])
    normal = normalize_numeric_columns(records, ["year", "item", "cost"])
    got = sorted((r.year, r.item, r.cost) for r in normal.collect())
    assert got == [("2023", "1_000", ""), ("2023", "7", "1200.5"), ("2024", "12d", "1000.0")]


def test_unknown_sheet_and_repeated_header_are_errors(spark, grid_file, scratch):
    grids = S.read_grid_files(spark, grid_file)
    with pytest.raises(ValueError, match="no worksheet"):
        S.sheet_grids(grids, "Data")
    bad = f"{scratch}/bad.jsonl"
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"workbook": "x", "sheet": "data", "values": [["year", "year"], ["1", "2"]]}) + "\n")
    with pytest.raises(Exception, match="repeated or missing header"):
        S.grid_records(S.read_grid_files(spark, bad), columns=["year"], keep=["workbook"]).collect()


def test_large_snapshot_files_are_loaded_in_a_task_each(spark, scratch, monkeypatch):
    """A ledger made up for the test: few, very long texts, exported to four files."""
    monkeypatch.setitem(SF.FILE_OPTIONS, "maxRecordsPerFile", "18")
    values = {"year": F.lit(2024), "cost": F.lit(1.5), "item": F.repeat(F.lit("x"), 1_000_000), "book_id": F.col("id")}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA]
    spark.range(0, 72, 1, 1).select(*columns).write.parquet(f"{scratch}/raw_data.parquet")
    context, cores = spark.sparkContext, "spark.sql.files.minPartitionNum"
    context.setJobGroup(scratch, "load")
    spark.conf.set(cores, "1")  # as if the files were many for each core
    try:
        loaded = steps.table_replace_load(spark, scratch)
        status = context.statusTracker()
        stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup(scratch) for s in status.getJobInfo(job).stageIds]
    finally:
        spark.conf.unset(cores)
        context.setLocalProperty("spark.jobGroup.id", None)
    # The column types are found in one pass over the files, and the table is written in another.
    assert [s.numCompletedTasks for s in stages if s].count(4) == 2
    assert loaded.agg(F.sum("year"), F.countDistinct("book_id")).first() == (72 * 2024, 72)
