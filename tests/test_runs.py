"""Freshness grading at its boundaries and the run-log checks."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.plans import runs as R
from ledgerspark.schema import LEDGER_BOOK_SCHEMA, LOAD_RUN_SCHEMA

AS_OF = dt.datetime(2024, 1, 31, 12, 0, 0)


def books(spark, ids):
    return spark.createDataFrame(
        [(b, "wb", "data", None, "d", "t", "k", AS_OF) for b in ids], LEDGER_BOOK_SCHEMA
    )


def loads(spark, rows):
    return spark.createDataFrame(rows, LOAD_RUN_SCHEMA)


def run(run_id, book, finished, state="COMPLETED", flow="table_load"):
    started = finished - dt.timedelta(seconds=30) if finished else AS_OF - dt.timedelta(days=1)
    return (run_id, book, flow, state, started, finished, 10, "t")


def test_freshness_boundaries(spark):
    h = dt.timedelta(hours=1)
    s = dt.timedelta(seconds=1)
    rows = [
        run(1, 1, AS_OF),
        run(2, 2, AS_OF - 8 * h),
        run(3, 3, AS_OF - 8 * h - s),
        run(4, 4, AS_OF - 16 * h),
        run(5, 5, AS_OF - 16 * h - s),
        run(6, 6, AS_OF - h, state="FAILED"),
        run(7, 7, AS_OF + h),  # after as_of: not yet happened
        run(8, 8, AS_OF - h, flow="sheet_export"),
        run(9, 2, AS_OF - 8 * h),  # a repeat changes nothing
    ]
    graded = R.freshness(books(spark, range(1, 10)), loads(spark, rows), F.lit(AS_OF).cast("timestamp"))
    status = {r.book_id: r.status for r in graded.collect()}
    assert status == {1: "pass", 2: "pass", 3: "warn", 4: "warn", 5: "error", 6: "error", 7: "error", 8: "error", 9: "error"}
    ages = {r.book_id: r.age_seconds for r in graded.collect()}
    assert ages[2] == 28800.0 and ages[9] is None


def test_gaps_between_loads(spark):
    t = AS_OF
    h = dt.timedelta(hours=1)
    rows = [run(1, 1, t), run(2, 1, t + 9 * h), run(3, 1, t + 9 * h), run(4, 1, t + 30 * h), run(5, 1, t + 31 * h)]
    gaps = R.load_gaps(loads(spark, rows)).orderBy("from_loaded_at").collect()
    assert [(g.gap_seconds, g.level) for g in gaps] == [(9 * 3600.0, "warn"), (21 * 3600.0, "error")]


def test_grade_any_table_by_its_newest_load_time(spark, data_root):
    import os

    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "events.parquet"))
    day = dt.datetime(2024, 1, 31)
    got = [
        R.grade_freshness(events, "ts", day.replace(hour=h)).first().status for h in (4, 12, 20)
    ]
    assert got == ["pass", "warn", "error"]


def test_grade_freshness_boundaries_and_empty_input(spark):
    rows = [(AS_OF - dt.timedelta(hours=8),), (None,)]
    df = spark.createDataFrame(rows, "loaded_at timestamp")
    assert R.grade_freshness(df, "loaded_at", AS_OF).first().status == "pass"
    late = AS_OF + dt.timedelta(seconds=1)
    assert R.grade_freshness(df, "loaded_at", late).first().status == "warn"
    assert R.grade_freshness(df, "loaded_at", AS_OF + dt.timedelta(hours=8)).first().status == "warn"
    assert R.grade_freshness(df, "loaded_at", AS_OF + dt.timedelta(hours=8, seconds=1)).first().status == "error"
    nulls = spark.createDataFrame([(None,)], "loaded_at timestamp")
    empty = spark.createDataFrame([], "loaded_at timestamp")
    assert R.grade_freshness(nulls, "loaded_at", AS_OF).first().status == "error"
    assert R.grade_freshness(empty, "loaded_at", AS_OF).first().status == "error"


def test_report_carries_each_books_freshness(spark, data_root):
    from ledgerspark.plans.reports import monthly_pnl_by_book

    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        got = R.monthly_pnl_freshness(spark, data_dir).collect()
        key = lambda rows: sorted(map(tuple, rows), key=str)
        assert key(r[:6] for r in got) == key(monthly_pnl_by_book(spark, data_dir).collect())
        want = {r.book_id: (r.max_loaded_at, r.as_of, r.status) for r in R.source_freshness(spark, data_dir).collect()}
        assert got and all(r[6:] == want.get(r.book_id, (None, r.as_of, None)) for r in got)
