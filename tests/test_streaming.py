"""Streams resume from their checkpoint and end with the batch result."""

import datetime as dt
import os

from ledgerspark.operators import pnl as P
from ledgerspark.plans import ingest
from ledgerspark.schema import LEDGER_SCHEMA, SHEET_EXPORT_SCHEMA
from ledgerspark.sources.tables import read_ledger
from ledgerspark.streaming import jobs, sinks
from tests.test_ingest import HEADER, books_frame, exports_frame, record


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_monthly_report_resumes_without_double_counting(spark, data_root, scratch):
    ledger = read_ledger(spark, os.path.join(data_root, "odd"))
    parts = ledger.randomSplit([1.0] * 5, seed=3)
    src, ckpt, out = f"{scratch}/src", f"{scratch}/ckpt", f"{scratch}/out"
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.start_monthly_pnl(stream, ckpt, out).awaitTermination()

    run()
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(src)
    run()
    run()  # nothing new: the report stays the same
    assert rows_of(spark.read.parquet(out)) == rows_of(P.monthly_pnl(ledger))


def test_sheet_ingest_ignores_late_older_export(spark, scratch):
    t0 = dt.datetime(2024, 1, 1)
    newer_a = (1, 10, "data", t0 + dt.timedelta(days=2), [HEADER, record(year="2024", item="new a", cost="1")])
    older = (2, 10, "data", t0, [HEADER, record(year="2023", item="old", cost="9")])
    newer_b = (3, 10, "data", t0 + dt.timedelta(days=2), [HEADER, record(year="2024", item="new b", cost="2")])
    newest = (4, 10, "data", t0 + dt.timedelta(days=3), [HEADER, record(year="2025", item="newest", cost="3")])
    src, root, ckpt = f"{scratch}/src", f"{scratch}/ledger", f"{scratch}/ckpt"
    books = books_frame(spark, [(10, "data")])

    def add(grid):
        exports_frame(spark, [grid]).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = spark.readStream.schema(SHEET_EXPORT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.start_sheet_ingest(stream, books, root, ckpt).awaitTermination()
        return sorted(r.item for r in sinks.read_versions(spark, root, "book_id", "exported_at").collect())

    add(newer_a)
    add(older)
    add(newer_b)
    assert run() == ["new a", "new b"]
    add(newest)
    assert run() == ["newest"]


def test_stream_jobs_equal_batch_jobs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    pairs = [
        (jobs.streaming_sheet_ingest(spark, data_dir), ingest.ledger_full_refresh(spark, data_dir)),
        (jobs.streaming_snapshot_load(spark, data_dir), ingest.snapshot_to_table(spark, data_dir)),
    ]
    for streamed, batch in pairs:
        assert streamed.dtypes == batch.dtypes
        assert rows_of(streamed) == rows_of(batch)


def test_keys_keep_their_type_and_text(spark, scratch):
    rows = spark.createDataFrame([("007", 1, "a"), ("7", 1, "b")], "k string, v long, x string")
    sinks.add_versions(rows, f"{scratch}/t", "k", "v", 0)
    got = sinks.read_versions(spark, f"{scratch}/t", "k", "v")
    assert dict(got.dtypes)["k"] == "string"
    assert sorted(r.k for r in got.collect()) == ["007", "7"]
    longs = spark.createDataFrame([(10001, 1, "a")], "b long, v long, x string")
    sinks.add_versions(longs, f"{scratch}/u", "b", "v", 0)
    assert dict(sinks.read_versions(spark, f"{scratch}/u", "b", "v").dtypes)["b"] == "bigint"



def test_late_load_record_corrects_earlier_alerts(spark, scratch):
    from ledgerspark.schema import LOAD_RUN_SCHEMA

    t0 = dt.datetime(2024, 1, 1)
    h = dt.timedelta(hours=1)

    def run(run_id, finished):
        return (run_id, 7, "table_load", "COMPLETED", finished - dt.timedelta(seconds=30), finished, 5, "d.t")

    src, root = f"{scratch}/src", f"{scratch}/alerts"

    def add(rows):
        spark.createDataFrame(rows, LOAD_RUN_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    def alerts():
        stream = spark.readStream.schema(LOAD_RUN_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.start_load_gap_alerts(stream, root, f"{scratch}/ckpt").awaitTermination()
        rows = jobs.gap_alerts(spark, root).collect()
        return sorted((r.from_loaded_at, r.gap_seconds, r.level) for r in rows)

    add([run(1, t0), run(2, t0 + 20 * h)])
    assert alerts() == [(t0, 20 * 3600.0, "error")]
    # A late record between the two loads, delivered twice, splits the gap.
    add([run(3, t0 + 10 * h), run(3, t0 + 10 * h)])
    assert alerts() == [(t0, 10 * 3600.0, "warn"), (t0 + 10 * h, 10 * 3600.0, "warn")]
    add([run(4, t0 + 5 * h), run(5, t0 + 15 * h)])
    assert alerts() == []


def test_overdue_load_is_reported_while_it_is_missing(spark, scratch):
    from ledgerspark.schema import LOAD_RUN_SCHEMA

    t0, h = dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
    src, root = f"{scratch}/src", f"{scratch}/state"

    def add(*runs):
        """Made-up run records: (book, finish time, state)."""
        rows = [(hash(r) % 10**9, r[0], "table_load", r[2], t0, r[1], 1, "d.t") for r in runs]
        spark.createDataFrame(rows, LOAD_RUN_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(LOAD_RUN_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.start_overdue_alerts(stream, root, f"{scratch}/ckpt").awaitTermination()
        given = sorted((r.book_id, r.last_loaded_at, r.level) for r in sinks.read_batches(spark, f"{root}/alerts").collect())
        now = sorted((r.book_id, r.last_loaded_at, r.level, r.next_loaded_at) for r in jobs.overdue_alerts(spark, root).collect())
        return given, now

    assert add((1, t0, "COMPLETED"), (2, t0 + 8 * h, "COMPLETED")) == ([], [])
    # Another book's failed run shows that the time has passed.
    first = (1, t0, "warn")
    assert add((2, t0 + 9 * h, "FAILED")) == ([first], [(*first, None)])
    assert add((2, t0 + 9 * h, "FAILED"), (1, t0, "COMPLETED")) == ([first], [(*first, None)])
    given, now = add((2, t0 + 17 * h, "COMPLETED"))
    assert given == [(1, t0, "error"), first, (2, t0 + 8 * h, "warn")][:2]
    assert now == [(1, t0, "error", None), (*first, None), (2, t0 + 8 * h, "warn", t0 + 17 * h)]
    # A late record refutes both alerts about book 1, and its next load is overdue instead.
    given, now = add((1, t0 + 7 * h, "COMPLETED"))
    assert given[-1] == (1, t0 + 7 * h, "warn") and len(given) == 3
    assert now == [(1, t0 + 7 * h, "warn", None), (2, t0 + 8 * h, "warn", t0 + 17 * h)]


def test_snapshot_stream_keeps_newest_even_when_empty(spark, scratch):
    from ledgerspark.schema import CSV_SNAPSHOT_SCHEMA

    t0 = dt.datetime(2024, 1, 1)
    head = ",".join(HEADER)
    # Made-up snapshot chunks of one key.
    line = ",".join(["2024", "1", "2", "rent", "BILLS", "10", "", "", "bank"])
    src, root = f"{scratch}/src", f"{scratch}/ledger"

    def add(rows):
        spark.createDataFrame(rows, CSV_SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(src)

    def rows():
        stream = spark.readStream.schema(CSV_SNAPSHOT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        jobs.start_snapshot_load(stream, root, f"{scratch}/ckpt").awaitTermination()
        return [r.item for r in sinks.read_versions(spark, root, "object_key", "written_at").collect()]

    add([(1, 3, "k", t0 + dt.timedelta(days=1), 0, f"{head}\n{line}\n")])
    assert rows() == ["rent"]
    add([(2, 3, "k", t0, 0, f"{head}\n{line.replace('rent', 'older')}\n")])
    assert rows() == ["rent"]
    add([(3, 3, "k", t0 + dt.timedelta(days=2), 0, f"{head}\n")])
    assert rows() == []


def test_replayed_batch_keeps_what_others_wrote(spark, scratch):
    rows = lambda *r: spark.createDataFrame(list(r), "k long, v long, x string")
    sinks.add_versions(rows((1, 1, "a"), (2, 1, "b")), scratch, "k", "v", 0)
    # Stopped before its versions were noted, then replayed.
    sinks.add_batch(rows((2, 2, "half")), f"{scratch}/rows", 1)
    read = lambda: sorted(r.x for r in sinks.read_versions(spark, scratch, "k", "v", ["x"]).collect())
    assert read() == ["a", "b"]
    sinks.add_versions(rows((2, 2, "c"), (2, 2, "d")), scratch, "k", "v", 1)
    sinks.add_versions(rows((2, 1, "late"), (2, 2, "d")), scratch, "k", "v", 2)
    assert read() == ["a", "c", "d"]
