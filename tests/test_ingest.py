"""Worksheet records, CSV snapshot files and the ledger load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import ingest
from ledgerspark.schema import LEDGER_BOOK_SCHEMA, LEDGER_COLUMNS, SHEET_EXPORT_SCHEMA
from ledgerspark.sources import sheets as S
from ledgerspark.sources import snapshot_files as SF

T0 = dt.datetime(2024, 1, 1)


def exports_frame(spark, grids):
    """Worksheet exports made up for the test: (export_id, book_id, sheet, exported_at, values)."""
    rows = [(eid, book, "wb", sheet, at, values) for eid, book, sheet, at, values in grids]
    return spark.createDataFrame(rows, SHEET_EXPORT_SCHEMA)


def books_frame(spark, books):
    rows = [(b, "wb", sheet, None, f"d{b}", "raw_data", f"books/{b}/ledger.csv", T0) for b, sheet in books]
    return spark.createDataFrame(rows, LEDGER_BOOK_SCHEMA)


HEADER = LEDGER_COLUMNS
SHUFFLED = ["cost", "source", "year", "to", "item", "month", "store", "day", "type"]


def record(**cells):
    return [cells.get(c, "") for c in HEADER]


def reorder(values, header):
    return [values[HEADER.index(c)] for c in header]


def test_records_bind_by_header_name_and_pad(spark):
    full = record(year="2023", month="09", day="1", item="007", type="BILLS", cost="1,200.50")
    short = full[:5]  # trailing cells left out
    grids = [
        (1, 10, "data", T0, [HEADER, full, short]),
        (2, 10, "data", T0 + dt.timedelta(days=1), [SHUFFLED, reorder(full, SHUFFLED)]),
        (3, 10, "DATA", T0, [HEADER, full]),  # near-miss sheet name
        (4, 10, "notes", T0, [["text"], ["not ledger data"]]),
    ]
    recs = ingest.sheet_records(exports_frame(spark, grids), books_frame(spark, [(10, "data")]))
    got = {(r.export_id, r.row_no): r for r in recs.collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1)}
    assert got[(1, 2)].cost == "" and got[(1, 2)].type == "BILLS"
    assert [got[(2, 1)][c] for c in HEADER] == [got[(1, 1)][c] for c in HEADER]
    norm = {(r.export_id, r.row_no): r for r in ingest.normalized(recs).collect()}
    assert (norm[(1, 1)].month, norm[(1, 1)].item, norm[(1, 1)].cost) == ("9", "7", "1200.5")


def test_repeated_header_name_is_an_error(spark):
    bad = HEADER[:-1] + ["year"]
    grids = [(1, 10, "data", T0, [bad, record(year="2023")])]
    with pytest.raises(Exception, match="repeated or missing header"):
        ingest.sheet_records(exports_frame(spark, grids), books_frame(spark, [(10, "data")])).collect()


def test_header_problems(spark):
    grids = [
        (1, 10, "budget", T0, [["category", "limit", "limit"], ["EXPENSES", "1", "2"]]),
        (2, 10, "data", T0, [["year", "item", "cost"], ["2023", "x", "1"]]),
        (3, 10, "data", T0, [["year", "", "cost"]]),
        (4, 10, "data", T0, [HEADER, record()]),
    ]
    exports = exports_frame(spark, grids)
    books = books_frame(spark, [(10, "data")])
    sheets = books.select("book_id", "sheet_name")
    grid = exports.join(sheets, "book_id")
    problems = grid.select("export_id", F.explode(S.header_problems(F.col("values"), F.col("sheet") == F.col("sheet_name"))).alias("p"))
    got = sorted((r.export_id, r.p) for r in problems.collect())
    assert got == [(1, "duplicate_header"), (2, "missing_ledger_column"), (3, "empty_header"), (3, "missing_ledger_column")]


TRICKY = ["a,b", 'say "hi"', "two\nlines", "cr\rhere", "  padded  ", "back\\slash", "₱ peso", "N/A", "", '"', "x y"]


def test_snapshot_files_round_trip_text(spark, scratch):
    rows = [("key/a.csv", *[t] * 9) for t in TRICKY]
    df = spark.createDataFrame(rows, ["snapshot_key", *LEDGER_COLUMNS])
    SF.write_snapshots(df, f"{scratch}/store", LEDGER_COLUMNS)
    back = SF.text_cells(SF.read_snapshots(spark, f"{scratch}/store", LEDGER_COLUMNS), LEDGER_COLUMNS)
    assert sorted(r.item for r in back.collect()) == sorted(TRICKY)
    assert {r.snapshot_key for r in back.collect()} == {"key/a.csv"}
    # Every part file starts with the header line.
    for folder, _, files in os.walk(f"{scratch}/store"):
        for f in files:
            if f.endswith(".csv"):
                with open(os.path.join(folder, f), encoding="utf-8", newline="") as fh:
                    assert fh.readline().rstrip("\n") == ",".join(LEDGER_COLUMNS)


def test_stopped_export_leaves_the_snapshots_before_it(spark, scratch):
    store, columns = f"{scratch}/store", LEDGER_COLUMNS
    key = lambda item: spark.createDataFrame([("books/10/a b+c%.csv", *[item] * 9), ("books/10", *[item] * 9)], ["snapshot_key", *columns])
    items = lambda: [(r.snapshot_key, r.item) for r in SF.read_snapshots(spark, store, columns).orderBy("snapshot_key").collect()]
    with pytest.raises(FileNotFoundError, match="no finished export"):
        SF.read_snapshots(spark, store, columns)
    SF.write_snapshots(key("first"), store, columns)
    first = [("books/10", "first"), ("books/10/a b+c%.csv", "first")]
    assert items() == first
    # The next export ends at a value that can't be written; another leaves files, but never ended.
    with pytest.raises(Exception, match="made-up fault"):
        SF.write_snapshots(key("second").withColumn("item", F.raise_error(F.lit("made-up fault")).cast("string")), store, columns)
    key("third").write.csv(f"{store}/00000009-unfinished")
    assert items() == first
    SF.write_snapshots(key("fourth"), store, columns)
    assert items() == [(k, "fourth") for k, _ in first]
    [export] = [f for f in sorted(os.listdir(store)) if os.path.exists(f"{store}/{f}/{SF.FINISHED}")][-1:]
    assert any(f.endswith(".csv") for f in os.listdir(f"{store}/{export}/books/10/a b+c%.csv"))


def test_each_book_is_read_under_its_configured_name(spark, scratch):
    row = lambda item: record(year="2023", month="1", type="BILLS", cost="5", item=item)
    exports = exports_frame(spark, [(1, 10, "data", T0, [HEADER, row("a"), row("a")]), (2, 11, "data", T0, [HEADER, row("b")])])
    books = books_frame(spark, [(b, "data") for b in (10, 11, 12)])
    names = F.concat(F.lit("configured_"), F.col("book_id").cast("string"))
    books = books.withColumn("dataset", names).withColumn("table_name", F.lit("ledger_rows"))
    for _ in range(2):
        whole = ingest.refresh_ledger(spark, exports, books, f"{scratch}/s", "configured_names.raw_data")
        assert sorted(r.item for r in whole.collect()) == ["a", "a", "b"]
        for book, items in ((10, ["a", "a"]), (11, ["b"]), (12, [])):
            rows = spark.table(f"configured_{book}.ledger_rows")
            assert rows.columns == whole.columns and [r.item for r in rows.collect()] == items


def test_refresh_twice_gives_the_same_table(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    first = ingest.ledger_full_refresh(spark, data_dir, store=f"{scratch}/s", table="refresh_twice.raw_data")
    rows_once = sorted(map(tuple, first.collect()), key=str)
    second = ingest.ledger_full_refresh(spark, data_dir, store=f"{scratch}/s", table="refresh_twice.raw_data")
    assert sorted(map(tuple, second.collect()), key=str) == rows_once


def test_failed_load_leaves_previous_table(spark, scratch):
    good = spark.createDataFrame([("2023",)], "year string").select(F.col("year").cast("long").alias("year"))
    ingest.catalog.replace_table(good, "failed_load.t")
    from ledgerspark.functions import cells as X

    bad = spark.createDataFrame([("PHP 50",)], "year string").select(X.parse_whole_number(F.col("year"), "year").alias("year"))
    with pytest.raises(Exception, match="column year"):
        ingest.catalog.replace_table(bad, "failed_load.t")
    assert [r.year for r in spark.table("failed_load.t").collect()] == [2023]


def test_snapshot_load_keeps_newest_snapshot(spark, scratch):
    from ledgerspark.schema import CSV_SNAPSHOT_SCHEMA

    head = ",".join(SHUFFLED)
    # Made-up snapshot chunks of one key: an older version and a newer one in two chunks.
    line = lambda cost, item: ",".join({"cost": cost, "item": item, "year": "2023", "month": "1.0"}.get(c, "") for c in SHUFFLED)
    chunks = [
        (1, 7, "k", T0, 0, f"{head}\n{line('1', 'old')}\n"),
        (2, 7, "k", T0 + dt.timedelta(days=1), 0, f"{head}\r\n{line('2', 'new a')}\r\n"),
        (3, 7, "k", T0 + dt.timedelta(days=1), 1, f'{head}\n{line("3", chr(34) + "new, b" + chr(34))}\n'),
    ]
    df = spark.createDataFrame(chunks, CSV_SNAPSHOT_SCHEMA)
    got = sorted((r.item, r.cost, r.year, r.month) for r in ingest.load_snapshots(df).collect())
    assert got == [("new a", 2.0, 2023, 1), ("new, b", 3.0, 2023, 1)]


def test_published_snapshots_load_without_a_new_export(spark, scratch):
    row = record(year="2023", month="1", type="BILLS", cost="5", item="first")
    exports = exports_frame(spark, [(1, 10, "data", T0, [HEADER, row, row]), (2, 11, "data", T0, [HEADER, row])])
    ingest.publish_snapshots(exports, books_frame(spark, [(10, "data"), (11, "data")]), f"{scratch}/s")
    for _ in range(2):  # book 11 is no longer configured, book 12 has no snapshot
        books = books_frame(spark, [(10, "data"), (12, "data")])
        got = ingest.load_published(spark, books, f"{scratch}/s", "published_load.raw_data").collect()
        assert [(r.book_id, r.item, r.cost) for r in got] == [(10, "first", 5.0)] * 2


def test_only_changed_books_are_exported(spark, scratch):
    """Books and texts made up for the test: 10 changed, 11 equally old, 12 never published, 13 left without a usable grid."""
    from ledgerspark.schema import CSV_SNAPSHOT_SCHEMA

    day = dt.timedelta(days=1)
    new = [record(year="2023", month="09", cost="1,200.50", item=text) for text in TRICKY]
    bad = [HEADER[:-1] + ["year"], record(item="bad")]
    exports = exports_frame(spark, [
        (1, 10, "data", T0 + day, [HEADER, *new]), (2, 10, "data", T0 + day, [HEADER, new[0]]), (3, 10, "data", T0, [HEADER, new[1]]),
        (4, 11, "data", T0, [HEADER, new[0]]), (5, 12, "data", T0, [HEADER, new[0]]), (6, 13, "data", T0 + day, bad),
    ])
    books = books_frame(spark, [(b, "data") for b in (10, 11, 12, 13, 14)])
    old = f"{','.join(HEADER)}\n2022,1.0,,old,BILLS,5,,,\n"
    chunks = [(b, b, f"books/{b}/ledger.csv", T0, 0, old) for b in (10, 11, 13)] + [(99, 10, "elsewhere", T0 + day, 0, old)]
    snapshots = spark.createDataFrame(chunks, CSV_SNAPSHOT_SCHEMA)

    key = lambda df: sorted(map(tuple, df.select("book_id", *HEADER).collect()), key=str)
    got = key(ingest.refresh_changed_books(exports, books, snapshots, f"{scratch}/new", "changed_books.raw_data"))
    whole = ingest.refresh_ledger(spark, exports, books, f"{scratch}/whole", "changed_books.whole")
    assert [r for r in got if r[0] != 11] == key(whole.where("book_id <> 11"))
    assert [(r[1], r[2], r[4], r[6]) for r in got if r[0] == 11] == [(2022, 1, "old", 5.0)]

    left = snapshots.unionByName(spark.read.parquet(f"{scratch}/new"))
    assert ingest.publish_changed(exports, books, left).count() == 0
    assert key(ingest.refresh_changed_books(exports, books, left, f"{scratch}/again", "changed_books.raw_data")) == got
    # With the same folder, a second run finds what the first one published.
    published = lambda: spark.read.parquet(f"{scratch}/new").count()
    before = published()
    assert key(ingest.refresh_changed_books(exports, books, snapshots, f"{scratch}/new", "changed_books.raw_data")) == got
    assert published() == before > 0


def test_many_records_of_one_task_are_read_back_by_several(spark, scratch):
    SF.write_snapshot(spark.range(1_200_000).coalesce(1).select(F.col("id").cast("string").alias("item")), f"{scratch}/store")
    back = SF.read_snapshot(spark, f"{scratch}/store", ["item"])
    assert len(back.inputFiles()) == 3
    assert back.agg(F.count("item"), F.countDistinct("item")).first() == (1_200_000, 1_200_000)


def test_a_small_book_is_exported_as_one_file(spark, scratch, monkeypatch):
    """Exports made up for the test: one book in twelve chunks."""
    chunks = [(i, 10, "data", T0, [HEADER, record(item=f"{i}")]) for i in range(12)]
    exports, books = exports_frame(spark, chunks), books_frame(spark, [(10, "data")])

    def files(store):
        ingest.publish_snapshots(exports, books, store)
        back = SF.read_snapshots(spark, store, LEDGER_COLUMNS)
        assert sorted(int(r.item) for r in back.collect()) == list(range(12))
        return len(back.inputFiles())

    assert files(f"{scratch}/small") == 1
    monkeypatch.setattr(ingest, "TASK_RECORDS", 2)
    assert files(f"{scratch}/large") > 1
