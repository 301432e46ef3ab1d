"""Ingest jobs: worksheet exports to CSV snapshots to the ledger table.

The two halves of the refresh meet at the snapshot store: the first half
writes each book's current worksheet export as that book's CSV snapshot, the
second reads snapshots back (never the in-memory rows), types them and
replaces the ledger table.  Both halves replace their output whole, so
running them again, also after a run stopped part-way, gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions import cells as X
from ledgerspark.operators.joins import bounded_broadcast
from ledgerspark.operators.spread import spread_target
from ledgerspark.operators.typing import typed_ledger
from ledgerspark.schema import BOOK_LEDGER_COLUMNS, LEDGER_COLUMNS
from ledgerspark.session import shared_path, work_dir
from ledgerspark.sources import catalog
from ledgerspark.sources import csv_text as CT
from ledgerspark.sources import sheets as S
from ledgerspark.sources import snapshot_files as SF
from ledgerspark.sources.tables import read_ledger, read_table

LEDGER_TABLE = "raw_data"
# A book's records are exported by one task, which writes one file, for every so many of them.
TASK_RECORDS = 100_000

# ---------------------------------------------------------------------------
# Worksheet records


def _exports_and_books(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sheet_exports"), read_table(spark, data_dir, "ledger_books")


def sheet_records(exports: DataFrame, books: DataFrame) -> DataFrame:
    """Records of every grid on each book's configured sheet, as raw cell text."""
    grids = S.configured_grids(exports, books)
    records = S.grid_records(
        grids, keep=["export_id", "book_id"], on_bad_header="error", spread_to=spread_target(exports)
    )
    return records.select("export_id", "book_id", "row_no", *LEDGER_COLUMNS)


def normalized(records: DataFrame) -> DataFrame:
    """Records with every ledger cell number-normalised."""
    return X.normalize_numeric_columns(records, LEDGER_COLUMNS)


def current_records(exports: DataFrame, books: DataFrame) -> DataFrame:
    """Normalised records of each book's newest export on its sheet, with its snapshot key.

    Grids whose header repeats a name, lacks a ledger column or has an empty
    cell are left out.
    """
    grids = S.current_exports(S.configured_grids(exports, books))
    tasks = F.ceil(F.sum(F.size("values")) / TASK_RECORDS).alias("_tasks")
    keys = books.select("book_id", F.col("snapshot_key")).join(bounded_broadcast(grids.groupBy("book_id").agg(tasks)), "book_id")
    records = S.grid_records(
        grids.join(keys, "book_id").withColumn("_task", F.pmod(F.xxhash64("export_id"), F.greatest("_tasks", F.lit(1)))),
        keep=["book_id", "export_id", "snapshot_key", "_task"],
        on_bad_header="skip",
        spread_to=spread_target(exports) or exports.rdd.getNumPartitions(),
        spread_by=["snapshot_key", "_task"],
    )
    return normalized(records.drop("_task"))


def sheet_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-keyed records of every export of each book's configured sheet."""
    return sheet_records(*_exports_and_books(spark, data_dir))


def normalize_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of ``sheet_records_scan`` with number-like cells canonical."""
    return normalized(sheet_records(*_exports_and_books(spark, data_dir)))


# ---------------------------------------------------------------------------
# First half: worksheet to snapshot


def publish_snapshots(exports: DataFrame, books: DataFrame, store: str) -> None:
    """Write each book's current export as its CSV snapshot, replacing the store."""
    SF.write_snapshots(current_records(exports, books), store, LEDGER_COLUMNS)


def read_published(spark: SparkSession, store: str, books: DataFrame) -> DataFrame:
    """Snapshot records read back from the store as text, with their book."""
    back = SF.read_snapshots(spark, store, LEDGER_COLUMNS)
    keys = books.select("book_id", F.col("snapshot_key").alias(SF.KEY_COLUMN))
    return back.join(keys, SF.KEY_COLUMN).select("book_id", *LEDGER_COLUMNS)


def sheet_to_snapshot(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish every book's current worksheet export as its CSV snapshot.

    Returns the records read back from the written snapshots, as text.
    """
    exports, books = _exports_and_books(spark, data_dir)
    store = store or shared_path(spark, "snapshots")
    publish_snapshots(exports, books, store)
    return SF.text_cells(read_published(spark, store, books), LEDGER_COLUMNS)


# ---------------------------------------------------------------------------
# Second half: snapshot to table


def refresh_ledger(
    spark: SparkSession,
    exports: DataFrame,
    books: DataFrame,
    store: str,
    table: str,
) -> DataFrame:
    """The whole ingest job: exports to snapshots, snapshots to the ledger table."""
    publish_snapshots(exports, books, store)
    return load_published(spark, books, store, table)


def load_published(spark: SparkSession, books: DataFrame, store: str, table: str | None = None) -> DataFrame:
    """Replace the ledger table with the snapshots already in ``store``, without exporting again.

    Each book's rows can also be read under the dataset and table name
    configured for it.  Books without a snapshot have no rows; snapshots of
    keys that ``books`` lacks are ignored.  The files stay as they are.  A
    store without a finished export is refused, and the old tables stay.
    """
    table = table or f"{catalog.default_database(spark)}.{LEDGER_TABLE}"
    return catalog.replace_split_table(typed_ledger(read_published(spark, store, books)), table, books, by="book_id")


def ledger_full_refresh(spark: SparkSession, data_dir: str, store: str | None = None, table: str | None = None) -> DataFrame:
    """Refresh the ledger table from the current worksheet exports."""
    exports, books = _exports_and_books(spark, data_dir)
    store = store or shared_path(spark, "snapshots")
    table = table or f"{catalog.default_database(spark)}.{LEDGER_TABLE}"
    return refresh_ledger(spark, exports, books, store, table)


def snapshot_records(chunks: DataFrame, keep: list[str] | None = None, spread_to: int | None = None) -> DataFrame:
    """Text records of snapshot chunks, bound by header name."""
    keep = keep or ["book_id"]
    grids = CT.snapshot_grids(chunks, spread_to)
    return S.grid_records(grids, keep=keep, on_bad_header="error")


def load_snapshots(snapshots: DataFrame) -> DataFrame:
    """Typed ledger rows of each key's newest snapshot."""
    return typed_ledger(snapshot_records(CT.current_snapshots(snapshots), spread_to=spread_target(snapshots)))


def snapshot_to_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replace the ledger table with the current CSV snapshots, typed."""
    typed = load_snapshots(read_table(spark, data_dir, "csv_snapshots"))
    table = table or f"{catalog.default_database(spark)}.{LEDGER_TABLE}"
    return catalog.replace_table(typed, table)


def publish_changed(exports: DataFrame, books: DataFrame, snapshots: DataFrame) -> DataFrame:
    """New snapshot chunks for the books whose current export is newer than their snapshot.

    They are dated by the export, so that a second run finds nothing to do.
    An export without a usable grid gives a snapshot without lines.
    """
    keys = ["book_id", "object_key", "written_at", "export_id"]
    grids = S.current_exports(S.configured_grids(exports, books)).withColumnRenamed("exported_at", "written_at")
    held = bounded_broadcast(snapshots.groupBy("object_key").agg(F.max("written_at").alias("_held")))
    changed = (
        grids.join(books.select("book_id", F.col("snapshot_key").alias("object_key")), "book_id")
        .join(held, "object_key", "left")
        .where(F.col("_held").isNull() | (F.col("_held") < F.col("written_at")))
    )
    records = normalized(S.grid_records(changed, keep=keys, on_bad_header="skip"))
    line = F.to_csv(F.struct(*LEDGER_COLUMNS), {**SF.WRITE_OPTIONS, "quoteAll": "true"})
    lines = records.groupBy(*keys).agg(F.array_join(F.collect_list(line), "\n").alias("_lines"))
    chunk = F.row_number().over(Window.partitionBy("book_id").orderBy("export_id")) - 1
    chunks = changed.select(*keys).distinct().withColumn("chunk", chunk.cast("long"))
    return chunks.join(lines, keys, "left").select(
        F.xxhash64("object_key", "written_at", "chunk").alias("snapshot_id"),
        "book_id",
        "object_key",
        "written_at",
        "chunk",
        F.concat_ws("\n", F.lit(",".join(LEDGER_COLUMNS)), "_lines").alias("body"),
    )


def refresh_changed_books(
    exports: DataFrame, books: DataFrame, snapshots: DataFrame, published: str, table: str
) -> DataFrame:
    """Export the changed books alone, then replace the ledger table with every book's snapshot.

    The new chunks are added to those that earlier runs left in the folder
    ``published``.  With ``snapshots``, which stay as they are, they make up
    the snapshots so far, so a book is exported again only after a new change.
    """
    read = lambda: snapshots.sparkSession.read.schema(snapshots.schema).parquet(published)
    snapshots.limit(0).write.mode("append").parquet(published)  # the first run finds an empty folder
    publish_changed(exports, books, snapshots.unionByName(read())).write.mode("append").parquet(published)
    fresh = read()
    current = CT.current_snapshots(snapshots.unionByName(fresh)).drop("book_id")
    keyed = current.join(books.select("book_id", F.col("snapshot_key").alias("object_key")), "object_key")
    typed = typed_ledger(snapshot_records(keyed, spread_to=spread_target(snapshots)))
    return catalog.replace_table(typed, table)


def changed_books_refresh(spark: SparkSession, data_dir: str, published: str | None = None, table: str | None = None) -> DataFrame:
    """Refresh the ledger, exporting only the books whose worksheet is newer than their snapshot.

    Give the same folder ``published`` to every run to go on from the exports
    of earlier runs; by default a run starts from ``csv_snapshots`` alone.
    """
    exports, books = _exports_and_books(spark, data_dir)
    published = published or work_dir(spark, "changed-snapshots")
    table = table or f"{catalog.default_database(spark)}.{LEDGER_TABLE}"
    return refresh_changed_books(exports, books, read_table(spark, data_dir, "csv_snapshots"), published, table)


def csv_snapshot_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the ledger as one CSV snapshot and read it back typed."""
    path = path or shared_path(spark, "raw_data.csv")
    SF.write_snapshot(read_ledger(spark, data_dir).select(*BOOK_LEDGER_COLUMNS), path)
    back = SF.read_snapshot(spark, path, BOOK_LEDGER_COLUMNS)
    return typed_ledger(back, BOOK_LEDGER_COLUMNS, keep=[])


# ---------------------------------------------------------------------------
# Checks on exports and snapshots


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current snapshot and column: the type its values infer to and its NULLs."""
    snapshots = read_table(spark, data_dir, "csv_snapshots")
    chunks = CT.current_snapshots(snapshots)
    grids = CT.snapshot_grids(chunks, spread_target(snapshots)).select("object_key", "values")
    lines = grids.select(
        "object_key",
        F.try_element_at("values", F.lit(1)).alias("_header"),
        F.explode(F.slice("values", 2, F.greatest(F.size("values") - 1, F.lit(1)))).alias("_cells"),
    )
    cells = lines.select("object_key", F.explode(F.arrays_zip("_header", "_cells")).alias("_c")).select(
        "object_key",
        F.col("_c._header").alias("column_name"),
        X.null_if_missing(F.col("_c._cells")).alias("_v"),
    ).where(F.col("column_name").isNotNull())
    present = F.col("_v").isNotNull()
    profile = cells.groupBy("object_key", "column_name").agg(
        F.sum((~present).cast("long")).alias("null_count"),
        F.count(F.lit(1)).alias("rows"),
        F.bool_and(F.when(present, X.is_boolean_text(F.col("_v")))).alias("_bool"),
        F.bool_and(F.when(present, X.is_integer_text(F.col("_v")))).alias("_int"),
        F.bool_and(F.when(present, X.is_number_text(F.col("_v")))).alias("_num"),
    )
    # A snapshot may have a header and no lines.
    names = grids.select("object_key", F.explode(F.try_element_at("values", F.lit(1))).alias("column_name"))
    profile = names.distinct().join(profile, ["object_key", "column_name"], "left")
    return profile.select(
        "object_key", "column_name", X.inferred_type(F.col("_bool"), F.col("_int"), F.col("_num")).alias("inferred_type"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"), F.coalesce("rows", F.lit(0)).alias("rows"),
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid whose header the record reader must reject, with the problem."""
    exports, books = _exports_and_books(spark, data_dir)
    sheets = books.select("book_id", "sheet_name")
    grids = exports.join(sheets, "book_id", "left")
    ledger_sheet = F.coalesce(F.col("sheet") == F.col("sheet_name"), F.lit(False))
    problems = grids.select(
        "export_id", "book_id", "sheet", F.explode(S.header_problems(F.col("values"), ledger_sheet)).alias("problem")
    )
    return problems


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger exports whose header changed from the book's previous export."""
    exports, books = _exports_and_books(spark, data_dir)
    grids = S.configured_grids(exports, books)
    headers = grids.groupBy("book_id", "exported_at").agg(
        F.min_by(F.array_join(F.transform(S.header_of(F.col("values")), lambda h: F.coalesce(h, F.lit(""))), ","),
                 F.col("export_id")).alias("header")
    )
    window = Window.partitionBy("book_id").orderBy("exported_at")
    paired = headers.select(
        "book_id",
        "exported_at",
        F.lag("exported_at").over(window).alias("previous_exported_at"),
        "header",
        F.lag("header").over(window).alias("previous_header"),
    )
    return paired.where(F.col("previous_exported_at").isNotNull() & (F.col("header") != F.col("previous_header")))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot key, rows added and removed between its last two versions."""
    snapshots = read_table(spark, data_dir, "csv_snapshots")
    versions = snapshots.select("object_key", "written_at").distinct()
    newest_first = Window.partitionBy("object_key").orderBy(F.col("written_at").desc())
    ranked = versions.select(
        "object_key",
        "written_at",
        F.row_number().over(newest_first).alias("_version"),
        F.count(F.lit(1)).over(Window.partitionBy("object_key")).alias("_versions"),
    ).where((F.col("_version") <= 2) & (F.col("_versions") >= 2))
    chunks = snapshots.join(ranked, ["object_key", "written_at"])
    records = snapshot_records(chunks, keep=["object_key", "_version"], spread_to=spread_target(snapshots))
    rows = typed_ledger(records, keep=["object_key", "_version"])
    counted = rows.groupBy("object_key", *LEDGER_COLUMNS).agg(
        F.sum((F.col("_version") == 1).cast("long")).alias("_now"),
        F.sum((F.col("_version") == 2).cast("long")).alias("_before"),
    )
    changed = counted.where(F.col("_now") != F.col("_before"))
    return changed.select(
        "object_key",
        F.when(F.col("_now") > F.col("_before"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("_now") - F.col("_before")).alias("copies"),
        *LEDGER_COLUMNS,
    )


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when until when each ledger row was in its key's snapshots, and in how many copies.

    A row that goes and returns, or changes its number of copies, has several
    periods; ``valid_to`` is NULL while the newest snapshot still holds it.
    """
    snapshots = read_table(spark, data_dir, "csv_snapshots")
    in_time = Window.partitionBy("object_key").orderBy("written_at")
    versions = snapshots.select("object_key", "written_at").distinct().select(
        "object_key",
        "written_at",
        F.row_number().over(in_time).alias("_version"),
        F.lead("written_at").over(in_time).alias("_until"),
    )
    keys = ["object_key", "written_at"]
    rows = typed_ledger(snapshot_records(snapshots, keep=keys, spread_to=spread_target(snapshots)), keep=keys)
    held = rows.groupBy(*keys, *LEDGER_COLUMNS).agg(F.count("*").alias("copies")).join(versions, keys)
    # Successive versions with as many copies keep the same distance to their rank.
    same = ["object_key", *LEDGER_COLUMNS, "copies"]
    run = F.col("_version") - F.row_number().over(Window.partitionBy(*same).orderBy("_version"))
    periods = held.withColumn("_run", run).groupBy(*same, "_run").agg(
        F.min("written_at").alias("valid_from"), F.max(F.struct("_version", "_until")).alias("_last")
    )
    return periods.select("object_key", "valid_from", F.col("_last._until").alias("valid_to"), "copies", *LEDGER_COLUMNS)


def stage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, record counts of the current export, current snapshot and ledger."""
    exports, books = _exports_and_books(spark, data_dir)
    grids = S.current_exports(S.configured_grids(exports, books))
    good = grids.where(F.size(S.header_problems(F.col("values"), F.lit(True))) == 0)
    export_counts = good.groupBy("book_id").agg(F.sum(F.size("values") - 1).alias("export_records"))
    snapshots = read_table(spark, data_dir, "csv_snapshots")
    chunks = CT.current_snapshots(snapshots)
    keyed = chunks.join(books.select(F.col("book_id").alias("_book"), F.col("snapshot_key").alias("object_key")), "object_key")
    snapshot_counts = (
        CT.snapshot_grids(keyed, spread_target(snapshots))
        .groupBy("_book")
        .agg(F.sum(F.greatest(F.size("values") - 1, F.lit(0))).alias("snapshot_rows"))
        .withColumnRenamed("_book", "book_id")
    )
    ledger_counts = read_ledger(spark, data_dir).groupBy("book_id").agg(F.count(F.lit(1)).alias("ledger_rows"))
    joined = (
        books.select("book_id")
        .join(export_counts, "book_id", "left")
        .join(snapshot_counts, "book_id", "left")
        .join(ledger_counts, "book_id", "left")
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["export_records", "snapshot_rows", "ledger_rows"]]
    out = joined.select("book_id", *counts)
    return out.withColumn(
        "matched", (F.col("export_records") == F.col("snapshot_rows")) & (F.col("snapshot_rows") == F.col("ledger_rows"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result SQL can state directly.

_LEDGER_NAMES = ", ".join(f"'{c}'" for c in LEDGER_COLUMNS)
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in X.MISSING_TOKENS)


def _bind(col: str) -> str:
    return f"""coalesce(g.values[g.i][list_position(g.values[1], '{col}')], '') AS "{col}\""""


def _norm(col: str) -> str:
    bare = f"""regexp_replace(replace("{col}", ',', ''), '^\\s+|\\s+$', '', 'g')"""
    return f"""CASE WHEN "{col}" IS NULL OR contains("{col}", '_') OR {bare} = '' THEN "{col}"
      WHEN regexp_matches({bare}, '{X.INTEGER_PATTERN}') THEN CAST(CAST({bare} AS HUGEINT) AS VARCHAR)
      WHEN regexp_matches({bare}, '{X.NUMBER_PATTERN}') THEN CAST(CAST({bare} AS DOUBLE) AS VARCHAR)
      ELSE "{col}" END AS "{col}\""""


def _typed(col: str) -> str:
    value = f"""CASE WHEN "{col}" = '' OR "{col}" IN ({_TOKENS}) THEN NULL ELSE "{col}" END"""
    if col in ("year", "month", "day"):
        return f"""CAST(CAST({value} AS DOUBLE) AS BIGINT) AS "{col}\""""
    if col == "cost":
        return f"""CAST({value} AS DOUBLE) AS "{col}\""""
    return f"""{value} AS "{col}\""""


_CONFIGURED_GRIDS = """
SELECT e.export_id, e.book_id, e.exported_at, e.values, b.snapshot_key
FROM sheet_exports e JOIN ledger_books b ON e.book_id = b.book_id AND e.sheet = b.sheet_name"""

_RECORDS_FROM = "(SELECT *, unnest(range(2, len(values) + 1)) AS i FROM {grids}) g"

SHEET_RECORDS_SCAN_SQL = f"""
SELECT g.export_id, g.book_id, CAST(g.i - 1 AS INTEGER) AS row_no, {", ".join(_bind(c) for c in LEDGER_COLUMNS)}
FROM {_RECORDS_FROM.format(grids="(" + _CONFIGURED_GRIDS + ")")}
"""

NORMALIZE_NUMERIC_CELLS_SQL = f"""
SELECT export_id, book_id, row_no, {", ".join(_norm(c) for c in LEDGER_COLUMNS)}
FROM ({SHEET_RECORDS_SCAN_SQL})
"""

_CURRENT_GRIDS = f"""
SELECT * FROM ({_CONFIGURED_GRIDS}) c
WHERE exported_at = (SELECT MAX(exported_at) FROM ({_CONFIGURED_GRIDS}) d WHERE d.book_id = c.book_id)
  AND len(list_distinct(values[1])) = len(values[1])
  AND len(list_filter([{_LEDGER_NAMES}], lambda x: NOT list_contains(values[1], x))) = 0"""

_CURRENT_NORMALIZED = f"""
SELECT book_id, {", ".join(_norm(c) for c in LEDGER_COLUMNS)}
FROM (SELECT g.book_id, {", ".join(_bind(c) for c in LEDGER_COLUMNS)}
      FROM {_RECORDS_FROM.format(grids="(" + _CURRENT_GRIDS + ")")})"""

SHEET_TO_SNAPSHOT_SQL = f"SELECT * FROM ({_CURRENT_NORMALIZED})"

LEDGER_FULL_REFRESH_SQL = f"""
SELECT {", ".join(_typed(c) for c in LEDGER_COLUMNS)}, book_id FROM ({_CURRENT_NORMALIZED})
"""

CSV_SNAPSHOT_SINK_SQL = """
SELECT year, month, day, """ + ", ".join(
    f"""CASE WHEN "{c}" = '' OR "{c}" IN ({_TOKENS}) THEN NULL ELSE "{c}" END AS "{c}\""""
    for c in ["item", "type"]
) + """, cost, """ + ", ".join(
    f"""CASE WHEN "{c}" = '' OR "{c}" IN ({_TOKENS}) THEN NULL ELSE "{c}" END AS "{c}\""""
    for c in ["to", "store", "source"]
) + """, book_id FROM raw_data
"""

EXPORT_HEADER_CHECK_SQL = f"""
WITH g AS (SELECT e.export_id, e.book_id, e.sheet, e.values, coalesce(e.sheet = b.sheet_name, FALSE) AS ledger_sheet
           FROM sheet_exports e LEFT JOIN ledger_books b ON e.book_id = b.book_id)
SELECT export_id, book_id, sheet, 'duplicate_header' AS problem FROM g
WHERE len(values) >= 1 AND len(list_distinct(values[1])) < len(values[1])
UNION ALL
SELECT export_id, book_id, sheet, 'empty_header' FROM g
WHERE len(values) < 1 OR values[1] IS NULL OR len(list_filter(values[1], lambda h: h IS NULL OR h = '')) > 0
UNION ALL
SELECT export_id, book_id, sheet, 'missing_ledger_column' FROM g
WHERE ledger_sheet AND len(list_filter([{_LEDGER_NAMES}], lambda x: NOT list_contains(coalesce(values[1], []), x))) > 0
"""

EXPORT_HEADER_DRIFT_SQL = f"""
WITH h AS (SELECT book_id, exported_at, arg_min(array_to_string(values[1], ','), export_id) AS header
           FROM ({_CONFIGURED_GRIDS}) GROUP BY book_id, exported_at),
p AS (SELECT book_id, exported_at, LAG(exported_at) OVER (PARTITION BY book_id ORDER BY exported_at) AS previous_exported_at,
             header, LAG(header) OVER (PARTITION BY book_id ORDER BY exported_at) AS previous_header FROM h)
SELECT * FROM p WHERE previous_exported_at IS NOT NULL AND header <> previous_header
"""
