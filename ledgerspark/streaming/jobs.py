"""Streaming jobs: the monthly report, worksheet and snapshot loading, load-gap alerts.

Each job has two layers: a function that starts the streaming query on any
streaming DataFrame with a given checkpoint and output folder (what a
deployment runs continuously), and a job function taking ``(spark,
data_dir)`` that streams a table from ``data_dir`` to the end with an
``availableNow`` trigger and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators import pnl as P
from ledgerspark.operators.typing import typed_ledger
from ledgerspark.plans import ingest as I
from ledgerspark.plans import runs as R
from ledgerspark.schema import BOOK_LEDGER_COLUMNS, LEDGER_COLUMNS, TABLE_SCHEMAS
from ledgerspark.session import work_dir
from ledgerspark.sources import sheets as S
from ledgerspark.sources.tables import read_table
from ledgerspark.streaming import sinks

PERIOD_KEYS = ["year", "month"]


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of ``data_dir`` read as a stream of its parquet files.

    The path is given as a one-name glob, which the file stream source
    accepts for a single file as well as for a folder of part files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def _start(frame: DataFrame, checkpoint: str, handler, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Monthly report


def start_monthly_pnl(ledger: DataFrame, checkpoint: str, output: str, once: bool = True) -> StreamingQuery:
    """Keep the monthly report in ``output`` current as ledger rows arrive.

    The stream keeps exact per-period sums as aggregation state; every
    micro-batch rewrites the report, whose size is bounded by the number of
    periods, from the full state.
    """
    sums = P.pnl_sums(P.classified_rows(ledger), PERIOD_KEYS, split_null=PERIOD_KEYS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        P.pnl_finish(batch, PERIOD_KEYS, split_null=PERIOD_KEYS).write.mode("overwrite").parquet(output)

    return _start(sums, checkpoint, publish, output_mode="complete", once=once)


def streaming_monthly_pnl(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the ledger through the monthly report to the end; return the report."""
    root = root or work_dir(spark, "streaming_monthly_pnl")
    query = start_monthly_pnl(stream_table(spark, data_dir, "raw_data"), f"{root}/checkpoint", f"{root}/report")
    query.awaitTermination()
    report = spark.read.parquet(f"{root}/report")
    return report.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


# ---------------------------------------------------------------------------
# Worksheet exports to the ledger


def start_sheet_ingest(exports: DataFrame, books: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Load worksheet exports as they arrive; each book keeps only its newest export."""
    grids = S.configured_grids(exports, books)

    def load(batch: DataFrame, batch_id: int) -> None:
        records = S.grid_records(batch, keep=["book_id", "exported_at", "export_id"], on_bad_header="skip")
        typed = typed_ledger(I.normalized(records), keep=["book_id", "exported_at", "export_id", "row_no"])
        sinks.add_versions(
            typed, root, "book_id", "exported_at", batch_id,
            batch_versions=batch.select("book_id", "exported_at"),
        )

    return _start(grids, checkpoint, load, once=once)


def streaming_sheet_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the worksheet exports into the ledger to the end; return the ledger."""
    root = root or work_dir(spark, "streaming_sheet_ingest")
    books = read_table(spark, data_dir, "ledger_books")
    query = start_sheet_ingest(stream_table(spark, data_dir, "sheet_exports"), books, f"{root}/ledger", f"{root}/checkpoint")
    query.awaitTermination()
    return sinks.read_versions(spark, f"{root}/ledger", "book_id", "exported_at", ["export_id", "row_no"]).select(*BOOK_LEDGER_COLUMNS)


# ---------------------------------------------------------------------------
# CSV snapshot chunks to the ledger


def start_snapshot_load(chunks: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Load snapshot chunks as they arrive; each key keeps only its newest snapshot."""

    def load(batch: DataFrame, batch_id: int) -> None:
        keep = ["object_key", "written_at", "snapshot_id", "book_id"]
        records = I.snapshot_records(batch, keep=keep)
        typed = typed_ledger(records, keep=keep + ["row_no"])
        sinks.add_versions(
            typed, root, "object_key", "written_at", batch_id,
            batch_versions=batch.select("object_key", "written_at"),
        )

    return _start(chunks, checkpoint, load, once=once)


def streaming_snapshot_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the snapshot chunks into the ledger to the end; return the ledger."""
    root = root or work_dir(spark, "streaming_snapshot_load")
    query = start_snapshot_load(stream_table(spark, data_dir, "csv_snapshots"), f"{root}/ledger", f"{root}/checkpoint")
    query.awaitTermination()
    rows = sinks.read_versions(spark, f"{root}/ledger", "object_key", "written_at", ["snapshot_id", "row_no"])
    return rows.select(*LEDGER_COLUMNS, "book_id")


# ---------------------------------------------------------------------------
# Load-gap alerts from the run log


def start_load_gap_alerts(runs: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep every book's load times as run records arrive, for ``gap_alerts``."""
    loads = R.completed_loads(runs).select("book_id", "finished_at")

    def update(batch: DataFrame, batch_id: int) -> None:
        sinks.add_batch(batch.distinct(), f"{root}/loads", batch_id)

    return _start(loads, checkpoint, update, once=once)


def gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every over-threshold gap between the load times under ``root``.

    They are worked out from all loads so far, so a late record between two
    earlier loads corrects the alert about them.
    """
    return R.gaps_between(sinks.read_batches(spark, f"{root}/loads").distinct())


def load_gap_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the run log to the end; return every over-threshold gap between loads."""
    root = root or work_dir(spark, "load_gap_alerts")
    query = start_load_gap_alerts(stream_table(spark, data_dir, "load_runs"), root, f"{root}/checkpoint")
    query.awaitTermination()
    return gap_alerts(spark, root).select("book_id", "from_loaded_at", "to_loaded_at", "gap_seconds", "level")


# ---------------------------------------------------------------------------
# Alerts while a load is overdue


def start_overdue_alerts(runs: DataFrame, root: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Add an alert under ``root/alerts`` as soon as any run record shows that a book's next load is overdue.

    The time is that of the newest record of any book, so a book that falls
    silent is noticed.  Each batch keeps one row per book: its newest load and
    how many alerts were given about it.  The next batch starts from there,
    also after a restart, so no alert is lost or given twice.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        loads = R.completed_loads(batch).select("book_id", "finished_at").distinct()
        sinks.add_batch(loads, f"{root}/loads", batch_id)
        clock = batch.agg(F.greatest(F.max("started_at"), F.max("finished_at")).alias("now"))
        books = loads.withColumn("given", F.lit(0))
        if batch_id:
            clock = clock.unionByName(spark.read.parquet(f"{root}/clock/batch={batch_id - 1}")).agg(F.max("now").alias("now"))
            books = books.unionByName(spark.read.parquet(f"{root}/books/batch={batch_id - 1}").select(*books.columns))
        sinks.add_batch(clock, f"{root}/clock", batch_id)
        newest = books.groupBy("book_id").agg(F.max(F.struct("finished_at", "given")).alias("load")).select("book_id", "load.*")
        waited = R.seconds_between(F.col("now"), F.col("finished_at"))
        due = newest.crossJoin(F.broadcast(spark.read.parquet(f"{root}/clock/batch={batch_id}"))).withColumn("due", R.overdue_levels(waited))
        state = due.select(
            "book_id", "finished_at", F.greatest("given", F.size("due")).alias("given"), F.slice("due", F.col("given") + 1, 2).alias("levels")
        )
        sinks.add_batch(state, f"{root}/books", batch_id)
        alerts = spark.read.parquet(f"{root}/books/batch={batch_id}").withColumn("level", F.explode("levels"))
        since = R.overdue_since(F.col("finished_at"), F.col("level")).alias("overdue_since")
        sinks.add_batch(alerts.select("book_id", F.col("finished_at").alias("last_loaded_at"), "level", since), f"{root}/alerts", batch_id)
        batch.unpersist()

    return _start(runs, checkpoint, update, once=once)


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts that hold by the records under ``root``; one that a late record refuted is gone."""
    clock = sinks.read_batches(spark, f"{root}/clock").agg(F.max("now").alias("now"))
    return R.overdue_loads(sinks.read_batches(spark, f"{root}/loads").distinct(), clock)


def overdue_load_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the run log to the end; return every alert about an overdue load that holds by then."""
    root = root or work_dir(spark, "overdue_load_alerts")
    start_overdue_alerts(stream_table(spark, data_dir, "load_runs"), root, f"{root}/checkpoint").awaitTermination()
    return overdue_alerts(spark, root)
