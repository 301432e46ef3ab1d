"""Operational checks on the run log of the export and load steps.

The run log may deliver a record twice (identical rows) and out of time
order; every check here is either insensitive to repeats (max, min, latest)
or removes them first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators.quantiles import exact_median
from ledgerspark.plans.reports import monthly_pnl_by_book
from ledgerspark.sources.tables import read_table

# Freshness thresholds of the loaded ledger tables, in seconds.
WARN_AFTER_SECONDS = 8 * 3600
ERROR_AFTER_SECONDS = 16 * 3600

TABLE_LOAD = "table_load"
COMPLETED = "COMPLETED"
UNSUCCESSFUL_STATES = ["FAILED", "CRASHED", "CANCELLED"]


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def freshness_status(age_seconds: Column) -> Column:
    """pass up to 8 hours, warn up to 16 hours, error beyond or without a load."""
    return (
        F.when(age_seconds.isNull(), F.lit("error"))
        .when(age_seconds <= WARN_AFTER_SECONDS, F.lit("pass"))
        .when(age_seconds <= ERROR_AFTER_SECONDS, F.lit("warn"))
        .otherwise(F.lit("error"))
    )


def grade_freshness(
    df: DataFrame,
    loaded_at: str,
    as_of: dt.datetime,
    warn_after: float = WARN_AFTER_SECONDS,
    error_after: float = ERROR_AFTER_SECONDS,
) -> DataFrame:
    """Grade any table by the age of its newest ``loaded_at`` value at ``as_of``.

    One row: ``max_loaded_at``, ``as_of``, ``age_seconds`` and ``status``:
    pass up to ``warn_after`` seconds, warn up to ``error_after``, error
    beyond or when the table has no load time at all.  A threshold counts as
    exceeded only when the age is strictly greater.  The newest load time is
    one aggregate over the column, so the table is read once.
    """
    clock = F.lit(as_of).cast("timestamp")
    newest = df.agg(F.max(F.col(loaded_at).cast("timestamp")).alias("max_loaded_at"))
    age = seconds_between(clock, F.col("max_loaded_at"))
    status = (
        F.when(age.isNull(), F.lit("error"))
        .when(age <= F.lit(float(warn_after)), F.lit("pass"))
        .when(age <= F.lit(float(error_after)), F.lit("warn"))
        .otherwise(F.lit("error"))
    )
    return newest.select("max_loaded_at", clock.alias("as_of"), age.alias("age_seconds"), status.alias("status"))


def completed_loads(runs: DataFrame) -> DataFrame:
    """Completed table loads with a finish time."""
    return runs.where(
        (F.col("flow") == TABLE_LOAD) & (F.col("state") == COMPLETED) & F.col("finished_at").isNotNull()
    )


def freshness(books: DataFrame, runs: DataFrame, as_of: Column) -> DataFrame:
    """Grade every book by the age of its newest completed load at ``as_of``."""
    loads = completed_loads(runs).where(F.col("finished_at") <= as_of)
    newest = loads.groupBy("book_id").agg(F.max("finished_at").alias("max_loaded_at"))
    graded = books.select("book_id").join(newest, "book_id", "left")
    age = seconds_between(as_of, F.col("max_loaded_at"))
    return graded.select(
        "book_id",
        "max_loaded_at",
        as_of.alias("as_of"),
        age.alias("age_seconds"),
        freshness_status(age).alias("status"),
    )


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness of every configured ledger table.

    ``as_of`` defaults to the newest finish time in the run log, i.e. the
    moment the log was taken.
    """
    books = read_table(spark, data_dir, "ledger_books")
    runs = read_table(spark, data_dir, "load_runs")
    if as_of is None:
        as_of = runs.agg(F.max("finished_at")).first()[0]
    return freshness(books, runs, F.lit(as_of).cast("timestamp"))


def monthly_pnl_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The monthly report of each book with how fresh its ledger is, as the view ``monthly_pnl_freshness``.

    The view reads the ledger and the run log on every query.  ``as_of``
    defaults to the newest finish time then in the run log.  Books that
    aren't configured keep their report rows, without a status.
    """
    books = read_table(spark, data_dir, "ledger_books").select("book_id").distinct()
    log = read_table(spark, data_dir, "load_runs")
    clock = log.agg(F.max("finished_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    graded = freshness(books, log, clock).select("book_id", "max_loaded_at", "status")
    report = monthly_pnl_by_book(spark, data_dir).join(graded, "book_id", "left")
    view = report.select(*[c for c in report.columns if c != "status"], clock.alias("as_of"), "status")
    view.createOrReplaceTempView("monthly_pnl_freshness")
    return spark.table("monthly_pnl_freshness")


SOURCE_FRESHNESS_SQL = """
WITH clock AS (SELECT MAX(finished_at) AS as_of FROM load_runs),
newest AS (
  SELECT book_id, MAX(finished_at) AS max_loaded_at FROM load_runs, clock
  WHERE flow = 'table_load' AND state = 'COMPLETED' AND finished_at IS NOT NULL AND finished_at <= clock.as_of
  GROUP BY book_id),
g AS (
  SELECT b.book_id, n.max_loaded_at, clock.as_of,
         (epoch_us(clock.as_of) - epoch_us(n.max_loaded_at)) / 1000000.0 AS age_seconds
  FROM ledger_books b CROSS JOIN clock LEFT JOIN newest n ON b.book_id = n.book_id)
SELECT book_id, max_loaded_at, as_of, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error' WHEN age_seconds <= 28800 THEN 'pass'
            WHEN age_seconds <= 57600 THEN 'warn' ELSE 'error' END AS status
FROM g
"""


def loads_needing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book and flow pairs whose latest run ended without success."""
    runs = read_table(spark, data_dir, "load_runs")
    latest = runs.groupBy("book_id", "flow").agg(
        F.max(F.struct("started_at", "run_id", "state")).alias("_latest"),
        F.max(F.when(F.col("state") == COMPLETED, F.col("finished_at"))).alias("last_completed_at"),
    )
    return latest.where(F.col("_latest.state").isin(UNSUCCESSFUL_STATES)).select(
        "book_id",
        "flow",
        F.col("_latest.run_id").alias("run_id"),
        F.col("_latest.state").alias("state"),
        F.col("_latest.started_at").alias("started_at"),
        "last_completed_at",
    )


LOADS_NEEDING_RESTART_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_runs),
latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY book_id, flow ORDER BY started_at DESC, run_id DESC) AS rn FROM r),
done AS (SELECT book_id, flow, MAX(finished_at) AS last_completed_at FROM r WHERE state = 'COMPLETED'
         GROUP BY book_id, flow)
SELECT l.book_id, l.flow, l.run_id, l.state, l.started_at, d.last_completed_at
FROM latest l LEFT JOIN done d ON l.book_id = d.book_id AND l.flow = d.flow
WHERE l.rn = 1 AND l.state IN ('FAILED', 'CRASHED', 'CANCELLED')
"""


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book, flow and state: runs, rows written, last start and median duration."""
    keys = ["book_id", "flow", "state"]
    runs = read_table(spark, data_dir, "load_runs").distinct()
    summary = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows_written").alias("rows_written"),
        F.max("started_at").alias("last_started_at"),
    )
    durations = runs.where(F.col("finished_at").isNotNull()).select(
        *keys, seconds_between(F.col("finished_at"), F.col("started_at")).alias("_seconds")
    )
    medians = exact_median(durations, keys, "_seconds").select(*keys, F.col("median").alias("median_seconds"))
    return summary.join(medians, keys, "left").select(
        *keys, "runs", "rows_written", "last_started_at", "median_seconds"
    )


LOAD_RUN_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_runs)
SELECT book_id, flow, state, COUNT(*) AS runs, SUM(rows_written) AS rows_written,
       MAX(started_at) AS last_started_at,
       quantile_cont((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0, 0.5) AS median_seconds
FROM r GROUP BY book_id, flow, state
"""


def books_behind_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books whose newest CSV snapshot is newer than their last completed load."""
    snapshots = read_table(spark, data_dir, "csv_snapshots")
    runs = read_table(spark, data_dir, "load_runs")
    latest = snapshots.groupBy("book_id").agg(F.max("written_at").alias("latest_snapshot_at"))
    loads = runs.where((F.col("flow") == TABLE_LOAD) & (F.col("state") == COMPLETED))
    last = loads.groupBy("book_id").agg(F.max("finished_at").alias("last_load_at"))
    joined = latest.join(last, "book_id", "left")
    behind = joined.where(F.col("last_load_at").isNull() | (F.col("last_load_at") < F.col("latest_snapshot_at")))
    return behind.select(
        "book_id",
        "latest_snapshot_at",
        "last_load_at",
        seconds_between(F.col("latest_snapshot_at"), F.col("last_load_at")).alias("lag_seconds"),
    )


BOOKS_BEHIND_SNAPSHOT_SQL = """
WITH s AS (SELECT book_id, MAX(written_at) AS latest_snapshot_at FROM csv_snapshots GROUP BY book_id),
l AS (SELECT book_id, MAX(finished_at) AS last_load_at FROM load_runs
      WHERE flow = 'table_load' AND state = 'COMPLETED' GROUP BY book_id)
SELECT s.book_id, s.latest_snapshot_at, l.last_load_at,
       (epoch_us(s.latest_snapshot_at) - epoch_us(l.last_load_at)) / 1000000.0 AS lag_seconds
FROM s LEFT JOIN l ON s.book_id = l.book_id
WHERE l.last_load_at IS NULL OR l.last_load_at < s.latest_snapshot_at
"""


def load_gaps(runs: DataFrame) -> DataFrame:
    """Gaps longer than the warning threshold between a book's successive loads.

    Repeated records and equal finish times count once: the per-bucket
    first and last load times do not change with repeats.
    """
    return gaps_between(completed_loads(runs).select("book_id", "finished_at"))


def gaps_between(loads: DataFrame) -> DataFrame:
    """Over-threshold gaps between successive distinct load times of each book.

    A gap longer than the warning threshold always crosses a boundary of the
    threshold-wide time buckets, and gaps inside one bucket are shorter than
    the threshold.  So the loads are first reduced, by a partial aggregation,
    to the first and last load of each (book, bucket); the successive loads
    that can raise an alert are the last load of a non-empty bucket and the
    first load of the book's next non-empty bucket.  The window then runs
    over a book's non-empty buckets, not over all its load times.
    """
    bucket_micros = WARN_AFTER_SECONDS * 1_000_000
    buckets = loads.groupBy(
        "book_id", F.floor(F.unix_micros("finished_at") / F.lit(bucket_micros)).alias("_bucket")
    ).agg(F.min("finished_at").alias("_first"), F.max("finished_at").alias("_last"))
    window = Window.partitionBy("book_id").orderBy("_bucket")
    paired = buckets.select(
        "book_id",
        F.lag("_last").over(window).alias("from_loaded_at"),
        F.col("_first").alias("to_loaded_at"),
    ).where(F.col("from_loaded_at").isNotNull())
    gap = seconds_between(F.col("to_loaded_at"), F.col("from_loaded_at"))
    return (
        paired.withColumn("gap_seconds", gap)
        .where(F.col("gap_seconds") > WARN_AFTER_SECONDS)
        .withColumn("level", F.when(F.col("gap_seconds") <= ERROR_AFTER_SECONDS, "warn").otherwise("error"))
        .select("book_id", "from_loaded_at", "to_loaded_at", "gap_seconds", "level")
    )


LOAD_GAP_ALERTS_SQL = """
WITH l AS (SELECT DISTINCT book_id, finished_at FROM load_runs
           WHERE flow = 'table_load' AND state = 'COMPLETED' AND finished_at IS NOT NULL),
p AS (SELECT book_id, LAG(finished_at) OVER (PARTITION BY book_id ORDER BY finished_at) AS from_loaded_at,
             finished_at AS to_loaded_at FROM l),
g AS (SELECT *, (epoch_us(to_loaded_at) - epoch_us(from_loaded_at)) / 1000000.0 AS gap_seconds
      FROM p WHERE from_loaded_at IS NOT NULL)
SELECT book_id, from_loaded_at, to_loaded_at, gap_seconds,
       CASE WHEN gap_seconds <= 57600 THEN 'warn' ELSE 'error' END AS level
FROM g WHERE gap_seconds > 28800
"""


def overdue_loads(loads: DataFrame, clock: DataFrame) -> DataFrame:
    """Every load whose successor came, or is still to come, later than the thresholds allow.

    ``clock`` has one row with the present time, ``now``.  A load that is more
    than 16 hours the last one gives an ``error`` row beside its ``warn`` row.
    """
    closed = gaps_between(loads).select("book_id", F.col("from_loaded_at").alias("last_loaded_at"), F.col("to_loaded_at").alias("next_loaded_at"))
    newest = loads.groupBy("book_id").agg(F.max("finished_at").alias("last_loaded_at"))
    waits = closed.unionByName(newest.withColumn("next_loaded_at", F.lit(None).cast("timestamp"))).crossJoin(F.broadcast(clock))
    waited = seconds_between(F.coalesce("next_loaded_at", "now"), F.col("last_loaded_at"))
    return waits.withColumn("level", F.explode(overdue_levels(waited))).select(
        "book_id", "last_loaded_at", "level", overdue_since(F.col("last_loaded_at"), F.col("level")).alias("overdue_since"), "next_loaded_at"
    )


def overdue_levels(waited: F.Column) -> F.Column:
    """The alerts due after so many seconds without a load, mildest first."""
    levels = F.array(F.lit("warn"), F.lit("error"))
    return F.slice(levels, 1, (waited > WARN_AFTER_SECONDS).cast("int") + (waited > ERROR_AFTER_SECONDS).cast("int"))


def overdue_since(loaded_at: F.Column, level: F.Column) -> F.Column:
    """When the next load became overdue."""
    seconds = F.when(level == "warn", WARN_AFTER_SECONDS).otherwise(ERROR_AFTER_SECONDS)
    return F.timestamp_micros(F.unix_micros(loaded_at) + seconds.cast("long") * 1_000_000)


OVERDUE_LOAD_ALERTS_SQL = """
WITH c AS (SELECT GREATEST(MAX(started_at), MAX(finished_at)) AS now FROM load_runs),
l AS (SELECT DISTINCT book_id, finished_at AS last_loaded_at FROM load_runs
      WHERE flow = 'table_load' AND state = 'COMPLETED' AND finished_at IS NOT NULL),
n AS (SELECT *, LEAD(last_loaded_at) OVER (PARTITION BY book_id ORDER BY last_loaded_at) AS next_loaded_at FROM l),
v AS (SELECT * FROM (VALUES ('warn', 28800), ('error', 57600)) AS v(level, seconds))
SELECT book_id, last_loaded_at, level, last_loaded_at + to_seconds(seconds) AS overdue_since, next_loaded_at
FROM n, c, v WHERE epoch_us(IFNULL(next_loaded_at, now)) - epoch_us(last_loaded_at) > seconds * 1000000::BIGINT
"""
