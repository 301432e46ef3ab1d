"""Past reports equal the monthly report on the snapshots of their time."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators.pnl import monthly_pnl
from ledgerspark.plans.ingest import load_snapshots
from ledgerspark.plans.past_reports import reports_at
from ledgerspark.sources.tables import read_table


def test_equals_the_report_on_the_snapshots_of_each_time(spark, data_root):
    snapshots = read_table(spark, f"{data_root}/sf0.001", "csv_snapshots")
    first, last = snapshots.agg(F.min("written_at"), F.max("written_at")).first()
    utc = lambda t: t.astimezone(dt.UTC)
    middle = snapshots.agg(F.expr("percentile_approx(written_at, 0.5)")).first()[0]
    times = [utc(t) for t in (first - dt.timedelta(days=1), first, middle, middle, last + dt.timedelta(days=1))]
    got = reports_at(snapshots, times)
    rows = sorted(((utc(r.as_of), *r[1:]) for r in got.collect()), key=str)
    expected = []
    for time in sorted(set(times)):
        then = load_snapshots(snapshots.where(F.col("written_at") <= F.lit(time)))
        expected += [(time, *r) for r in monthly_pnl(then).collect()]
    assert rows == sorted(expected, key=str) and len({r[0] for r in rows}) == 3
    assert reports_at(snapshots, []).count() == 0
