"""Physical plans: one ledger scan, pushed filters, no Python in the report."""

import os

from ledgerspark.plans import rankings, reports


def plan_text(df):
    """The final physical plan (adaptive execution also prints the initial one)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_monthly_report_scans_once_and_stays_in_the_jvm(spark, data_root):
    df = reports.monthly_pnl(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert text.count("FileScan parquet") == 1
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [In(type, [BILLS,BONUS,CASH IN" in text
    assert "ReadSchema: struct<year:bigint,month:bigint,type:string,cost:double>" in text


def test_top_rows_are_limited_before_the_shuffle(spark, data_root):
    df = rankings.largest_expenses_per_month(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_ordered_outputs(spark, data_root):
    from ledgerspark.plans import steps

    data_dir = os.path.join(data_root, "odd")
    periods = [(r.year, r.month) for r in steps.sort_by_period(spark, data_dir).collect()]
    key = [(y is not None, y or 0, m is not None, m or 0) for y, m in periods]
    assert key == sorted(key)
    labels = [r.binary_type for r in steps.sort_by_label(spark, data_dir).collect()]
    assert labels == sorted(labels)
    report = [(r.year, r.month) for r in reports.monthly_pnl(spark, data_dir).collect()]
    key = [(y is not None, y or 0, m is not None, m or 0) for y, m in report]
    assert key == sorted(key)


def ledger_scans(spark, job, data_dir, monkeypatch):
    """How often ``job`` runs a plan that reads the ledger, stored steps included."""
    plans = []
    checkpoint = type(spark.range(0)).checkpoint

    def seen(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", seen)
    plans.append(job(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString())
    return sum(p.count("Relation [") for p in plans)


def test_medians_and_month_joins_read_the_ledger_at_most_twice(spark, data_root, monkeypatch):
    from ledgerspark.plans import quality, steps

    data_dir = os.path.join(data_root, "sf0.001")
    assert ledger_scans(spark, quality.unusual_costs, data_dir, monkeypatch) == 2
    monkeypatch.undo()
    assert ledger_scans(spark, steps.union_distinct_months, data_dir, monkeypatch) == 1
