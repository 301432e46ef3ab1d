"""Estimates stay inside their error bounds; exact operators equal brute force."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import categories as C
from ledgerspark.operators.quantiles import exact_median, order_statistics
from ledgerspark.plans import estimates
from ledgerspark.sources.tables import read_ledger


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_payees_within_bounds(spark, data_dir):
    got = {(r.book_id, r.year): r.payees for r in estimates.approx_distinct_payees(spark, data_dir).collect()}
    rows = read_ledger(spark, data_dir).where(F.col("year").isNotNull() & F.col("to").isNotNull())
    exact = {(r.book_id, r.year): r.n for r in rows.groupBy("book_id", "year").agg(F.countDistinct("to").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n <= 10 else abs(got[k] - n) <= 0.05 * n


def test_expense_quantiles_rank_bound(spark, data_dir):
    got = {r.type: r for r in estimates.approx_expense_quantiles(spark, data_dir).collect()}
    costs = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("cost").isNotNull())
    by_type = {}
    for r in costs.select("type", "cost").collect():
        by_type.setdefault(r.type, []).append(r.cost)
    assert got.keys() == by_type.keys()
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[t][name]
            target = math.ceil(q * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_stores_thresholds(spark, data_dir):
    got = {r.store: r.rows for r in estimates.approx_top_stores(spark, data_dir).collect()}
    rows = read_ledger(spark, data_dir).where(C.is_expense("type") & F.col("store").isNotNull())
    exact = {r.store: r["count"] for r in rows.groupBy("store").count().collect()}
    n = sum(exact.values())
    for store, count in exact.items():
        if count > 0.012 * n:
            assert store in got
        if count < 0.008 * n:
            assert store not in got
    for store, est in got.items():
        assert abs(est - exact[store]) <= 0.002 * n


def test_order_statistics_match_numpy_on_skewed_groups(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(-50000, 50000)) / 100) for _ in range(5000)]
    rows += [("cold", float(rng.randint(0, 300)) / 1000) for _ in range(7)]
    rows += [("ties", 2.5) for _ in range(4)] + [("ties", -1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    med = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in ["hot", "cold", "ties"]:
        values = [v for k, v in rows if k == g]
        assert med[g] == pytest.approx(float(np.median(values)), abs=1e-12)
    wanted = spark.createDataFrame([("hot", 1), ("hot", 5000), ("hot", 2500), ("cold", 7)], "g string, k long")
    got = {(r.g, r.k): r.v for r in order_statistics(df, ["g"], "v", wanted).collect()}
    hot = sorted(v for k, v in rows if k == "hot")
    cold = sorted(v for k, v in rows if k == "cold")
    assert got == {("hot", 1): hot[0], ("hot", 5000): hot[4999], ("hot", 2500): hot[2499], ("cold", 7): cold[6]}
