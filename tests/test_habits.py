"""Levels of spending and sets of stores against exhaustive search."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from ledgerspark.functions.categories import EXPENSE_TYPES
from ledgerspark.plans.habits import level_starts, spending_levels_over_time, store_sets
from ledgerspark.schema import LEDGER_SCHEMA


def every_cut(n, start=0):
    if start == n:
        yield []
    for end in range(start + 3, n + 1):
        for rest in every_cut(n, end):
            yield [start, *rest]


def exhaustive_starts(series):
    n = len(series)
    if n < 6:
        return [0]
    amount = 2 * (np.mean(np.diff(series) ** 2) / 2) * math.log(n)
    costs = {}
    for starts in every_cut(n):
        parts = [series[a:b] for a, b in zip(starts, [*starts[1:], n], strict=True)]
        costs[tuple(starts)] = sum(((p - p.mean()) ** 2).sum() + amount for p in parts)
    least = min(costs.values())
    return list(min((s for s, c in costs.items() if c <= least + 1e-7 * (1 + least)), key=len))


def test_levels_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    for _ in range(150):
        n = rng.integers(1, 16)
        series = np.repeat(rng.integers(0, 4, 6) * 100.0, 4)[:n] + rng.normal(0, rng.choice([1, 20, 60]), n)
        assert level_starts(series) == exhaustive_starts(series) == level_starts(2 * series)
    assert level_starts(np.full(30, 123.456789)) == [0]
    assert level_starts(np.repeat([100.0, 900.0, 100.0], 10)) == [0, 10, 20]


def test_planted_shift_is_found(spark):
    rows = [(2022 + m // 12, m % 12 + 1, 1, "x", "BILLS", 100.0 + m % 3 + 400 * (m >= 13), None, None, "b", 7) for m in range(24) if m != 5]
    rows += [(2022, 1, 1, "x", "SALARY", 9.0, None, None, "b", 7), (2022, None, 1, "x", "TAX", 9.0, None, None, "b", 7), (2022, 1, 1, "x", "TAX", None, None, None, "b", 8)]
    found = sorted(map(tuple, spending_levels_over_time(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()))
    assert [r[:4] for r in found] == [(7, 2022, 1, 12), (7, 2023, 2, 11), (8, 2022, 1, 1)]
    assert found[0][5] is None and found[1][5] == pytest.approx(found[0][4]) and found[1][4] > 499 and found[2][4] == 0


@pytest.mark.parametrize("min_share", [0.05, 0.07, 0.3, 1.0])
def test_store_sets_equal_counted_subsets(spark, min_share):
    rng = random.Random(5)
    stores = ["Kanto", " kanto ", "Tala", "Ñino", "Dagat", "Relief", "", None, "Mart"]
    rows = [
        (2020 + rng.randint(0, 7), rng.choice([*range(1, 14), None]), 1, "x", rng.choice(["BILLS", "TAX", "SALARY"]), 1.0, None, rng.choice(stores), "b", rng.randint(1, 2))
        for _ in range(600)
    ]
    baskets = {}
    for year, month, _, _, kind, _, _, store, _, book in rows:
        if kind in EXPENSE_TYPES and month and month < 13 and store:
            baskets.setdefault((book, year, month), set()).add(store.strip().lower())
    counts = {}
    for basket in baskets.values():
        for size in range(2, len(basket) + 1):
            for group in combinations(sorted(basket), size):
                counts[group] = counts.get(group, 0) + 1
    expected = {g: n for g, n in counts.items() if n * 100 >= round(min_share * 100) * len(baskets)}
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    found = store_sets(ledger, min_share).collect()
    assert {tuple(r.stores): r.baskets for r in found} == expected and len(found) == len(expected)
    assert all(r.share == r.baskets / len(baskets) for r in found)
    assert store_sets(ledger.limit(0), min_share).count() == 0
