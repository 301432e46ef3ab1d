"""Own transfers against taking every candidate in turn."""

import datetime as dt
import random
from decimal import Decimal

from ledgerspark.functions.categories import EXPENSE_TYPES, INCOME_TYPES
from ledgerspark.plans.transfers import find_transfers, transfer_candidates
from ledgerspark.schema import LEDGER_SCHEMA
from ledgerspark.sources.tables import read_ledger


def plain_transfers(rows):
    """Rows one by one: (book, date, account, exact cost, is expense)."""
    usable = []
    for r in rows:
        try:
            date = dt.date(r["year"], r["month"], r["day"])
        except (TypeError, ValueError):
            continue
        account = (r["source"] or "").strip().lower()
        if account and r["cost"] is not None and r["type"] in EXPENSE_TYPES + INCOME_TYPES:
            cost = Decimal(repr(r["cost"])).quantize(Decimal("0.000001"))
            if cost > 0:
                usable.append((r["book_id"], date, account, cost, r["type"] in EXPENSE_TYPES))
    found = []
    for i, a in enumerate(usable):
        for j, b in enumerate(usable):
            days = (b[1] - a[1]).days
            if a[4] and not b[4] and a[0] == b[0] and a[2] != b[2] and 0 <= days <= 3 and a[3] * 98 / 100 <= b[3] <= a[3]:
                found.append((a[3] - b[3], days, a[1], a[3], a[2], b[2], i, j))
    free, pairs = set(range(len(usable))), []
    for *_, i, j in sorted(found):
        if i in free and j in free:
            free -= {i, j}
            a, b = usable[i], usable[j]
            pairs.append((a[0], a[1], a[2], float(a[3]), b[1], b[2], float(b[3])))
    return sorted(pairs)


def test_equals_taking_every_candidate_in_turn(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1600):
        cost = rng.choice([100.0, 99.0, 98.0, 98.5, 97.99, 100.001, 50.0, 49.0, 0.0, -5.0, None, 0.01])
        account = rng.choice(["Bank", " bank ", "wallet", "Cash", "savings", "", None, " "])
        kind = rng.choice(["BILLS", "CASH IN", "SALARY", "CASH OUT", "TRANSFER", None])
        rows.append((2023, rng.choice([2, 2, 13]), rng.choice([1, 2, 3, 5, 6, 28, 30, None]), "x", kind, cost, None, None, account, rng.choice([1, 2])))
    frame = spark.createDataFrame(rows, LEDGER_SCHEMA).repartition(5)
    expected = plain_transfers([r.asDict() for r in frame.collect()])
    assert len(expected) > 50
    assert sorted(map(tuple, find_transfers(frame).collect())) == expected
    assert find_transfers(frame.limit(0)).count() == 0


def test_equals_plain_version_on_a_ledger(spark, data_root):
    ledger = read_ledger(spark, f"{data_root}/sf0.001").where("book_id % 3 = 0")
    assert sorted(map(tuple, find_transfers(ledger).collect())) == plain_transfers([r.asDict() for r in ledger.collect()])


def test_finds_transfers_across_all_borders_of_days_and_sizes(spark):
    rows, expected = [], []
    for i, amount in enumerate([0.01, 1.0, 1.05, 1.06, 99.5, 1234.5, 7_000_000.0]):
        for start in range(8):
            for days in range(-1, 5):
                for percent in (97.9, 98, 99, 100, 100.1):
                    book, sent_on = len(rows) // 2, dt.date(1969, 12, 27) + dt.timedelta(start + 400 * i)
                    received_on, received = sent_on + dt.timedelta(days), round(amount * percent / 100, 6)
                    rows.append((sent_on.year, sent_on.month, sent_on.day, "x", "BILLS", amount, None, None, "bank", book))
                    rows.append((received_on.year, received_on.month, received_on.day, "x", "SALARY", received, None, None, "cash", book))
                    if 0 <= days <= 3 and 98 <= percent <= 100:
                        expected.append((book, sent_on, "bank", amount, received_on, "cash", received))
    assert sorted(map(tuple, find_transfers(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect())) == expected


def test_repeats_incomes_only_to_find_candidates(spark, data_root):
    plan = transfer_candidates(read_ledger(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    sides = [[line for line in plan.splitlines() if line.lstrip().startswith(":") == left] for left in (True, False)]
    assert [any("Generate explode" in line for line in side) for side in sides] == [False, True]
