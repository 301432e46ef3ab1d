"""Properties of the monthly report on generated ledgers."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerspark.operators import pnl as P
from ledgerspark.schema import LEDGER_SCHEMA

TYPES = ["EXPENSES", "SALARY", "CASH IN", "CASH OUT", "TAX", "BONUS", "salary", "BILLS ", "TRANSFER", None]

row = st.tuples(
    st.sampled_from([2023, 2024, None]),
    st.sampled_from([1, 2, 12, None]),
    st.just(1),
    st.sampled_from(["a", None]),
    st.sampled_from(TYPES),
    st.one_of(st.none(), st.integers(-50000, 50000).map(lambda c: c / 1000)),
    st.just(None),
    st.just(None),
    st.just("bank"),
    st.sampled_from([1, 2]),
)
ledgers = st.lists(row, min_size=0, max_size=25)


def report_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ledgers, extra=st.lists(st.sampled_from(["TRANSFER", "salary", None]), max_size=3))
def test_report_properties(spark, rows, extra):
    ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    report = report_rows(P.monthly_pnl(ledger))

    # Equal to the step-by-step composition through a fresh dimension.
    exp = P.side_totals(ledger, ["year", "month"], "EXPENSES", "expenses")
    inc = P.side_totals(ledger, ["year", "month"], "INCOME", "income")
    assert report == report_rows(P.monthly_pnl(ledger, P.type_dimension(ledger)))
    e, i = exp.alias("e"), inc.alias("i")
    on = (e["year"] == i["year"]) & (e["month"] == i["month"])
    composed = []
    for how, side in (("left", "e"), ("right", "i")):
        joined = e.join(i, on, how).select(f"{side}.year", f"{side}.month", "e.expenses", "i.income")
        for y, m, ex, inn in joined.collect():
            ex, inn = ex or 0.0, inn or 0.0
            composed.append((y, m, ex, inn, float(round(Decimal(str(inn)) - Decimal(str(ex)), 2))))
    assert report == sorted(set(composed), key=str)

    # Repartitioning and unassigned rows change nothing.
    assert report == report_rows(P.monthly_pnl(ledger.repartition(3)))
    noise = spark.createDataFrame([(2023, 1, 1, "x", t, 5.0, None, None, None, 1) for t in extra], LEDGER_SCHEMA)
    assert report == report_rows(P.monthly_pnl(ledger.unionByName(noise)))

    # Amounts are never NULL and savings are income minus expenses to the cent.
    for y, m, ex, inn, sav in report:
        assert None not in (ex, inn, sav)
        assert Decimal(str(sav)) == round(Decimal(str(inn)) - Decimal(str(ex)), 2)
    # Full periods are unique.
    full = [(y, m) for y, m, *_ in report if y is not None and m is not None]
    assert len(full) == len(set(full))
    # Types are unique in the dimension.
    types = [r.type for r in P.type_dimension(ledger).collect()]
    assert len(types) == len(set(types))
