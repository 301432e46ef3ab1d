"""Close texts and payee names against comparing all with all."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.functions.categories import EXPENSE_TYPES
from ledgerspark.operators.similar_text import close_texts, held_pieces, own_pieces
from ledgerspark.plans.payees import cluster_names
from ledgerspark.plans.quality import tidy_type_text
from ledgerspark.schema import LEDGER_SCHEMA
from ledgerspark.sources.tables import read_ledger


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def are_close(a, b):
    return distance(a, b) * 5 <= min(len(a), len(b))


@given(st.text("ab", min_size=1, max_size=24), st.lists(st.tuples(st.integers(0, 30), st.sampled_from(["a", "b", ""]), st.booleans()), max_size=5))
@settings(max_examples=2000, deadline=None)
def test_close_texts_share_a_piece(text, edits):
    other = text
    for at, letter, keep in edits:
        other = other[:at] + letter + other[at + (not keep) :]
    a, b = sorted((text, other), key=len)
    if a and are_close(a, b):
        assert set(own_pieces(a, 5)) & set(held_pieces(b, 5))


def plain_clusters(rows):
    counts = {}
    for r in rows:
        if r["type"] in EXPENSE_TYPES:
            for name in {r["to"], r["store"]} - {None}:
                counts[name] = counts.get(name, 0) + 1
    tidy = {name: tidy_type_text(name) for name in counts if tidy_type_text(name)}
    left, found = set(tidy), []
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {n for n in left if any(tidy[n] == tidy[g] or are_close(tidy[n], tidy[g]) for g in new)}
            left -= new
        payee = min(group, key=lambda n: (-counts[n], n))
        found += [(name, payee, counts[name]) for name in group]
    return sorted(found)


@pytest.mark.parametrize("source", ["made up", "odd"])
def test_clusters_equal_comparing_all_names(spark, data_root, source):
    if source == "odd":
        ledger = read_ledger(spark, f"{data_root}/odd")
    else:
        rng = random.Random(2)
        names = ["Kanto Mart", "kanto  mart", "Kanto Marts", "Knto Mrt", "Ｋanto Mart", "Shop", "Shap", "", " ", None, "Ñino's Fund", "Nino's Fund"]
        names += ["".join(rng.choice("abc") for _ in range(rng.randint(4, 11))) for _ in range(150)]
        rows = [(2023, 1, 1, "x", rng.choice(["BILLS", "TAX", "SALARY", None]), 1.0, rng.choice(names), rng.choice(names), "b", 1) for _ in range(900)]
        ledger = spark.createDataFrame(rows, LEDGER_SCHEMA)
    expected = plain_clusters([r.asDict() for r in ledger.select("type", "to", "store").collect()])
    assert sorted(map(tuple, cluster_names(ledger).collect())) == expected
    assert close_texts(ledger.limit(0), "store").count() == 0
