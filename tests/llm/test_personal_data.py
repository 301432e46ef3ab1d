"""Personal data against plain patterns, and labelers against spans whose nature is known.  All data here are made up for the tests."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.personal_data import RULE_KINDS, VoteModel, candidates, personal_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], RULE_KINDS.index(s[0])))


def ruled(text):
    return [(c.kind, c.start, c.end) for c in candidates(text) if c.rule]


@pytest.mark.parametrize(
    "text",
    [
        "", "é a.b@x.org, a@b@c.de @x.y a@b a@-.-.", "a@b.c@d.e.f %@x.y", "1.2.3.4.5.6.7.8 256.1.1.1 007.08.0009.1 1.2.3", "4111 1111-1111 1111 4111111111111112",
        "+1 (783) 555-5762 +49 30 1234 +1234567890123456 +1- +12 +1 2", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "0000000000000000000 000000000000", "٣٣٣.1.1.1.1 +٣1234567890",
    ],
)
def test_fixed_kinds_equal_plain_patterns(text):
    assert ruled(text) == plain_spans(text)


@given(st.text(alphabet="a@.1 0-+(4é", max_size=60))
@settings(max_examples=1500, deadline=None)
def test_fixed_kinds_equal_plain_patterns_on_any_text(text):
    assert ruled(text) == plain_spans(text)


def test_long_runs_are_read_once():
    for text in ("a" * 500_000, "1" * 500_000, "1." * 250_000, "a@" * 250_000, "+1 " * 150_000, "x@" + "a" * 500_000, "a.b" * 100_000 + "@"):
        assert candidates(text * 2) is not None


def test_reliabilities_are_estimated_from_votes_alone():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.8, 0.65])
    votes = np.where(rng.random((20_000, 3)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    votes[rng.random(votes.shape) < 0.2] = 0
    sets, counts = np.unique(votes, axis=0, return_counts=True)
    model = VoteModel(sets, counts.astype(float))
    assert np.allclose(model.right, right, atol=0.04) and abs(model.share - 0.3) < 0.04


def known_rows():
    """Numbers in the same form, personal or not by the words around them."""
    rows = []
    for k in range(120):
        rows.append((f"Please call my phone ({200 + k}) 555-{1000 + k} after six.", True))
        rows.append((f"See the price table on page {200 + k} 555 {1000 + k} of section two.", False))
        rows.append((f"Her account is GB82 WEST 1234 5698 7654 32 since {k}.", True))
        rows.append((f"The patient is Dr. Maria Lopez, room {k}.", True))
    return rows


def test_classifier_adds_spans_by_form_lists_and_context(spark):
    rows = known_rows()
    docs = spark.createDataFrame([(i, text, "x", "y") for i, (text, _) in enumerate(rows)], "doc_id long, text string, found string, id string")
    found = {r["id"]: [s["kind"] for s in r["spans"]] for r in personal_spans(docs).collect()}
    right = [bool(found[i]) == personal for i, (_, personal) in enumerate(rows)]
    assert np.mean(right) > 0.95
    assert {k for kinds in found.values() for k in kinds} == {"local_phone", "account", "name"}


def test_odd_rows(spark):
    schema = "doc_id long, text string, spans int"
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "a@b.cd", 0), (3, "a@b.cd", 0), (3, "a@b.cd", 0)], schema)
    found = sorted(((r["id"], [tuple(s) for s in r["spans"]]) for r in personal_spans(docs).collect()), key=str)
    mail = [("email", 0, 6)]
    assert found == [(1, []), (2, []), (3, mail), (3, mail), (None, mail)]
    assert personal_spans(docs.limit(0)).count() == 0
    assert [r["spans"] for r in personal_spans(docs.where("doc_id < 3")).collect()] == [[], []]
