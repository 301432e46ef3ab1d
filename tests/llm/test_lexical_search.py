"""Ranked search against a plain version that scores every document for every query."""

import math
import re
from collections import Counter

import pytest

from ledgerspark.llm import lexical_search
from ledgerspark.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, rank int, score string, part string"
ITEMS = "item_id long, text string, id int"


def terms(text):
    return [t.translate(CAPITALS) for t in TERM.findall(text or "")]


def plain_search(docs, items, most=10):
    counts = [(key, Counter(terms(text))) for key, text, *_ in docs]
    n = sum(1 for _, c in counts if c)
    words = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    queries = {}
    for key, text, *_ in items:
        if text is not None:
            queries.setdefault(key, set()).update(terms(text))
    found = []
    for item, query in queries.items():
        scored = []
        for key, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in query & c.keys()
            )
            if score:
                scored.append((-score, key is None, key or 0, key))
        found += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:most], 1)]
    return sorted(found, key=str)


def rows(found):
    return sorted(map(tuple, found.collect()), key=str)


def odd_documents():
    texts = [
        None, "", " \n.,;", "Red fish, blue FISH", "red", "red", "The red-fish's tail_fin 42", "É é École école", "naïve x İstanbul ſ K",
        "fish " * 3000, "a b c d e f g red " * 400, "blue\x7fred", "唐詩 红 fish",
    ]
    docs = [(i, t, 1, "x", None) for i, t in enumerate(texts)]
    return docs + [(None, "red fish", 1, "x", None), (None, "red fish", 1, "x", None), (4, "red", 1, "x", None), (-3, "red", 1, "x", None)]


ODD_ITEMS = [(1, "RED fish", 0), (2, "école É", 0), (3, None, 0), (4, "", 0), (None, "blue", 0), (5, "ſ K 唐詩", 0), (5, "tail", 0), (6, "red fish red", 0), (7, "absent", 0)]


@pytest.mark.parametrize("most", [1, 3, 10])
def test_equals_scoring_every_document(spark, most):
    docs, items = odd_documents(), ODD_ITEMS
    found = search_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), most)
    assert rows(found) == plain_search(docs, items, most)


def test_blocks_of_queries_and_small_score_tables_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", 2)
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", 4)
    docs, items = odd_documents(), ODD_ITEMS
    found = search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert rows(found) == plain_search(docs, items)


def test_equals_plain_search_on_corpus(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    plain = plain_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert rows(search_documents(docs, items)) == plain


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame(odd_documents(), DOCS), spark.createDataFrame(ODD_ITEMS, ITEMS)
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
