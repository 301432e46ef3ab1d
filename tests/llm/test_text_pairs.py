"""Near-duplicates, benchmark leaks, vectors and mixing against brute-force versions on small invented rows."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerspark.llm.decontamination import benchmark_leaks, string_tiles
from ledgerspark.llm.mixing import mix_sources
from ledgerspark.llm.ngram_join import PrefixTree, ngram_components
from ledgerspark.llm.vector_neighbours import vector_components
from ledgerspark.llm.words import span_hashes, text_bytes, texts_words

WORDS = [f"w{i}" for i in range(400)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, exact copies, near copies of growing distance, and odd rows."""
    rng = random.Random(5)
    rows = []
    for _ in range(25):
        base = [rng.choice(WORDS) for _ in range(rng.randrange(6, 120))]
        rows += [" ".join(edited(rng, base, k // 2)) for k in range(rng.randrange(1, 9))]
    shared = " ".join(WORDS[:30])
    rows += [f"{shared} {' '.join(rng.choice(WORDS) for _ in range(40))}" for _ in range(20)]
    rows += [None, "", " \t\n", "one", "ONE", "two words", "Été x", "a " * 3000, "a " * 3000 + "b", shared, shared]
    rng.shuffle(rows)
    return list(enumerate(rows))


def component_ids(ids, links):
    least = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, class string")
    got = {r["id"]: (r["n"], r["component"]) for r in ngram_components(docs).collect()}
    sets = {i: shingles(t) for i, t in texts}
    links = [
        (i, j) for i in sets for j in sets
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    least = component_ids(list(sets), links)
    assert len(links) > 30
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_components_of_no_rows_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert ngram_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same words here"), (3, "same words here"), (3, "same words here"), (None, None)]
    got = sorted((str(r["id"]), r["n"], str(r["component"])) for r in ngram_components(spark.createDataFrame(rows, schema)).collect())
    assert got == [("3", 1, "3"), ("3", 1, "3"), ("None", 0, "None"), ("None", 1, "3")]


def test_prefix_tree_finds_what_pairwise_comparison_finds():
    from fractions import Fraction

    rng = np.random.default_rng(1)
    sets = [np.unique(rng.choice(60, rng.integers(1, 50))).astype(np.uint64) for _ in range(80)]
    tree = PrefixTree(sets, [len(s) for s in sets])
    for s in sets:
        expected = [i for i, t in enumerate(sets) if 4 * len(np.intersect1d(s, t)) >= 3 * len(np.union1d(s, t))]
        assert sorted(tree.similar(s, len(s), Fraction(3, 4))) == expected


def test_words_match_the_pattern(texts):
    import pyarrow as pa

    column = pa.array([t for _, t in texts], pa.string())
    counts = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t in texts]
    assert [len(w) for w in texts_words(column)] == counts
    data, _ = text_bytes(pa.array(["abc abc ABC abd"]))
    a, b, c, d = span_hashes(data, np.array([0, 4, 8, 12]), np.array([3, 7, 11, 15]))
    assert a == b == c != d


def test_leaks_are_found_whole_reordered_and_edited_but_not_by_chance(spark):
    passage = WORDS[:40]
    filler = " ".join(WORDS[100:160])
    docs = [
        (1, f"{filler} {' '.join(passage)} {filler}"),
        (2, f"{' '.join(passage[20:])} {filler} {' '.join(passage[:20])}"),
        (3, f"{filler} {' '.join(passage[:18])} other {' '.join(passage[19:])}"),
        (4, f"{filler} {' '.join(passage[:20])}"),
        (5, filler), (6, None), (7, ""), (8, " ".join(passage[:5] * 50)),
    ]
    schema = "doc_id long, text string"
    items = spark.createDataFrame([(9, " ".join(passage)), (9, " ".join(passage)), (10, "too short"), (11, None)], "item_id long, text string")
    got = sorted((r["id"], r["item_id"], r["tiles"], round(r["coverage"], 3)) for r in benchmark_leaks(spark.createDataFrame(docs, schema), items).collect())
    assert got == [(1, 9, 1, 1.0), (2, 9, 2, 1.0), (3, 9, 2, 0.975)]
    assert benchmark_leaks(spark.createDataFrame([], schema), items).count() == 0
    assert benchmark_leaks(spark.createDataFrame(docs, schema), items.limit(0)).count() == 0


def test_leaks_of_repetitive_items_are_found(spark):
    refrain = " ".join(WORDS[:5] * 8)
    items = spark.createDataFrame([(1, refrain), (2, f"{refrain} {' '.join(WORDS[50:70])}")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{' '.join(WORDS[100:130])} {refrain} end"), (2, " ".join(WORDS[:5] * 3))], "doc_id long, text string")
    assert [tuple(r) for r in benchmark_leaks(docs, items).collect()] == [(1, 1, 40, 1, 1.0)]


def test_tiles_take_the_longest_match_first():
    item = np.array([1, 2, 3, 4, 5, 6, 7, 8], np.uint64)
    text = np.array([4, 5, 6, 7, 0, 1, 2, 3, 4, 5, 0, 6, 7, 8], np.uint64)
    assert string_tiles(item, text, 3) == [(0, 5, 5), (5, 11, 3)]


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 64))
    near = base[rng.integers(0, 40, 160)] + rng.normal(size=(160, 64)) * rng.choice([0.02, 0.08, 0.15, 0.3], (160, 1))
    vectors = np.concatenate([base, near, base[:5]]).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, [float(x) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, rows[0][1], None), (904, [None] * 64, 0), (905, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r["id"]: (r["links"], r["component"]) for r in vector_components(df).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    found = sum(got[i][0] for i in range(len(vectors)))
    assert all(got[i][0] <= linked[i].sum() for i in range(len(vectors)))
    assert found >= 0.95 * linked.sum() > 100
    assert all(got[i] == (0, i) for i, *_ in odd)


def filled(sizes, weights, most):
    """Reshare the excess step by step until no source is above its limit."""
    targets, open_sources = {}, dict(sizes)
    left = sum(sizes.values())
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        over = [s for s in open_sources if left * weights[s] / weight > most * sizes[s]]
        if not over:
            return targets | {s: left * weights[s] / weight for s in open_sources}
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_sources[s]
    return targets


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    names = ["a", "b", "c", "d", "Z", None]
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), names[min(5, int(rng.random() ** 2 * 6))]) for i in range(900)] + [(None, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    sizes = {n: sum(len((t or "").split()) for _, t, s in rows if s == n) for n in names}
    order = sorted((n for n in names if n), key=str) + [None]
    expected = filled(sizes, {n: (5, 2, 1)[k % 3] for k, n in enumerate(order)}, 3)
    assert len(mixed) == len(rows)
    for name in names:
        part = [r for r in mixed if r["source"] == name]
        assert {r["source_size"] for r in part} == {sizes[name]}
        assert part[0]["target"] == pytest.approx(expected[name])
        assert sum(r["copies"] * r["size"] for r in part) == pytest.approx(expected[name], abs=1)
        assert max(r["copies"] for r in part) <= 3
    again = mix_sources(docs.repartition(7)).collect()
    key = lambda r: (str(r["id"]), r["copies"])
    assert sorted(map(key, mixed)) == sorted(map(key, again))
    assert mix_sources(docs.limit(0)).count() == 0


def test_near_duplicate_stage_keeps_one_of_each_group(spark, texts):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    least = {r["component"] for r in ngram_components(docs).collect()}
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(least)
    assert kept.where(F.col("text").isNull()).count() == 1
