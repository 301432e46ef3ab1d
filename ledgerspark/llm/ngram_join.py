"""Near-duplicate texts: an exact n-gram Jaccard join over prefix trees.

Two texts link when their sets of distinct word n-grams have a Jaccard
similarity of at least ``similarity``; linked texts form components.

1.  Equal sets fall together into one class, so exact copies cost nothing
    later on.
2.  N-grams are dealt over ranges of their hash.  Each range finds the
    n-grams that more than one class holds and sends them back with a global
    order: frequent first, then by hash.  N-grams of one class alone can't
    overlap with anything, so only their number is kept.  A class with too
    few shared n-grams to reach the threshold is finished here.
    N-grams that a good part of all texts hold are found first, as few of
    them can exist, and are never dealt out.
3.  Of a class's ordered set, the last few n-grams (the rarest) must include
    one in common with every partner.  Classes that meet there form a block
    around its most typical member.
4.  In each block the ordered sets are stored in a prefix tree.  A probe walks
    down from the root with the overlap so far, which all sets below share,
    and leaves a subtree when the lengths that remain can't reach the
    threshold.  The first probe of a block is its centre; only classes that
    don't link to it probe the rest, so a large group of copies needs as many
    comparisons as it has members, not the square.  Large blocks are split
    over many trees.

The links found connect exactly the components of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table, stored
from ledgerspark.llm.words import mix, shingle_hashes, text_slices, texts_words
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.joins import bounded_broadcast

# An n-gram is common when one text in this many holds it, in some batch of texts.
COMMON_ONE_IN = 50
# N-grams that one task compares at a time; more texts make more tasks, not larger ones.
RANGE_NGRAMS = 4_000_000
# Text that a worker turns into n-grams at a time.
SLICE_BYTES = 8 << 20
# Members of one prefix tree; larger blocks are dealt over several.
TREE_MEMBERS = 1000


def row_hash(id_column: str, text_column: str) -> F.Column:
    """Tells the rows of a table apart, but for exact repeats of id and text."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def needed_overlap(n: int, m: int, similarity: Fraction) -> int:
    """The least intersection with which sets of ``n`` and ``m`` elements are similar enough."""
    return -(-(n + m) * similarity.numerator // (similarity.numerator + similarity.denominator))


class PrefixTree:
    """Ordered sets that share the path of their common beginning.

    Each node holds a run of elements; below it are the sets that go on after
    that run.  ``sets`` are ascending arrays, ``sizes`` the full set sizes,
    which may count elements that no other set has and the arrays leave out.
    """

    def __init__(self, sets: list[np.ndarray], sizes: list[int]):
        self.sizes = sizes
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.root = self._node(sets, order, 0)

    def _node(self, sets: list[np.ndarray], order: list[int], depth: int) -> tuple:
        root = (np.zeros(0, np.uint64), 0, [], [], 0, 0)
        work = [(root, order, depth)]
        while work:
            (_, at, ends, children, _, _), members, _ = work.pop()
            k = 0
            while k < len(members):
                first = sets[members[k]]
                if len(first) == at:
                    ends.append(members[k])
                    k += 1
                    continue
                last = k + 1
                while last < len(members) and sets[members[last]][at] == first[at]:
                    last += 1
                group = members[k:last]
                final = sets[group[-1]]  # in this order, what the first and the last share is shared by all
                n = min(len(first), len(final))
                apart = np.flatnonzero(first[at:n] != final[at:n])
                to = at + int(apart[0]) if len(apart) else n
                child = (first[at:to], to, [], [], min(self.sizes[i] for i in group), max(len(sets[i]) for i in group))
                children.append(child)
                work.append((child, group, to))
                k = last
        return root

    def similar(self, probe: np.ndarray, size: int, similarity: Fraction) -> list[int]:
        """The sets whose similarity with ``probe`` reaches the threshold."""
        found = []
        work = [(self.root, 0)]
        while work:
            (run, depth, ends, children, least, longest), overlap = work.pop()
            if len(run):
                place = np.searchsorted(probe, run)
                inside = place < len(probe)
                overlap += int((probe[place[inside]] == run[inside]).sum())
                left = len(probe) - int(np.searchsorted(probe, run[-1], "right"))
                if overlap + min(left, longest - depth) < needed_overlap(size, least, similarity):
                    continue
            found += [i for i in ends if overlap >= needed_overlap(size, self.sizes[i], similarity)]
            work += [(child, overlap) for child in children]
        return found


def _batch_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of whole texts, so that the n-grams held at a time stay few."""
    for batch in batches:
        at = 0
        for part in text_slices(batch.column("text"), SLICE_BYTES):
            yield batch.slice(at, len(part))
            at += len(part)


def _describe_texts(width: int) -> callable:
    """Per text its set's size and fingerprint; per batch the n-grams that many of its texts hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_slices(batches):
            sizes, prints, sets = [], [], {}
            for words in texts_words(batch.column("text")):
                grams = np.unique(shingle_hashes(words, width))
                sizes.append(len(grams))
                prints.append(_fingerprint(grams))
                sets[prints[-1]] = grams
            n = len(sizes)
            grams, counts = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
            common = grams[counts >= max(3, len(sets) // COMMON_ONE_IN)].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column("id"), pa.nulls(len(common), pa.int64())]),
                    pa.concat_arrays([batch.column("row"), pa.array(common)]),
                    pa.array(sizes + [-1] * len(common), pa.int64()),
                    pa.array(np.array(prints + [0] * len(common), np.uint64).view(np.int64)),
                    pa.array([0] * n + [len(sets)] * len(common), pa.int64()),
                ],
                names=["id", "row", "n", "class", "of"],
            )

    return run


def _fingerprint(grams: np.ndarray) -> int:
    """One number for the whole set, whatever the order."""
    return int(mix(mix(grams ^ np.uint64(len(grams))).sum(keepdims=True))[0]) if len(grams) else 0


def _deal_ngrams(width: int, ranges: int, common: np.ndarray) -> callable:
    """Rows of (range, classes, n-grams): every n-gram of every class goes to the range of its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_slices(batches):
            sets = {}
            for words in texts_words(batch.column("text")):
                grams = np.unique(shingle_hashes(words, width))
                if len(grams):
                    sets[_fingerprint(grams)] = grams
            if not sets:
                continue
            classes = np.fromiter(sets, np.uint64, len(sets))
            sizes = np.array([len(x) for x in sets.values()], np.uint32)
            owner = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
            grams = np.concatenate(list(sets.values()))
            del sets
            part = grams >> np.uint64(32)
            part *= np.uint64(ranges)
            part >>= np.uint64(32)
            part = part.astype(np.uint32)
            if len(common):  # these stay with their class: any range will do to hand them on
                place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                is_common = common[place] == grams
                part[is_common] = (classes[owner[is_common]] % np.uint64(ranges)).astype(np.uint32)
            else:
                is_common = np.zeros(len(grams), bool)
            order = np.argsort(part, kind="stable").astype(np.uint32)
            cuts = np.searchsorted(part[order], np.arange(ranges + 1, dtype=np.uint32))
            rows = []
            for r in np.flatnonzero(np.diff(cuts)):
                at = order[cuts[r] : cuts[r + 1]]
                held, own = np.unique(owner[at], return_inverse=True)
                own, size = (x.astype(np.uint16 if x.max() < 1 << 16 else np.uint32) for x in (own, sizes[held]))
                rows.append((int(r), classes[held].tobytes(), size.tobytes(), own.tobytes(),
                             grams[at].astype(np.uint32).tobytes(), np.packbits(is_common[at]).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 5, strict=True)],
                names=["range", "classes", "sizes", "owner", "grams", "common"],
            )

    return run


def _shared_ngrams(buckets: int) -> callable:
    """Of one range: the n-grams that several classes hold, in the global order, packed by bucket of classes."""

    def run(table: pa.Table) -> pa.Table:
        part = np.uint64(table.column("range")[0].as_py())
        classes, sizes, grams, common = [], [], [], []
        for held, n, owner, codes, marks in zip(*(table.column(c) for c in ("classes", "sizes", "owner", "grams", "common")), strict=True):
            held = np.frombuffer(held.as_buffer(), np.uint64)
            codes = np.frombuffer(codes.as_buffer(), np.uint32)
            owner, n = (np.frombuffer(x.as_buffer(), f"u{x.as_buffer().size // k}") for x, k in ((owner, len(codes)), (n, len(held))))
            classes.append(held[owner])
            sizes.append(n[owner].astype(np.uint32))
            grams.append(codes)
            common.append(np.unpackbits(np.frombuffer(marks.as_buffer(), np.uint8), count=len(owner)).astype(bool))
        classes, sizes, grams, common = map(np.concatenate, (classes, sizes, grams, common))
        order = np.argsort(grams, kind="stable")
        again = grams[order]
        again = np.r_[False, again[1:] == again[:-1]]
        again[:-1] |= again[1:]  # most n-grams occur once and go no further
        order = order[again | common[order]]
        classes, sizes, grams, common = classes[order], sizes[order], grams[order], common[order]
        order = np.lexsort((classes, grams))
        classes, sizes, grams, common = classes[order], sizes[order], grams[order], common[order]
        fresh = np.ones(len(grams), bool)  # copies of one class in several batches count once
        fresh[1:] = (grams[1:] != grams[:-1]) | (classes[1:] != classes[:-1])
        classes, sizes, grams, common = classes[fresh], sizes[fresh], grams[fresh], common[fresh]
        starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]][: len(grams)])
        holders = np.diff(np.r_[starts, len(grams)])
        holders = np.repeat(holders, holders)
        # Frequent first: 63 less the doubled binary logarithm, then the range and the hash; common ones lead.
        level = np.uint64(63) - np.minimum(62, 2 * np.log2(np.maximum(holders, 1))).astype(np.uint64)
        key = (level << np.uint64(58)) | ((part & np.uint64((1 << 26) - 1)) << np.uint64(32)) | grams.astype(np.uint64)
        key[common] = mix(grams[common].astype(np.uint64)) >> np.uint64(6)
        keep = np.flatnonzero(common | (holders > 1))
        keep = keep[np.lexsort((classes[keep], classes[keep] % np.uint64(buckets)))]
        classes, sizes, key = classes[keep], sizes[keep], key[keep]
        first = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]][: len(classes)])
        counts = np.diff(np.r_[first, len(classes)]).astype(np.uint32)
        bucket = classes[first] % np.uint64(buckets)
        cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True][: len(bucket) + 1]) if len(bucket) else np.zeros(0, np.int64)
        ends = np.r_[first, len(classes)]
        rows = [
            (int(bucket[a]), classes[first[a:b]].tobytes(), sizes[first[a:b]].tobytes(), counts[a:b].tobytes(), key[ends[a] : ends[b]].tobytes())
            for a, b in zip(cuts[:-1], cuts[1:], strict=True)
        ]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int32()] + [pa.binary()] * 4
        return pa.table(dict(zip(("bucket", "classes", "sizes", "counts", "grams"), map(pa.array, columns, kinds), strict=True)))

    return run


def _candidates(similarity: Fraction) -> callable:
    """Classes with enough shared n-grams for a partner: the ordered set, and its rarest that a partner must meet."""

    def run(table: pa.Table) -> pa.Table:
        read = lambda column, kind: np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(column)])
        counts = read("counts", np.uint32)
        classes, sizes = (np.repeat(x, counts) for x in (read("classes", np.uint64), read("sizes", np.uint32)))
        grams = read("grams", np.uint64)
        order = np.lexsort((grams, classes))
        classes, sizes, grams = classes[order], sizes[order], grams[order]
        cuts = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1], True])
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            n = int(sizes[a])
            least = -(-n * similarity.numerator // similarity.denominator)
            if b - a >= least:
                rows.append((int(classes[a : a + 1].view(np.int64)[0]), n, (b - a) / n, grams[a:b].tobytes(), grams[a + least - 1 : b].view(np.int64)))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.int64()))
        return pa.table(dict(zip(("class", "n", "shared", "grams", "rarest"), map(pa.array, columns, kinds), strict=True)))

    return run


def _tree_links(similarity: Fraction) -> callable:
    """Of one tree: the links between its probes and its members, one for each pair of groups that they join."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in frame["grams"]]
        names, sizes, probing = frame["class"].tolist(), frame["n"].tolist(), frame["probe"].tolist()
        members = [i for i, p in enumerate(probing) if not p]
        tree = PrefixTree([sets[i] for i in members], [sizes[i] for i in members])
        links = []
        for i in (i for i, p in enumerate(probing) if p):
            links += [(names[i], names[members[j]]) for j in tree.similar(sets[i], sizes[i], similarity) if names[members[j]] != names[i]]
        return pd.DataFrame(links, columns=["src", "dst"]).astype("int64")

    return run


def _join_trees(members: DataFrame, probes: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Links of ``probes`` with ``members`` (block, tree, class), each tree by itself."""
    rows = members.withColumn("probe", F.lit(False)).unionByName(probes.withColumn("probe", F.lit(True)))
    return (
        rows.join(sets.select("class", "n", "grams"), "class")
        .groupBy("block", "tree")
        .applyInPandas(_tree_links(similarity), "src long, dst long")
    )


def class_links(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Links that connect all classes of ``sets`` (class, n, shared, grams, rarest) that the full join connects."""
    tokens = sets.select("class", "shared", F.explode("rarest").alias("token"))
    centres = (
        tokens.groupBy("token")
        .agg(F.max(F.struct("shared", F.col("class").alias("block"))).alias("top"), F.count("*").alias("held"))
        .where("held > 1")
        .select("token", "top.block")
    )
    blocks = tokens.join(centres, "token").select("block", "class").distinct()
    trees = blocks.groupBy("block").agg(F.ceil(F.count("*") / TREE_MEMBERS).alias("trees"))
    members = stored(
        blocks.join(trees, "block").select("block", F.pmod(F.xxhash64("class"), "trees").alias("tree"), "class", "trees"),
        "ngram-blocks",
    )
    each_tree = F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("tree")
    centre = members.where("block = class").select("block", each_tree, "class")
    placed = members.select("block", "tree", "class")
    first = stored(_join_trees(placed, centre, sets, similarity), "ngram-links")
    # What doesn't link to the centre may still link to any other member.
    near = first.select(F.col("src").alias("block"), F.col("dst").alias("class"))
    apart = members.where("block <> class").join(near, ["block", "class"], "left_anti")
    rest = apart.select("block", each_tree, "class")
    open_trees = placed.join(rest.select("block").distinct(), "block", "left_semi")
    return first.unionByName(_join_trees(open_trees, rest, sets, similarity))


def ngram_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, similarity: Fraction = Fraction(3, 4)
) -> DataFrame:
    """Per row of ``docs``: ``id``, ``row`` (see ``row_hash``), ``n`` (its n-grams) and ``component``.

    ``component`` is the smallest id that the row's text reaches by links, its
    own included.  Ids are whole numbers.  Null and empty texts, or texts of
    white space alone, have no n-grams and link with nothing; a text with
    fewer words than ``width`` is one n-gram.  Repeated rows stay repeated;
    rows that share an id but not a text are compared one by one.  Null ids
    stay null and don't count as the smallest.  Other columns don't matter.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), row_hash(id_column, text_column).alias("row"), F.col(text_column).alias("text")
    )
    described = stored(
        texts.mapInArrow(_describe_texts(width), "id long, row long, n long, class long, of long"), "ngram-texts"
    )
    rows = described.where("n >= 0").select("id", "row", "n", "class")
    # A few thousand at most, however many texts there are: each is held by one text in COMMON_ONE_IN of those where it counts.
    total = described.where("n > 0").count()
    held = described.where("n < 0").groupBy("row").agg(F.sum("of").alias("of")).where(F.col("of") * 2 >= total)
    common = np.sort(np.array([r["row"] for r in held.select("row").collect()], np.int64).view(np.uint64))

    grams = described.agg(F.sum(F.greatest("n", F.lit(0)))).first()[0] or 0
    ranges = max(2 * spark.sparkContext.defaultParallelism, grams // RANGE_NGRAMS)
    shared = (
        texts.select("text")
        .mapInArrow(
            _deal_ngrams(width, ranges, common),
            "range int, classes binary, sizes binary, owner binary, grams binary, common binary",
        )
        .groupBy("range")
        .applyInArrow(_shared_ngrams(ranges), "bucket int, classes binary, sizes binary, counts binary, grams binary")
    )
    sets = stored(
        shared.groupBy("bucket").applyInArrow(_candidates(similarity), "class long, n long, shared double, grams binary, rarest array<long>"),
        "ngram-sets",
    )
    links = class_links(sets, similarity).withColumn("all", F.lit(0))
    joined = connected_components(links, "all").select(F.col("node").alias("class"), F.col("component").alias("group"))
    # Copies share a class, so a class's smallest id is settled before classes are joined.
    smallest = rows.where("n > 0").groupBy("class").agg(F.min("id").alias("least"))
    grouped = stored(smallest.join(joined, "class", "left"), "ngram-groups")
    # One row per group: where few enough, a group of many classes needn't gather in one task to learn its head.
    heads = bounded_broadcast(grouped.where("group is not null").groupBy("group").agg(F.min("least").alias("head")))
    component = grouped.join(heads, "group", "left").select("class", F.coalesce("head", "least").alias("component"))
    return rows.join(component, "class", "left").select(
        "id", "row", "n", F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its number of five-word n-grams and the smallest document of its component."""
    found = ngram_components(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
