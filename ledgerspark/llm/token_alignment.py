"""How the tokens of two tokenizers correspond, per text and over a whole corpus.

One tokenizer is a byte-level BPE, the other a BPE over pieces that mark a
space and fall back to bytes.  Both cover the same bytes of a text.  Wherever
both end a token at the same byte, the text is cut into groups; tokens of the
same group are linked.

Most groups have one token on each side.  While they do, the ends of both
tokenizers agree at a constant difference of their positions, so runs of them
are skipped in doubling steps.  Only a group that breaks the run is
resolved token by token, and sets the next difference.

Over the corpus, the pair that an id forms in the most documents is its best
match in the other vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table, stored

BYTE_BPE_FILE, PIECE_BPE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters of a text that are encoded and aligned at a time.
PART_CHARS = 1 << 20
# Stretches of text between cuts whose tokens a worker remembers, and the longest of them.
KNOWN_STRETCHES, KNOWN_CHARS = 200_000, 100
# Pairs that are sent to all executors: those in the most documents, and never more than this.
COMMON_PAIRS = 500_000
# A pair of ids is one number: the first id times this, plus the second.
PAIR_BASE = 1 << 20

# How the byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both tokenizers start a new token at a single space between other characters.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"

ALIGNED_TYPE = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte: itself where it prints, else the next one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


def _read_byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file, without its special tokens; merges are ranked by their ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    alphabet = _byte_level_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Stretch(NamedTuple):
    """The aligned tokens of a stretch of text; ``pairs`` and ``times`` are arrays of 64-bit integers."""

    n_a: int
    n_b: int
    n_groups: int
    names: str
    pairs: bytes
    times: bytes


class TokenizerPair:
    """Both tokenizers, without special tokens, and how they tokenize the stretches of text met last.

    Between cuts both tokenize a stretch the same way wherever it stands, and
    words recur, so each different stretch is encoded and aligned once.
    """

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.a = _read_byte_bpe(byte_bpe)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError(f"{piece_bpe} has pieces that reach over a space")
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.sizes_b = np.array([len(t) for t in self.bytes_b])
        self.sizes_a = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.sizes_a[self.a.encode_single_token(token)] = len(token)
        self.names = {sign: np.array([f"{i}{sign}" for i in range(max(self.a.n_vocab, len(pieces)))], object) for sign in ",|;"}
        self._known: dict[str, Stretch | None] = {}

    def stretches(self, text: str) -> list[Stretch | None]:
        """The aligned tokens of a space and ``text``, cut into stretches; None where pieces don't give back the text."""
        parts, known = _CUT.split(text), self._known
        new = [s for s in dict.fromkeys(parts) if s not in known]
        pieces = self.b.encode(new, num_threads=1)
        whole = [b"".join(map(self.bytes_b.__getitem__, ids)) == (" " + s).encode() for s, ids in zip(new, pieces, strict=True)]
        known.update(dict.fromkeys(new))
        good = [*compress(new, whole)]
        known.update(zip(good, self._align(good, [*compress(pieces, whole)]), strict=True))
        found = [known[s] for s in parts]
        if len(known) > KNOWN_STRETCHES:
            known.clear()
        for s in new:
            if len(s) > KNOWN_CHARS:
                known.pop(s, None)
        return found

    def _align(self, texts: list[str], pieces: list[list[int]]) -> Iterator[Stretch]:
        """Align the texts as one sequence, and cut the result where each text ends."""
        a = np.array(self.a.encode_ordinary(" " + " ".join(texts)) if texts else [], np.int64)
        b = np.array([*chain.from_iterable(pieces)], np.int64)
        ends_a, ends_b = self.sizes_a[a].cumsum(), self.sizes_b[b].cumsum()
        to_a, to_b = group_ends(ends_a.tolist(), ends_b.tolist())
        names = self._print_groups(a, b, to_a, to_b)
        pairs, times, pairs_to = group_links(a, b, to_a, to_b)
        pairs, times = pairs.tobytes(), times.tobytes()
        # A text ends where its last piece does, and there a group ends too.
        groups = np.searchsorted(to_b, np.cumsum([len(ids) for ids in pieces], dtype=np.int64)) + 1
        group = i = j = at = 0
        for to, to_i, to_j, to_pair in zip(groups.tolist(), *(x[groups - 1].tolist() for x in (to_a, to_b, 8 * pairs_to)), strict=True):
            yield Stretch(to_i - i, to_j - j, to - group, "".join(names[i + j : to_i + to_j])[:-1], pairs[at:to_pair], times[at:to_pair])
            group, i, j, at = to, to_i, to_j, to_pair

    def _print_groups(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> list[str]:
        """The ids of each group in turn, first of ``a``, then of ``b``, each with the sign that follows it."""
        out = np.empty(len(a) + len(b), object)
        start_a, start_b = np.r_[0, to_a][:-1], np.r_[0, to_b][:-1]
        place_a = np.arange(len(a)) + np.repeat(start_b, to_a - start_a)
        place_b = np.arange(len(b)) + np.repeat(to_a, to_b - start_b)
        out[place_a], out[place_b] = self.names[","][a], self.names[","][b]
        out[place_a[to_a - 1]], out[place_b[to_b - 1]] = self.names["|"][a[to_a - 1]], self.names[";"][b[to_b - 1]]
        return out.tolist()


@cache
def tokenizer_pair(byte_bpe: str, piece_bpe: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe, piece_bpe)


def group_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of two token sequences that cover the same bytes ends, as positions in both."""
    to_a, to_b = [], []
    at, shift, n = 0, 0, len(ends_a)
    while at < n:
        start, step = at, 1
        while at < n and ends_a[at : at + step] == ends_b[at + shift : at + shift + step]:
            at += step
            step *= 2
        while step > 1 and at < n:
            step //= 2
            if ends_a[at : at + step] == ends_b[at + shift : at + shift + step]:
                at += step
        at = min(at, n)
        to_a += range(start + 1, at + 1)
        to_b += range(start + shift + 1, at + shift + 1)
        if at < n:
            i, j = at, at + shift
            while ends_a[i] != ends_b[j]:
                if ends_a[i] < ends_b[j]:
                    i += 1
                else:
                    j += 1
            at, shift = i + 1, j - i
            to_a.append(at)
            to_b.append(at + shift)
    return np.array(to_a, np.int64), np.array(to_b, np.int64)


def group_links(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked pairs of ids group by group, how often each is linked there, and where each group's pairs end.

    In a long group ids recur and make the same links again; these are counted, not listed.
    """
    start_a, start_b = np.r_[0, to_a][:-1], np.r_[0, to_b][:-1]
    wide_b = to_b - start_b
    sizes = (to_a - start_a) * wide_b
    long = np.flatnonzero(sizes > 64)
    sizes[long] = 0
    pairs_to = sizes.cumsum()
    group = np.repeat(np.arange(len(sizes)), sizes)
    i, j = np.divmod(np.arange(len(group)) - np.repeat(pairs_to - sizes, sizes), wide_b[group])
    pairs = a[start_a[group] + i] * PAIR_BASE + b[start_b[group] + j]
    times = np.ones(len(pairs), np.int64)
    if len(long):
        counts = [[np.unique(x[f[g] : t[g]], return_counts=True) for x, f, t in ((a, start_a, to_a), (b, start_b, to_b))] for g in long]
        more = [(x[:, None] * PAIR_BASE + y).ravel() for (x, _), (y, _) in counts]
        sizes[long] = [len(m) for m in more]
        places = np.repeat(pairs_to[long], sizes[long])
        pairs = np.insert(pairs, places, np.concatenate(more))
        times = np.insert(times, places, np.concatenate([np.outer(n, m).ravel() for (_, n), (_, m) in counts]))
        pairs_to = sizes.cumsum()
    return pairs, times, pairs_to


def _parts(text: str) -> Iterator[str]:
    """``text`` cut where both tokenizers start a token; the space at a cut is left out."""
    at = 0
    while cut := _CUT.search(text, at + PART_CHARS):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def _counted(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different pair with the sum of its times."""
    pairs, place = np.unique(pairs, return_inverse=True)
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, place, times)
    return pairs, total


def align_text(pair: TokenizerPair, text: str | None) -> dict:
    """Token, group and link counts of a text, a digest of its groups, and how often each pair of ids is linked.

    Null and empty texts, and texts that a tokenizer doesn't reproduce byte for
    byte, count as having no tokens.
    """
    nothing = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "times": []}
    digest, counts, linked = sha256(), np.zeros(3, np.int64), []
    for part in _parts(text) if text else ():
        found = pair.stretches(part)
        if None in found:
            return nothing
        *numbers, names, pairs, times = zip(*found, strict=True)
        digest.update((";" if counts[2] else "").encode() + ";".join(names).encode())
        counts += [sum(n) for n in numbers]
        linked.append(_counted(np.frombuffer(b"".join(pairs), np.int64), np.frombuffer(b"".join(times), np.int64)))
    if not linked:
        return nothing
    pairs, times = linked[0] if len(linked) == 1 else _counted(*map(np.concatenate, zip(*linked, strict=True)))
    totals = dict(zip(("n_a", "n_b", "n_groups"), counts.tolist(), strict=True))
    return totals | {"n_links": int(times.sum()), "groups_sha256": digest.hexdigest(), "pairs": pairs, "times": times}


def align_texts(docs: DataFrame, byte_bpe: str, piece_bpe: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``id`` and the result of :func:`align_text`.

    The files are read on every worker.  Memory per text grows with its
    different pairs and its longest stretch without a space, not its length.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tokenizer_pair(byte_bpe, piece_bpe)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [align_text(held, text.as_py()) for text in part.column("text")]
                columns = [pa.array([f[name] for f in found], kind) for name, kind in zip(names, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=["id", *names])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, {ALIGNED_TYPE}")


def pair_documents(links: DataFrame) -> DataFrame:
    """For each linked ``pair``, in how many rows it occurs (``docs``), and whether no pair of its first id occurs in more (``best``)."""
    counts = stored(links.groupBy("pair").agg(F.count("*").alias("docs")), "token-pairs")
    first = F.floor(F.col("pair") / PAIR_BASE)
    # One row for each id of a vocabulary.
    most = counts.groupBy(first.alias("first")).agg(F.max("docs").alias("most"))
    joined = counts.withColumn("first", first).join(F.broadcast(most), "first")
    return joined.select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def corpus_alignment(
    docs: DataFrame,
    byte_bpe: str,
    piece_bpe: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_pairs: int = COMMON_PAIRS,
) -> DataFrame:
    """Per row of ``docs`` how its tokens are linked, and how usual these links are in all of ``docs``.

    ``n_best`` counts the links whose pair occurs in as many documents as any
    pair of its first id; ``count_sum`` adds up the documents of all links'
    pairs.  Repeated rows count as documents of their own; null ids are kept.
    An empty table gives no rows.

    A few pairs occur in almost every text.  These are sent to all executors,
    so only links of rare pairs are shuffled by pair.
    """
    aligned = align_texts(docs, byte_bpe, piece_bpe, id_column, text_column)
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    links = links.withColumnRenamed("pairs", "pair")
    known = stored(pair_documents(links), "token-pair-counts")
    different, total = known.agg(F.count("*"), F.coalesce(F.sum("docs"), F.lit(0))).first()
    # At most common_pairs pairs can each have this share of all occurrences.
    least = 0 if different <= common_pairs else total / common_pairs
    common = F.broadcast(known.where(F.col("docs") >= least))
    counted = links.join(common, "pair")
    if least:
        counted = counted.unionByName(links.join(common, "pair", "left_anti").join(known.where(F.col("docs") < least), "pair"))
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return aligned.join(sums, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in each document; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return corpus_alignment(docs, f"{folder}/{BYTE_BPE_FILE}", f"{folder}/{PIECE_BPE_FILE}").withColumnRenamed("id", "doc_id")
