"""Token alignment against a plain version that cuts at every common end and counts every link."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import token_alignment
from ledgerspark.llm.token_alignment import BYTE_BPE_FILE, PIECE_BPE_FILE, corpus_alignment, group_ends, group_links

FILES = [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in (BYTE_BPE_FILE, PIECE_BPE_FILE)]
SCHEMA = "doc_id long, text string, row string, pairs int, id string"
TEXTS = [
    None, "", " ", "a", "Hello  world, it's  fine.\n\n new\tline", "<|endoftext|> <s> x </s> <0x41>", "naïve café über ñandú", "唐詩三百首 红楼梦",
    "😀😀 a😀b", "has ▁ mark", "x   y", "аб" * 300, "ab" * 500 + " " + "12" * 100, "the cat and the dog " * 40, "Ünïcödé wörds ünd möre", "é ﬁ ① \0 z",
]


def byte_values():
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    values, extra = {chr(b): b for b in prints}, 256
    for b in range(256):
        if b not in prints:
            values[chr(extra)] = b
            extra += 1
    return values


@pytest.fixture(scope="module")
def plain_tokens():
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    values = byte_values()

    def tokens(text):
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        bytes_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        same = b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode()
        return (a, np.cumsum([*map(len, bytes_a)]).tolist(), b, np.cumsum([*map(len, bytes_b)]).tolist()) if same and text else None

    return tokens


def plain_groups(a, ends_a, b, ends_b):
    common, groups, left, right = set(ends_a) & set(ends_b), [], [], []
    tokens = sorted([(e, 0, x) for x, e in zip(a, ends_a, strict=True)] + [(e, 1, x) for x, e in zip(b, ends_b, strict=True)], key=lambda t: t[:2])
    for end, side, token in tokens:
        (right if side else left).append(token)
        if side and end in common:
            groups.append((left, right))
            left, right = [], []
    return groups


def plain_alignment(docs, tokens):
    found = []
    for key, text in docs:
        parts = tokens(text) if text else None
        groups = plain_groups(*parts) if parts else []
        links = Counter((x, y) for left, right in groups for x in left for y in right)
        printed = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        found.append((key, parts, groups, links, sha256(printed.encode()).hexdigest() if parts else ""))
    held = Counter(pair for *_, links, _ in found for pair in links)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    rows = [
        (
            key, len(parts[0]) if parts else 0, len(parts[2]) if parts else 0, len(groups), links.total(),
            sum(n for pair, n in links.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in links.items()), digest,
        )
        for key, parts, groups, links, digest in found
    ]
    return sorted(rows, key=str)


def frame(spark, docs):
    return spark.createDataFrame([(key, text, "x", 1, "y") for key, text in docs], SCHEMA)


@pytest.mark.parametrize("common_pairs", [10**6, 20, 1])
def test_equals_counting_every_link(spark, plain_tokens, common_pairs):
    docs = [*enumerate(TEXTS), (None, "the cat"), (None, "the cat"), (3, "a")]
    found = corpus_alignment(frame(spark, docs).repartition(3), *FILES, common_pairs=common_pairs)
    assert sorted(map(tuple, found.collect()), key=str) == plain_alignment(docs, plain_tokens)


def test_long_texts_in_parts_and_forgotten_stretches_change_nothing(spark, plain_tokens, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART_CHARS", 30)
    monkeypatch.setattr(token_alignment, "KNOWN_STRETCHES", 3)
    monkeypatch.setattr(token_alignment, "KNOWN_CHARS", 4)
    held = token_alignment.TokenizerPair(*FILES)
    for text in TEXTS:
        found = token_alignment.align_text(held, text)
        row = plain_alignment([(0, text)], plain_tokens)[0]
        assert (found["n_a"], found["n_b"], found["n_groups"], found["n_links"], found["groups_sha256"]) == (*row[1:5], row[7])


def test_equals_plain_version_on_corpus(spark, data_root, plain_tokens):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    plain = plain_alignment(docs.collect(), plain_tokens)
    assert sorted(map(tuple, corpus_alignment(docs, *FILES).collect()), key=str) == plain


@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.lists(st.integers(1, 4), min_size=1, max_size=60))
@settings(max_examples=300, deadline=None)
def test_groups_end_at_every_common_end(sizes_a, sizes_b):
    short, other = sorted((sizes_a, sizes_b), key=sum)
    if sum(short) < sum(other):
        short = [*short, sum(other) - sum(short)]
    ends_a, ends_b = np.cumsum(short).tolist(), np.cumsum(other).tolist()
    to_a, to_b = group_ends(ends_a, ends_b)
    assert [ends_a[i - 1] for i in to_a] == [ends_b[j - 1] for j in to_b] == sorted(set(ends_a) & set(ends_b))
    a, b = np.arange(len(ends_a)) % 3, np.arange(len(ends_b)) % 2
    pairs, times, pairs_to = group_links(a, b, to_a, to_b)
    assert times.sum() == sum(np.diff(to_a, prepend=0) * np.diff(to_b, prepend=0)) and pairs_to[-1] == len(pairs)


def test_empty_table_gives_no_rows(spark):
    assert corpus_alignment(frame(spark, [(1, "x")]).limit(0), *FILES).count() == 0
