"""Credentials in texts: a keyword automaton, then anchored patterns near its hits.

One pass of an Aho-Corasick automaton over a text finds where a credential
could start.  Only there is the pattern of its kind tried, so ordinary text
costs a single linear scan.  Kinds that embed a checksum count only when it
is right.

Kinds, in the order in which spans with the same start are listed:

* ``assign``: a value of at least 6 characters given to a name such as
  ``password`` or ``api_key``;
* ``access``: an access key id, ``AKIA`` and at least 16 capitals or digits;
* ``hex``: at least 24 lower-case hexadecimal digits;
* ``github`` and ``npm``: tokens whose last 6 characters are the CRC-32 of
  the 30 before them.
"""

from __future__ import annotations

import re
import zlib
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.llm.tables import read_table

KINDS = ("assign", "access", "hex", "github", "npm")
SPANS_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)
_ARROW_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_TOKEN_STARTS = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Each is matched where the keyword ends.
_ASSIGNED = re.compile(r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]*")
_CHECKED = re.compile(r"([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")


@cache
def _automaton() -> ahocorasick.Automaton:
    """Keywords with their kind and length; any run of 4 hexadecimal digits may open a longer one."""
    found = ahocorasick.Automaton()
    for name in NAMES:
        for spelling in product(*({c, c.upper()} for c in name)):
            found.add_word("".join(spelling), ("assign", len(name)))
    found.add_word("AKIA", ("access", 4))
    for digits in product("0123456789abcdef", repeat=4):
        found.add_word("".join(digits), ("hex", 4))
    for start, kind in _TOKEN_STARTS.items():
        found.add_word(start, (kind, len(start)))
    found.make_automaton()
    return found


def has_valid_checksum(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in six base-62 digits."""
    value = 0
    for c in check:
        value = value * 62 + _BASE62.index(c)
    return value == zlib.crc32(body.encode())


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential, in code points, by start and then kind.

    Matches of one kind don't overlap; those of different kinds may.  A match
    that is too short is dropped, but still uses up its characters.
    """
    found = []
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, length) in _automaton().iter(text or ""):
        start, end = last + 1 - length, last + 1
        if start < free[kind]:
            continue
        if kind == "hex":
            end = free[kind] = _HEX.match(text, end).end()
            good = end - start >= 24
        elif kind == "access":
            if not (match := _ACCESS.match(text, end)):
                continue
            end = free[kind] = match.end()
            good = end - start >= 20
        elif kind == "assign":
            if not (match := _ASSIGNED.match(text, end)):
                continue
            end = free[kind] = match.end()
            good = len(match[1]) >= 6
        else:
            match = _CHECKED.match(text, end)
            good = bool(match) and has_valid_checksum(match[1], match[2])
            end = match.end() if match else end
        if good:
            found.append((kind, start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


@F.arrow_udf(SPANS_TYPE)
def find_secrets(texts: pa.Array) -> pa.Array:
    """The credentials of each text; null and empty texts have none."""
    rows = ([{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(text.as_py())] for text in texts)
    return pa.array(rows, _ARROW_TYPE)


def _without_secrets(text: str, mark: str) -> str:
    parts, at = [], 0
    for _, start, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(text: F.Column, mark: str = "[secret]") -> F.Column:
    """The text with each credential, or run of overlapping ones, replaced by ``mark``; null stays null."""

    @F.arrow_udf(T.StringType())
    def redact(texts: pa.Array) -> pa.Array:
        rows = (text.as_py() for text in texts)
        return pa.array([None if t is None else _without_secrets(t, mark) for t in rows], pa.string())

    return redact(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many credentials of each basic kind it holds, where all are, and a digest of the basic ones."""
    spans = read_table(spark, data_dir, "documents").select("doc_id", find_secrets("text").alias("found"))
    joined = lambda column: F.array_join(
        F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return spans.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(basic), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
