"""Licence notices in texts, by the sentences that they are made of.

A text's sentences are normalised (lower case, words and numbers only) and
looked up among known licence sentences.  The identifiers found, in text
order, are then matched against rules: ordered lists of identifiers that
together state a licence.  Longer rules go first, so a complete notice isn't
taken for the shorter one that it begins like.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table

# Known sentences: identifier, and pattern of the normalised sentence.  Groups fill in the licence's version or variant.
SENTENCES = {
    "apache": r"(?:this \w+ is )?(?:licensed|released|distributed) under the apache licen[sc]e version (\d) (\d)(?: the license)?",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at(?: https? www apache org licenses license 2 0)?",
    "apache-basis": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "mit": r"(?:this \w+ is )?(?:licensed|released|distributed|available) under (?:the )?(?:terms of the )?mit licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl": r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the gnu general public licen[sc]e(?: version| v)? (\d)(?: 0)?",
    "gpl-later": r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the gnu general public licen[sc]e(?: version| v)? (\d)(?: 0)? or (?:any )?later(?: version)?",
    "lgpl": r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the gnu lesser general public licen[sc]e(?: version| v)? (\d)(?: \d)?",
    "agpl": r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the terms of )?the gnu affero general public licen[sc]e(?: version| v)? (\d)(?: 0)?",
    "gpl-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version (\d) of the license or at your option any later version",
    "gpl-hope": r"this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "cc": r"(?:this \w+ is )?licensed under (?:a |the )?(?:cc|creative commons) (by(?: nc)?(?: sa| nd)?) (\d) (\d)(?: international)?(?: licen[sc]e)?",
    "cc0": r"(?:this \w+ is )?(?:licensed|released) under (?:the )?cc0(?: 1 0)?(?: universal)?(?: licen[sc]e)?",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"(?:1 )?redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": r"(?:2 )?redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-name": r"(?:3 )?neither the name of .* nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd": r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:the )?(?:terms of the )?bsd (\d) clause licen[sc]e",
    "mpl": r"this source code form is subject to the terms of the mozilla public license v (\d) (\d)",
    "isc": r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "spdx": r"spdx license identifier (\w[\w ]*)",
}

# Licences and the sentences that state them, in order; {0} and {1} come from the first sentence's groups.
RULES = [
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("Apache-{0}.{1}", ("apache", "apache-compliance", "apache-copy", "apache-basis")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("GPL-{0}.0-or-later", ("gpl-free", "gpl-hope")),
    ("GPL-{0}.0-or-later", ("gpl-free",)),
    ("GPL-{0}.0-or-later", ("gpl-later",)),
    ("Apache-{0}.{1}", ("apache",)),
    ("MIT", ("mit",)),
    ("MIT", ("mit-grant",)),
    ("GPL-{0}.0-only", ("gpl",)),
    ("LGPL-{0}", ("lgpl",)),
    ("AGPL-{0}.0", ("agpl",)),
    ("CC-{0}-{1}.{2}", ("cc",)),
    ("CC0-1.0", ("cc0",)),
    ("BSD-{0}-Clause", ("bsd",)),
    ("MPL-{0}.{1}", ("mpl",)),
    ("ISC", ("isc",)),
    ("Unlicense", ("unlicense",)),
    ("{0}", ("spdx",)),
]

_LINE_OR_SENTENCE = re.compile(r"[^\n]+?(?:[.!?;:]+(?=\s|$)|(?=\n)|$)")
_NOT_WORD = re.compile(r"[^a-z0-9]+")
# A sentence may be wrapped over so many lines.
_MOST_LINES = 12


class Found(NamedTuple):
    """A licence, and where its notice starts and ends in the text, in code points."""

    license: str
    start: int
    end: int


# Words that known sentences begin with; no other sentence is looked up.
_OPENINGS = frozenset(
    "this licensed released distributed available you unless permission the redistribution redistributions neither spdx 1 2 3".split()
)
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]


def known_sentences(text: str) -> list[tuple[str, tuple, int, int]]:
    """(identifier, groups, start, end) of the known licence sentences of a text, in order."""
    parts = [(m.start(), m.end(), _NOT_WORD.sub(" ", m[0].lower()).strip()) for m in _LINE_OR_SENTENCE.finditer(text)]
    parts = [p for p in parts if p[2]]
    found, free = [], 0
    for i, (start, _, words) in enumerate(parts):
        if start < free or words.split(" ", 1)[0] not in _OPENINGS:
            continue
        sentence = ""
        for _, end, more in parts[i : i + _MOST_LINES]:
            sentence = f"{sentence} {more}".strip()
            match = next(((n, m) for n, p in _KNOWN if (m := p.fullmatch(sentence))), None)
            if match:
                found.append((match[0], match[1].groups(), start, end))
                free = end
                break
    return found


def find_licenses(text: str | None) -> list[Found]:
    """The licences that a text states, in order; each sentence counts for one of them."""
    sentences = known_sentences(text or "")
    found, at = [], 0
    while at < len(sentences):
        for license_name, rule in RULES:
            if tuple(s[0] for s in sentences[at : at + len(rule)]) == rule:
                values = [(g or "").upper().replace(" ", "-") for g in sentences[at][1]]
                found.append(Found(license_name.format(*values), sentences[at][2], sentences[at + len(rule) - 1][3]))
                at += len(rule)
                break
        else:
            at += 1
    return found


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per licence stated: ``id``, ``license``, ``start``, ``end``.

    Null and empty texts state none.  A licence stated twice gives two rows,
    as do repeated rows of ``docs``.  Other columns don't matter.
    """
    kind = "array<struct<license: string, start: int, end: int>>"
    arrow = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    scan = F.arrow_udf(lambda texts: pa.array([[f._asdict() for f in find_licenses(t.as_py())] for t in texts], arrow), kind)
    # Every sentence that states a licence by itself, or begins a rule, has one of these words.
    worded = docs.where(F.col(text_column).rlike("(?i)licen[sc]e|permission|redistribution|unencumbered|cc0"))
    found = worded.select(F.col(id_column).alias("id"), scan(F.col(text_column)).alias("found"))
    return found.select("id", F.inline("found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state, with where they do."""
    return scan_licenses(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
