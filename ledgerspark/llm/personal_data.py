"""Personal data in texts: rules for what has a fixed form, and weak labelers for the rest.

E-mail addresses, IP addresses, card numbers and international phone numbers
are found by their form alone.  For account numbers, national ids, phone
numbers without a country code, and names after a form of address, form isn't
enough.  Three labelers vote on each such span, or abstain: its written form,
lists of known values, and the words around it.

No reviewer has judged these spans.  Expectation-maximisation estimates from
the votes of all documents how reliable each labeler is, and so how likely
each span is personal.  A logistic classifier is then fitted to these
probabilities.  It sees the span's shape and neighbouring words, so it also
judges spans on which the labelers abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table, stored

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "account", "id", "local_phone", "name")
LABELERS = ("form", "list", "context")
# Spans that the final classifier is fitted on; of more, about so many are drawn by hash.
TRAINING_SPANS = 20_000
ACCEPT_FROM = 0.5
FEATURE_SLOTS = 4096

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digits are read from the start of their run and never given back, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Spans whose form alone doesn't tell; the last group, if there is one, is the span.
_UNSURE = {
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
    "id": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "local_phone": re.compile(r"(?<![\w+.,/-])\(?[0-9]{3,5}\)?[\x20/-]{1,2}[0-9]{3,4}(?:[\x20-]?[0-9]{2,4})?(?![\w-])"),
    "name": re.compile(r"\b(?:Mrs?|Ms|Dr|Sra?|Herrn?|Frau|Monsieur|Madame)\b\.?\x20([A-ZÀ-Þ][^\W\d_]+(?:\x20[A-ZÀ-Þ][^\W\d_]+)?)"),
}

# Known values: common first names, and the countries whose bank accounts start with their code.
FIRST_NAMES = frozenset(
    """Ahmed Alexander Ali Amina Ana Andrea Anna Antonio Carlos Carmen Charles Chen Claire Daniel David Elena Elizabeth Emma Eva
    Fatima Francisco Hans Hassan Isabel James Jean Jennifer John Jorge José Juan Julia Karl Klaus Laura Li Linda Louis Lucía Luis
    Marie María Maria Mark Martin Mary Michael Mohammed Monika Nadia Olga Patricia Paul Peter Petra Pierre Robert Sabine Sarah
    Sofia Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yusuf""".split()
)
ACCOUNT_COUNTRIES = frozenset("AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL PT RO SE SI SK".split())
# Words near personal data, and words near numbers that are none, in English, German, French and Spanish.
PERSONAL_CUES = frozenset(
    """account address call card contact email fax iban mail mobile name passport patient phone reach ssn tel telephone whatsapp
    anrufen anschrift handy konto kontakt telefon adresse appeler compte courriel téléphone correo cuenta dirección llamar
    teléfono""".split()
)
OTHER_CUES = frozenset(
    """article chapter edition figure id isbn issn item model order page pages part price section serial table total version vol
    artikel ausgabe kapitel preis seite band commande numéro prix version artículo página pedido precio versión""".split()
)
_WORD = re.compile(r"[^\W\d_]+")


class Candidate(NamedTuple):
    """A span that may be personal; ``rule`` if its form settles it.  Votes are 1, -1, or 0 to abstain."""

    kind: str
    start: int
    end: int
    rule: bool
    votes: tuple[int, ...]
    features: tuple[int, ...]


def _passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others: every second digit counts double, from the right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_account(text: str) -> bool:
    """Whether an account number leaves 1 modulo 97, with its first four signs last and letters as 10 to 35."""
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each @ is looked at once, with the local part read backwards from it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _ruled(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Spans with the form of a fixed kind, and whether their numbers are right too."""
    for start, end in _emails(text):
        yield "email", start, end, True
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        yield "ip", *match.span(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts)
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() < 40 else ""
        if len(digits) >= 12:
            yield "card", *match.span(), len(digits) <= 19 and _passes_luhn(digits)
    for match in _PHONE.finditer(text):
        yield "phone", *match.span(), 9 <= sum(c.isdigit() for c in match[0]) <= 15


def _votes(kind: str, span: str, near: list[str], good: bool) -> tuple[int, int, int]:
    """Votes on a span by its form, by lists of known values, and by the words around it."""
    if kind == "account":
        form, known = (1 if _is_account(span) else -1), (1 if span[:2] in ACCOUNT_COUNTRIES else -1)
    elif kind == "id":
        form, known = (-1 if span[:3] in ("000", "666") or span[0] == "9" or span[4:6] == "00" or span[7:] == "0000" else 1), 0
    elif kind == "local_phone":
        form, known = (1 if span[0] in "(0" else 0), 0
    elif kind == "name":
        form, known = (1 if " " in span else 0), (1 if span.split()[0] in FIRST_NAMES else 0)
    else:
        form, known = (1 if good else -1), (-1 if kind == "ip" and span.startswith(("10.", "127.", "192.168.", "0.")) else 0)
    cues = sum(w in PERSONAL_CUES for w in near) - sum(w in OTHER_CUES for w in near)
    return form, known, (cues > 0) - (cues < 0)


def _features(kind: str, span: str, before: list[str], after: list[str]) -> tuple[int, ...]:
    """Slots of the classifier's weights: the span's kind, its shape, and the words next to it."""
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", span[:40]))
    told = [kind, f"{kind} {shape}", *(f"before {w}" for w in before[-2:]), *(f"after {w}" for w in after[:1])]
    return tuple(zlib.crc32(t.encode()) % FEATURE_SLOTS for t in told)


def candidates(text: str | None) -> list[Candidate]:
    """All spans of a text that are or may be personal, by start and then kind.

    Matches of one fixed kind don't overlap.  Spans of the other kinds stay
    clear of those and of each other; the first kind that fits has the span.
    """
    text = text or ""
    spans = [*_ruled(text)]
    for kind, pattern in _UNSURE.items():
        taken = sorted((start, end) for k, start, end, good in spans if good or k not in RULE_KINDS)
        at = 0
        for match in pattern.finditer(text):
            start, end = match.span(match.lastindex or 0)
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                spans.append((kind, start, end, False))
    found = []
    for kind, start, end, good in spans:
        before = _WORD.findall(text[max(0, start - 40) : start].lower())
        after = _WORD.findall(text[end : end + 25].lower())
        span = text[start : min(end, start + 60)]
        votes = _votes(kind, span, before[-3:] + after[:2], good)
        found.append(Candidate(kind, start, end, good and kind in RULE_KINDS, votes, _features(kind, span, before, after)))
    return sorted(found, key=lambda c: (c.start, KINDS.index(c.kind)))


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``id`` and the :func:`candidates` of its text as ``found``."""
    kind = "array<struct<kind: string, start: int, end: int, rule: boolean, votes: array<int>, features: array<int>>>"

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]
        numbers = pa.list_(pa.int32())
        struct = pa.struct([*fields, ("votes", numbers), ("features", numbers)])
        return pa.array([[c._asdict() for c in candidates(t.as_py())] for t in texts], pa.list_(struct))

    return docs.select(F.col(id_column).alias("id"), find(text_column).alias("found"))


class VoteModel:
    """How often each labeler is right when it votes, and how many spans are personal, both from the votes alone."""

    def __init__(self, votes: np.ndarray, counts: np.ndarray, rounds: int = 50):
        """``votes`` has a row for each different set of votes, which occurs ``counts`` times."""
        self.right = np.full(votes.shape[1], 0.8)
        self.share = 0.5
        for _ in range(rounds):
            personal = self.probability(votes)
            agree = np.where(votes > 0, personal[:, None], 1 - personal[:, None]) * (votes != 0)
            # Ten made-up votes, eight of them right, steady labelers that seldom vote.
            self.right = np.clip((counts @ agree + 8) / (counts @ (votes != 0) + 10), 0.55, 0.99)
            self.share = (counts @ personal + 5) / (counts.sum() + 10)

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """How likely each set of votes is to stand for personal data."""
        odds = np.log(self.share / (1 - self.share)) + votes @ np.log(self.right / (1 - self.right))
        return 1 / (1 + np.exp(-odds))


def fit_weights(features: list[list[int]], target: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic model with sparse features, shrunk towards 0, fitted to probabilities."""
    weights = np.zeros(FEATURE_SLOTS)
    sizes = [len(f) for f in features]
    row, slot = np.repeat(np.arange(len(features)), sizes), np.array([s for f in features for s in f], np.int64)
    uses = np.bincount(slot, minlength=FEATURE_SLOTS) + 1
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.bincount(row, weights[slot], minlength=len(features))))
        weights += (np.bincount(slot, (target - chance)[row], minlength=FEATURE_SLOTS) - weights) / uses
    return weights


def train_span_weights(found: DataFrame, max_spans: int = TRAINING_SPANS) -> np.ndarray:
    """Weights of the span classifier, from the candidates of all documents.

    All votes count towards the labelers' reliability; there are few different
    sets of votes, so only their counts reach the driver.  Without candidates
    all weights are 0.
    """
    spans = found.select(F.explode("found").alias("span")).select("span.votes", "span.features")
    sets = spans.groupBy("votes").count().collect()
    if not sets:
        return np.zeros(FEATURE_SLOTS)
    model = VoteModel(np.array([r["votes"] for r in sets]), np.array([r["count"] for r in sets], float))
    # Spans with equal features and votes count once; the share drawn leaves about max_spans of them.
    different = stored(spans.distinct(), "personal-data-spans")
    share = min(1.0, max_spans / different.count())
    drawn = different.where(F.pmod(F.xxhash64("features", "votes"), F.lit(10**9)) < int(share * 10**9)).collect()
    return fit_weights([r["features"] for r in drawn], model.probability(np.array([r["votes"] for r in drawn]).reshape(-1, len(LABELERS))))


def personal_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs`` its ``id`` and the personal ``spans`` of its text: ``kind``, ``start`` and ``end`` in code points.

    Spans come by start and then kind.  Null and empty texts have none.
    Repeated rows are judged alike and all stay, as do null ids; other columns
    are ignored.
    """
    found = stored(find_candidates(docs, id_column, text_column), "personal-data-candidates")
    weights = F.lit(train_span_weights(found).tolist())
    odds = lambda c: F.aggregate(c["features"], F.lit(0.0), lambda total, slot: total + F.element_at(weights, slot + 1))
    least = float(np.log(ACCEPT_FROM / (1 - ACCEPT_FROM)))
    accepted = F.filter("found", lambda c: c["rule"] | (~c["kind"].isin(*RULE_KINDS) & (odds(c) > least)))
    pick = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
    return found.select("id", F.transform(accepted, pick).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each fixed kind it holds, where all are, and a digest of the fixed ones."""
    spans = personal_spans(read_table(spark, data_dir, "documents"))
    written = lambda column: F.array_join(
        F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("spans", lambda s: s["kind"].isin(*RULE_KINDS))
    return spans.select(
        F.col("id").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in RULE_KINDS],
        F.sha2(written(fixed), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
