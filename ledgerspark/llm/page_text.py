"""The article of a web page, by the template that the pages of its host share.

Tags that occur equally often on every page of a host belong together: they
form an equivalence class.  Classes found on most of its pages make up the
host's template.  A class is valid on a page when its tags follow each other
there in the template's order; valid classes nest, and what lies between
their tags are the slots that each page fills in.  As an opening tag and its
closing tag are in one class, the class also tells where a region of the page
ends, even around markup that was left open.

A slot that holds the same text wherever its tag occurs belongs to the
template and is left out, also within an article: its text and its tag are in
one class.  Slots whose text differs between pages are page content.  Which of
that is the article, names tell: menus, page headers and footers, sidebars,
notices, adverts, forms and reader comments are left out.  Of the rest, the
article is what lies in ``article`` or ``main`` regions; a page with neither
gives all of it but for text that the host repeats on most pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table, stored

# A class belongs to the template when at least this share of the host's pages has it.
TEMPLATE_SHARE = 0.5
# A host with fewer pages shows no repetition; its pages are read by their own tags.
TEMPLATE_PAGES = 4
# Templates of all hosts are sent to every executor up to this size, and joined by host beyond.
BROADCAST_BYTES = 16_000_000

# A quote opens a value only right after ``=``; elsewhere it is a letter like others.  A tag that nothing closes reaches to the
# end of the page, so each part of a page is read once.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SPACE = re.compile(r"\s+")

_UNREAD = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "object", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCKS = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_LANDMARKS = {"article", "main"}
# Blocks that are template where their text never differs.  Headings name the article, even if several have the same.
_FILLED = _BLOCKS - _LANDMARKS - {"header", "h1", "h2", "h3", "h4", "h5", "h6"}
_ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"}
# Text that only a form around the whole page holds has so many words at least; labels and buttons have fewer.
_PROSE_WORDS = 10
# Classes, ids and roles of parts beside the article.  Only whole names count: ``with-sidebar`` is no sidebar.
_BEFORE = "site page post article main global blog entry top bottom"
_BESIDE = (
    "ad ads advert adverts advertisement advertisements sponsor sponsored banner promo nav navbar navigation menu breadcrumb breadcrumbs "
    "footer contentinfo sidebar complementary widget widgets related recommended share sharing social comment comments commentlist "
    "discussion disqus respond replies cookie cookies consent gdpr notice notices alert newsletter subscribe subscription signup login "
    "popup modal paywall search masthead topbar toolbar skip"
)
_AFTER = "list box bar area block section links link buttons button form wrapper wrap container inner text items posts articles"


def _part_name(words: str) -> re.Pattern:
    before, named, after = ("|".join(w.split()) for w in (_BEFORE, words, _AFTER))
    return re.compile(rf"(?:(?:{before})[-_]+)*(?:{named})(?:[-_]+(?:{named}|{after}))*[-_]*\d*")


_BESIDE_NAME, _HEADER_NAME = _part_name(_BESIDE), _part_name("header")


class Token(NamedTuple):
    """A tag (``name`` set; ``label`` tells tags of different roles apart, ``part`` is "beside" or "header" if so named) or a text."""

    name: str
    closing: bool
    label: str
    part: str
    text: str


def _tag(name: str, closing: bool, attributes: str) -> Token:
    values = {} if closing else {k.lower(): a or b or c for k, a, b, c in reversed(_ATTRIBUTE.findall(attributes))}
    names = " ".join(values.get(k, "") for k in ("class", "id", "role")).lower().split()
    # A class such as ``md:block`` shows on some screens what ``hidden`` hides on others.
    hidden = "hidden" in values or "hidden" in names and not any(":" in n for n in names)
    beside = hidden or any(map(_BESIDE_NAME.fullmatch, names))
    part = "beside" if beside else "header" if any(map(_HEADER_NAME.fullmatch, names)) else ""
    return Token(name, closing, f"{'/' * closing}{name} {values.get('class', '')}".rstrip(), part, "")


# The tags of a host's pages are mostly the same few; long ones aren't kept.
_known_tag = lru_cache(maxsize=4096)(_tag)


def page_tokens(page: str) -> list[Token]:
    """Tags and texts in order, without comments and the contents of scripts and the like."""
    tokens, at = [], 0
    while match := _TOKEN.search(page, at):
        if match.start() > at:
            tokens.append(Token("", False, "", "", page[at : match.start()]))
        at = match.end()
        if not match[2]:
            continue
        name, closing = match[2].lower(), bool(match[1])
        if name in _UNREAD and not closing and not match[3].endswith("/"):
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        tokens.append((_known_tag if len(match[3]) < 200 else _tag)(name, closing, match[3]))
    if at < len(page):
        tokens.append(Token("", False, "", "", page[at:]))
    return tokens


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _plain(text: str) -> str:
    return _SPACE.sub(" ", html.unescape(text)).strip()


def _regions(tokens: list[Token], template: dict[int, tuple[int, int]]) -> list[int]:
    """For each opening tag the place of its closing tag: of the same class if that is valid here, else by nesting."""
    ends = [0] * len(tokens)
    by_class = defaultdict(list)
    for i, token in enumerate(tokens):
        if token.name and (held := template.get(_key(token.label))):
            by_class[held[0]].append((i, held[1]))
    for places in by_class.values():
        turns = sorted({order for _, order in places})
        if [order for _, order in places] != turns * (len(places) // len(turns)):
            continue  # not in the template's order on this page
        for k in range(0, len(places), len(turns)):
            open_tags = []
            for i, _ in places[k : k + len(turns)]:
                if not tokens[i].closing:
                    open_tags.append(i)
                elif any(tokens[j].name == tokens[i].name for j in open_tags):
                    while tokens[j := open_tags.pop()].name != tokens[i].name:
                        pass
                    ends[j] = i
    nested = defaultdict(list)
    for i, token in enumerate(tokens):
        if token.closing and nested[token.name]:
            ends[j] = ends[j := nested[token.name].pop()] or i
        elif token.name and not token.closing and token.name not in _VOID:
            nested[token.name].append(i)
    return ends


def _roles(tokens: list[Token], ends: list[int], own: int, prose: int) -> list[int]:
    """Roles as in ``_slots``; no region around the token ``own`` is left out, and no form around ``prose``."""
    role, landmark, aside = [1] * len(tokens), 0, 0
    for i, token in enumerate(tokens):
        if token.name and not token.closing and ends[i]:
            beside = token.name in _ASIDE_TAGS or token.part == "beside"
            if i >= landmark and token.name not in _LANDMARKS:
                beside |= token.name == "header" or token.part == "header"
            if token.name == "form" and not token.part and i < prose < ends[i]:
                beside = False
            if beside and token.name not in ("html", "body") and not i <= own < ends[i]:
                aside = max(aside, ends[i])
            if token.name in _LANDMARKS and i >= aside:
                landmark = max(landmark, ends[i])
        role[i] = 0 if i < aside else 2 if i < landmark else 1
    return role


def _slots(tokens: list[Token], template: dict[int, tuple[int, int]]) -> list[int]:
    """For each token 0: beside the article; 1: maybe part of it; 2: in an article region.

    What holds the page's article is part of the page, however it is named:
    its ``main``, or the longest ``article`` where all are in parts to leave out.
    """
    ends = _regions(tokens, template)
    landmarks = [i for i, t in enumerate(tokens) if t.name in _LANDMARKS and not t.closing and ends[i]]
    own = next((i for i in landmarks if tokens[i].name == "main"), -1)
    prose = -1
    if not landmarks and any(t.name == "form" for t in tokens):
        longest = max(range(len(tokens)), key=lambda i: len(tokens[i].text))
        prose = longest if len(tokens[longest].text.split()) >= _PROSE_WORDS else -1
    role = _roles(tokens, ends, own, prose)
    if landmarks and own < 0 and 2 not in role:
        sizes = [0, *accumulate(len(t.text) for t in tokens)]
        role = _roles(tokens, ends, max(landmarks, key=lambda i: sizes[ends[i]] - sizes[i]), prose)
    return role


def _fillings(tokens: list[Token]) -> dict[int, int]:
    """For the opening tag of each block with text, a hash of the tag and all text up to its closing tag."""
    ends = _regions(tokens, {})
    sums = [0, *accumulate(_key(text) if (text := _plain(t.text)) else 0 for t in tokens)]
    held = ((i, t, sums[ends[i]] - sums[i]) for i, t in enumerate(tokens) if t.name in _FILLED and not t.closing and ends[i])
    return {i: _key(f"{t.label} {text}") for i, t, text in held if text}


def _wanted(role: list[int], tokens: list[Token]) -> int:
    """The role of the article's text: in article regions if they have any."""
    return 2 if any(r == 2 and t.text.strip() for r, t in zip(role, tokens, strict=True)) else 1


def article_text(page: str | None, template: dict[int, tuple[int, int]], repeated: frozenset) -> str:
    """The article's blocks in page order, two line breaks between them; white space in a block is one space."""
    tokens = page_tokens(page or "")
    role = _slots(tokens, template)
    if repeated:
        ends = _regions(tokens, {})
        for i, filling in _fillings(tokens).items():
            if filling in repeated:
                role[i : ends[i]] = [0] * (ends[i] - i)
    wanted = _wanted(role, tokens)
    blocks, parts = [], []
    for r, token in zip(role, tokens, strict=True):
        if token.name in _BLOCKS:
            blocks.append("".join(parts))
            parts = []
        elif token.name == "br":
            parts.append(" ")
        elif token.text and r == wanted and (wanted == 2 or _key(_plain(token.text)) not in repeated):
            parts.append(token.text)
    return "\n\n".join(b for b in map(_plain, [*blocks, "".join(parts)]) if b)


# What a counted token is, in ``of``: a tag, a text, or else the text that always fills the tag with that hash.
_TAG, _TEXT = 0, 1
_PROFILE = np.dtype([("token", "<i8"), ("of", "<i8"), ("count", "<i4"), ("place", "<f4")])
_COUNTS = "host string, token long, of long, pages long, vector long, place double"


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page a hash of its article's text, and how often it has each tag, text outside articles, and tag with one text only."""
    for batch in batches:
        contents, profiles = [], []
        for page in batch.column("html").to_pylist():
            tokens = page_tokens(page or "")
            roles = _slots(tokens, {})
            counts, first = Counter(), {}
            for i, (role, token) in enumerate(zip(roles, tokens, strict=True)):
                if token.name or role == 1 and token.text.strip():
                    key = (_key(token.label or _plain(token.text)), _TAG if token.name else _TEXT)
                    counts[key] += 1
                    first.setdefault(key, i / len(tokens))
            fillings = Counter((filling, _key(tokens[i].label)) for i, filling in _fillings(tokens).items())
            counts.update({key: n for key, n in fillings.items() if n == counts[key[1], _TAG]})
            wanted = _wanted(roles, tokens)
            contents.append(_key(_plain(" ".join(t.text for r, t in zip(roles, tokens, strict=True) if r == wanted))))
            profiles.append(np.array([(*key, n, first.get(key, 0)) for key, n in counts.items()], _PROFILE).tobytes())
        columns = [batch.column("host"), pa.array(contents, pa.int64()), pa.array(profiles, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "content", "profile"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token, how many pages have it, a hash of how often each page does, and the sum of its places."""
    for batch in batches:
        found: dict[tuple, list] = {}
        for host, content, profile in zip(*(batch.column(c).to_pylist() for c in ("host", "content", "profile")), strict=True):
            # The first entry stands for the page itself.
            for token, of, n, place in [(0, _TAG, 1, 0.0), *np.frombuffer(profile, _PROFILE).tolist()]:
                entry = found.setdefault((host, token, of), [0, 0, 0.0])
                entry[0] += 1
                entry[1] ^= _key(f"{content} {n}")
                entry[2] += place
        columns = list(zip(*((*k, *v) for k, v in found.items()), strict=True)) or [[]] * 6
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["host", "token", "of", "pages", "vector", "place"]
        )


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host with repetition: ``template``, entries "token class order" of its tags and "token" of its texts.

    Pages of a host with the same article, such as one page under several
    urls, count once: what only they share is no template.  Equal occurrence
    vectors are found by equal hashes, which add up over the pages in any
    order, so a host's pages are never brought together.
    """
    different = pages.mapInArrow(_profiles, "host string, content long, profile binary").groupBy("host", "content").agg(F.min("profile").alias("profile"))
    totals = different.mapInArrow(_occurrences, _COUNTS).groupBy("host", "token", "of").agg(
        F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.sum("place").alias("place")
    )
    totals = stored(totals.where(f"pages >= {TEMPLATE_PAGES}"), "page-tokens")
    hosts = totals.where(f"token = 0 and of = {_TAG}").select("host", F.col("pages").alias("all_pages"))
    shared = totals.where("token <> 0").join(hosts, "host").where(F.col("pages") >= F.col("all_pages") * TEMPLATE_SHARE)
    # A text is template where it is in one class with the tag that it fills.
    tags = shared.where(f"of = {_TAG}").select("host", F.col("token").alias("of"), "vector")
    filled = shared.where(f"of not in ({_TAG}, {_TEXT})").join(tags, ["host", "of", "vector"], "left_semi").select(shared.columns)
    shared = shared.where(f"of in ({_TAG}, {_TEXT})").unionByName(filled)
    mean_place = (F.col("place") / F.col("pages")).cast("string")
    entry = F.when(F.col("of") == _TAG, F.concat_ws(" ", "token", "vector", mean_place)).otherwise(F.col("token").cast("string"))
    return shared.groupBy("host").agg(F.array_join(F.sort_array(F.collect_list(entry)), "\n").alias("template"))


@lru_cache(maxsize=256)
def _read_template(template: str | None) -> tuple[dict[int, tuple[int, int]], frozenset]:
    entries = [line.split(" ") for line in (template or "").split("\n") if line]
    classes = defaultdict(list)
    for token, vector, place in (e for e in entries if len(e) == 3):
        classes[int(vector)].append((float(place), int(token)))
    tags = {token: (vector, k) for vector, held in classes.items() for k, (_, token) in enumerate(sorted(held))}
    return tags, frozenset(int(e[0]) for e in entries if len(e) == 1)


def extract_articles(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per row of ``pages``: ``id``, ``url`` and ``text``, the article's text.

    Null and empty pages, and those without an article's text, give an empty
    text.  Pages with a null or unreadable url form one host.  Repeated rows
    give repeated rows.  Other columns don't matter.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[^/]*//([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    templates = stored(host_templates(rows.select("host", "html")), "page-templates")
    small = (templates.agg(F.sum(F.length("template") + F.length("host"))).first()[0] or 0) <= BROADCAST_BYTES

    def extract(texts: pa.Array, held: pa.Array) -> pa.Array:
        return pa.array([article_text(t.as_py(), *_read_template(h.as_py())) for t, h in zip(texts, held, strict=True)], pa.string())

    joined = rows.join(F.broadcast(templates) if small else templates, "host", "left")
    return joined.select("id", "url", F.arrow_udf(extract, "string")("html", "template").alias("text"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page with the text of its article and that text's length in code points."""
    found = extract_articles(read_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
