"""Reading tags whose quotes or ends are out of place.  The pages are made up for the tests."""

import time

import pytest

from ledgerspark.llm.page_text import article_text, page_tokens


@pytest.mark.parametrize(
    ("tag", "closing"),
    [
        ("<a title=Bob's>", "</a>"), ('<img alt="5" screen">', ""), ("<b it's>", "</b>"), ("<a title = 'x > y' b=\"a > b\">", "</a>"), ('<a title=">', "</a>"),
        ("<i a=b=c'>", "</i>"), ("<br/>", ""),
    ],
)
def test_stray_quotes_lose_no_text(tag, closing):
    page = f"<html><body><article><p>One {tag}two{closing} three.</p><p>Bob's second 'part'.</p><p>Last.</p></article></body></html>"
    assert article_text(page, {}, frozenset()).split() == "One two three. Bob's second 'part'. Last.".split()


@pytest.mark.parametrize("part", ["<a ", "<a x=\"", "<a x='", "<!x ", "<!-- ", "<a b=\"c'", "< ", "<script>", "</a "])
def test_unclosed_tags_are_read_once(part):
    start = time.process_time()
    tokens = page_tokens("<p>text</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 3 and tokens[1].text == "text"
