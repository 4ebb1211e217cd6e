"""Page texts: deep pages, comments and footers. The small pages here are made up for the tests."""

import re
import time
from html import unescape

import pytest

from conftest import DATA_ROOT
from tagtrail.llm import html_text

STORY = "<h1>News</h1><p>A short story about a cat.</p>"
TEXT = "News A short story about a cat."
LONG = "A reader has a lot to say about this and that. " * 30


def text(html, path=None):
    return html_text.main_text(html, path or html_text.page_vote(html))


@pytest.mark.parametrize(
    "html",
    [
        f"<article>{STORY}</article><section class='comments'>{'<p>' + LONG}</section>",
        f"<div class=text>{STORY}</div><div id=comments><article class=comment-body>{LONG}</article></div>",
        f"<article>{STORY}</article><footer>{LONG}</footer>",
        f"<div class=text>{STORY}</div><div class=sidebar><p>{LONG}</div>",
        f"<main>{STORY}<aside>{LONG}</aside></main><div class='cookie-notice'>{LONG}</div>",
        f"<form><div class=widget><article>{STORY}</article></div><div class=comments>{LONG}</div></form>",
    ],
)
def test_long_furniture_stays_hidden(html):
    assert text(html) == TEXT


@pytest.mark.parametrize("tags", [("<div>", "</div>"), ("<div>", "</ul></li></p>"), ("<section class=a>", "")])
def test_very_deep_page(tags):
    deep = tags[0] * 50_000 + f"<p>{LONG}</p>" + tags[1] * 50_000 + "<p>End"
    start = time.monotonic()
    assert LONG.strip() in text(deep, "html/body/main")
    assert html_text.page_vote(deep)
    assert time.monotonic() - start < 60


def test_given_pages_have_the_text_of_their_article(spark):
    """Where a page marks its article, exactly the article's text is taken."""
    pages = spark.read.parquet(f"{DATA_ROOT}/sf0.001/pages.parquet")
    texts = {r.page_id: r.text for r in html_text.extract_pages(pages).collect()}
    compared = 0
    for row in pages.collect():
        found = re.findall(r"<article[^>]*>(.*?)</article>", row.html or "", re.S)
        if len(found) == 1 and not re.search(r"<(script|style|aside|nav|form|div|!--)", found[0]):
            plain = re.sub(r"</?(b|i|em|strong|a|span|code)\b[^>]*>", "", found[0])
            plain = " ".join(unescape(re.sub(r"<[^>]*>", " ", plain)).split())
            assert texts[row.page_id] == plain, row.page_id
            compared += 1
    assert compared > 10
