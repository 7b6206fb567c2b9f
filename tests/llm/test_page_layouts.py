"""Tests for article extraction across common page layouts. All pages, names and reader comments are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pytest

from quotemill.llm.main_text import extract_host_articles
from tests.llm.texts import make_prose

# These layouts need other pages from the same host to separate the article from boilerplate.
LAYOUTS_REQUIRING_TEMPLATE = {"captioned comments", "captioned advert", "lead and rest"}


def format_each(pattern: str, texts: Iterable[str]) -> str:
    return "".join(map(pattern.format, texts))


def make_layout_pages(page_id: int) -> dict[str, tuple[str, list[str]]]:
    """Return the HTML and expected article blocks for one page in each layout."""
    rng = random.Random(page_id)

    def make_texts(count: int, min_words: int) -> list[str]:
        return [
            make_prose(rng.randint(min_words, 2 * min_words), rng.getrandbits(40))
            for _ in range(count)
        ]

    (title, heading, *items), texts, (filler, quote) = (
        make_texts(5, 3),
        make_texts(rng.randint(4, 7), 30),
        make_texts(2, 15),
    )
    h1 = f"<h1>{title}</h1>"
    h2 = f"<h2>{title}</h2>"
    article_blocks = [title, *texts]
    lead = format_each("<p>{}</p>", texts[:2])
    rest = format_each("<p>{}</p>", texts[2:])
    body = lead + rest
    links = f"<ul>{format_each('<li><a>{}</a>', make_texts(4, 4))}</ul>"
    replies = make_texts(rng.randint(1, 6), 20)
    comment_bodies = [
        f"<div class=u><b>{make_texts(1, 1)[0]}</b> in May</div><p>{text}</p><a>Reply</a>"
        for text in replies
    ]
    comments = format_each("<div class=c>{}</div>", comment_bodies)
    bare_comments = format_each("<div class=c><p>{}</div>", replies)
    teasers = format_each(
        "<article>{}</article>",
        (
            f"<h3><a>{make_texts(1, 3)[0]}</a></h3><p>{text}"
            for text in make_texts(3, 20)
        ),
    )
    sidebar = f"<div class=s><h3>About</h3><p>{filler}</p>{links}</div>"
    site_header = f"<div><h1>Our site</h1>{links}</div>"
    menu = format_each("<a>{}</a> ", ("Home", "News", "Shop"))
    terms = make_prose(30, -1)
    base_layouts = {
        "semantic": f"<main><article>{h1}{body}</article><div id=comments>{comments}</div></main><aside>{sidebar}</aside>",
        "columns": f"<div class=w><div class=b>{h1}{body}</div>{sidebar}<div class=d>{comments}</div></div>",
        "table": f"<table><tr><td>{links}<td>{h1}{body}<td>{filler}</table>",
        "single cell": f"<div class=w><table><tr><td>{h1}{body}</table><div class=d>{bare_comments}</div></div>",
        "comments inside": f"<article>{h1}<div>{body}</div><div><h3>{page_id} comments</h3>{comments}</div></article>",
        "comments beside paragraphs": f"<div class=b>{h1}{body}<h3>Comments</h3>{comments}</div>",
        "captioned comments": f"<div class=b>{h1}{body}<div class=d><h3>Your views</h3>{bare_comments}</div></div>",
        "comments as articles": f"<div class=b>{h1}{body}</div><div>{format_each('<article>{}</article>', comment_bodies * 2)}</div>",
        "teasers as articles": f"<div class=b>{h1}{body}</div><div class=m>{teasers}</div>",
        "links inside": f"<article>{h1}{lead}<div class=x><h4>Read also</h4>{links}</div>{rest}</article>",
        "captioned advert": f"<article>{h1}{lead}<div class=x><div>Anzeige</div><p>{filler}</div>{rest}</article>",
        "state in a class": f"<div class=w>{h1}<div class='entry has-comments'>{body}</div></div>{sidebar}",
        "topic in a class": f"<article class='post category-social tag-search'>{h2}{body}</article>{sidebar}",
        "wrapper with sidebar": f"<div class=with-sidebar><div>{h2}{body}</div><div class=sidebar>{sidebar}</div></div>",
        "lead and rest": f"<div class=w>{h1}<div class=l>{lead}</div><div class=r>{rest}{body}</div></div>{sidebar}",
        "two like halves": f"<div>{h1}<div class=t>{lead}</div><nav>{links}</nav><div class=t>{rest}</div></div>",
        "wrapped paragraphs": f"<div class=w>{h1}{format_each('<div class=k><div><p>{}</div></div>', texts)}</div>{sidebar}",
        "entry header": f"<div><header class=entry-header>{h1}By {heading}</header><div>{body}</div></div>{sidebar}",
        "distant headline": f"<div><div class=t>{h1}</div><div class=r><div class=k>{body}</div>{sidebar}</div></div>",
        "site name as h1": f"{site_header}<div class=b>{h2}{body}</div>{sidebar}",
        "h2 beside the body": f"{site_header}<div class=w>{h2}<div class=b>{body}</div></div>{sidebar}",
    }
    pages = {
        name: (markup, article_blocks + texts * (name == "lead and rest"))
        for name, markup in base_layouts.items()
    }

    # Article content that could be mistaken for boilerplate.
    item_blocks = [text for item in items for text in (item, quote)]
    endings = {
        "list": (
            f"<h2>{heading}</h2><ul>{format_each('<li>{}', items)}</ul>",
            [heading, *items],
        ),
        "quotation": (f"<blockquote><p>{quote}</p></blockquote>", [quote]),
        "data table": (
            f"<table>{format_each('<tr><td>{}<td>' + quote, items)}</table>",
            item_blocks,
        ),
        "listing": (
            f"<pre><code>x = 1 <span class=comment># {heading}</span></code></pre>",
            [f"x = 1 # {heading}"],
        ),
        "anchored heading": (
            f"<h2><a href=#s>{heading}</a></h2><p>{quote}",
            [heading, quote],
        ),
        "heading last": (f"<h2>{heading}</h2>", [heading]),
        "linked paragraph": (f"<p><a>{quote}</a></p>", [quote]),
        "sections": (
            format_each(f"<div class=e><h2>{{}}</h2><p>{quote}</div>", items),
            item_blocks,
        ),
    }
    for name, (markup, blocks) in endings.items():
        pages[name] = (
            f"<div class=b>{h1}{body}{markup}</div>{sidebar}",
            article_blocks + blocks,
        )
    return {
        name: (f"<body><div>{menu}</div>{content}<div class=f><p>{terms}", text)
        for name, (content, text) in pages.items()
    }


@pytest.fixture(scope="module")
def hosts() -> dict[str, list[tuple[str, list[str]]]]:
    pages = [make_layout_pages(page_id) for page_id in range(24)]
    return {layout: [page[layout] for page in pages] for layout in pages[0]}


@pytest.mark.parametrize("layout", make_layout_pages(0))
def test_extracts_articles_from_small_and_large_hosts(hosts, layout):
    for size in (4, 24) if layout in LAYOUTS_REQUIRING_TEMPLATE else (1, 4, 24):
        for start in range(0, 24, size):
            markups, articles = zip(*hosts[layout][start : start + size])
            assert [
                text.split("\n") for text in extract_host_articles(markups)
            ] == list(articles), f"{size} pages"
