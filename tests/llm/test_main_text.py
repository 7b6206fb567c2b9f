"""Tests for template inference and article extraction. All pages are synthetic; some are deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit, repeat

from quotemill.llm.main_text import extract_main_text, extract_host_articles
from quotemill.llm.page_template import infer_layouts
from quotemill.llm.queries import page_articles
from quotemill.session import create_small_dataframe
from tests.comparing import assert_same_rows
from tests.llm.texts import make_prose, read_sample_rows


def make_unlabelled_page(page_id: int, words: int = 40) -> tuple[str, str]:
    """Return the HTML and article text of a page whose boilerplate is only detectable by comparing pages."""
    title = make_prose(4, page_id)
    paragraphs = [make_prose(words, 10 * page_id + i) for i in range(1 + page_id % 3)]
    comments = "".join(
        f"<p>{make_prose(25, 1_000 + 10 * page_id + i)}</p>"
        for i in range(page_id % 2 + 1)
    )
    markup = f"""<body><div><a href="/">Home</a> <a href="/{page_id}">{make_prose(2, -page_id)}</a></div>
        <div><h1>{title}</h1><p>Estimated reading time: short</p>{"".join(f"<p>{text}" for text in paragraphs)}
        <p>Follow us everywhere.</p></div>
        <div>{comments}</div><div><p>{make_prose(200, -1)}</p></div></body>"""
    return markup, "\n".join([title, *paragraphs])


def test_template_separates_article_from_boilerplate_and_comments():
    pages = [make_unlabelled_page(page_id) for page_id in range(1, 9)] + [
        make_unlabelled_page(9, words=2)
    ]
    assert extract_host_articles([markup for markup, _ in pages]) == [
        article for _, article in pages
    ]
    assert extract_host_articles([pages[0][0]]) != [pages[0][1]]


def make_layout_pages(page_id: int) -> dict[str, tuple[str, list[str]]]:
    """Return the HTML and expected article blocks for several layouts without semantic class names."""
    title = make_prose(4, page_id)
    texts = [make_prose(30, 10 * page_id + i) for i in range(2 + page_id % 3)]
    links = "".join(
        f'<li><a href="/{i}">{make_prose(3, 50 * page_id + i)}</a>' for i in range(4)
    )
    comments = "".join(
        f"<div class=k><p>{make_prose(40, 900 + 9 * page_id + i)}</div>"
        for i in range(3 + page_id % 4)
    )
    advert = f"<div class=z>{make_prose(12, -(page_id % 2))}</div>"
    notice = make_prose(25, -5)
    paragraphs = "".join(f"<p>{text}</p>" for text in texts)
    return {
        "long comments": (
            f"<ul>{links}</ul><h1>{title}</h1><div>{paragraphs}</div><div>{comments}",
            [title, *texts],
        ),
        "advert inside": (
            f"<div class=a><p>{f'</p>{advert}<p>'.join(texts)}</p></div><div class=b>{notice}",
            texts,
        ),
        "table": (
            f"<table><tr><td><ul>{links}</ul><td>{'<br><br>'.join(texts)}<td>{make_prose(9, -page_id)}</table>",
            texts,
        ),
        "divs as paragraphs": (
            f"<div>{notice}</div><div><div>{'</div><div>'.join(texts)}</div></div>{advert}",
            texts,
        ),
        "optional column": (
            f"<div>{f'<div><p>{make_prose(9, -page_id)}</div>' * (page_id % 2)}<div>{paragraphs}",
            texts,
        ),
    }


@pytest.mark.parametrize("layout", make_layout_pages(0))
def test_extracts_articles_without_semantic_class_names(layout):
    pages = [make_layout_pages(page_id)[layout] for page_id in range(1, 13)]
    assert extract_host_articles([markup for markup, _ in pages]) == [
        "\n".join(blocks) for _, blocks in pages
    ]


def test_infers_nested_classes_and_excludes_tokens_with_inconsistent_positions():
    pages = [
        [0, 8, 9, 2, -5, 3, 1],
        [0, 2, -6, 3, 2, -7, 3, 8, 9, 1],
        [0, 8, 9, 2, -8, 3, 2, -9, 3, 2, -10, 3, 1],
    ]
    layouts = infer_layouts(pages)
    assert all(
        layout.is_template == [token >= 0 for token in page]
        for page, layout in zip(pages, layouts)
    )
    assert (
        layouts[0].slots[4]
        == layouts[2].slots[4]
        == layouts[2].slots[7]
        != layouts[1].slots[2]
    )

    reordered_layouts = infer_layouts(
        [[0, -1, 2, 3, 4, 5, 1], [0, 2, 3, 4, 5, -1, 1], [0, -1, 2, 3, 4, 5, 1, -2]]
    )
    assert reordered_layouts[0].is_template == [
        True,
        False,
        True,
        True,
        True,
        True,
        True,
    ]


def test_drops_overlapping_class_with_lower_support():
    layouts = infer_layouts([[0, 4, 1, 5]] * 3 + [[0, 1]])
    assert layouts[0].is_template == [True, False, True, False]


def test_preserves_article_text_shared_across_pages():
    body = f"<p>{make_prose(80, 1)}</p><p>{make_prose(80, 2)}</p>"
    quote = "<p>To be.</p><p>Or not.</p>"
    reprints = [f"<div class=ad>{i}</div><article>{body}</article>" for i in range(5)]
    assert set(extract_host_articles(reprints)) == {
        f"{make_prose(80, 1)}\n{make_prose(80, 2)}"
    }
    quote_pages = [
        f"<article><p>{make_prose(30, i)}</p>{quote * (i % 2)}</article>"
        for i in range(10)
    ]
    assert extract_host_articles(quote_pages) == [
        make_prose(30, i) + "\nTo be.\nOr not." * (i % 2) for i in range(10)
    ]


@pytest.mark.parametrize("reprints", [3, 10, 14, 20])
@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("comment_words", [0, 60])
def test_preserves_duplicate_articles_with_distinct_wrapper_class(
    reprints, tag, comment_words
):
    pages, articles = [], []
    for i in range(30):
        seed, class_attr = (0, " class=tag-storm") if i < reprints else (i, "")
        title = make_prose(4, seed)
        first = make_prose(60, 100 + seed)
        second = make_prose(60, 200 + seed)
        pages.append(
            f"<body><div class=ad>{i}</div><{tag}{class_attr}><h1>{title}</h1><p>{first}<p>{second}"
            f"<p>Follow us everywhere.</{tag}><div class=k><p>{make_prose(comment_words, 300 + i)}</div></body>"
        )
        articles.append(f"{title}\n{first}\n{second}")
    assert extract_host_articles(pages) == articles


@pytest.mark.parametrize(
    "markup, article",
    [
        (
            "<p>a &amp;lt; b&nbsp;\n <b>c</b>d &#x1F600;<br>e < f",
            "a &lt; b cd 😀\ne < f",
        ),
        (
            '<title>T</title><script>s="</p><p>x"</script><style>p{}</style><!-- <p>c --><p title="a>b">text',
            "text",
        ),
        (
            "<header><h1>Site</h1></header><nav>n</nav><main><p>text</main><aside>a</aside><footer>f",
            "text",
        ),
        (
            "<article><header><h1>Head</h1>By me</header><p>a<div class='topAd'>b</div><form>c</form><p>d",
            "Head\na\nd",
        ),
        (
            "<article><p>a</article><section id=comments><article><p>a far longer comment</article></section>",
            "a",
        ),
        (
            "<article><p>a <span class=sponsored>b</span><button>c</button><p hidden>d<p style='display: none'>e",
            "a",
        ),
        (
            "<form><div class=with-sidebar><h1>Head</h1><p>text</p><div class=sidebar>side",
            "Head\ntext",
        ),
        (
            "<div><h1>Head</h1><div><p>some longer text<ul><li>a<li>b</ul></div></div>",
            "Head\nsome longer text\na\nb",
        ),
        (
            "<div><p>see <a>this</a> and more<p><a>that</a><ul><li><a>next story</a>",
            "see this and more\nthat",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut <a href='", "cut"),
        ("no markup", "no markup"),
    ],
)
def test_single_page_falls_back_to_markup_heuristics(markup, article):
    assert extract_host_articles([markup]) == [article]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<p> </p> <div> </div> <li> <td> <a> </a> <nav> <article> <h1> <!-- < &# x".split()
            )
        ),
        min_size=1,
        max_size=6,
    )
)
def test_extraction_tolerates_malformed_html(pages):
    assert len(extract_host_articles(["".join(page) for page in pages])) == len(pages)


def test_handles_large_host_edge_case_rows_and_column_name_collisions(spark):
    cases = [
        (
            i,
            f"https://{'Big' if i % 2 else 'big'}.example/{i}",
            *make_unlabelled_page(i),
        )
        for i in range(1, 200)
    ]
    cases += [cases[0]] * 50 + [
        (None, None, None, ""),
        (0, "::", "", ""),
        (0, None, "<p>a", "a"),
    ]
    cases += [
        (
            -1,
            "https://deep.example",
            "<div>" * 20_000 + make_prose(200_000, 1),
            make_prose(200_000, 1),
        )
    ]
    pages_df = create_small_dataframe(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    pages_df = pages_df.withColumns(
        {name: lit("other") for name in ("text", "host", "cohort")}
    )
    assert_same_rows(
        extract_main_text(pages_df, cohort_pages=20),
        [(key, url, text) for key, url, _, text in cases],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


@pytest.mark.parametrize("padding, copies", [(3_000_000, 0), (0, 20_000)])
def test_template_inference_handles_large_pages_and_many_duplicates(
    spark, padding, copies
):
    cases = [
        (i, f"https://one.example/{i}", *make_unlabelled_page(i)) for i in range(1, 9)
    ]
    cases += [cases[0]] * copies
    pages_df = create_small_dataframe(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    pages_df = pages_df.withColumn(
        "html", concat("html", lit("<script>"), repeat(lit("x"), padding))
    )
    assert_same_rows(
        extract_main_text(pages_df), [(key, url, text) for key, url, _, text in cases]
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for row in read_sample_rows(sample_dir, "pages"):
        article = (
            (row["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_same_rows(page_articles(spark, sample_dir), expected)
