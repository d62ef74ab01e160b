import html
import random
import re

import pytest

from reelyard.llm import jobs
from reelyard.llm.templates import extract_main_text
from tests.llm.corpora import fetch_rows, prose, table
from tests.support.tables import to_multiset

# (HTML, expected text) pairs for standalone pages.
SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("just &lt;text&gt; &amp;amp; 1 < 2", "just <text> &amp; 1 < 2"),
    ("<nav><a href=/>Home</a></nav><footer>Only a footer</footer>", ""),
    (
        "<title>T</title><script>a = '</p>'</script><!-- <p>no --><P title='>'>One <b>bo</b>ld\n line<p>Two<br>&#51;",
        "One bold line\nTwo\n3",
    ),
    (
        "<header><h1>Site</h1></header><article><header><h1>Head</h1></header>"
        "<p>Body<div class=ad-box>Buy</div><ul><li>a<li>b</ul></article>",
        "Head\nBody\na\nb",
    ),
    (
        "<article><p>Short.</p></article><div id=readerComments><article><p>A far longer comment.</article></div>",
        "Short.",
    ),
    (
        "<form><div class='page has-sidebar'><h1>Head</h1><p>All is in a form.</p><aside>Aside</aside></div></form>",
        "Head\nAll is in a form.",
    ),
    (
        "<div class=x><h1>Head</h1><div class=y>Lead</div>"
        "<div class=z><p>The longer body.</div><div class=w>Rest</div></div>",
        "Head\nLead\nThe longer body.",
    ),
    (
        "<main><p>See <a href=/x>this long link</a>"
        "<span hidden>no</span><ul><li><a href=/y>More stories</a></ul></main>",
        "See this long link",
    ),
    ('<p>cut off <a href="/x', "cut off"),
    ("<div>" * 5000 + "deep", "deep"),
    ("<p>word</p>" * 30_000, "\n".join(["word"] * 30_000)),
]


def wrap_in_tags(texts, tag="p"):
    return "".join(f"<{tag}>{text}</{tag}>" for text in texts)


def unmarked_page(rng, n):
    """Build a page with no semantic markup. On page 0, the comments are longer than the article."""
    article = [prose(rng, 3 if n == 0 else 60) for _ in range(1 + n % 4)]
    comments = "".join(
        f"<div class=k7><p>{prose(rng, 12)}</div>" for _ in range((n + 2) % 3)
    )
    notice = "<div class=k5>Prices may have changed.</div>" * (n % 2)
    return (
        f"<div class=k1>{'The same long blurb on every page. ' * 99}</div><div class=k2>{prose(rng, 15)}</div>"
        f"<div class=k3>{wrap_in_tags(article[:1])}{notice}{wrap_in_tags(article[1:])}<p>Thanks for reading!</div>"
        f"<div class=k6><h3>Reactions</h3>{comments}</div>"
    ), article


def nameless_page(rng, n):
    article = [prose(rng, 40) for _ in range(1 + n % 3)]
    return (
        wrap_in_tags(
            [f"Welcome<p>{prose(rng, 5)}", wrap_in_tags(article, "div"), prose(rng, 5)],
            "div",
        ),
        article,
    )


def page_with_a_common_line(rng, n):
    article = [
        prose(rng, 20),
        *["A line that many authors use."] * (n % 3),
        prose(rng, 20),
    ]
    return f"<article>{wrap_in_tags(article)}</article>", article


def near_copy(rng, n):
    article = [
        "The same story, told over again.",
        "And the same ending.",
        f"Edition {n}",
    ]
    return (
        f"<article>{wrap_in_tags(article)}</article><footer>{prose(rng, 9)}</footer>",
        article,
    )


def page_in_any_order(rng, n):
    """Build a page with two site-wide lines whose order varies, so they are not template boilerplate."""
    article = [
        *["One refrain.", "Another refrain."][:: 1 if n % 2 else -1],
        prose(rng, 30),
    ]
    return f"<article>{wrap_in_tags(article)}</article>", article


def often_reprinted(rng, n, reprints=4):
    """Repeat the only article with a blockquote on `reprints` pages, so its tag and text resemble boilerplate."""
    article = [
        " ".join(["A story that is printed time and again."] * 9),
        "As a witness put it.",
    ]
    markup = f"<p>{article[0]}<blockquote>{article[1]}</blockquote>"
    if n >= reprints:
        article = [prose(rng, 30) for _ in range(1 + n % 2)]
        markup = wrap_in_tags(article)
    return f"<article>{markup}<h6>Thanks for reading!</h6></article>", article


def mostly_reprinted(rng, n):
    return often_reprinted(rng, n, reprints=9)


SITE_BUILDERS = [
    unmarked_page,
    nameless_page,
    page_with_a_common_line,
    near_copy,
    page_in_any_order,
    often_reprinted,
    mostly_reprinted,
]


@pytest.fixture(scope="module")
def extracted(spark):
    """Return the (actual, expected) text of each page, keyed by URL."""
    rng = random.Random(0)
    pages = {f"http://lone{n}.test/": page for n, page in enumerate(SINGLE_PAGE_CASES)}
    for builder in SITE_BUILDERS:
        for n in range(12):
            markup, article = builder(rng, n)
            pages[f"http://{builder.__name__}.test/{n}"] = (
                f"<html><body>{markup}",
                "\n".join(article),
            )
    pages["http://unmarked_page.test/other"] = (
        "<html><body><div id=other><p>Other layout.</div>",
        "Other layout.",
    )
    rows = extract_main_text(
        table(spark, "pages", [(1, url, page[0]) for url, page in pages.items()])
    ).collect()
    assert len(rows) == len(pages) and all(row.n_chars == len(row.text) for row in rows)
    return {row.url: (row.text, pages[row.url][1]) for row in rows}


@pytest.mark.parametrize(
    "host",
    [
        *(f"lone{n}" for n in range(len(SINGLE_PAGE_CASES))),
        *(builder.__name__ for builder in SITE_BUILDERS),
    ],
)
def test_extracts_only_article_text(extracted, host):
    actual, expected = zip(
        *(texts for url, texts in extracted.items() if f"//{host}.test/" in url)
    )
    assert actual == expected


def test_infers_template_and_content_slot_per_host_layout(spark):
    def make_layout_pages(layout_id, count, wrapper="{}"):
        base_pages = (unmarked_page(rng, n) for n in range(count))
        return [
            (wrapper.format(markup.replace("class=k", f"class=v{layout_id}k")), article)
            for markup, article in base_pages
        ]

    # All pages are synthetic.
    rng = random.Random(0)
    wrapper = "<div class=top>Our motto.</div><div class=all>{}</div>"
    plain_pages = [
        (wrapper.format(f"<p>{text}"), [text])
        for text in (prose(rng, 40) for _ in range(228))
    ]
    story_markup = wrapper.format("<div class=wire><p>One story, printed thrice.</div>")
    reprints = [
        (f"{story_markup}<div class=tip>Tip {n}</div>", ["One story, printed thrice."])
        for n in range(3)
    ]
    pages_by_host = {
        "twentieth": make_layout_pages(0, 228) + make_layout_pages(1, 12),
        "framed": plain_pages + make_layout_pages(1, 12, wrapper) + reprints,
        "many": [
            page
            for layout_id in range(20)
            for page in make_layout_pages(layout_id, 12, wrapper)
        ],
    }
    pages = {
        f"http://{host}.test/{n}": page
        for host, host_pages in pages_by_host.items()
        for n, page in enumerate(host_pages)
    }
    rows = [(1, url, f"<html><body>{markup}") for url, (markup, _) in pages.items()]
    actual = {
        row.url: row.text
        for row in extract_main_text(table(spark, "pages", rows)).collect()
    }
    assert [
        url for url, (_, article) in pages.items() if actual[url] != "\n".join(article)
    ] == []


def test_preserves_text_for_missing_id_or_url_and_exact_duplicates(
    spark, as_on_a_cluster
):
    rows = [
        (None, None, "<p>é😀"),
        *[(1, "http://a.test/", "<p>é😀")] * 5,
        (2, "no host", "<p>é😀"),
    ]
    assert to_multiset(extract_main_text(table(spark, "pages", rows))) == to_multiset(
        (*row[:2], "é😀", 2) for row in rows
    )


def test_extracted_text_matches_article_element_on_sample_pages(spark, sample_dir):
    def get_article_text(markup):
        blocks = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page_id: get_article_text(markup)
        for page_id, markup in fetch_rows(sample_dir, "SELECT page_id, html FROM pages")
    }
    assert {
        row.page_id: row.text
        for row in jobs.extract_articles(spark, sample_dir).collect()
    } == expected
