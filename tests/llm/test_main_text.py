"""Tests for suffix arrays against a naive sort and for main text extraction on synthetic sites."""

import re
from collections import defaultdict
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirevault.llm.html_blocks import select_article_blocks, parse_blocks
from hirevault.llm.main_text import BoilerplateConfig, extract_main_text
from hirevault.llm.queries import main_text
from hirevault.llm.suffix_array import find_shared_substrings, build_suffix_array
from tests.llm.corpus import make_text, table
from tests.support.builders import read_rows
from tests.support.compare import assert_same_rows
from tests.support.shuffles import measure_shuffle_bytes

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
SNIPPETS = "<p> </p> <div </div> <a> <li> <!-- --> <script> </script> <main> & ='\" > < x".split()


def extract_single_page_text(html):
    blocks = parse_blocks(html)
    return " ".join(
        blocks[index].text
        for index in select_article_blocks(blocks, [False] * len(blocks))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(2, 9))
def test_sorts_suffixes_and_finds_shared_substrings(tokens, depth):
    suffix_array, _ = build_suffix_array(np.array(tokens, int), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert sorted(suffix_array) == list(range(len(tokens)))
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    page_ids = np.arange(len(tokens)) // 15
    pages_by_prefix = defaultdict(set)
    for prefix, page_id in zip(prefixes, page_ids):
        pages_by_prefix[prefix].add(page_id)
    shared_starts = find_shared_substrings(np.array(tokens, int), page_ids, depth, 2)
    assert [prefixes[start] for start in shared_starts] == sorted(
        p for p in pages_by_prefix if len(pages_by_prefix[p]) > 1
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*SNIPPETS, " ", "\n"])))
def test_parses_arbitrary_markup(snippets):
    text = extract_single_page_text("".join(snippets))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("plain  a < b &amp;amp; &#x41;&nbsp;z", "plain a < b &amp; A z"),
        (
            "<p>un<b>bro</b>ken<br>line<p>next<ul><li>one<li>two</ul>",
            "unbroken line next one two",
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">text',
            "text",
        ),
        (
            "<nav>n</nav><header>h</header><p>text</p><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            "<article><header><h1>title</h1></header>text<article>comment</article>",
            "title text",
        ),
        (
            '<div class="has-sidebar"><p>text<div id="comments"><p>first!</div></div>',
            "text",
        ),
        ('<p>a <span class="ad">buy</span> b <span hidden>c</span>', "a b"),
        (
            "<form><h1>title</h1><p>the whole page is a form</p><nav>n</nav>",
            "title the whole page is a form",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/x">News</a></div><div><p>some text</div>',
            "some text",
        ),
        (
            "<div>teaser</div><article><h1>title</h1><p><a>linked line</a></article>",
            "title linked line",
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_using_markup_only(html, expected):
    assert extract_single_page_text(html) == expected


def make_site_page(page_number, paragraphs):
    """Build a page with no markup identifying the article. Each promotion recurs on a few pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div><p>{make_text(12, 'top')}</p></div>"
        f"<div>{body}<div class='k'>{make_text(9, 'inset')}</div></div>"
        f"<div><p>{make_text(30, ('promotion', page_number % 10))}</p></div>"
        f"<div><p>{make_text(10, 'legal')} page{page_number}</p></div>"
    )


@pytest.mark.parametrize("pages_per_shard", [500, 7])
def test_removes_host_boilerplate_regardless_of_shard_size(spark, pages_per_shard):
    articles = [
        [make_text(40, n), make_text(20, "quoted" if n % 2 else -n - 1)]
        for n in range(28)
    ]
    articles += [[make_text(50_000, "long")], articles[0]]
    rows = [
        (n, f"https://A.example:80/{n}", make_site_page(n, a))
        for n, a in enumerate(articles)
    ]
    expected = [(n, " ".join(article)) for n, article in enumerate(articles)]
    other_host_html = f"<div><p>{make_text(12, 'top')}</p></div><div><p>{make_text(40, 'lone')}</p></div>"
    rows += [(40, "http://b.example/", other_host_html)] * 2 + [
        (41, None, None),
        (None, "c.example", ""),
    ]
    expected += [(40, f"{make_text(12, 'top')} {make_text(40, 'lone')}")] * 2 + [
        (41, ""),
        (None, ""),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS shard", "3 AS text"
    )
    extracted_df = extract_main_text(
        pages_df, BoilerplateConfig(pages_per_shard=pages_per_shard)
    )
    assert_same_rows(extracted_df.select("page_id", "text").collect(), expected)


@pytest.mark.parametrize("pages_per_shard", [2000, 500, 50])
def test_removes_low_frequency_boilerplate_on_large_host(spark, pages_per_shard):
    rows, expected = [], []
    for n in range(1500):
        article = make_text(40, n)
        notice = make_text(12, "ten" if n < 10 else "nine" if n < 19 else -n)
        rows.append(
            (
                n,
                f"http://a.example/{n}",
                f"<div><p>{notice}</div><div><p>{article}</div>",
            )
        )
        expected.append((n, article if n < 10 else f"{notice} {article}"))
    extracted_df = extract_main_text(
        table(spark, PAGES_SCHEMA, rows),
        BoilerplateConfig(pages_per_shard=pages_per_shard),
    )
    assert_same_rows(extracted_df.select("page_id", "text").collect(), expected)


def test_cross_shard_counting_shuffles_less_than_one_hash_per_substring(spark):
    rows = [
        (n, f"http://a.example/{n}", f"<p>{make_text(2000, n)}") for n in range(100)
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows)

    def get_shuffle_bytes(pages_per_shard):
        config = BoilerplateConfig(min_pages=5, pages_per_shard=pages_per_shard)
        return measure_shuffle_bytes(
            spark, lambda: extract_main_text(pages_df, config).collect()
        )

    assert get_shuffle_bytes(25) - get_shuffle_bytes(100) < 3 * 100 * 2000


def test_drops_unmarked_comments_and_teasers_but_keeps_split_article():
    first_part = make_text(60, 1)
    second_part = make_text(20, 2)
    unrelated_text = make_text(15, 3)
    html = (
        f"<div class=a><p>{unrelated_text}</div><div class=b><h1>title</h1><p>lead</div>"
        f"<div class=c><p>{first_part}<div class=d><p>caption</div></div><div class=e><p>{unrelated_text}</div>"
        f"<div class=c><p>{second_part}</div><div class=f><div class=g><p>{unrelated_text}</div></div>"
    )
    assert (
        extract_single_page_text(html)
        == f"title lead {first_part} caption {second_part}"
    )


def test_flat_page_keeps_repeated_blocks_between_unique_blocks():
    blocks = parse_blocks("<div><p>menu<p>own<p>quoted<p>own too<p>legal</div>")
    assert select_article_blocks(blocks, [True, False, True, False, True]) == [1, 2, 3]


def test_extracts_article_elements_from_sample_pages(spark, medium_export):
    expected = []
    for page in read_rows(medium_export, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        [row[:4] for row in main_text(spark, medium_export).collect()], expected
    )
