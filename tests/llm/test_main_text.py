"""Main text extraction tests using synthetic sites, articles and reader comments."""

import html
import random
import re

import numpy as np
import pytest

from mirrorhouse.llm import queries
from mirrorhouse.llm.main_text import extract_main_text
from mirrorhouse.llm.suffix_array import Substrings, suffix_array
from mirrorhouse.session import create_local_dataframe
from tests.llm.support import (
    collect_sorted,
    random_words,
    read_table,
    add_conflicting_columns,
)
from tests.support import to_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"


def random_sentence(seed, num_words=20):
    return " ".join(random_words(seed, num_words))


def article(seed):
    return [
        random_sentence(f"title {seed}", 4),
        random_sentence(f"first {seed}"),
        random_sentence(f"second {seed}"),
    ]


def build_unmarked_page(page_id, paragraphs):
    """Build a page without semantic markup, so boilerplate is detectable only by repetition across pages."""
    title, *body = paragraphs
    return (
        f"<div><div>Home</div><div>News</div><div>About us</div></div><div>{random_sentence(page_id % 3, 30)}</div>"
        f"<div>Posted on day {page_id} by the staff of this fine paper</div><h2>{title}</h2>"
        f"<div>{''.join(f'<p>{text}' for text in body)}<p>Subscribe today!</p></div><div>{random_sentence('legal', 90)}</div>"
    )


def run_extraction(spark, rows, **options):
    return collect_sorted(
        extract_main_text(
            add_conflicting_columns(create_local_dataframe(spark, rows, PAGES_SCHEMA)),
            **options,
        ),
        "page_id",
    )


def extract_marked_article(page_html):
    blocks = re.split(
        r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page_html)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", text)).split())
                for text in blocks
            ),
        )
    )


@pytest.mark.parametrize("size", [0, 1, 300])
def test_suffix_array_and_repeated_substrings_match_brute_force(size):
    tokens = random.Random(size).choices(range(3), k=size)
    assert suffix_array(np.array(tokens), size)[0].tolist() == sorted(
        range(size), key=lambda start: tokens[start:]
    )
    positions = np.arange(size)
    remaining_tokens = np.minimum(30 - positions % 30, size - positions)
    substrings = Substrings.of(np.array(tokens), positions // 30, remaining_tokens, 5)
    ngrams = {pos: tokens[pos : pos + 5] for pos in positions[remaining_tokens >= 5]}
    page_counts = {
        pos: len({other // 30 for other in ngrams if ngrams[other] == ngram})
        for pos, ngram in ngrams.items()
    }
    assert substrings.cover(substrings.pages).tolist() == [
        max(page_counts.get(pos - n, 1) for n in range(5)) for pos in positions
    ]


def test_extracts_unmarked_articles_regardless_of_host_partitioning(spark):
    articles = [article(seed) for seed in range(30)]
    articles += [articles[0], [*article(31), articles[1][1]]]
    rows = [
        (n, f"https://Paper.example:80/{n}", build_unmarked_page(n, texts))
        for n, texts in enumerate(articles)
    ]
    rows.append((99, "http://other.example/", f"<p>{random_sentence('legal', 90)}"))
    baseline = run_extraction(spark, rows)
    assert [row.text for row in baseline] == [
        *map("\n\n".join, articles),
        random_sentence("legal", 90),
    ]
    assert all(row.repeated_words > 120 for row in baseline[:-1])
    assert run_extraction(spark, rows, part_bytes=2000) == baseline


@pytest.mark.parametrize("part_bytes", [10**9, 20_000], ids=["whole host", "cut host"])
def test_removes_rare_boilerplate_from_large_host(spark, part_bytes):
    notices = {n: random_sentence("notice") for n in range(9)} | {
        n: random_sentence("rare notice") for n in (500, 900)
    }
    template = "<article><h1>{1}</h1><p>{2}</p><div>{0}</div><p>{3}</p></article>"
    rows = [
        (
            n,
            f"http://paper.example/{n}",
            template.format(notices.get(n, ""), *article(n)),
        )
        for n in range(1000)
    ]
    actual = [
        (row.text, row.repeated_words)
        for row in run_extraction(spark, rows, part_bytes=part_bytes)
    ]
    assert actual == [
        ("\n\n".join(article(n)), 20 * (n in notices)) for n in range(1000)
    ]


def test_duplicate_rows_yield_same_text_regardless_of_host_partitioning(
    spark, no_broadcasts
):
    rows = [
        (n, f"http://paper.example/{n}", build_unmarked_page(n, article(n)))
        for n in [*range(30), *[0] * 100]
    ]
    assert run_extraction(spark, rows, part_bytes=4000) == run_extraction(
        spark, rows, part_bytes=10**9
    )


def test_page_level_form_or_layout_wrapper_is_not_boilerplate(spark):
    title, first, second = article(0)
    content = (
        f"<nav>Home</nav><div><h1>{title}</h1><p>{first}<form><p>Search</form><p>{second}</div>"
        f"<div class='sidebar'><h1>More</h1><p>{random_sentence('teaser')}</div>"
        f"<div class='comments'><p>{random_sentence('comment', 200)}</div>"
    )
    wrappers = [
        "<form id='page'>{}</form>",
        "<div class='content-sidebar-wrap'>{}</div>",
        "<form>{}",
        "<aside>{}",
    ]
    rows = [
        (n, f"http://site{n}.example/", wrapper.format(content))
        for n, wrapper in enumerate(wrappers)
    ]
    assert [row.text for row in run_extraction(spark, rows)] == [
        "\n\n".join(article(0))
    ] * 3 + [""]


def test_uses_markup_to_remove_boilerplate_from_single_page(spark):
    page = """<html><head><title>Title</title><style>p {}</style><script>let s = "<p>x</p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><!-- <p>note</p> -->
        <div id="cookie-notice">We use cookies</div><main><article><header><h1>Caf&eacute; &amp; tea</h1>By me</header>
        <p>One  <b>bo</b>ld\n word<br>and <a href="/x">a link</a>.<span class="share">Share</span><p>1 &lt; 2&nbsp;&#33;
        <div class="ad-slot">Buy</div><ul><li>First<li>Second</ul><p hidden>Unseen</p><form>Your name</form>
        <section class="comments"><article><p>A reader writes much more than the author did</p></article></section>
        </article><div>Read next</div></main><aside>Sidebar</aside><footer>Footer"""
    (row,) = run_extraction(spark, [(1, "http://a.example", page)])
    assert row.text.split("\n\n") == [
        "Café & tea",
        "One bold word and a link.",
        "1 < 2 !",
        "First",
        "Second",
    ]


def test_prefers_text_under_title_to_longer_unmarked_comments(spark):
    title, *body = article(0)
    comments = "".join(f"<p>{random_sentence(seed)}" for seed in range(9))
    page = f"<div><h1>The site</h1></div><div><h1>{title}</h1><p>{body[0]}<p>{body[1]}</div><div>{comments}</div>"
    assert run_extraction(spark, [(1, None, page)])[0].text == "\n\n".join(article(0))


def test_handles_edge_case_and_long_pages(spark):
    long_text = random_sentence("long", 400_000)
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "bare  text": "bare text",
        "<![odd]></p></div><p>a < b <p": "a < b",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
    }
    rows = [(None, None, page) for page in cases] + [(1, "no url", "<p>twice")] * 2
    result_df = extract_main_text(
        create_local_dataframe(spark, rows, PAGES_SCHEMA)
    ).select("page_id", "text")
    assert to_multiset(result_df) == to_multiset(
        [(None, text) for text in cases.values()] + [(1, "twice")] * 2
    )
    assert run_extraction(spark, []) == []


def test_extracted_text_matches_corpus_articles(spark, corpus_dir):
    expected = {
        page["page_id"]: extract_marked_article(page["html"])
        for page in read_table(corpus_dir, "pages")
    }
    result_df = queries.page_texts(spark, corpus_dir).select(
        "page_id", "text", "n_chars"
    )
    assert to_multiset(result_df) == to_multiset(
        (key, text, len(text)) for key, text in expected.items()
    )


def test_extracts_most_articles_without_semantic_markup(spark, data_root):
    pages = read_table(data_root / "sf0.1", "pages")
    unmarked_html = [
        re.sub(r"(</?)(nav|article|footer|div)\b[^>]*", r"\1div", page["html"])
        for page in pages
    ]
    rows = run_extraction(
        spark, [(n, page["url"], unmarked_html[n]) for n, page in enumerate(pages)]
    )
    assert (
        np.mean(
            [
                row.text == extract_marked_article(page["html"])
                for row, page in zip(rows, pages, strict=True)
            ]
        )
        > 0.9
    )
