"""Tests for main-text extraction on synthetic pages, and for the suffix array against a naive sort."""

import html
import random
import re

import numpy as np
import pytest

from meterlake.llm import jobs
from meterlake.llm.extraction.blocks import Role, extract_blocks
from meterlake.llm.extraction.main_text import extract_main_text
from meterlake.llm.extraction.suffix_array import (
    find_repeated_substrings,
    build_suffix_array,
)
from meterlake.llm.support.ragged import RaggedArray
from tests.comparison import assert_same_rows
from tests.llm.builders import documents, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"


def extract_texts_by_id(spark, rows, **options):
    result_df = extract_main_text(documents(spark, rows, PAGE_SCHEMA), **options)
    return {row.page_id: row.text for row in result_df.collect()}


def make_plain_page(*blocks):
    """Build a page of plain ``div`` blocks with no semantic markup."""
    return "".join(f"<div>{block}</div>" for block in blocks)


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_and_repeated_substrings_match_brute_force(seed):
    rng = random.Random(seed)
    pages = [
        rng.choices(range(1 + seed % 4), k=rng.randrange(30)) for _ in range(seed % 6)
    ]
    corpus = [token for page in pages for token in page]
    tokens = RaggedArray.of_lengths(
        np.array(corpus, np.uint64), np.array([len(page) for page in pages])
    )
    assert build_suffix_array(tokens.values).tolist() == sorted(
        range(len(corpus)), key=lambda start: corpus[start:]
    )
    trigram_sets = [
        {tuple(page[start : start + 3]) for start in range(len(page) - 2)}
        for page in pages
    ]
    expected = [
        trigram
        for trigram in set().union(*trigram_sets)
        if sum(trigram in page for page in trigram_sets) >= 2
    ]
    assert sorted(
        tuple(corpus[start : start + 3])
        for start in find_repeated_substrings(tokens, 3, 2)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;amp; b&nbsp;&#233;\n\t c</p><p> </p>d<br>e",
            ["a &amp; b é c", "d", "e"],
        ),
        (
            "<p>in<b>line</b> <a href=x>link</a> and more<p>unclosed",
            ["inline link and more", "unclosed"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c</p> -->text',
            ["text"],
        ),
        (
            "<header>h</header><nav>n</nav><aside>a</aside><form>f</form>x<footer>f</footer>",
            ["x"],
        ),
        (
            '<div class="top ad-slot">a</div><div id="cookieNotice">c</div><p hidden>h</p><p>x',
            ["x"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar"><p class="reading">x</div>',
            ["x"],
        ),
        (
            "<p>teaser</p><article><header><h1>T</h1>by me</header>x<article>reply</article></article>",
            ["T", "x"],
        ),
        ("<article>a much longer teaser</article><article><h1>T</h1></article>", ["T"]),
        (
            '<form><p>out</p><main>x<section id="comments"><article>c</article></section></main></form>',
            ["x"],
        ),
        ("<ul><li><a href=a>Home</a><li><a href=b>News</a></ul><p>x", ["x"]),
        (
            '<ul><li class="ad">a<li>x</ul><p>y <span class="ad">a</span> z',
            ["x", "y z"],
        ),
        ("</div></p>x<![odd[ y ]]><p>&#" + "9" * 5000 + ";", ["x", "�"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(13),
)
def test_extract_blocks_separates_content_from_boilerplate_markup(page, expected):
    assert [
        block.text for block in extract_blocks(page) if block.role != Role.FURNITURE
    ] == expected


@pytest.mark.parametrize("part_bytes", [2**22, 1])
def test_removes_boilerplate_by_frequency_regardless_of_host_partitioning(
    spark, part_bytes
):
    """Ads on exactly 10% of the host's pages are removed; a quotation on one page fewer is kept."""
    ads = [generate_text(seed, 12) for seed in range(10)]
    quotation = generate_text(11, 30)
    articles = {
        n: [
            generate_text(100 + n, 5),
            generate_text(1000 + n, 60),
            *[quotation] * (n < 39),
        ]
        for n in range(400)
    }
    rows = [
        (
            n,
            f"https://Big.example/{n}",
            make_plain_page(
                "Home", ads[n % 10], *blocks, f"Page {n} {generate_text(12, 20)}"
            ),
        )
        for n, blocks in articles.items()
    ]
    rows.append((400, "https://other.example/", make_plain_page("Home", ads[0])))
    expected = {n: "\n".join(blocks) for n, blocks in articles.items()} | {
        400: f"Home\n{ads[0]}"
    }
    assert extract_texts_by_id(spark, rows, part_bytes=part_bytes) == expected


def test_removes_template_text_inside_article_tag_but_keeps_infrequent_repeats(spark):
    boilerplate = generate_text(1, 15)
    quotation = generate_text(2, 30)
    articles = {
        n: [generate_text(10 + n // 2, 50), *[quotation] * (n % 3 == 0)]
        for n in range(12)
    }
    rows = [
        (
            n,
            "//a.example",
            f"<article>{make_plain_page(*blocks, boilerplate)}</article>",
        )
        for n, blocks in articles.items()
    ]
    assert extract_texts_by_id(spark, rows) == {
        n: "\n".join(blocks) for n, blocks in articles.items()
    }


def test_removes_unique_text_outside_article_container_without_semantic_markup(spark):
    def make_page(n):
        title, first, item, second = article = [
            generate_text(10 * n + part, size)
            for part, size in enumerate([4, 60, 5, 20])
        ]
        comments = "".join(
            f'<div class="qq"><p>{generate_text(1000 * n + seed + 999, 70)}</div>'
            for seed in range(3)
        )
        body = f'<div class="xa"><p>{first}<ul><li>{item}</ul></div><div class="xa"><p>{second}</div>'
        sidebars = f'<div class="xb"><p>{generate_text(-1, 500)}</div><div class="xc"><p>{generate_text(10 * n + 5, 15)}</div>'
        return (
            f'{sidebars}<div><h1>{title}</h1>{body}<div class="xd">{comments}</div></div>',
            "\n".join(article),
        )

    rows = [(n, "http://a.example/", make_page(n)[0]) for n in range(1, 4)]
    assert extract_texts_by_id(spark, rows) == {n: make_page(n)[1] for n in range(1, 4)}


def test_preserves_article_text_on_duplicate_pages(spark):
    article = generate_text(1, 50)
    tagged_rows = [
        (n, "http://a.example/", f"<article>{article}</article>") for n in range(8)
    ]
    plain_rows = [
        (
            n,
            "http://b.example/",
            make_plain_page(generate_text(2, 9), generate_text(max(n, 12), 50)),
        )
        for n in range(10, 20)
    ]
    expected = {n: article for n in range(8)} | {
        n: generate_text(max(n, 12), 50) for n in range(10, 20)
    }
    assert extract_texts_by_id(spark, tagged_rows + plain_rows) == expected


def test_handles_edge_case_rows(spark):
    long_page_blocks = [generate_text(seed, 100) for seed in range(2000)]
    rows = [
        (1, None, None, ""),
        (2, "no host", "", ""),
        (3, "http://only.example", "<script>x</script>", ""),
        (None, None, "<p>x", "x"),
        *[(4, "http://a.example", "<p>twice", "twice")] * 2,
        (
            5,
            "http://a.example",
            make_plain_page(*long_page_blocks),
            "\n".join(long_page_blocks),
        ),
    ]
    result_df = extract_main_text(
        documents(spark, [row[:3] for row in rows], PAGE_SCHEMA)
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )
    assert extract_texts_by_id(spark, []) == {}


def test_job_extracts_each_article_and_parses_html_once(spark, small_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages = jobs.read_corpus_table(spark, small_dir, "pages").collect()
    result_df = jobs.page_texts(spark, small_dir)
    assert_same_rows(
        result_df,
        [
            (
                page.page_id,
                page.url,
                extract_article(page.html),
                len(extract_article(page.html)),
            )
            for page in pages
        ],
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("MapInArrow") == 1
