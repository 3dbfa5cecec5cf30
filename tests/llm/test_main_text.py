"""Tests for main text extraction from synthetic sites, with and without semantic markup."""

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support.comparing import collect_dicts, collect_sorted_tuples
from tests.support.rows import make_df
from tillhouse.llm import jobs, main_text
from tillhouse.llm.__main__ import main
from tillhouse.llm.html_lines import extract_text_lines
from tillhouse.llm.main_text import (
    extract_article_lines,
    longest_common_subsequence,
    extract_main_text,
)

PAGES_SCHEMA = "page_id long, url string, html string"
ITEMS = st.lists(st.integers(0, 4), max_size=25)


def make_non_semantic_page(section: str, paragraphs: list[str]) -> str:
    article = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>Welcome to {section}</div><div>{article}</div><div>{section} says goodbye</div>"


def extract_single_page_lines(page: str) -> list[str]:
    return [
        line.text for line in extract_article_lines(extract_text_lines(page), [])[0]
    ]


def test_page_diffing_removes_section_templates_without_semantic_markup(
    shuffling_spark,
):
    articles, rows = {}, []
    for page_id in range(40):
        section = ("news", "shop")[page_id % 2]
        shared_quote = ["A passage that two stories quote."] * (page_id in (10, 12))
        articles[page_id] = [
            f"Title {page_id}",
            *shared_quote,
            f"The long story of number {page_id}.",
        ]
        url = f"{('http', 'HTTPS')[page_id % 3 == 0]}://Site.example/{section}/{page_id:02d}#top"
        rows.append((page_id, url, make_non_semantic_page(section, articles[page_id])))
    pages_df = make_df(shuffling_spark, rows + rows[:1] * 20, PAGES_SCHEMA).repartition(
        3
    )
    actual = collect_dicts(extract_main_text(corpus.with_conflicting_columns(pages_df)))
    assert len(actual) == 60 and corpus.preserves_conflicting_columns(actual)
    for row in actual:
        assert (row["text"].split("\n"), row["template_lines"]) == (
            articles[row["page_id"]],
            2,
        )


@pytest.mark.parametrize("section", ["news", "news " * 50], ids=["small", "large"])
def test_reference_page_selection_skips_duplicates_and_variants(
    shuffling_spark, section
):
    def make_article(name: object, *extra_lines: str) -> list[str]:
        return [f"Title {name}", f"The long story of number {name}.", *extra_lines]

    hosts = ("exact", "near", "paths")
    articles = {f"{host}/{name}": make_article(name) for host in hosts for name in "ac"}
    for i in range(12):
        articles[f"exact/b?ref={i}"] = make_article("b")
        articles[f"near/b?ref={i}"] = make_article("b", f"You came by link {i}")
        articles[f"paths/b/{i}"] = make_article("b")
        articles[f"queries/show?id={i}"] = make_article(i)
        articles[f"both/show?id={i // 6}&ref={i}"] = make_article(i // 6)
    rows = [
        (0, url, make_non_semantic_page(section, lines))
        for url, lines in articles.items()
    ]
    actual = collect_dicts(
        extract_main_text(make_df(shuffling_spark, rows, PAGES_SCHEMA).repartition(3))
    )
    assert len(actual) == len(rows)
    assert {row["url"]: row["text"].split("\n") for row in actual} == articles


def test_preserves_article_when_host_has_only_near_duplicates(spark):
    article = ["The title", "A long story that every variant of the page tells."]
    rows = [
        (
            page_id,
            f"a.example/?ref={page_id}",
            make_non_semantic_page("news", [*article, f"Visit {page_id}"]),
        )
        for page_id in range(7)
    ]
    actual = collect_dicts(extract_main_text(make_df(spark, rows, PAGES_SCHEMA)))
    assert ["\n".join(article) in row["text"] for row in actual] == [True] * 7


def test_duplicates_other_hosts_and_edge_cases_do_not_remove_text(spark):
    page = "<p>Same<p>words"
    long_page = "<p>" + "<p>".join(map(str, range(20_000)))
    rows = [
        (1, "http://a.example/1", page),
        (2, "http://a.example/1?print", page),
        (3, "http://b.example/1", page + "<p>more"),
        (4, None, page),
        (5, "http://b.example/2", None),
        (6, "::", long_page),
    ]
    actual = collect_sorted_tuples(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)), "page_id", "text"
    )
    texts = [text for _, text in actual]
    assert texts[:5] == [
        "Same\nwords",
        "Same\nwords",
        "Same\nwords\nmore",
        "Same\nwords",
        "",
    ]
    assert texts[5].count("\n") == 19_999
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()


def test_job_extracts_article_lines(spark, sample_dir, tmp_path):
    main(["page-texts", sample_dir, f"{tmp_path}/texts"])
    pages_df = jobs.read_table(spark, sample_dir, "pages").select("page_id", "html")
    for row in collect_dicts(
        spark.read.parquet(f"{tmp_path}/texts").join(pages_df, "page_id")
    ):
        article = row["html"].partition("<article>")[2].partition("</article>")[0]
        assert row["text"] == "\n".join(
            line.text for line in extract_text_lines(article)
        )
        assert row["n_chars"] == len(row["text"]) > 0


def test_page_specific_boilerplate_is_detected_from_markup():
    page = """<body class="sidebar"><form><header>Site</header><div class="has-sidebar">
        <article><header><h1>Headline</h1></header><p>Story <a href=/x>link</a></p>
        <div class="ad-slot">Buy</div><form><label>Email</label></form><p>The end.
        <section id="comments"><article>First!</article></section></article>
        <div>Today's tip</div><aside>More</aside></div></form>"""
    assert extract_single_page_lines(page) == ["Headline", "Story link", "The end."]
    assert extract_single_page_lines(
        "<div><a href=/>Home</a></div><div><p>A long story.</div>"
    ) == ["A long story."]
    assert extract_single_page_lines(
        '<div id="sidebar-wrap">Archive<main>Story</main></div>'
    ) == ["Story"]


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<p>a &amp;lt; <b>b</b>c&#33;\n\t d&nbsp;</p>", ["a &lt; bc! d"]),
        (
            '<script>x="</p>"</script><!-- <p>no --><P title="a>b">1 < 2<br>3',
            ["1 < 2", "3"],
        ),
        (
            "<title>T</title><style>p{}</style><p hidden>no<p>yes<svg/>!<script>open",
            ["yes!"],
        ),
        ("<ul><li>a<li>b</ul></div><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000 + "<a x='", ["deep"]),
    ],
    ids=["references", "comments", "unseen", "implied ends", "hostile"],
)
def test_parses_malformed_html_like_a_browser(page, lines):
    assert [line.text for line in extract_text_lines(page)] == lines


@settings(database=None, deadline=None)
@given(ITEMS, ITEMS, st.sampled_from([6, 10_000]))
def test_alignment_is_a_longest_common_subsequence(left, right, table_cells):
    with patch.object(main_text, "_TABLE_CELLS", table_cells):
        lcs_indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert lcs_indices == sorted(set(lcs_indices)) and all(
        left[i] in right_iter for i in lcs_indices
    )

    lengths = [0] * (len(left) + 1)
    for right_item in right:
        prev_lengths = lengths[:]
        for i, left_item in enumerate(left):
            lengths[i + 1] = (
                prev_lengths[i] + 1
                if left_item == right_item
                else max(lengths[i], prev_lengths[i + 1])
            )
    assert len(lcs_indices) == lengths[-1]
