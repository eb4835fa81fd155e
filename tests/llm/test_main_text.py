"""Test main text extraction across page layouts. All pages are synthetic."""

from itertools import combinations
from random import Random

import pytest

from envspark.definitions import load_query
from envspark.llm.jobs import page_texts
from envspark.llm.main_text import (
    find_max_subarray,
    default_weights,
    fit_weights,
    extract_main_text,
)
from tests.builders import create_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.prose import generate_text

TITLE = generate_text(4, 1)
FIRST = generate_text(40, 2)
SECOND = generate_text(30, 3)
REMARK = generate_text(90, 4)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><div class='ad-slot'>{generate_text(9, 5)}</div><p>{SECOND}</p>"
ARTICLE = f"{TITLE}\n\n{FIRST}\n\n{SECOND}"
LINKS = "<ul>" + "<li><a href='/a'>some link</a></li>" * 6 + "</ul>"

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><p>{REMARK}</p>",
    f"<main>{BODY}<section id=comments><article><p>{REMARK}</article></section></main><p>Imprint",
    f"<p>{REMARK}</p><main><div>{LINKS}</div><div>{BODY}</div>{LINKS}</main>",
    f"<div id=topMenu>{LINKS}</div><div>{BODY}</div><div class=comment-list><p>{REMARK}</div>",
    f"<div><div>{LINKS}</div><div>Sign in</div></div><div>{BODY}</div><div>{LINKS}</div>(c) Us",
    f"<body class=has-sidebar><form><div class=sidebar-layout>{BODY}<aside>Tip</aside></form>",
    f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Home</a></table>",
    f"<div class=cookie-banner><p>{REMARK}</div><article class='post tag-social'>{BODY}<footer>By",
]


@pytest.fixture
def extract(spark):
    def extract_texts(pages: list[str | None], weights=None) -> list[str]:
        pages_df = create_df(
            spark, [(page, "extra") for page in pages], "html string, text string"
        )
        result_df = pages_df.select(
            extract_main_text("html", weights or fit_weights(pages_df))
        )
        return [text for (text,) in result_df.collect()]

    return extract_texts


def test_find_max_subarray_matches_brute_force():
    rng = Random(1)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(15))]
        sums = [sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2)]
        assert sum(scores[find_max_subarray(scores)]) == max([0, *sums])


def test_extracts_article_with_default_fitted_and_pretrained_weights(
    spark, extract, sample_dir
):
    pretrained = fit_weights(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    assert all(
        (weight < 0) == (kind == "tag") for (_, kind, _), weight in pretrained.items()
    )
    for weights in (default_weights(), None, pretrained):
        assert extract(LAYOUTS, weights) == [ARTICLE] * len(LAYOUTS)


def test_supervised_weights_handle_layout_where_defaults_fail(spark, extract):
    def make_page(seed: int) -> tuple[str, int, int]:
        teaser = f"<blockquote>{generate_text(20, seed)}</blockquote>"
        verses = "".join(
            f"<div>{generate_text(3, seed + line)}</div>" for line in range(10)
        )
        return teaser + verses, len(teaser), len(teaser + verses)

    labelled_df = create_df(
        spark,
        [*map(make_page, range(40)), ("<p>x", None, 3)],
        "html string, a int, b int",
    )
    weights = fit_weights(labelled_df, article_span=("a", "b"))
    expected = "\n\n".join(generate_text(3, 99 + line) for line in range(10))
    assert extract([make_page(99)[0]], default_weights()) != [expected]
    assert extract([make_page(99)[0]], weights) == [expected]


def test_handles_html_edge_cases(spark, extract):
    long_text = generate_text(60_000, 6)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><script>never closed": "",
        "no markup, 1 < 2": "no markup, 1 < 2",
        "<P>a &amp;lt; &#233;&eacute;\n\t b<BR>c<b>d</b> <i>e</i></P>": "a &lt; éé b cd e",
        "<title>T</title><script>s='<p>x'</script><!-- <p>y --><p title='a>b'>z<style>p{}": "z",
        "<article><p>one<p hidden>two<p><a href=/x/>three</a></span></article>": "one\n\nthree",
        "<article>one<br> <br/>two<br>three</article>": "one\n\ntwo three",
        "<div>" * 20_000 + "deep down": "deep down",
        f"<p>{long_text}": long_text,
    }
    assert extract(list(cases)) == list(cases.values())
    assert extract([]) == []


def test_job_extracts_article_element_text_from_sample_pages(spark, sample_dir):
    expected = run_sql(sample_dir, load_query("article_element_texts"))
    assert_same_rows(page_texts(spark, sample_dir), expected)
