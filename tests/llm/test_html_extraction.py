"""Test HTML text extraction. All pages defined here, including malformed ones, are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from candlewick.llm import queries
from candlewick.llm.html_extraction import (
    TokenWeights,
    find_max_score_region,
    extract_main_text,
    fit_weights,
    main_text,
)
from candlewick.sources.tables import small_table
from tests.llm.corpus import in_any_order, random_text, with_clashing_columns

ARTICLE_TEXT = "one two three four five six seven eight nine ten eleven twelve"


def make_pages_df(spark, rows):
    return with_clashing_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    )


def random_page(rng, container_tag):
    """Return a random page and its main text, which is identifiable only by page structure."""
    blocks = [
        random_text(rng, 6),
        *(random_text(rng, rng.randint(20, 60)) for _ in range(3)),
    ]
    links = "".join(f"<li><a href='/'>{random_text(rng, 2)}</a></li>" for _ in range(6))
    content = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    boilerplate = (
        f"<div><ul>{links}</ul></div><div><span>{random_text(rng, 4)}</span></div>"
    )
    return (
        f"<body>{boilerplate}<{container_tag}>{content}</{container_tag}>{boilerplate}</body>",
        "\n".join(blocks),
    )


@given(st.lists(st.integers(-5, 5)))
def test_max_score_region_matches_brute_force(scores):
    sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
    assert sum(scores[find_max_score_region(scores)]) == max(sums)


def test_selects_first_region_on_tie():
    assert find_max_score_region([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<p>a &amp;lt; b&#233;&nbsp;\n <b>bo</b>ld<br>x < y", "a &lt; bé bold x < y"),
        (
            "<title>t t t</title><script>s='</p>a b c'</script><!-- <p>a b c --><P>ok",
            "ok",
        ),
        ("<p title='a > b'>kept &#" + "9" * 5000 + '; <a href="', "kept �"),
        (
            f"<article><h1>Hi</h1><p>Yo</article><div>{ARTICLE_TEXT} {ARTICLE_TEXT}</div>",
            "Hi\nYo",
        ),
        (
            f"<p>{ARTICLE_TEXT}<div class='top-ad'><p>buy</div><form>x</form><p>{ARTICLE_TEXT}",
            f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
        ),
        (
            f"<p>{ARTICLE_TEXT}</p><div id=readerComments><article>{ARTICLE_TEXT * 3}</article></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<body class=sidebar><div class=has-sidebar>{ARTICLE_TEXT}<aside>a b</aside></div>",
            ARTICLE_TEXT,
        ),
        (
            f"<header>{ARTICLE_TEXT}</header><main><p>short</p></main><p hidden>{ARTICLE_TEXT}",
            "short",
        ),
        (
            "<article><h1><a>Hi</a></h1><p class=notice>no<p>see <a>this</a>",
            "Hi\nsee this",
        ),
        (
            "<form><nav>a b</nav><article><p>in a form</article><button>go</form>",
            "in a form",
        ),
        (
            f"<main><p>{ARTICLE_TEXT}<ul><li><a>more news</a><li><a>even more</a></ul></main>",
            ARTICLE_TEXT,
        ),
    ],
)
def test_extracts_visible_main_text(markup, expected):
    assert main_text(markup, TokenWeights().scores()) == expected


def test_fitted_weights_generalize_to_unlabelled_pages(spark):
    rng = random.Random(1)
    weights = fit_weights(
        make_pages_df(
            spark, [(i, "", random_page(rng, "article")[0]) for i in range(80)]
        )
    )
    scores = weights.scores()
    assert scores["text"] > scores["link"] > 0 > scores["p"] > scores["li"]
    held_out = [random_page(rng, "div") for _ in range(40)]
    pages = make_pages_df(
        spark, [(i, "", markup) for i, (markup, _) in enumerate(held_out)]
    )
    result = extract_main_text(pages, weights).orderBy("page_id").collect()
    assert [row.text for row in result] == [text for _, text in held_out]


def test_training_sample_is_bounded_and_ignores_partitioning_and_duplicates(spark):
    rng = random.Random(2)
    rows = [(i, "", random_page(rng, "article")[0]) for i in range(40)]
    weights = fit_weights(make_pages_df(spark, rows), max_pages=7)
    assert weights.counts["h1"] == (2 * 7, 2 * 7)
    pages_with_duplicates = make_pages_df(
        spark, rows[::-1] + rows[:20] * 30
    ).repartition(5)
    assert fit_weights(pages_with_duplicates, max_pages=7) == weights


def test_handles_edge_cases_and_long_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        ("no tags", "no tags"),
        ("no tags", "no tags"),
    ]
    cases += [
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000, "deep"),
        ("<a " * 50_000, ""),
    ]
    cases += [(f"<p>{ARTICLE_TEXT}" * 20_000, "\n".join([ARTICLE_TEXT] * 20_000))]
    result = extract_main_text(
        make_pages_df(spark, [(None, None, markup) for markup, _ in cases])
    )
    assert in_any_order(result.collect()) == in_any_order(
        (None, None, text) for _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, markup in sorted(
        queries.load(spark, sample_dir, "pages").collect()
    ):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == expected
