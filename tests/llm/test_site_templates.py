import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.html_outline import Outline
from millrace.llm.site_templates import extract_text
from tests.llm.support import generate_text, table_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

HTML_FRAGMENTS = '< > </ <p> </p> <!-- --> <![ ]]> <! <? &# &amp ; <script> <a <li> <article> <h1> <form> " = x 9'.split()


def run_extract_text(spark, rows):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    return extract_text(pages_df.withColumn("text", pages_df.key)).select(
        "page_id", "text"
    )


def make_non_semantic_page(article):
    """Wrap `article` in boilerplate that has no semantic markup, so it can only be detected by repetition."""
    return f'<div class="a1">Welcome to <b>our site</b></div><div class="b2">{article}</div><p>Call us any time.</p>'


def test_job_extracts_exact_article_text(spark, sample_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in table_rows(sample_dir, "pages")
    ]
    assert_rows_equal(
        jobs.page_texts(spark, sample_dir), [(*row, len(row[2])) for row in expected]
    )


def test_boilerplate_removal_is_scoped_to_host(spark, spread_out):
    articles = {
        n: f"<p>{generate_text(n, 20)} <b>our site</b></p>"
        + "<p>A motto.</p>" * (n < 4)
        for n in range(10)
    }
    rows = [
        (page_id, "http://big.example.org/", make_non_semantic_page(article))
        for page_id, article in articles.items()
    ]
    rows += [
        (10, "http://small.example.org/", make_non_semantic_page("Alone.")),
        (11, None, make_non_semantic_page("Alone.")),
    ]
    full_text = "Welcome to our site Alone. Call us any time."
    expected = [
        (page_id, Outline(article).text()) for page_id, article in articles.items()
    ]
    assert_rows_equal(
        run_extract_text(spark, rows), [*expected, (10, full_text), (11, full_text)]
    )


def test_removes_rotating_ads_and_keeps_equally_frequent_content(spark):
    articles = [
        f"<p>{generate_text(page_id, 20)}</p><ul><li>Point {page_id % 10}</ul>"
        for page_id in range(40)
    ]
    rows = [
        (n, "http://example.org/", f"<div>Offer {n % 10}</div>{article}")
        for n, article in enumerate(articles)
    ]
    assert_rows_equal(
        run_extract_text(spark, rows),
        enumerate(Outline(article).text() for article in articles),
    )


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    rows = [(1, "http://example.org/", "<div>The same story.</div>")] * 20 + [
        (None, "http://example.org/", None)
    ]
    assert_rows_equal(
        run_extract_text(spark, [*rows, (2, "", "")]),
        [(1, "The same story.")] * 20 + [(None, ""), (2, "")],
    )
    assert run_extract_text(spark, []).isEmpty()


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script>plain<!-- no -->ly",
            "plainly",
        ),
        (
            "<p>a&amp;b &#233;&#x41; &lt;i&gt;\n\t wo<i>rd</i><br>next<p>last<hr>end",
            "a&b éA <i> word next last end",
        ),
        (
            "<header><h1>Site</h1></header><nav>Menu</nav><p>The whole story</p><aside>More</aside>",
            "The whole story",
        ),
        (
            "<div>Out</div><article><header><h1>Title</h1></header><p>In</p><footer>By</footer></article>",
            "Title In",
        ),
        (
            "<article><h1>Title</h1>Story<article>A comment that is longer</article></article>",
            "Title Story",
        ),
        (
            '<main>Story<div id="userComments">So very wrong</div><form>Reply</form><p hidden>x</p></main>',
            "Story",
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1>Story<div id="sidebar">Side</div></div></form>',
            "Title Story",
        ),
        (
            "<ul><li><a>One</a><li><a>Two</a></ul><ul><li>First <a>point</a><li>Second</ul>",
            "First point Second",
        ),
        (
            "<article>Teaser</article><div>A story of far more words</div>",
            "Teaser A story of far more words",
        ),
        (
            '<div id="a">Buy now</div><div id="b"><h1>Title</h1><p>Story</p></div><div id="c">Nice!</div>',
            "Title Story",
        ),
        (
            "<section><h1>Title</h1><p>Part one</p></section><section>Part two</section>",
            "Title Part one Part two",
        ),
        pytest.param(
            "<div>" * 20_000 + "deep &#" + "9" * 5000 + ";",
            "deep \ufffd",
            id="deep nesting",
        ),
        pytest.param("<p>word" * 50_000, " ".join(["word"] * 50_000), id="long page"),
    ],
)
def test_extracts_article_from_markup_alone(page, text):
    assert Outline(page).text() == text


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"]), max_size=25))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = Outline("".join(fragments)).text()
    assert text == " ".join(text.split())
