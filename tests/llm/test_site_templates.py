"""Main-text extraction tests. All pages are synthetic, and some are deliberately malformed."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from civicroster.llm.page_outline import outline
from civicroster.llm.site_templates import extract_main_text
from civicroster.operators.frames import create_report_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import generate_prose, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        create_report_df(spark, rows, "page_id long, url string, html string")
    )


def extract_content_by_markup(html: str) -> str:
    page = outline(html)
    return " ".join(page["blocks"][block_index] for block_index in page["content"])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>t</title><p>a &amp;amp; <b>b</b>c<br>d\n e&#33;<p>f",
            "a &amp; bc d e! f",
        ),
        ('<script>var t="</p>";</script><style>p{}</style><!-- x -->a<img>b', "ab"),
        (
            "<header>h</header><article><header><h1>T</h1></header><p>a</article>z",
            "T a",
        ),
        (
            '<main><p>a<div class="ad-slot">x</div><form>y</form><aside>z</aside>b</main>',
            "a b",
        ),
        ('<article>a</article><div id="userComments"><article>x</article></div>', "a"),
        (
            '<form><div class="has-sidebar"><h1>T</h1><p>a<p hidden>x</div></form>',
            "T a",
        ),
        ('<ul><li><a href="/">Home</a><li>read <a href="/">this</a></ul>', "read this"),
        (
            '<pre><span class="comment"># kept</span></pre><table><td>a<td>b</table>',
            "# kept a b",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_extracts_content_using_markup_only(html, text):
    assert extract_content_by_markup(html) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <svg> </svg> <nav> <a> </div> <![ <! &# < x".split()
        )
    )
)
def test_parses_malformed_html(parts):
    assert (
        extract_content_by_markup("".join(parts))
        == extract_content_by_markup("".join(parts)).strip()
    )


def test_removes_per_host_boilerplate_without_markup_hints(spark):
    def generate_article(seed: int) -> str:
        return " ".join(generate_prose(seed, 30).split())

    def wrap_in_boilerplate(text: str) -> str:
        return f"<div><div>Welcome</div><div>Our offers</div></div><div>{text}</div><p>Imprint</p>"

    donation_banner = "Please support our work with a small donation."
    cases = [
        (
            f"http://a.example/{i}",
            wrap_in_boilerplate(generate_article(i)),
            generate_article(i),
        )
        for i in [0] * 6 + [1, 2]
    ]
    for i in range(10):
        quote = generate_article(99) if i < 4 else generate_article(50 + i)
        html = f"<article><h2>News</h2><p>{generate_article(i)}<p>{quote}<p>{donation_banner}</article>"
        cases.append(
            (f"http://b.example/{i}", html, f"News {generate_article(i)} {quote}")
        )
    for i, url in enumerate(["http://c.example/", None, None, None, "no host"]):
        cases.append(
            (
                url,
                wrap_in_boilerplate(generate_article(i)),
                f"Welcome Our offers {generate_article(i)} Imprint",
            )
        )
    for i in range(100):
        cases.append(
            (
                f"http://e.example/{i}",
                f"<p>Advert {i % 25}<p>{generate_article(i)}",
                generate_article(i),
            )
        )
    cases += [("http://d.example/", html, "") for html in (None, "")]
    cases.append(
        ("http://d.example/", "<p>word " * 20_000, " ".join(["word"] * 20_000))
    )

    page_ids = [None, 1, 1, *range(3, len(cases))]
    rows = [(page_id, *case) for page_id, case in zip(page_ids, cases, strict=True)]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows])).select(
        "page_id", "url", "text"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_removes_rotating_ads_despite_low_per_host_frequency(spark):
    rows = [
        (i, f"http://a.example/{i}", f"<p>Advert {i % 250}<p>Story {i}")
        for i in range(1000)
    ]
    quote = "A sentence that a few of the site's articles quote."
    quote_page_ids = range(1000, 1004)
    rows += [
        (i, f"http://a.example/{i}", f"<article><p>{quote}<p>{i}</article>")
        for i in quote_page_ids
    ]
    result_df = extract_main_text(pages(spark, rows)).select(
        "page_id", "text", "n_template_blocks"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [(i, f"Story {i}", 1) for i in range(1000)]
        + [(i, f"{quote} {i}", 0) for i in quote_page_ids]
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()
