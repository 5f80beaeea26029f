"""Test main-text extraction on synthetic HTML pages."""

import html
import re
import time

import pytest

from millwright.llm import page_main_texts
from millwright.llm.extraction import extract_main_text, select_consensus_paths
from millwright.llm.html_blocks import parse_html, extract_text
from millwright.llm.queries import read_table
from tests.llm.corpora import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import NO_BROADCAST_SETTINGS, assert_same_rows, create_session

MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in words("menu", 6))
    + "</ul>"
)
TEMPLATES = {
    "flat": "{menu}<h1>{title}</h1><p>{first}<p>{second}",
    "bare": "<div>{menu}</div><div><h2>{title}</h2><p>{first}<p>{second}</div><div>{noise}</div>",
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>"
    "<p>{first}<aside>{noise}</aside><p>{second}<footer>{noise}</footer></article><section id='comments'>"
    "<article><p>{long}</article></section></main><footer>{noise}</footer>",
    "classes": "<div class='cookie-notice'>{noise}</div><div class='page has-sidebar'><div class='post post-{number}'>"
    "<h2>{title}</h2><div class='text'>{first}</div><div class='adSlot'>{noise}</div><div class='text'>{second}</div>"
    "</div><div class='sidebar'><p>{long}</div></div>",
    "table": "<TABLE><TR><TD>{menu}<TD><FONT size=2><B>{title}</B><BR>{first}<BR><BR>{second}</FONT></TABLE>",
    "form": "<form id='all'><div class='x1'>{menu}</div><main><h1>{title}</h1><p>{first}</p><form><p>{noise}</p>"
    "<input></form><div hidden>{noise}</div><div>{menu}</div><p>{second}</p></main></form>",
    "sections": "<article><h1>{title}</h1><section><p>{first}</section><section><p>{second}</section></article>"
    "<div><p>{noise}</div>",
    "unnamed": "<div class='w'><div class='c1'><h1>Site</h1>{menu}</div><div class='c2'><h2>{title}</h2><p>{first}"
    "<div class='c3'>{noise}</div><p>{second}<p class='c4'>{noise}</p></div><div class='c5'><div><p>{second}</div>"
    "<div><p>{first}</div></div></div>",
    "wrapped": "<div class='header'><h1>Site</h1><p>{noise}</div><div class='layout sidebar-left'><div class='entry'>"
    "<div class='entry-header'><h1>{title}</h1><span>{noise}</span></div><p>{first}<pre><span class='comment'>{second}"
    "</span></pre></div></div>",
}


def text(seed: object, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def create_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_text_by_page_id(spark, rows) -> dict:
    return {
        page.page_id: page.text
        for page in extract_main_text(create_pages_df(spark, rows)).collect()
    }


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_SETTINGS])
@pytest.mark.parametrize("one_host", [False, True])
def test_extracts_article_from_every_template(spark, settings, one_host):
    rows, expected = [], {}
    for name, template in TEMPLATES.items():
        for _ in range(6):
            page_id = len(rows)
            content = {
                "title": text(page_id, 4),
                "first": text(-page_id, 60),
                "second": text(page_id + 0.5, 30),
            }
            boilerplate = {
                "menu": MENU,
                "noise": text(name, 12),
                "long": text(page_id + 0.1, 200),
            }
            body = template.format(number=page_id, **content, **boilerplate)
            page_html = f"<html><head><title>Site</title><script>a='</p>'</script></head><body>{body}</body></html>"
            rows.append(
                (
                    page_id,
                    f"https://{'all' if one_host else name}.example/{page_id}",
                    page_html,
                )
            )
            expected[page_id] = " ".join(content.values())
    assert extract_text_by_page_id(create_session(spark, settings), rows) == expected


def test_host_consensus_overrides_page_level_selection(spark):
    def build_page(seed: int, n_article_words: int, n_noise_words: int) -> str:
        return f"<div class='k'><p>{text(seed, n_article_words)}</div><div class='q'><p>{text(-seed, n_noise_words)}</div>"

    rows = [
        (page_id, f"http://A.example:80/{page_id}", build_page(page_id, 200, 5))
        for page_id in range(1, 6)
    ]
    outlier_html = build_page(6, 8, 300)
    actual = extract_text_by_page_id(
        spark,
        [*rows, (6, "https://a.example/6", outlier_html), (7, None, outlier_html)],
    )
    assert (actual[6], actual[7]) == (text(6, 8), text(-6, 300))


def test_sitewide_boilerplate_is_not_selected_as_main_text(spark):
    notice = f"<div class='q'><p>{text('terms', 200)}</div>"
    rows = [
        (
            page_id,
            "//a.example/",
            f"<div class='k'><p>{text(page_id, 40)}</div>{notice}",
        )
        for page_id in range(12)
    ]
    assert [
        row.path
        for row in select_consensus_paths(create_pages_df(spark, rows))
        .where("wins")
        .collect()
    ] == ["/div.k"]
    assert (
        extract_text_by_page_id(spark, [*rows, (99, "//a.example/", notice)])[99] == ""
    )


@pytest.mark.parametrize(
    ("paths_per_guide", "settings"), [(32, {}), (32, NO_BROADCAST_SETTINGS), (1000, {})]
)
def test_consensus_covers_every_template_of_large_host(
    spark, paths_per_guide, settings
):
    rows = [(-1, "//blogs.example", None), (-2, "//small.example", "<p>apart")]
    expected = {-1: "", -2: "apart"}
    for theme in SYLLABLES:
        for n_article_words, n_noise_words in [(200, 5)] * 4 + [(30, 600)]:
            page_id = len(rows)
            article = f"<div class='k{theme}'><p>{text(page_id, n_article_words)}<div class='n{theme}'>{text(theme, 9)}</div></div>"
            rows.append(
                (
                    page_id,
                    "//blogs.example",
                    f"{article}<div class='q{theme}'><p>{text(-page_id, n_noise_words)}</div>",
                )
            )
            expected[page_id] = text(page_id, n_article_words)
    result_df = extract_main_text(
        create_pages_df(create_session(spark, settings), [*rows, rows[-1]]),
        paths_per_guide=paths_per_guide,
    )
    assert_same_rows(
        result_df.select("page_id", "text"),
        [*expected.items(), (page_id, expected[page_id])],
    )


@pytest.mark.parametrize(
    ("markup", "wanted"),
    [
        ("<p>a<b>b</b>c <i> d</i><br>e</p><p>f", "abc d e f"),
        (
            "<p> A &amp;amp; B&nbsp;&lt;p&gt; &#233;&#xE9; &unknown;</p>",
            "A &amp; B <p> éé &unknown;",
        ),
        ("<article><a name=top><nav><h2>Contents</h2></nav><p>kept</article>", "kept"),
        ("1 < 2\n\t3", "1 < 2 3"),
        (
            "<p title='a > b' data-x=it's>kept<!-- <p>gone --> too</p><style>p {}</style>",
            "kept too",
        ),
        ("<p>one</div></span> two<script>never closed <p>gone", "one two"),
        (
            "<p>see <a href=x>this</a> and <a href=y>that</a></p><p><a href=z>link</a>",
            "see this and that link",
        ),
        (f"<p>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_strips_markup_and_decodes_html_entities(markup, wanted):
    assert extract_text([parse_html(markup)]) == wanted


@pytest.mark.parametrize(
    "piece",
    ["<div>", "</div>", "<a b='", '<a b="c" ', "<!--", "<script ", "<", "<b><p>x"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_text([parse_html(piece * 100_000)])
    assert time.process_time() - start_time < 10


def test_handles_edge_case_pages(spark):
    long_text = text("long", 100_000)
    rows = [
        (1, "http://a.example", None),
        (2, None, ""),
        (3, "not a url", "plain  text"),
        (
            4,
            "http://a.example",
            f"<body><nav>{MENU}</nav><footer>small print</footer></body>",
        ),
        (None, "http://a.example", "<div>" * 5000 + long_text),
        *[(6, "http://b.example", "<div class=one>tie</div><div class=two>TIE</div>")]
        * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows))
    ).cache()
    actual = sorted((page.page_id or 5, page.text) for page in result_df.collect())
    assert actual == [
        (1, ""),
        (2, ""),
        (3, "plain text"),
        (4, ""),
        (5, long_text),
        (6, "tie"),
        (6, "tie"),
    ]
    assert_conflicting_columns_preserved(result_df, "path")
    assert extract_text_by_page_id(spark, []) == {}


def test_sample_page_text_matches_article_element(spark, corpus_data):
    def extract_article_text(page_html: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page.page_id: extract_article_text(page.html)
        for page in read_table(spark, corpus_data, "pages").collect()
    }
    actual = page_main_texts(spark, corpus_data).collect()
    assert {page.page_id: page.text for page in actual} == expected
    assert all(page.n_chars == len(page.text) and page.by_consensus for page in actual)
