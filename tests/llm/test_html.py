"""Tests for HTML text extraction. All pages defined here, including malformed ones, are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import by_key, physical_plan, read_rows, sorted_tuples
from tests.llm.corpus import with_conflicting_columns
from tests.rows import df_from_tuples
from tillstream.llm import queries
from tillstream.llm.html_text import extract_text, render_page

LAYOUT_CASES = {
    "<h1>Top</h1><p>one  \n two<p>three<div>4</div>5": "Top\n\none two\n\nthree\n\n4\n5",
    "un<b>brok</b>en <i> and</i> spaced": "unbroken and spaced",
    "<p><b>a<br><p>b<br>c<br><br>d</p>": "a\n\nb\nc\n\nd",
    "<p>x</p><pre>\n  a\n\n   b </pre>y": "x\n\n  a\n\n   b \n\ny",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>": (
        "- a\n- b\n  9. c\n     d\n  10. e\n- f"
    ),
    "<ol reversed><li>a<li hidden>b<li>c<li value=7>d</ol>": "3. a\n2. c\n7. d",
    "<table><caption>Stock<tr><th>Item<th>Qty<tr><td>Pineapple<td>3</table>": (
        "Stock\nItem      | Qty\nPineapple | 3"
    ),
    "<table><td colspan=2>wide cell<td>c<tr><td rowspan=2>a<td>b<td>d<tr><td>e<td>f</table>": (
        "wide cell | c\na | b     | d\n  | e     | f"
    ),
    "<table><td>日本<td>x<br>y<tr><td>abc<td>z</table>": "日本 | x\n     | y\nabc  | z",
    "<table><tr><td>a<td><table><td>b<td>c</table></table>": "a | b | c",
    "<table>stray<tr><td>cell</td>too</table>": "straytoo\n\ncell",
    "<dl><dt>term<dd>meaning</dl>": "term\nmeaning",
    "<b>a<p>b</b>c</p>d</span></div>": "a\n\nbc\n\nd",
    "1 < 2 &amp;&lt; &copy &#x41;&nbsp;&unknown;": "1 < 2 &< © A\xa0&unknown;",
    '<A HREF="x>y" title=it\'s>link</A>, cut <a href="': "link, cut",
}
HIDDEN_HTML_CASES = [
    '<script>var t="</p><b>no";</script>',
    "<style>p{}</style><title>no</title><!-- <p>no --><?no?><![CDATA[no]]>",
    "<template><p>no</template><noscript>no</noscript><iframe>no</iframe>",
    "<span hidden>no<b>no</b></span>",
    '<span style="color:red; DISPLAY : none">no</span>',
    '<span style="visibility:hidden">no</span>',
    "<dialog>no</dialog><svg><title>no</title><path/></svg>",
]
STYLED_HTML = '<body class=home><div id=top>a <p class="ad Big">b <i>c</i></p><i class=md:ad>d</i></div>'
STYLESHEET_CASES = {
    ".ad{display:none}": "ad",
    "P.ad.Big, #none { color: red; DISPLAY: None }": "ad",
    ".big, .ad.small, b, body, .{display:none}": "abcd",
    "#top i{display:none}": "ab",
    "html > .home > div>i{display:none}": "abc",
    r".md\:ad{display:none}": "abc",
    "*{visibility:hidden} p i{visibility:visible}": "c",
    "#top p{display:block} .ad{display:none}": "abcd",
    ".ad{display:block} .Big{display:none}": "ad",
    "p{display:none !important} #top p{display:block}": "ad",
    '@import "x"; /* i{display:none} */ p{content:"}"; display:none': "ad",
    "@media print{i{display:none} p{display:block!important}} @media screen{p{display:none}}": "ad",
    "p{display:none} @media (min-width:40em){p{display:block} i{display:none}}": "abcd",
    "p:not(.x, .ad), i[lang], b + i, p::after{display:none}": "abcd",
    "i{display:none} p:hover i{display:inline} i:after{display:block}": "abc",
}
TAGS = "p div b a li ul ol dd table tbody tr td th caption col pre br h1 button select option body"
RARE_TAGS = (
    f"{TAGS} title script svg template details summary textarea thead colgroup !--"
)
TAG_ENDINGS = [
    ">",
    ">",
    "/>",
    " hidden>",
    " colspan=99 rowspan=-1>",
    " colspan=0 rowspan=9>",
    ' a="',
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_preserves_block_list_and_table_layout(html):
    assert render_page(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_HTML_CASES)
def test_excludes_hidden_content(html):
    assert render_page(f"before {html} after")[1] == "before after"


@pytest.mark.parametrize("sheet", STYLESHEET_CASES)
def test_stylesheets_exclude_only_unambiguously_hidden_content(sheet):
    for html in (
        f"<style>{sheet}</style>{STYLED_HTML}",
        f"{STYLED_HTML}<style>{sheet}",
    ):
        assert "".join(render_page(html)[1].split()) == STYLESHEET_CASES[sheet]


def test_stylesheets_control_layout_and_inline_styles_take_precedence():
    html = (
        "<style>b{display:block} div{display:inline} u{white-space:pre} i{display:none}</style>"
        "<style media=print>b{display:none}</style><template><style>u{display:none}</style>"
        '</template>a<b>b</b><div>c</div><u>d  e</u><i>no</i><i style="display:inline">f</i>'
    )
    assert render_page(html)[1] == "a\nb\ncd  ef"


@pytest.mark.parametrize(
    "style", ["display:block", "display:inline", "white-space:pre"]
)
def test_uncertain_selector_match_does_not_change_layout(style):
    sheet = f"<style>i{{display:block}} [lang]{{{style}}}</style>"
    assert (
        render_page(f"{sheet}<p>un<b>brok</b>en  a<i>b</i><p>c")[1]
        == "unbroken a\nb\n\nc"
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"{}{};,>+*.#:()[]\\\"' p", "@media", "/*", "{display:block}"])
    )
)
def test_malformed_css_does_not_raise_or_lose_text(css_tokens):
    assert (
        "".join(
            render_page(f"<style>{''.join(css_tokens)}</style>{STYLED_HTML}")[1].split()
        )
        == "abcd"
    )


def test_hidden_content_is_scoped_by_dom_tree():
    html = (
        "<p hidden>no<p>one<ul><li hidden>no<li>two</ul>"
        '<div style="visibility:hidden">no<b style="visibility:visible">three</b></div>'
        "<details><summary>four</summary>no</details><details open>five</details>"
    )
    assert render_page(html)[1] == "one\n\n- two\n\nthree\nfour\nfive"


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.tuples(st.sampled_from(["", "", "/"]), st.sampled_from(TAGS.split())))
)
def test_arbitrary_visible_tags_render_each_word_once(tags):
    html = "".join(f"<{slash}{tag}>w{i};" for i, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+);", render_page(html)[1]))) == list(
        range(len(tags))
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(
            *map(st.sampled_from, (["<", "</", "x<"], RARE_TAGS.split(), TAG_ENDINGS))
        )
    )
)
def test_arbitrary_markup_does_not_raise(tags):
    title, text = render_page("".join(map("".join, tags)))
    assert isinstance(title, str | None) and isinstance(text, str)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<table><b>"]
)
def test_deep_nesting_preserves_text(opening):
    assert render_page(f"{opening}x" * 3000)[1].count("x") == 3000


def test_handles_edge_case_rows(spark):
    long_html = "<p>word" * 100_000
    titled_html = "<title> A &amp;\nB </title>c"
    rows = [
        (1, None),
        (2, ""),
        (None, titled_html),
        (3, f"&#{'9' * 5000};"),
        (4, long_html),
        (4, long_html),
    ]
    pages_df = with_conflicting_columns(
        df_from_tuples(spark, rows, page_id="bigint", html="string"), "text"
    )
    extracted_df = extract_text(pages_df)
    assert sorted_tuples(extracted_df.select("page_id", "title", "text", "key")) == [
        *[
            (None, "A & B", "c", "extra"),
            (1, None, "", "extra"),
            (2, None, "", "extra"),
        ],
        (3, None, "\N{REPLACEMENT CHARACTER}", "extra"),
        *[(4, None, "\n\n".join(["word"] * 100_000), "extra")] * 2,
    ]
    assert extract_text(pages_df.limit(0)).count() == 0


def test_query_preserves_visible_text_without_shuffle(spark, export_dir):
    extracted_df = queries.page_texts(spark, export_dir)
    text_by_page_id = by_key(extracted_df, "page_id", "text")
    for page in read_rows(export_dir, "pages"):
        visible_text = re.sub(
            r"(?s)<head>.*?</head>|<!--.*?-->|<[^>]*>", "", page["html"]
        )
        actual = text_by_page_id[page["page_id"]]
        expected = unescape(visible_text)
        assert re.sub(r"[\s-]", "", actual) == re.sub(r"[\s-]", "", expected)
    assert "Exchange" not in physical_plan(extracted_df)
