"""Tests for the HTML parser, using synthetic pages, some deliberately malformed."""

import time
from html import escape
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capshare.operators import markup
from capshare.operators.markup import read_page

PLAIN_FRAGMENTS = (
    '<tr class=odd>|<td a="b c" d=e>|</td x=y>|<a href="/p/">|<b class="a pager">|<i id=pager>|'
    '<p class="pag&#101;r">|<h1>|</h1>|<br>|</a>|text|&amp|&lt;'
).split("|")

TABLE = "<table><tr><td>a</table>"
TAGS = "table tbody thead caption col tr td th p li b svg title script".split()
FRAGMENTS = [
    template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>", "<{}/>")
]
FRAGMENTS += "< </ > <! <![ <? -- = ' & &# x".split()


def parse_table_rows(html):
    return read_page(html)[1]


@pytest.mark.parametrize(
    ("html", "rows"),
    [
        ("", []),
        ("<p>Too many requests", []),
        ("<table><tr></tr></table>", [[]]),
        (
            "<TABLE><TR><TH>a</TH> \n<Td> b </tD><td></td></TR></TABLE>",
            [["a", " b ", ""]],
        ),
        ("<table><tr><td>1<td>2<tr><td>3</table>after", [["1", "2"], ["3"]]),
        ("<table><thead><tr><th>a<tbody><td>b</table>", [["a"], ["b"]]),
        (
            "<table><tr><td><a href=#>O&#39;<b>Dell</b></a>,<br>C&nbsp;",
            [["O'Dell,C\xa0"]],
        ),
        ("""<table><tr><td title="a > <td>" id='>' x=it's>b</table>""", [["b"]]),
        (
            "<table><tr><td colspan=3>1 < 2 &amp;lt; &am<i>p;</table>",
            [["1 < 2 &lt; &amp;"]],
        ),
        ("<table><!-- <tr><td>x --><tr><td>a<!-- b -->c</table>", [["ac"]]),
        ("<script>w('<tr><td><!--')</script><table><tr><td>a</table>", [["a"]]),
        ("<table><tr><td>a</table><track><table><tr><td>b</table>", [["a"], ["b"]]),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            [["abc", "d"], ["b"]],
        ),
        ('<table><tr><td>cut<td class="o', [["cut"]]),
        ("<table><tr><td>$1,250</th>,000</td></table>", [["$1,250,000"]]),
        (f"<svg><title/></svg>{TABLE}", [["a"]]),
        (f"<td>ad</td><tr>{TABLE}", [["a"]]),
        (f"<iframe><table><tr><td>ad</table></iframe>{TABLE}", [["a"]]),
        ("<table><tbody><tr><td>a</thead><td>b</table>", [["a", "b"]]),
        ("<table><tr><td><textarea>t<td>&amp;</textarea></table>", [["t<td>&"]]),
        ("<table><tr><td/>a<td>b</div>c</table>", [["a", "bc"]]),
        (f"<table><tr><td>b</td>{TABLE}<td>no", [["b"], ["a"]]),
        (f"<!--><![odd[x]><script></SCRIPT x><!-- -- >{TABLE}--!>{TABLE}", [["a"]]),
        pytest.param(
            f"<table><td>&#{'9' * 5000};&#{'0' * 5000}65;", [["\ufffdA"]], id="digits"
        ),
    ],
)
def test_parses_table_rows(html, rows):
    assert parse_table_rows(html) == rows


@settings(database=None)
@given(st.lists(st.lists(st.text())), st.booleans(), st.booleans())
def test_rendered_rows_round_trip(rows, close_cells, close_rows):
    html = "".join(
        "<tr>"
        + "".join(f"<td><b>{escape(cell)}</b>{'</td> ' * close_cells}" for cell in row)
        + "</tr>\n" * close_rows
        for row in rows
    )
    assert parse_table_rows(f"<table>{html}</table>") == rows


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<div>1 of 2</div>", None),
        (
            '<div class="pager-hint">no</div><p title="pager">no<p data-class=pager>no',
            None,
        ),
        ('<!-- <div class="pager">no</div> --><DIV CLASS=pager> a </DIV>', " a "),
        (
            "<div class='nav\tpager'><div>1</div> of&#32;<b>2</div>3<i class=pager>4</i>",
            "1 of 2",
        ),
        ('<div title="class=pager">no</div><div class="pager"></div>', ""),
        ("<div><span class=pager>1 of 2</b>0</div>no", "1 of 20"),
        ("<ul><li class=pager>1 of 2<li>no</ul>", "1 of 2"),
        ("<p class=pager>1 of 2<table><tr><td>no</table>", "1 of 2"),
        ("<table><tr><td class=pager>1 of 2<td>no</table>", "1 of 2"),
        ("<table><tr><td><b class=pager>1 of 2<tr><td>no</table>", "1 of 2"),
        ("<img class=pager>no", ""),
        ('<div class="pag&#101;r" class="other">1 of 2</div>', "1 of 2"),
    ],
)
def test_extracts_text_by_css_class(html, text):
    assert (
        read_page(html, "pager")[0] == read_page(html, "pager", rows=False)[0] == text
    )


@pytest.mark.parametrize("junk", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b=c "])
def test_repeated_unterminated_markup_is_parsed_in_linear_time(junk):
    assert parse_table_rows("<table><tr><td>a</table>" + junk * 200_000) == [["a"]]


@pytest.mark.parametrize("junk", ["</b>", "<i></b>", "<div></i>", "<title>x</title>"])
def test_unclosed_pager_is_parsed_in_linear_time(junk):
    def measure_parse_time(repeats):
        start = time.process_time()
        assert read_page(
            "<i>" * repeats + "<div class=pager>1" + junk * repeats, "pager"
        )[0]
        return time.process_time() - start

    assert measure_parse_time(40_000) < 30 * measure_parse_time(4_000)


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_does_not_raise(fragments):
    read_page("<table><td class=pager>" + "".join(fragments), "pager")


@settings(database=None, deadline=None, max_examples=1_000)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *PLAIN_FRAGMENTS]), min_size=5), st.booleans()
)
def test_plain_tag_fast_path_matches_library_parser(fragments, include_rows):
    html = "<table>" + "".join(fragments)
    with patch.object(markup._PageParser, "read_plain_tags", lambda _, i: i):
        expected = read_page(html, "pager", include_rows)
    assert read_page(html, "pager", include_rows) == expected


@pytest.mark.parametrize("html", [None, ""])
def test_null_or_empty_html_returns_empty_result(html):
    assert read_page(html, "pager") == (None, [])
