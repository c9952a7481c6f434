import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlattice.llm.html_text import extract_text, render
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<h1>T</h1><p>a<p>b<div>c</div><div>d</div>", "T\n\na\n\nb\n\nc\nd"),
        ("a <b> b </b>\n c<i>d</i>", "a b cd"),
        ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
        ("<p><b>open<br><p>next", "open\n\nnext"),
        ("<b><p>one</b> two</p>three", "one two\n\nthree"),
        ("<h2>a</h3>b</p>c", "a\n\nb\n\nc"),
        ("<pre>\n a\n\n  <b>b</b>\n</pre>c", " a\n\n  b\n\nc"),
        ("<blockquote><p>a<p>b</blockquote>", "  a\n\n  b"),
        ("<dl><dt>term<dd>meaning<dt>other</dl>", "term\n  meaning\nother"),
        (
            "<span style='display:block'>a</span><div style='display: inline'>b</div>c",
            "a\nbc",
        ),
        (
            "&lt;&amp;amp; &#x41;&#00000000066;&nbsp;&copy 1 < 2 &x;",
            "<&amp; AB\xa0© 1 < 2 &x;",
        ),
        ("<a title='>' href=\"<\">link</a><p class=", "link"),
    ],
)
def test_block_elements_and_whitespace(markup, text):
    assert render(markup) == text


@pytest.mark.parametrize(
    "markup",
    [
        "<!DOCTYPE html><head><title>no</title><meta charset=utf-8><p>yes",
        "<script>if (a<b) x='</p>no'</SCRIPT >yes<style>p{}</style><!-- <p>no -->",
        "<p hidden>no<p>yes",
        "<ul><li style='color:red; DISPLAY : None'>no</ul>yes",
        "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no</div>",
        "<details><summary>yes</summary>no</details><dialog>no</dialog>",
        "<template><p>no</template><noscript>no</noscript><dialog open>yes</dialog>",
        "<svg><title>no</title><defs/></svg><input hidden>yes<!-- no",
        "<span aria-hidden=true title=hidden>yes</span></body></html>",
    ],
)
def test_only_visible_text_is_emitted(markup):
    assert render(markup) == "yes"


def test_lists_have_markers_and_indentation():
    markup = "<ul><li>a<ol start=9><li>b<br>c<li>d<li value=20>e<li>f</ol><li>g</ul>"
    assert render(markup) == "- a\n  9. b\n     c\n  10. d\n  20. e\n  21. f\n- g"
    assert render("<ol reversed><li>a<li>b</ol>") == "2. a\n1. b"


def test_table_cells_are_aligned():
    markup = """<table><caption>Stock</caption>stray<th>Item<th>Count<th>Note
        <tr><td rowspan=2>茶葉茶<td>7<td>first<br>second<tr><td>1234567<td>x
        <tr hidden><td>no<tbody><tr><td colspan=2>both<td>y</table>after"""
    assert render(markup).split("\n") == [
        "Stock",
        "stray",
        "Item   | Count   | Note",
        "茶葉茶 | 7       | first",
        "                 | second",
        "       | 1234567 | x",
        "both             | y",
        "",
        "after",
    ]


def test_renders_nested_tables():
    markup = "<table><td><table><td>a<td>b<tr><td>cc<td>d</table><td>e</table>"
    assert render(markup) == "a  | b | e\ncc | d"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<tr><td>"]
)
def test_preserves_text_in_long_and_deeply_nested_pages(opening):
    assert render("<table>" + f"{opening}word " * 3000).count("word") == 3000


_TAGS = "p b li ul ol table tr td caption pre h1 a dd br option".split()
_HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for tag in [*_TAGS, "td colspan=2 rowspan=2"]
    for slash in ("", "/")
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*_HTML_FRAGMENTS, *["word "] * 8]), max_size=40))
def test_preserves_text_in_malformed_html(fragments):
    assert render("".join(fragments)).count("word") == fragments.count("word ")


def test_extract_text_handles_edge_cases(frame):
    schema = "page_id INT, html STRING, text INT"
    pages = [
        (1, None, 0),
        (2, "", 0),
        *[(None, "<p>a", 0)] * 2,
        (3, "&#" + "9" * 5000, 0),
    ]
    assert collect_sorted_rows(
        extract_text(frame(schema, pages)), "page_id", "text"
    ) == [
        (1, ""),
        (2, ""),
        (3, "�"),
        (None, "a"),
        (None, "a"),
    ]
    assert extract_text(frame(schema, [])).collect() == []
