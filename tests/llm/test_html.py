"""Layout of extracted page texts. All pages here are made up."""

import pytest

from tidemark.llm.html_text import extract_text, visible_text

PAGES = {
    "<p>One<p>two  \n three<br>four": "One\n\ntwo three\nfour",
    "<title>no</title><style>p{}</style><script>var a='<p>no</p>'</script>seen": "seen",
    "<div>a</div><div>b <b>c</b>d</div>e": "a\nb cd\ne",
    "<ul><li>a<li>b<ol><li>c<li>d</ol></ul>after": "- a\n- b\n\n  1. c\n  2. d\n\nafter",
    "<table><tr><th>name<th>n<tr><td>x<td>12<tr><td>longer<td>3</table>": "name    n\nx       12\nlonger  3",
    "<p hidden>a</p><p style='Display: none'>b</p><span style='visibility:hidden'>c</span>d": "d",
    "<pre>  a\n   b</pre>": "  a\n   b",
    "a &amp; b &lt;c&gt; &eacute;&#x41;": "a & b <c> éA",
    "<details><summary>more</summary>secret</details><details open>shown</details>": "more\nshown",
    "<select><option>a</select><textarea>b</textarea>": "a b",
    "in <select><option>a<option selected>b<option>c</select>cm": "in b cm",
    "<select><option disabled>a<optgroup label=g><option>b</optgroup><option>c</select>": "b",
    "<select multiple><optgroup label=g><option>a<option label=B>b</select>": "g\na\nB",
    "<p>x<svg><title>t</title><defs><text>d</text></defs><path/><desc/><text>a <tspan>b</tspan></text><text>c</text></svg>y": "x\na b\nc\ny",
    "<svg><g display=none><text>a</text></g></svg><text>b</text><desc>c</desc>": "bc",
    "a<!-- no --><b>c": "ac",
    "</p></div>stray<td>cell": "stray\ncell",
    "": "",
    "  \n ": "",
    "<dl><dt>t<dd>d<dt>u<dd>e</dl>": "t\nd\nu\ne",
    "<table><tr><td>" + "x" * 80 + "<td>side</table>": "x" * 80 + "\nside",
    "<table><tr><td>a<table><tr><td>in<td>ner</table><td>b</table>": "a        b\n\nin  ner",
    "<p>a<table><tr><td>b</table>c": "a\n\nb\n\nc",
    "<dialog>closed</dialog><noframes>old</noframes><dialog open>shown</dialog>": "shown",
    "<ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>": "漢kan",
    "<ol start=5><li>a<li>b</ol>": "5. a\n6. b",
    "<ol reversed><li>a<li value=9>b<li>c</ol>": "3. a\n9. b\n8. c",
    "<textarea><b>x</b> &amp; y</textarea><b>z</b>": "<b>x</b> & yz",
    "<table><tr><td colspan=2>wide<td>z<tr><td>a<td>b<td>c</table>": "wide  z\na  b  c",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\nd",
    "<table><tr><td>a<td>b<td rowspan=2>c<tr><td>d<tr><td>e<td>f<td>g</table>": "a  b  c\nd\ne  f  g",
}


@pytest.mark.parametrize("html", PAGES)
def test_layout(html):
    assert visible_text(html) == PAGES[html]


def test_deep_and_long_pages_keep_all_text():
    deep = "<div><i>" * 3000 + "bottom" + "</i></div>" * 3000 + "<p>end"
    assert visible_text(deep).split() == ["bottom", "end"]
    assert len(visible_text("<p>word</p>" * 50_000).split()) == 50_000


@pytest.mark.parametrize("depth", [150, 199, 200, 201, 500])
def test_deep_elements_stay_unseen(depth):
    unseen = ("<script>a</script><style>b</style><div hidden><div>c</div>" + "<div>" * 100 + "</div>" * 100 + "d</div>"
              "<details><summary>more</summary><p>e</p>f</details><select><option>g<option selected>h</select>")
    assert visible_text("<b>" * depth + unseen + "end").split() == ["more", "h", "end"]


def test_pages_with_null_and_clashing_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>a", "old"), (2, "<p>a", "old")], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_text(pages).collect()) == [(1, None), (2, "a"), (2, "a")]
    assert extract_text(pages.limit(0)).count() == 0
