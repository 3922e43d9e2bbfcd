"""Layout of rendered pages. All pages are made up for the test."""

import pytest

from emporia.llm.page_text import extract_text, page_text

CASES = {
    "<p>One<p>Two <b>bold</b>,\n text": "One\n\nTwo bold, text",
    "<div>a</div><div>b<br>c</div>d": "a\nb\nc\nd",
    "<head><title>t</title><style>p{}</style></head><body>seen<script>if (a<b) '</p>'</script><span hidden>no</span><i style='display: none'>no</i>": "seen",
    "<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>": "- a\n- b\n\n  3. c\n  4. d",
    "<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>日本<td>22</table>after": "Name       N\nlong name  1\n日本       22\n\nafter",
    "<pre>  keep\n    this</pre>": "  keep\n    this",
    "a &amp; b &lt;c&gt; &eacute;": "a & b <c> é",
    "1 < 2 <!-- no --> and <img alt='picture'> end": "1 < 2 and picture end",
    "</p></div>text</table>": "text",
    "<!DOCTYPE html><blockquote>q</blockquote>": "  q",
    "<a href='x>y'>link</a><input value=1>": "link",
    """<p class="x"">one</p><p class="x"">two</p>""": "one\n\ntwo",
    "<b title=Joe's>his</b> and <b title=Ann's>hers</b>": "his and hers",
    """<b title = "1 > 0" lang='>'>all</b><i title=>of</i> <a href="x>it""": "allof it",
    "<html><head><title>t</title><h1>Hello</h1><p>text": "Hello\n\ntext",
    "<head> <meta name=a><style>p{}</style>\n<noscript><img alt=no></noscript>bare <i>text</i></head>": "bare text",
    "so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn> <mn>2</mn></mfrac><annotation>no</annotation></math>, <i aria-hidden=true>seen</i>": "so x=1/2, seen",
    "<p>a <svg><title/><desc>no</desc><path style='display:none'/><text>one</text><text>two</text></svg> b": "a one two b",
    "<span class=katex><span class=katex-mathml><math><mi>y</mi></math></span><span class=katex-html aria-hidden=true>y</span></span>": "y",
    "<desc>seen</desc> <math><mfrac linethickness=0><mi>n</mi><mi>k</mi></mfrac></math>": "seen n k",
    "<table><tr>stray<td>1<td>2</table>": "stray\n1  2",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert page_text(html) == CASES[html]


def test_odd_rows(spark):
    pages = [(1, None, "x"), (2, "", "x"), (3, "<div>" * 5000 + "deep", "x"), (4, "word " * 100_000, "x"), (4, "<p>a", "x"), (4, "<p>a", "x"), (5, "<table>" * 300 + "x", "x"), (6, "<b " * 3000, "x")]
    got = sorted((r.page_id, len(r.text)) for r in extract_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect())
    assert got == [(1, 0), (2, 0), (3, 4), (4, 1), (4, 1), (4, 499_999), (5, 1), (6, 0)]
