"""Main text of pages: structure rules, site templates counted by Spark, odd markup."""

from __future__ import annotations

import pytest

from pawhouse.llm.article_text import article_text, extract_articles, host, site_templates
from tests.llm.helpers import words

SCHEMA = "page_id long, url string, html string, extra string, text string"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &lt;text&gt;", "plain <text>"), ("a < b", "a < b"),
    ("<nav>Menu</nav><article><h1>T &amp T</h1><p>one<br>two  <b>th</b>ree<p>four</article><footer>f</footer>", "T & T\none two three\nfour"),
    ("<header>Site</header><article><header><h1>Title</h1></header><p>Text</p><aside>See also</aside></article>", "Title\nText"),
    ("<div class='cookie-notice'>We use cookies</div><div class='layout has-sidebar'><p>Text</p></div>", "Text"),
    ("<article><p>Text</p><section id=comments><article class=comment>Nice</article></section></article>", "Text"),
    ("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table></article>", "one\ntwo\na\nb"),
    ("<p title='a > b'>x</p><script>var t = '</p>';</script><style>p{}</style><!-- no > --><p>y", "x\ny"),
    ("<article><p>cut off in a tag <b cla", "cut off in a tag"), ("<p>cut &am</p>", "cut &am"), ("<p>x</i></div></p>y", "x\ny"),
])
def test_article_of_one_page(html, text):
    assert article_text(html, set()) == text


def _site(n: int) -> list[tuple]:
    """Made-up pages of one host: an unmarked box on all, own text, and a quoted paragraph in each article."""
    box = "<div><div>Call us today</div><div>Open <b>nine</b> to five</div></div>"
    return [(k, f"http://Shop.example/{k}", f"{box}<article><p>{' '.join(words(k, 40))}</p><p>Quoted by all.</p>{box}</article>", "x", "old") for k in range(n)]


def test_templates_of_a_site_are_removed(spark):
    pages = _site(30) + [(k, "http://other.example/", "<div><div>Call us today</div></div>", None, None) for k in range(100, 103)]
    found = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert all(found[k] == " ".join(words(k, 40)) + "\nQuoted by all." for k in range(30))
    assert found[100] == "Call us today"


def test_copies_of_an_article_are_no_template(spark):
    text = words(1, 200)
    copies = [(k, "http://a.example/", f"<div><p>{' '.join(text[:150])}</p></div><div><p>{' '.join(text[150:])} {k}</p></div>", "", "") for k in range(40)]
    found = extract_articles(spark.createDataFrame(copies, SCHEMA)).collect()
    assert len(found) == 40 and all(r.text.startswith(" ".join(text[:150])) for r in found)


def test_odd_rows(spark):
    long = "<p>" + "word " * 200_000 + "</p>"
    rows = [(None, None, None, "", ""), (1, "no host", "<p>a</p>", "", ""), (1, "no host", "<p>a</p>", "", ""), (2, "http://b.example", long, "", "")]
    found = extract_articles(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id or 0, len(r.text)) for r in found.collect()) == [(0, 0), (1, 1), (1, 1), (2, 999_999)]
    none = spark.createDataFrame([], SCHEMA)
    assert extract_articles(none).count() == site_templates(none).count() == 0


def test_host(spark):
    urls = [("https://me:pw@WWW.a.example:80/x?y",), ("http://b.example#top",), ("/local",), (None,)]
    assert [r[0] for r in spark.createDataFrame(urls, "u string").select(host("u")).collect()] == ["www.a.example", "b.example", None, None]
