"""Main text of made-up pages whose article is known."""

from __future__ import annotations

import os

import pytest

from mlworks.llm.page_text import extract_main_text, main_text, page_main_text, unimportant_nodes

PAGES = "page_id long, url string, html string, text string, host string"


@pytest.mark.parametrize("html, text", [
    ("", ""), ("just text", "just text"), ("<p>a<br>b &amp; c&nbsp;&#233;<p> d\n\n e", "a b & c é\nd e"),
    ("<title>t</title><script>if (a<b) '</p>'</script><style>p{}</style><p>x</p>", "x"),
    ("<nav>menu</nav><header>top</header><div class='cookie-notice'>ok?</div><article><header><h1>Title</h1></header>"
     "<p>One <b>bold</b>word.</p><aside>see also</aside><ul><li>i<li>j</ul></article><section id=comments><p>first!</p></section>"
     "<footer>&copy;</footer>", "Title\nOne boldword.\ni\nj"),
    ("<div><p>1 < 2 and 3 > 2</p><form><input value='>'>send</form><!-- <p>no</p> --></div>", "1 < 2 and 3 > 2"),
    ("<article><p>cut &am", "cut &am"), ("<article><p>cut<a href=\"http", "cut"), ("<p>" * 500 + "deep", "deep"),
    ("<article></article><p>outside</p>", "outside"), ("<p title='a>b'>quoted</p>", "quoted"),
    ("<div class=\"ad\">buy<div>now</div></div>text<table><tr><td>c1<td>c2<tr><td>c3</table>", "text\nc1\nc2\nc3"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_site_template_is_removed(spark):
    page = "<div class=top{0}><p>Welcome to the site</p></div><div><p>Story {0} begins.</p><p>It goes on {0}.</p></div><div class=end>all rights</div>"
    rows = [(i, "http://a.example/x", page.format(i), "old", "h") for i in range(30)]
    rows += [(100 + i, f"http://small{i}.example/", page.format(i), None, None) for i in range(3)]
    rows += [(200, None, None, None, None), (201, "", "", None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all(got[i] == f"Story {i} begins.\nIt goes on {i}." for i in range(30))
    assert got[100].startswith("Welcome") and got[200] == got[201] == ""
    assert [r.host for r in unimportant_nodes(pages).collect()] == ["a.example"]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_the_style_tree_decides_inside_and_outside_articles(spark):
    # Made up for the test: template text without a telling name in articles, and teasers marked up as articles.
    story = ("<article><p>Story {0} begins.</p><div class=x><p>Read us daily</p></div><p>It ends {0}.</p>"
             "<p>All our stories are true.</p></article>")
    teasers = ("<article><p>Teaser</p></article><article><p>Another</p></article>"
               "<div><p>The long text number {0} stands outside.</p></div>")
    rows = [(i, "http://a.example/", story.format(i), None, None) for i in range(20)]
    rows += [(100 + i, "http://b.example/", teasers.format(i), None, None) for i in range(20)]
    rows += [(200, "http://c.example/", teasers.format(0), None, None)]
    rows += [(300 + i, "http://d.example/", story.format(max(i, 20)), None, None) for i in range(30)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(got[i] == f"Story {i} begins.\nIt ends {i}." for i in range(20))
    assert all(got[100 + i] == f"The long text number {i} stands outside." for i in range(20))
    assert got[200].endswith("The long text number 0 stands outside.")
    assert got[300].startswith("Story 20 begins.") and got[329].startswith("Story 29 begins.")  # copies keep their text


@pytest.mark.parametrize("pages", [1, 8, 100])
def test_varying_text_outside_the_article_goes(spark, pages):
    # Made up for the test: a sidebar without a telling name whose text differs on every page.
    page = "<div class=x2><p>Latest: item {0} of today</p></div><article><p>Story {0} begins here and goes on.</p></article>"
    rows = [(i, "http://a.example/", page.format(i), None, None) for i in range(pages)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {i: f"Story {i} begins here and goes on." for i in range(pages)}


def test_articles_of_crawled_pages(spark, data_root):
    import re
    from html import unescape

    folder = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    for r in page_main_text(spark, folder).collect():
        article = re.search("<article>(.*?)(</article>|$)", pages[r.page_id], re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
