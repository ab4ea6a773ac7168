"""Main text of pages made up for the test, with and without telling names, and of whole tables."""

from __future__ import annotations

import html
import re

from pyspark.sql import functions as F

from shardfold.llm import main_text
from tests.llm.test_llm import prose

COLUMNS = "page_id bigint, url string, html string"


def texts(spark, pages: dict) -> dict:
    frame = spark.createDataFrame([(i, *page) for i, page in pages.items()], COLUMNS).repartition(3)
    return {r.page_id: r.text for r in main_text.with_main_text(frame).collect()}


def test_slots_of_a_template_without_names(spark):
    """Only what the pages of the host have in common tells which of these containers is the article."""

    def page(i: int) -> str:
        body = f"<h2>{prose(i, 6)}</h2><div><p>{prose(i, 90)}</p><p>{prose(i + 50, 40)}</p></div>"
        links = "".join(f'<a href="/{k}">{prose(i * 9 + k, 3)}</a> ' for k in range(3))
        return f"<body><div class=x1>All rights to this site are ours</div><div class=x2>{links}</div><div class=x3>{body}<div class=x4>Tell your friends</div></div></body>"

    pages = {i: ("http://Host.example.com/" + str(i), page(i)) for i in range(8)}
    pages[9] = ("http://other.example.com/", "<p>Tell your friends</p>")
    found = texts(spark, pages)
    assert found == {**{i: "\n".join([prose(i, 6), prose(i, 90), prose(i + 50, 40)]) for i in range(8)}, 9: "Tell your friends"}


def test_telling_names_and_odd_markup(spark):
    parts = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <nav><ul><li>Menu<li>More</ul></nav><!-- <p>no</p> --><main><h1>A &amp; B</h1><div class="cookie-notice">Cookies</div>
    <p>One<b>two\n three</b> &lt;p&gt; 1 < 2<br>four<p title="a>b">five <span class="ad">buy <span>now</span> this</span>six
    <script>"<p>x</p>"</script><ul><li>item<li>last</ul><form><p>Name <textarea><p>t</textarea></form><table><tr><td>a<td>b</table>
    <div id="comments-12"><div>I liked it</div></div></main><aside>Side</aside><footer>&copy; x</footer>"""
    found = texts(spark, {1: ("http://a.example/", parts), 2: ("http://a.example/2", None), 3: (None, ""), 4: ("x", "plain  &eacute; text"), 5: (None, "<script>never ends")})
    assert found == {1: "A & B\nOnetwo three <p> 1 < 2 four\nfive six\nitem\nlast\na\nb", 2: "", 3: "", 4: "plain é text", 5: ""}


def test_pages_of_the_table(spark, sf01):
    pages = {r.page_id: r for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    for r in main_text.page_texts(spark, sf01).collect():
        article = re.search("<article>(.*)</article>", pages[r.page_id].html, re.S)[1]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in re.split("</?(?:p|h1)>", article))
        assert (r.text, r.n_chars) == ("\n".join(filter(None, blocks)), len(r.text))


def test_empty_table_and_clashing_names(spark):
    frame = spark.createDataFrame([(1, "http://a.example/", "<p>One")], COLUMNS).select("*", F.lit(1).alias("host"), F.lit(2).alias("text"), F.lit(3).alias("articles"))
    assert main_text.with_main_text(frame.limit(0)).count() == 0
    assert main_text.with_main_text(frame).first().asDict() == {"page_id": 1, "url": "http://a.example/", "html": "<p>One", "host": 1, "articles": 3, "text": "One"}
