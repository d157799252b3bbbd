"""Main texts of pages, and what a site's style tree takes for template. All pages are made up."""

import pytest
from pyspark.sql import functions as F

from pomona.llm.main_text import article_text, extract_main_text, text_blocks


def main_text(page: str) -> str:
    return article_text(text_blocks(page))


@pytest.mark.parametrize("page, text", [
    ("", ""),
    ("no markup &amp; no end", "no markup & no end"),
    ("<p>one<p>two<br>three</p>tail", "one\ntwo three\ntail"),
    ("<article><h1>A&nbsp;&eacute;&#x4e2d;</h1><p>x &lt;b&gt; &amp;amp; <b>y<br><p> z\n\n z </article>", "A é中\nx <b> &amp; y\nz z"),
    ("<p>a<!-- <p>b</p> -->c<script>var p = '</p><p>no';</script>d<style>p{}</style></p>", "acd"),
    ("<body class='has-sidebar'><nav>menu<p>more</nav><header><h1>Site</h1></header><article><header><h1>T</h1></header>"
     "<p>x <span class='advert'>buy</span>y</p><aside>see</aside><div class='post-comments'><p>first!</div></article>"
     "<footer>f</footer></body>", "T\nx y"),
    ("<div id=sidebar>s</div><div class='cookie-notice'>c</div><form><label>Name</label></form><div role='banner'>b</div>"
     "<p title='a > b' class=\"text\">kept</p>", "kept"),
    ("<form><main><p>whole page in a form</p></main><button>Go</button></form>", "whole page in a form"),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><table><tr><td>1<td>2<tr><td>3</table>", "a\nb\nc\nd\n1\n2\n3"),
    ("<article>half a page <p>cut in a t<a href='x", "half a page\ncut in a t"),
    ("<p>1 < 2 and 3 > 2</p></p></div><p>end", "1 < 2 and 3 > 2\nend"),
    ("<article><p>" + "long " * 300000 + "</article>", " ".join(["long"] * 300000)),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_deep_and_broken_nesting_takes_little_time():
    assert main_text("<div>" * 50000 + "x" + "</section></b>" * 50000) == "x"
    assert main_text("<b>" * 50000 + "x" + "<p>y" * 1000).startswith("x\ny")


@pytest.fixture(scope="module")
def site(spark):
    """Forty pages of one site without telling tags or names, and a few of other sites."""
    page = ("<html><body><div class='c1'><a>Home</a> <a>Prices</a></div><div class='c2'><p>Story {0} begins in spring</p><p>and "
            "ends at {0}{0}</p></div><div class='c3'>All rights reserved by us</div></body></html>")
    rows = [(i, f"https://User@Shop.example.com:80/{i}", page.format(i)) for i in range(40)]
    copies = "<html><body><div class='t'><p>The same long story on each page</p></div><div class='c4'>Note {}</div></body></html>"
    rows += [(100 + i, f"http://copies.example.com/{i}", copies.format(i)) for i in range(30)]
    rows += [(200, "http://small.example.com/", page.format(200)), (201, None, "<p>x"), (202, "no host", None), (None, "", ""), (201, None, "<p>x")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("site", F.lit(1)).withColumn("text", F.lit("a"))


def test_template_of_a_site_goes_and_its_stories_stay(site):
    found = extract_main_text(site)
    rows = {r.page_id: r for r in found.collect()}
    assert found.count() == site.count()
    for i in (0, 7, 39, 200):
        assert rows[i].text == f"Story {i} begins in spring\nand ends at {i}{i}"
        assert rows[i].n_chars == len(rows[i].text)
    assert all(rows[100 + i].text.startswith("The same long story on each page") for i in range(30))
    assert (rows[201].text, rows[202].text, rows[None].text) == ("x", "", "")


def test_no_pages(site):
    assert extract_main_text(site.limit(0)).collect() == []
