"""Page extraction by inferred wrappers."""

import html
import re

from cirrus.llm import jobs, wrappers
from cirrus.llm.wrappers import align, expression, read_blocks, wrap_page


def wrapper(*pages):
    found = wrap_page(read_blocks(pages[0]))
    for page in pages[1:]:
        found = align(found, wrap_page(read_blocks(page)))
    return found


def test_alignment_infers_options_groups_and_slots():
    pages = ["<body><div>Site</div><h1>a</h1><p>x</p><p>y</p></body>", "<body><div>Site</div><h1>b</h1><h2>s</h2><p>z</p></body>"]
    assert expression(wrapper(*pages)) == "body(div(text) h1(#text) (h2(text))? (p(#text))+)"
    run = "<body><h2>a</h2><p>b</p><h2>c</h2><p>d</p></body>"
    assert expression(wrapper(run)) == "body((((h2(#text))+)? ((p(#text))+)?)+)"


def test_wrapper_does_not_grow_with_pages():
    many = [f"<body><div>Top</div>{'<p>t%d</p>' % i * (i % 50)}{'<h2>x</h2>' * (i % 3)}</body>" for i in range(400)]
    assert len(expression(wrapper(*many))) < 100


def test_surroundings_are_left_out():
    page = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style></head><body class="ad-free page">
      <header><p>Site</p></header><nav><ul><li>Home</ul></nav><div class="cookie-notice">We use <b>cookies</b></div>
      <main><article><header><h1>Big &lt;news&gt;</h1></header><p>One <b>bo</b>ld&nbsp;word,<br>next
      line<p class="notice">Beta<p>Two<script>var t="</p>";</script></p><!-- <p>no</p> --><aside>side</aside><ul><li>a<li>b</ul>
      <form><p>Mail</p></form><div id="comments"><div>nice</div><p>first!</p></div><p>End</p></article></main>
      <div class="sidebar"><p>more</p></div><footer>&copy; me</footer></body></html>"""
    assert wrappers.main_text(page, []).split("\n\n") == ["Big <news>", "One bold word, next line", "Two", "a", "b", "End"]


def test_layout_elements_keep_the_article_they_hold():
    article = "<article><h1>News</h1><p>Text</p></article>"
    for page in ('<div class="content has-sidebar">{}</div>', '<div class="no-sidebar">{}</div>', '<div class="sidebar">{}</div>',
                 '<main class="search-results">{}</main>', '<main class="search">{}</main>', "<form>{}</form>",
                 '<aside><article>Teaser</article></aside><div id="widget"><main role="search">{}</main></div>',
                 '{}<div class="comments"><article>First!</article></div>', '<p class="notice">Beta{}'):
        assert wrappers.main_text(f"<body>{page.format(article)}</body>", []) == "News\n\nText", page
    assert wrappers.main_text('<body><div class="has-sidebar"><p>Plain</p></div><div class="sidebar">x</div></body>', []) == "Plain"


def test_template_texts_go_where_no_article_is_marked(spark):
    page = "<body><div>Shop name</div><h1>{0}</h1><p>Text {0}</p><table><tr><td>{0}a<td>{0}b</table></body>"
    rows = [(i, "http://h.example.com/%d" % i, page.format(i), 0) for i in range(5)]
    rows += [(10, "http://one.example.com/", page.format(1), 0), (11, None, None, 0), (12, "", "", 0), (12, "", "", 0),
             (13, "x", "no markup < here & there", 0), (14, "y", "<p>" * 3000 + "deep" + "<div>" * 3000 + "er", 0)]
    out = {r.page_id: r.main_text for r in wrappers.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, main_text int")).collect()}
    assert out[3] == "3\n\nText 3\n\n3a\n\n3b" and out[10].startswith("Shop name\n\n1")
    assert (out[11], out[12], out[13], out[14]) == ("", "", "no markup < here & there", "deep\n\ner")
    assert wrappers.extract_text(spark.createDataFrame([], "url string, html string")).count() == 0


def test_job_returns_the_articles(spark, data_root):
    d = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{d}/pages.parquet").collect()}
    rows = jobs.page_texts(spark, d).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id], re.DOTALL)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]+>", "", re.sub("<br>", " ", b))).split()) for b in blocks]
        assert r.text == "\n\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
