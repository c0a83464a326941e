"""Main text of pages with menus, notices, comments and broken markup around it."""

from __future__ import annotations

from onhand.llm.html import extract_text, main_text, page_texts

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body class="no-sidebar">
<header><a href=/>Home</a></header><nav><ul><li>Menu</li></ul></nav>
<div class="cookie-notice">We use cookies</div><div class="ad">Buy</div>
<div class="x{n}"><div class="y"><h1>Title &amp; more</h1><p>First   <b>bold
 text</b><br>goes on &lt;here&gt;.</p><script>var a = "<p>no</p>";</script>
<p>Second &uuml; paragraph, a &lt; b.<p>Third</div>
<div id="comments"><p>Reader says hi</p></div></div>
<aside><p>Side</p></aside><form><label>Mail</label></form><footer>&copy; us</footer></body></html>"""
TEXT = "Title & more\nFirst bold text goes on <here>.\nSecond ü paragraph, a < b.\nThird"


def test_article_text_only():
    assert main_text(PAGE.format(n=1), None) == TEXT


def test_odd_pages():
    assert main_text(None, None) == main_text("", None) == main_text("<p></p><!-- x", None) == ""
    assert main_text("just text", None) == "just text"
    assert main_text("<div><p>a<p>b", "nowhere") == "a\nb"
    assert main_text("<article><p>cut &am", None) == "cut &am"
    assert main_text("a < b <i>c</i> <p title='x>y'>d", None) == "a < b c\nd"
    assert main_text("<form><div><p>whole page in a form</p></div></form>", None) \
        == "whole page in a form"
    assert len(main_text("<p>" + "word " * 300000, None)) == 1499999
    assert main_text("<div>" * 5000 + "deep", None) == "deep"


def test_wrappers_named_like_asides_keep_the_article():
    text = "A long article. " * 9
    for page in ("<body><div class='layout sidebar-right'><div class=nav>Menu</div><p>{}</p></div>",
                 "<div class='search-page'><main><p>{}</p></main></div><div class=x></div>",
                 "<div><p>{}</p></div><div class='related'><article>Other</article>"
                 "<article>More</article></div>",
                 "<table><tr><td class=menu>Home<td><p>{}</table>",
                 "<table><tr><td class=menu><p>Home<tr><td><p>{}</table>",
                 "<div><p class=notice>Closed today<p>{}</div>"):
        assert main_text(page.format(text), None) == text.strip(), page
    replies = "<div><p>Short text</p><div id=comments><article>{}</article></div></div>"
    assert main_text(replies.format(text), None) == "Short text"
    beside = "<div class=ad>{}</div><article><p>Short text</article>"
    assert main_text(beside.format(text), None) == "Short text"


def test_parts_of_the_article_named_after_asides_stay():
    page = ("<article><p>The soup is good.</p><p class='menu-price'>It costs five.</p><ul class=social-facts>"
            "<li>Many people live alone</ul><div class=ad-box>Buy</div><p class=notice>Closed</p>"
            "<ul class=related-posts><li><a href=x>Another soup</a></ul></article>")
    assert main_text(page, None) == "The soup is good.\nIt costs five.\nMany people live alone"


def test_article_in_containers_side_by_side():
    long, short = "The first part of it is longer. " * 9, "The second part ends the article here. " * 3
    both = f"{long.strip()}\n{short.strip()}"
    for page in ("<body><div class=left><p>{}</p></div><div class=right><p>{}</p></div><div>More</div></body>",
                 "<body><div class=a><div class=t>{}</div></div><div class=b><div class=t>{}</div></div>"):
        assert main_text(page.format(long, short), None) == both, page


def test_query_on_pages_of_one_site(spark, tmp_path):
    # Beside every article stands an unmarked box that is the same on all pages.
    about = "We have been writing about soups and other food for many years. Write to us if you like it."
    page = ("<body><nav>Menu</nav><div class=a><p>{0}</p></div><div class=b><p>{1}</p></div>"
            f"<div class=c><p>{about}</p></div></body>")
    parts = [(f"Soup {i} is made from all that grows here. " * 12, f"Let soup {i} stand for an hour. " * 4)
             for i in range(6)]
    rows = [(i, f"https://soup.org/{i}", page.format(*p)) for i, p in enumerate(parts)]
    rows += [(7, None, None), (8, "https://other.org", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_texts(spark, str(tmp_path)).collect()}
    texts = {i: "\n".join(p.strip() for p in both) for i, both in enumerate(parts)} | {7: "", 8: ""}
    assert got == {i: (t, len(t)) for i, t in texts.items()}


def test_hosts_agree_on_the_container(spark):
    # On one page the unmarked side box is longer than the article; the host's others decide.
    side = "<div class='s'><p>{}</p></div><div class='m'><p>{}</p></div>"
    rows = [(i, f"http://www.h.org/{i}", side.format("short", f"article {i} " * 30), "old")
            for i in range(5)]
    rows += [(9, "http://h.org/9", side.format("side " * 60, "the article"), "old"),
             (10, None, side.format("side", "the article itself"), "old"), (None, "x", None, "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages.repartition(3)).collect()}
    assert got[9] == "the article" and got[3] == ("article 3 " * 30).strip()
    assert got[10].endswith("the article itself") and got[None] == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_hosts_with_several_templates(spark):
    # Most pages have the article in one container; two have only an intro there.
    one, two = "<div class=m><p>{}</p></div>", "<div class=m><p>Intro</p></div><div class=b><p>{}</p></div>"
    rows = [(i, f"http://h.org/{i}", (two if i < 2 else one).format(f"article {i} " * 30), "")
            for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages.repartition(3)).collect()}
    assert got == {i: (f"article {i} " * 30).strip() for i in range(9)}
