from ledgerflow.llm.web_pages import extract

# Invented pages; each differs in its menu, article and extras.
PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var t="</p><p>no</p>";</script></head>
<body><nav><ul><li><a href="/a">menu {n}</a></li></ul></nav><!-- x {n} <p>no</p> --><div class="ad">buy {n}</div>
<{box}><h1>Title&nbsp;{n}</h1><p><b>First &amp; <i>b</i>est {n}<br><p>Second   para
{n} 1 &lt; 2</p>{extra}</{box}><div class="side-bar sidebar">links {n}</div>
<div id="comments"><p>reader {n}</p></div><form>mail <input></form><footer>&copy; host</footer></body></html>"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")


def _page(n, box, extra=""):
    return PAGE.format(n=n, box=box, extra=extra)


def test_articles_of_hosts_with_different_templates(spark):
    rows = [(n, f"http://a.example/{n}", _page(n, "article"), None) for n in range(6)]
    rows += [(n, f"http://B.example/{n}", _page(n, 'div class="x1"' if n % 2 else 'div class="x2"').replace(
        '</div class="x1"', "</div").replace('</div class="x2"', "</div"), None) for n in range(6, 12)]
    out = {r.page_id: r.text for r in extract(_pages(spark, rows)).collect()}
    assert out == {n: f"Title {n}\nFirst & best {n}\nSecond para {n} 1 < 2" for n in range(12)}


def test_parts_that_only_some_pages_have(spark):
    extra = "<div class='quote'>said {0}</div><aside>also read</aside><p>end {0}"
    rows = [(n, "https://c.example:80/x?y", _page(n, "article", extra.format(n) if n % 2 else ""), None) for n in range(8)]
    out = {r.page_id: r.text.split("\n")[3:] for r in extract(_pages(spark, rows)).collect()}
    assert out == {n: [f"said {n}", f"end {n}"] if n % 2 else [] for n in range(8)}


def test_classes_of_the_layout_do_not_hide_the_article(spark):
    page = lambda n: _page(n, "article").replace("<body>", '<body class="single has-sidebar"><main class="no-sidebar">').replace(
        "<article>", '<article class="post comments-open">')
    out = extract(_pages(spark, [(n, f"http://e.example/{n}", page(n), None) for n in range(4)])).collect()
    assert {r.page_id: r.text for r in out} == {n: f"Title {n}\nFirst & best {n}\nSecond para {n} 1 < 2" for n in range(4)}


def test_articles_in_several_containers(spark):
    parts = ("<header><h1>Title {n}</h1></header><div class='lead'>Lead {n}</div><div class='content'><p>Long text {n} {n}"
             "<section class='social-policy'><p>On policy {n}</p></section><div class='share-bar'>share {n}</div></div>")
    whole = "Title {n}\nLead {n}\nLong text {n} {n}\nOn policy {n}"
    shell = "<body><div class='menu'>menu {n}</div><{box}>%s</{end}><div class='related-posts'>more {n}</div></body>" % parts
    rows = [(n, f"http://f.example/{n}", shell.format(n=n, box="article", end="article"), None) for n in range(5)]
    # The same without an article element: its heading tells how far the article goes.
    plain = "<body><div class='menu'>menu {n}</div><div class='teaser'>other {n}</div><div class='post'><h1>Title {n}</h1>" \
            "<div class='lead'>Lead {n}</div><div class='text'>Long text {n} {n}</div></div></body>"
    rows += [(n, f"http://g.example/{n}", plain.format(n=n), None) for n in range(5, 9)]
    out = {r.page_id: r.text for r in extract(_pages(spark, rows)).collect()}
    assert out == {n: whole.format(n=n) if n < 5 else f"Title {n}\nLead {n}\nLong text {n} {n}" for n in range(9)}


def test_odd_pages(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (2, "http://d.example", "", None), (3, "no url", "plain 1 < 2", None),
            (None, "http://d.example", "<p>" + "a " * 50_000, None), (5, "http://d.example", "<script>never closed", None)]
    out = extract(_pages(spark, rows))
    assert out.columns == ["page_id", "url", "text"]
    assert sorted(len(r.text) for r in out.collect()) == [0, 0, 0, 0, 11, 99_999]
    assert extract(_pages(spark, [])).count() == 0
