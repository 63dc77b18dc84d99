"""Main text of pages made up for the test."""

import pytest

from windowpane.llm import page_text


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>one<p>two<b>2</b><br>three", "one two2 three"),
    ("<body><nav>menu</nav><main><h1>Title</h1>\n<p>a\n  b</p></main><footer>f</footer>", "Title a b"),
    ("<article><p>text</p><form>f</form><section class='reader-comments'>no</section><ul><li>x<li>y</ul></article>", "text x y"),
    ("<article>a<aside>s</aside><script>var t='</p>';</script><style>p{}</style><!-- c -->b</article>", "a b"),
    ("<div class='ad'>buy</div><header>site</header><div>body<table><tr><td>1<td>2</table></div>", "body 1 2"),
    ("<article><header><h1>Kept</h1></header>x</article>", "Kept x"),
    ("<article>&#x41;&eacute;&nbsp;&lt;b&gt;</article>", "Aé <b>"),
    ("<article class='post category-social'>whole</article><div class='site-footer'>f</div>", "whole"),
    ("<main class='has-sidebar'>whole</main>", "whole"), ("<div class='content has-sidebar'>whole</div>", "whole"),
    ("<div class='widget'><article>the long text</article></div><div class='share'>s</div>", "the long text"),
    ("<div class='social'><script>var long = 'script';</script>the long text</div><div class='share'>s</div>", "the long text"),
    ("<article>a<div id='comments'><article>a much longer comment</article></div></article>", "a"),
    ("<div class='cookie-banner'>yes?</div>the text", "the text"),
    ("<div>" * 3_000 + "deep", "deep"), ("<article>" + "word " * 50_000 + "</article>", " ".join(["word"] * 50_000)),
])
def test_text_of_a_page(html, text):
    assert page_text._Page().read(html).text() == text


def test_what_a_host_repeats_is_deleted(spark):
    def page(host, i, extra=""):
        return (i, f"https://{host}/p/{i}", f"<div><div><span>Call us {i} times</span></div><div><p>story {i} on {host}</p>"
                f"<p>The same sentence.</p></div>{extra}</div>", "kept")
    rows = [*[page("a.example", i) for i in range(10)], *[page("b.example", i) for i in range(10, 12)],
            (12, None, None, "kept"), (13, "no url", "<p>x</p>", "kept"), (13, "no url", "<p>x</p>", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = [(r.page_id, r.url, r.text, r.n_chars) for r in page_text.main_texts(pages).orderBy("page_id").collect()]
    text = [*[f"story {i} on a.example The same sentence." for i in range(10)],
            *[f"Call us {i} times story {i} on b.example The same sentence." for i in (10, 11)], "", "x", "x"]
    assert got == [(row[0], row[1], t, len(t)) for row, t in zip(rows, text)]
    assert page_text.main_texts(pages.where("false")).count() == 0


def test_notices_on_few_pages_of_a_large_host_are_deleted(spark):
    rows = [(i, f"https://a.example/{i}", f"<div><div>Notice {'abcd'[i % 4] if i < 20 else chr(200 + i)}</div><p>story {i} is long enough</p></div>")
            for i in range(400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    assert got == {i: f"story {i} is long enough" if i < 20 else f"Notice {chr(200 + i)} story {i} is long enough" for i in range(400)}


def test_articles_that_a_host_repeats_stay(spark):
    sections = "".join(f"<section><p>Section {k} of the article has a few words.</p></section>" for k in range(3))
    same = f"<article><h1>T</h1>{sections}</article>"

    def table(i):
        return f"<article><div><table><tr><td>price</td><td>{i}</td></tr></table></div><p>{'of the day and more ' * 3}</p></article>"

    def site(body):
        return f"<div>{body}</div><div><div>Read our terms</div></div>"  # a template without a telling name

    rows = [*[(i, f"https://same.example/{i}", same) for i in range(5)], *[(9, "https://rows.example/9", same)] * 5,
            *[(i, f"https://table.example/{i}", table(i)) for i in range(20, 30)],
            *[(i, f"https://site.example/{i}", site(f"<p>story {chr(0x4E00 + i)} is long enough</p>")) for i in range(30, 40)],
            *[(i, f"https://mixed.example/{i}", f"<article>{i}{sections}</article>") for i in range(40, 50)]]
    got = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = " ".join(f"Section {k} of the article has a few words." for k in range(3))
    assert {got[i] for i in (*range(5), 9)} == {f"T {text}"}
    assert all(got[i].startswith(f"price {i} of the day") for i in range(20, 30))
    assert all(got[i] == f"story {chr(0x4E00 + i)} is long enough" for i in range(30, 40))
    assert all(got[i] == f"{i} {text}" for i in range(40, 50))
