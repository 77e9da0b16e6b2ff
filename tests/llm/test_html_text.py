"""Main text of web pages: labelled made-up pages, and the cut against brute force."""

from __future__ import annotations

import random
from itertools import product

from tabreg.llm.html_text import extract_text, main_text, minimum_cut

# Pages made up for the test.
BLOG = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="post-page">
<header><a href="/">Site name</a><p>Our slogan for all of our readers</p></header><nav><ul><li><a href=x>Home</a></li></ul></nav>
<div id="cookie-notice">We use cookies to give you the best experience on this site, please agree.</div>
<div class="content"><h1>Fish &amp; chips</h1><p>First <b>line</b> of&nbsp;the
  story<br>goes on.<p>Short.</p><div class="ad">Buy this great thing now, it is cheap and good.</div><ul><li>One</li><li>Two</li></ul>
<blockquote>A quote</blockquote></div><aside>More stories</aside><form>Name <input> <button>Send</button></form>
<section class="comments"><p>I liked this long story very much, thank you for writing it.</p></section><footer>&copy; 2020</footer>"""


def test_article_without_its_surroundings():
    assert main_text(BLOG) == "Fish & chips\nFirst line of the story goes on.\nShort.\nOne\nTwo\nA quote"


def test_pages_without_marks_are_told_by_length_and_links():
    text = "A long paragraph that tells a story in many words and has no links in it at all. " * 3
    page = f"<div><a href=a>Home</a> <a href=b>News</a></div><div><p>{text}</p><p>{text}</p></div><div><a href=c>Imprint</a></div>"
    assert main_text(page) == f"{text.strip()}\n{text.strip()}"


def test_names_and_forms_around_an_article_do_not_remove_it():
    text = "<h1>Title</h1><p>A paragraph of the article.</p><div class='ad'>Buy this now, it is cheap, very good and almost gone.</div>"
    want = "Title\nA paragraph of the article."
    for before, after in (
        ("<form><article>", "</article></form>"),
        ("<article class='post category-social'>", "</article>"),
        ("<div class='content has-sidebar'>", "</div>"),
        ("<main class='no-comments'>", "</main>"),
        ("<div class='layout-sidebar'><main>", "</main></div>"),
    ):
        page = f"<nav><a href=/>Home</a></nav>{before}{text}{after}<div class='related'><article><p>Another story that we recommend.</p></article></div>"
        assert main_text(page) == want, before
    assert main_text(f"<article>{text}<form>Tell us your address to get all our news by mail every day: <input></form></article>") == want
    assert main_text("<form><div>A page in a form whose only text is long enough to be no label of a field. " + "More of it. " * 20 + "</div><p>Name</p></form>")[:6] == "A page"


def test_plain_pages_keep_short_blocks():
    assert main_text("<div>Hello there</div>") == "Hello there"
    text = "A long paragraph that tells a story in many words. " * 4
    assert main_text(f"<p>{text}</p><ul><li>One</li><li>Two</li></ul>") == f"{text.strip()}\nOne\nTwo"


def test_odd_pages():
    assert [main_text(p) for p in (None, "", " \n", "<p>", "<script>x", "<!-- a", "<![x[ a")] == [""] * 7
    assert main_text("<article><p>One &lt;b&gt; &#233;<p>Two<div>Three") == "One <b> é\nTwo\nThree"
    assert main_text("<article>" + "<div>" * 5000 + "deep" + "</span>" * 100) == "deep"


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randint(1, 8)
        excess = [rng.choice([-3, -2, -1, 0, 1, 2, 3]) + rng.random() for _ in range(n)]
        edges = [(a, b, rng.random() * 2) for a in range(n) for b in range(a) if rng.random() < 0.4]

        def cost(labels, excess=excess, edges=edges):
            own = sum(max(0, e) if not kept else max(0, -e) for e, kept in zip(excess, labels, strict=True))
            return own + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(cost(labels) for labels in product([True, False], repeat=n))
        assert abs(cost(minimum_cut(excess, edges)) - best) < 1e-6


def test_table(spark):
    pages = spark.createDataFrame([(1, BLOG, "old"), (2, None, None), (2, None, None)], "page_id long, html string, text string")
    assert [(r.page_id, r.text[:4]) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, "Fish"), (2, ""), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0
