import itertools
import random
import re
from html import unescape

from gaugeflow.llm.main_text import extract_pages, main_text, minimum_cut


def test_stored_pages(spark, data_dir):
    """These pages mark their article, so its headings and paragraphs are known."""
    rows = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").collect()
    found = {r["page_id"]: r["text"] for r in extract_pages(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")).collect()}
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|$)", r["html"] or "", re.S)
        parts = re.split(r"</?(?:p|h1)>", article[1] if article else "")
        lines = [" ".join(unescape(re.sub(r"<[^>]*>", " " , p)).split()) for p in parts]
        assert found[r["page_id"]] == "\n".join(filter(None, lines))


PAGE = """<html><head><title>No</title><style>p{}</style></head><body class="with-sidebar"><header>Site <a href=/>Home</a></header>
<div class="cookie-notice">We use cookies to make this page better, and we store them for a long time.</div>
<div id=content><h1>Rain &amp; wind</h1><p>The first   paragraph tells at some length what happened on the coast that night,
<a href="x">with a link</a> in it.<p>Short one.</p><div>Another paragraph, in a plain box, with enough words to look like a part of the story.</div></div>
<section class="reader-comments"><p>I liked this story a lot and have much to say about it, said a reader.</p></section>
<form><p>Your name and your opinion about our new and improved page, please.</p></form><ul><li><a href=a>One</a><li><a href=b>Two</a></ul>
<script>if (a < b) { document.write("<p>no</p>") }</script><footer>&copy; nobody</footer></body></html>"""


def test_page_without_an_article():
    lines = main_text(PAGE).split("\n")
    assert lines == ["Rain & wind", "The first paragraph tells at some length what happened on the coast that night, with a link in it.", "Short one.",
                     "Another paragraph, in a plain box, with enough words to look like a part of the story."]


def test_layout_words_around_the_text():
    story = "The first paragraph tells at some length what happened on the coast that night."
    comment = "<div class=comments><p>I liked this story and have much to say about it.</p></div>"
    for around in ('<div class="content-sidebar-wrap">', '<div class="page has-comments">'):
        assert main_text(f"<body>{around}<article><p>{story}</p></article>{comment}</div></body>") == story
        assert main_text(f"<body>{around}<h1>Rain</h1><p>{story}</p><p>{story}</p></div></body>") == f"Rain\n{story}\n{story}"


def test_attributes_and_quotes():
    story = "The first paragraph tells at some length what happened on the coast that night."
    for sign in ('data-hidden="false"', 'data-layout="hidden-gems"', 'title="the hidden valley"', "title='class=\"ad\"'", "alt=hidden", 'data-class = "ad"'):
        assert main_text(f"<body><article {sign}><p>{story}</p></article></body>") == story, sign
    for tag in ('<p title="5" tall">', "<p data-x=don't>", '<p title="a > b">', '<p a=b"c>', '<p title = \'>"\'>', '<svg width="1"/><p>', "<button-row><p>", '<p x="open>'):
        assert main_text(f"<body><article>{tag}{story}</p><p>{story}</p></article></body>") == f"{story}\n{story}", tag
    for sign in ("hidden", "HIDDEN=''", 'style="color:red; display: none"', "aria-hidden=true"):
        assert main_text(f"<body><article><p>{story}</p><div {sign}><p>{story}</p></div></article></body>") == story, sign


def test_odd_pages(spark):
    pages = [None, "", "<", "&am", "<p", "plain text of a page without any markup, which is long enough to be the text of it", "<article><p>a" * 2000, "</p></div>", "<!-- x", "<script>x"]
    frame = spark.createDataFrame([(k, h, "x") for k, h in enumerate(pages * 2)], "page_id long, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_pages(frame).collect()}
    assert len(found) == 2 * len(pages) and found[5] == pages[5] and all(found[k] == "" for k in (0, 1, 4, 7, 8, 9))
    assert extract_pages(frame.limit(0)).count() == 0


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.randrange(1, 9)
        costs = [rng.uniform(-3, 3) for _ in range(size)]
        edges = [(a, b, rng.uniform(0, 3)) for a, b in itertools.combinations(range(size), 2) if rng.random() < 0.5]

        def price(side):
            return sum(abs(c) for c, s in zip(costs, side) if (c > 0) != s) + sum(w for a, b, w in edges if side[a] != side[b])

        best = min(price(side) for side in itertools.product((False, True), repeat=size))
        assert abs(price(minimum_cut(costs, edges)) - best) < 1e-6
