"""Main text of pages: template removal by recurrence, page furniture, odd markup."""

from __future__ import annotations

from coursegraph.llm.html_text import Page, main_text


def test_furniture_and_blocks():
    page = """<!DOCTYPE html><head><title>t</title></head><body><header><h2>Site</h2></header><nav><ul><li>Menu</ul></nav>
    <div class="cookie-notice">We use</div><article><h1>A &amp; B</h1><p><b>One<br>line<p>Two &lt;3&nbsp;x <script>if (a<b) {"</p>"}</script>
    <div class=share>Share</div><ul><li>i<li>j</ul><p>a < b</article><section id='comments'><article>No</article></section><footer>f</footer>"""
    assert Page(page).text(set()) == "A & B\n\nOne line\n\nTwo <3 x\n\ni\n\nj\n\na < b"


def test_sections_of_an_article_are_kept_whatever_their_class_names_hold():
    page = """<div class="search-box">Find</div><article><section class="related-work"><p>Others</section>
    <div class="wide search-algorithms"><p>Trees</div><div class="wide related"><p>Read on</div><div id=comment-list><p>Nice!</div></article>"""
    assert Page(page).text(set()) == "Others\n\nTrees"


def test_teasers_beside_the_main_text():
    assert Page("<article><p>Teaser</article><main><p>Intro<article><p>Story</article></main><article>More</article>").text(set()) == "Intro\n\nStory"
    assert Page("<article><p>One</article><main></main>").text(set()) == "One"


def test_odd_markup():
    assert Page("").text(set()) == ""
    assert Page("plain text").text(set()) == "plain text"
    assert Page("<p>x<!-- never closed <p>y").text(set()) == "x"
    assert Page("</div></p><nav>menu<article><p>body").text(set()) == "body"
    assert Page("<a href=\"x>unclosed quote <p>z").text(set()).endswith("z")
    assert Page("<div>" * 20_000 + "deep").text(set()) == "deep"
    assert len(Page("<p>" + "word " * 300_000).text(set())) == 1_499_999


def test_template_of_a_host_is_removed(spark):
    def page(i, host, body):
        return (i, f"https://{host}/p/{i}", f"<body><div><em>Best site</em> since 1999</div><div><p>{body}</p><p>Of.</p></div></body>")

    rows = [page(i, "big.example.com", f"story {i}") for i in range(30)] + [page(99, "small.example.com", "alone")]
    rows += [page(200 + i, "copies.example.com", "same story") for i in range(40)]
    rows += [(300, None, None), (301, "not a url", "<p>t</p>"), (301, "not a url", "<p>t</p>"), (None, "", "<p>n</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = main_text(pages).collect()
    text = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert text[3] == "story 3\n\nOf."
    assert text[99] == "Best site since 1999\n\nalone\n\nOf."
    assert text[205] == "Best site since 1999\n\nsame story\n\nOf."  # copies of one page are no template
    assert text[300] == "" and text[301] == "t" and text[None] == "n"
    assert main_text(pages.limit(0)).count() == 0


def test_notices_that_take_turns_on_a_large_host_are_removed(spark):
    rows = [(i, "https://host.example.com/", f"<div class=x>Notice {i % 40}</div><p>story {i}</p>") for i in range(2400)]
    got = main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {(r.page_id, r.text) for r in got.collect()} == {(i, f"story {i}") for i in range(2400)}
