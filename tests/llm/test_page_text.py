"""Main text of pages made up for the tests."""

from shipflow.llm.page_text import extract_pages, main_text, parse_page

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p><article>no</article>";</script></head>
<body><nav><ul><li>Home<li>News</ul></nav><!-- <p>no</p> --><div class="ad">Buy</div><article><h1>Tea &amp; co</h1>
<p><b>One  <i>t</i>wo<br>three<p title="a > b">f&eacute;w &am</p><aside>no</aside><div id="comments"><p>no</p></div></article><footer>no</footer>"""


def test_article_text():
    assert main_text(ARTICLE, set()) == "Tea & co One two three féw &am"
    assert main_text("", set()) == main_text("<p", set()).replace("<p", "") == ""
    assert main_text("plain &lt;b&gt; text", set()) == "plain <b> text"


def test_what_a_host_repeats_is_removed(spark):
    page = lambda i: f"<body><div><p>Welcome to our site</p></div><div><p>Story {i}</p></div><div>All rights reserved</body>"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(6)] + [(9, "http://b.example/", page(9)), (10, "::bad", None), (11, None, "x"), (12, "http://a.example/x", ARTICLE)]
    found = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert [found[i].text for i in range(6)] == [f"Story {i}" for i in range(6)]
    assert found[9].text == "Welcome to our site Story 9 All rights reserved"
    assert (found[10].text, found[10].n_chars, found[11].text, found[11].n_chars) == ("", 0, "x", 1)
    assert found[12].text.startswith("Tea & co")


def test_a_republished_article_stays(spark):
    rows = [(i, "http://a.example/", ARTICLE) for i in range(8)]
    assert {r.text for r in extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()} == {"Tea & co One two three féw &am"}


def test_what_a_host_repeats_inside_its_articles_is_removed(spark):
    page = lambda i: f"<main><h1>Story {i}</h1><div class='x7'><p>Join our club today</p></div><p>Text {i}</p></main>"
    rows = [(i, "http://a.example/", page(i % 7)) for i in range(21)]
    found = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i % 7} Text {i % 7}" for i in range(21)}


def test_what_few_pages_or_lines_of_text_share_stays(spark):
    page = lambda i: f"<div>{'<h2>Summary</h2>' if i % 8 == 0 else ''}<p>Do <em>not</em> open {i}</p></div><div>All rights reserved</div>"
    rows = [(i, "http://a.example/", page(i)) for i in range(48)]
    found = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: "Summary " * (i % 8 == 0) + f"Do not open {i}" for i in range(48)}


WRITTEN_OUT = [
    ('<article><div class="post social-science"><p>Old towns</p></div></article>', "Old towns"),
    ('<article><div class="search-results"><p>Three finds</p></div></article>', "Three finds"),
    ('<article><p>Tea</p></article><article class="comment"><p>Nice</p></article>', "Tea"),
    ('<article><p>Tea</p><div class="comment-list">Nice</div><section id="related-posts">More</section></article>', "Tea"),
    ('<h1>Tea time</h1><article><p>Pour it.</p></article><p>Imprint</p>', "Tea time Pour it."),
    ('<h1>The Daily</h1><article><h1>Tea</h1><p>Pour it.</p></article>', "Tea Pour it."),
    ('<div class="cookie-banner">We use cookies</div><div role="navigation">Home</div><p>Tea</p>', "Tea"),
    ('<article class="post sponsored"><p>Tea</p></article>', "Tea"),
    ('<header><h1>Site</h1></header><main><header><h2>Tea</h2></header><p>Pour</p></main>', "Tea Pour"),
]


def test_texts_written_out_by_hand():
    for page, text in WRITTEN_OUT:
        assert main_text(page, set()) == text


def test_time_grows_with_the_page_alone():
    from time import perf_counter

    def seconds(blocks):
        page = "".join(f"<div><p>Line {i}</p></div>" for i in range(blocks))
        template = {key for _, _, key, _ in parse_page(page)[0][: blocks // 2]}
        start = perf_counter()
        assert main_text(page, template).count("Line") > 0
        return perf_counter() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.01)


def test_an_empty_table_gives_no_rows(spark):
    assert extract_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
