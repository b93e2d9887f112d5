"""Operators on web pages, and the pipeline."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import html_text, url_filter, warc


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<article><h1>Title</h1><p>One\n two&nbsp;three<p><b>Four<br>five</article><footer>no</footer>", "Title\nOne two three\nFour five"),
    ("<nav><a href='/'>Home</a></nav><main><p>Text.</p><aside>no</aside><div class='user-comments'><p>no</p></div></main>", "Text."),
    ("<article><p>a < b <!-- no > --> c<script>if (a</p>b) no</script></p><form>no</form></article><p>no</p>", "a < b c"),
    ("<article><p>Cut off &am<p", "Cut off &am"),
    ("<script>for(i=0;i<n;i++)f(i)</SCRIPT ><article><p>After a script.</p></article><script>1</script>", "After a script."),
    ("<div class=\"ad\">Buy.</div><div><p>Long text, with marks. And more, of it.</p><p>Short</p></div>",
     "Long text, with marks. And more, of it.\nShort"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


PROSE = "A long paragraph, made up for this test; it has marks, and words enough to stand out. " * 4
BODY = f"<p>{PROSE}</p><p>{PROSE}</p>"
LINES = "\n".join([PROSE.strip()] * 2)


def test_text_beside_article_teasers():
    teasers = "<article><h2><a href='/1'>Another story</a></h2><p>One line of it.</p></article>" * 5
    for around in ("body", "main"):
        assert html_text.main_text(f"<{around}><div><h1>Title</h1>{BODY}</div>{teasers}</{around}>") == f"Title\n{LINES}"


def test_short_parts_of_a_text_without_article():
    parts = "<ul><li>One</li><li>Two</li></ul><table><tr><td>3</td><td>4</td></tr></table><blockquote><p>Quoted</p></blockquote>"
    page = f"<body><div><a href='/'>Home</a></div><div>{BODY}{parts}</div><div class='ad'>Buy.</div></body>"
    assert html_text.main_text(page) == f"{LINES}\nOne\nTwo\n3\n4\nQuoted"


@pytest.mark.parametrize("start", [
    "<main class='content with-sidebar'>", "<div id='page' class='no-sidebar'>", "<article class='post social'>",
    "<div class='header-fixed'><article class='social'>",
])
@pytest.mark.parametrize("body, text", [(BODY, LINES), ("<p>Short.</p><p>Text.</p>", "Short.\nText.")])
def test_names_do_not_hide_the_text(start, body, text):
    assert html_text.main_text(f"<nav>no</nav>{start}{body}<div class='comments'><p>no</p></div>") == text


@pytest.mark.parametrize("html, text", [
    ("<article><p title=Bob's>First part here.</p><p>It's the second.</p><p>Third.</p></article>", "First part here.\nIt's the second.\nThird."),
    ("<article><p title = \"a > b\" id='x>y'>One.</p></article>", "One."), ("<article><p title=\"a>One.</p><p>Two.</p></article>", "One.\nTwo."),
    (f"<article>{BODY}<section id='discussion'><div><b>Ann</b><p>So true.</p></div><div><b>Bo</b><p>No, it isn't.</p></div></section></article>", LINES),
    (f"<article>{BODY}<div class='notice'><p>{PROSE}</p></div></article>", LINES),
])
def test_odd_attributes_and_reader_comments(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("html", ["<div>x" * 40_000, "<div>" * 40_000 + "</p>x" * 40_000, "<p a=\"b\" " * 20_000, "<a title='x' " * 20_000 + "'"])
def test_time_grows_with_the_page(html):
    start = time.process_time()
    html_text.main_text(html)
    assert time.process_time() - start < 5


def test_archives_round_trip(spark, scratch):
    # Made-up payloads: copies on both sides of the size limit, record marks inside a payload, odd URLs, a null page.
    big, small, tricky = "é" * 600, "x" * 999, "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    html = {1: big, 2: big, 7: big, 3: small, 4: small, 5: tricky, 6: None, 8: ""}
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://x.org/a b\r\n{i}", h) for i, h in html.items()],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives", "2024-01-01T00:00:00Z")
    rows = {int(r["metadata"]["page-id"]): r for r in warc.assemble_captures(warc.read_archives(spark, f"{scratch}/archives")).collect()}
    assert set(rows) == set(html)
    for i, h in html.items():
        payload, r = (h or "").encode(), rows[i]["response"]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["type"] == ("revisit" if i in (1, 2) else "response")
        assert r["refers_to"] == ("<urn:capture:response:7>" if i in (1, 2) else None)
        assert i in (1, 2) or bytes(r["payload"]) == payload
        assert rows[i]["request"]["record_id"] == f"<urn:capture:request:{i}>"


def test_archives_of_repeated_and_missing_ids(spark, scratch):
    big, other = "x" * 1200, "y" * 1200
    rows = [(1, big), (1, big), (1, other), (2, big), (2, big), (None, big)]
    pages = spark.createDataFrame([(i, "http://x.org/", h) for i, h in rows], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives", "2024-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_archives(spark, f"{scratch}/archives")).select("capture_id", "response.*").collect()
    got = sorted((r["capture_id"] or "", r["type"], r["payload_digest"]) for r in captures)
    x, y = (hashlib.sha1(t.encode()).hexdigest() for t in (big, other))
    one, two = "<urn:capture:response:1>", "<urn:capture:response:2>"
    assert got == sorted([
        (one, "revisit", x), (one, "revisit", x), (one, "response", y), (two, "response", x), (two, "response", x), ("", "response", x),
    ])


def test_url_rules(spark):
    urls = {
        "http://a.COM/x?y=/en/#z": ("a.com", "/x", "com/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://m.www.example.com/en/1": ("m.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, None),
        "http://a.com": ("a.com", "", None, None),
        "a.com/x": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(u, "x", "x") for u in urls], "url string, host string, verdict string")
    for r in url_filter.judge_urls(rows, url_filter.RULES).collect():
        host, path, rule, verdict = urls[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    unruled = url_filter.judge_urls(rows, []).collect()
    assert len(unruled) == len(urls) and {r["verdict"] for r in unruled} == {"allow"}


def test_url_trees_tell_held_out_urls_apart(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select("url")
    held_out = F.crc32(F.col("url").cast("binary")) % 3 == 0
    rows = url_filter.judge_urls(pages.withColumn("held_out", held_out), url_filter.RULES, learn_from=~held_out).collect()
    assert len(rows) == pages.count() and all(0 <= r["allow_score"] <= 1 for r in rows)
    assert all(r["verdict"] == ("allow" if r["allow_score"] >= 0.5 else "block") for r in rows if r["rule"] is None)
    unseen = [r for r in rows if r["held_out"] and r["rule"] is not None]
    good, bad = ([r["allow_score"] for r in unseen if r["verdict"] == v] for v in ("allow", "block"))
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    assert auc > 0.85, auc  # a constant score gives a half


def test_copies_of_a_url_do_not_fill_the_sample(spark):
    rows = [("http://a.com/de/1",)] * 500 + [(f"http://x{i}.com/fr/{i}",) for i in range(40)] + [(f"http://y{i}.net/es/{i}",) for i in range(40)]
    got = {r["url"]: r["allow_score"] for r in url_filter.judge_urls(spark.createDataFrame(rows, "url string"), url_filter.RULES).collect()}
    assert got["http://x3.com/fr/3"] > 0.5 > got["http://y3.net/es/3"]


def test_pipeline(spark, sf0001):
    before = spark.read.parquet(f"{sf0001}/documents.parquet")
    extra = before.withColumn("spans", before.doc_id).withColumn("n_words", before.doc_id)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, extra, sf0001)
        assert kept.columns == extra.columns
        assert kept.filter("spans <> doc_id OR n_words <> doc_id").count() == 0
    mixed = corpus_pipeline.run(spark, sf0001)
    assert mixed.columns == [*before.columns, "copy"]
    assert 0 < mixed.select("doc_id").distinct().count() < before.count()
    assert mixed.groupBy("doc_id", "copy").count().filter("count > 1").count() == 0
