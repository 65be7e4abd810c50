"""News extraction checked against a plain-Python reading of the same pages."""

import hashlib
import html
import os
import re
import tempfile
from datetime import datetime
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from tests.frames import data_dir
from tidemark.plans import news
from tidemark.sources.tables import read_table


def canon(href, base):
    u = urlsplit(urljoin(base, href.strip()))
    host = u.netloc.lower()
    host = host[4:] if host.startswith("www.") else host
    return "https://" + host + u.path.rstrip("/")


def test_canonical_url_cases(spark):
    base = "https://news.example/markets/"
    cases = ["/a/b.html", "//WWW.News.Example/a/b.html/", "https://www.news.example/a/b.html?utm=1#c",
             "c.html", "HTTPS://News.Example/a/"]
    df = spark.createDataFrame([(c,) for c in cases], "href string")
    got = [r.u for r in df.select(news.canonical_url("href", F.lit(base)).alias("u")).collect()]
    assert got == [canon(c, base) for c in cases]


def brute_articles(pdf):
    best = {}
    for r in pdf.itertuples():
        if r.http_status != 200 or r.html is None:
            continue
        for pos, block in enumerate(re.findall(r"(?s)<article\b[^>]*>(.*?)</article>", r.html)):
            t = re.search(r'<time\b[^>]*datetime="([^"]*)"', block)
            for apos, (attrs, text) in enumerate(re.findall(r"(?s)<a\b([^>]*)>(.*?)</a>", block)):
                if not re.search(r'class="([^"]*\s)?title(\s[^"]*)?"', attrs):
                    continue
                href = re.search(r'href="([^"]*)"', attrs)
                title = re.sub(r"\s+", " ", html.unescape(text)).strip()
                if not title or not href:
                    continue
                url = canon(href.group(1), r.list_url)
                aid = hashlib.md5(url.encode()).hexdigest()[:12]
                key = (r.crawled_at, r.fetch_id, pos, apos)
                if aid not in best or key < best[aid][0]:
                    best[aid] = (key, (aid, url, title, r.source, t.group(1) if t else None))
    return {k: v[1] for k, v in best.items()}


def test_articles_match_plain_python(spark):
    pages = read_table(spark, data_dir("sf0.01"), "crawled_pages")
    want = brute_articles(pages.toPandas())
    got = {r.id: (r.id, r.url, r.title, r.source, r.published_at) for r in news.articles(pages).collect()}
    assert set(got) == set(want)
    for k, (aid, url, title, source, pub) in want.items():
        assert got[k][:4] == (aid, url, title, source)
        assert (got[k][4] is None) == (pub is None)


def test_feeds_are_bounded_and_ordered(spark):
    arts = news.articles(read_table(spark, data_dir("sf0.01"), "crawled_pages"))
    feed = news.news_feed(arts, n=5).collect()
    assert [r.rank for r in feed] == [1, 2, 3, 4, 5]
    assert all(a.score >= b.score for a, b in zip(feed, feed[1:]))
    trim = news.news_trim(arts, keep_all=10, keep_source=3).collect()
    assert sum(r.in_all for r in trim) == 10
    per = {}
    for r in trim:
        per[r.source] = per.get(r.source, 0) + r.in_source
    assert all(v == 3 for v in per.values())


def test_stored_articles_keep_their_first_sighting(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "articles")
    # made-up listing pages; the second repeats an article of the first with another title
    link = '<article><a class="title" href="{}">{}</a></article>'
    schema = "fetch_id string, source string, list_url string, crawled_at timestamp, http_status int, html string"

    def page(day, html):
        return spark.createDataFrame([(f"f{day}", "s", "https://n.example/x/", datetime(2025, 1, day), 200, html)], schema)

    assert news.store_articles(page(1, link.format("a", "One")), path).count() == 1
    news.store_articles(page(2, link.format("../x/a?q=1", "Changed") + link.format("/b/", "Two &amp; more")), path)
    table = news.store_articles(page(3, "no links"), path)
    assert sorted((r.url, r.title, r.crawled_at.day) for r in table.collect()) == [
        ("https://n.example/b", "Two & more", 2), ("https://n.example/x/a", "One", 1)]
