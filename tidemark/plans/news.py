"""News ingest from crawled listing pages: article extraction, URL canonicalisation,
stable ids, first-sighting de-duplication, bounded feeds."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import once
from ..functions.text import unescape_entities
from ..operators.latest import earliest_by
from ..session import run_folder
from ..sources.sinks import insert_new
from ..sources.tables import Catalog

log = logging.getLogger(__name__)

ARTICLE_BLOCK = r"(?s)<article\b[^>]*>(.*?)</article>"
ANCHOR = r"(?s)<a\b([^>]*)>(.*?)</a>"
TITLE_CLASS = r"""\bclass\s*=\s*["']([^"']*\s)?title(\s[^"']*)?["']"""
HREF = r"""\bhref\s*=\s*["']([^"']*)["']"""
TIME_ATTR = r"""(?s)<time\b[^>]*\bdatetime\s*=\s*["']([^"']*)["']"""
FEED_ALL = 500
FEED_PER_SOURCE = 200


def absolute_url(href, base) -> Column:
    """``href`` resolved against the page URL ``base``."""
    h = F.trim(F.col(href) if isinstance(href, str) else href)
    b = F.col(base) if isinstance(base, str) else base
    origin = F.regexp_extract(b, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]+)", 1)
    scheme = F.substring_index(b, ":", 1)
    folder = F.regexp_extract(b, r"^([^?#]*/)", 1)
    return once(h, lambda h: (F.when(h.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), h)
                              .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
                              .when(h.startswith("/"), F.concat(origin, h))
                              .otherwise(F.concat(folder, h))))


def without_dots(path: Column) -> Column:
    """A path with ``.`` and ``..`` segments resolved."""
    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    def resolve(path: Column) -> Column:
        parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step)
        return F.when(path.contains("/."), F.array_join(parts, "/")).otherwise(path)

    return once(path, resolve)


def canonical_url(href, base) -> Column:
    """https, lower-case host without 'www.', no query, fragment or trailing slash."""
    def tidy(rest: Column) -> Column:
        host = F.regexp_replace(F.lower(F.substring_index(rest, "/", 1)), r"^www\.", "")
        path = F.rtrim(without_dots(F.regexp_extract(rest, r"^[^/]*(/.*)$", 1)), F.lit("/"))
        return F.concat(F.lit("https://"), host, path)

    # what follows the scheme, up to the query or fragment
    return once(F.regexp_extract(absolute_url(href, base), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^?#]*)", 1), tidy)


def content_id(url) -> Column:
    """First 12 hex digits of the MD5 of the canonical URL."""
    return F.substring(F.md5(F.col(url) if isinstance(url, str) else url), 1, 12)


def clean_title(raw) -> Column:
    bare = F.regexp_replace(F.col(raw) if isinstance(raw, str) else raw, r"<[^>]*>", "")
    t = unescape_entities(bare)
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def sightings(pages: DataFrame) -> DataFrame:
    """Every article link seen on a successful fetch, with its position on the page."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())
    # the articles, then what is left of the page
    inside = F.transform(F.regexp_extract_all("html", F.lit(ARTICLE_BLOCK), 1), lambda b: F.struct(F.lit(True).alias("in_article"), b.alias("html")))
    outside = F.struct(F.lit(False).alias("in_article"), F.regexp_replace("html", ARTICLE_BLOCK, " ").alias("html"))
    blocks = ok.select("fetch_id", "source", "list_url", "crawled_at", F.posexplode(F.concat(inside, F.array(outside))).alias("pos", "block"))
    links = F.arrays_zip(F.regexp_extract_all("block.html", F.lit(ANCHOR), 1).alias("attrs"),
                         F.regexp_extract_all("block.html", F.lit(ANCHOR), 2).alias("label"))
    anchors = blocks.select("*", F.posexplode(links).alias("apos", "a")).filter(F.col("a.attrs").rlike(TITLE_CLASS))
    s = anchors.select(
        "fetch_id", "source", "list_url", "crawled_at", "pos", "apos",
        F.regexp_extract("a.attrs", HREF, 1).alias("href"), clean_title("a.label").alias("title"),
        F.when(F.col("block.in_article"), F.regexp_extract("block.html", TIME_ATTR, 1)).try_cast("timestamp").alias("published_at"))
    s = s.filter((F.col("title") != "") & (F.col("href") != "")).withColumn("url", canonical_url("href", "list_url"))
    return s.select(content_id("url").alias("id"), "url", "title", "source", "published_at", "crawled_at", "fetch_id", "pos", "apos")


def articles(pages: DataFrame) -> DataFrame:
    """One row per article id, from its earliest sighting (crawled_at, then fetch_id, then position)."""
    first = earliest_by(sightings(pages), ["id"], ["crawled_at", "fetch_id", "pos", "apos"],
                        payload=["url", "title", "source", "published_at", "crawled_at"])
    return first.select("id", "url", "title", "source", "published_at", "crawled_at")


def store_articles(pages: DataFrame, path: str) -> DataFrame:
    """Add the articles of newly crawled pages to the table at ``path`` and return the table.

    The table is made if missing. An article that it holds already stays as it was first seen.
    """
    found = articles(pages)
    counts = insert_new(pages.sparkSession, found, path, "id")
    log.info("%s: %d new articles, %d skipped", path, counts["new"], counts["skipped"])
    return pages.sparkSession.read.schema(found.schema).parquet(path)


def score(df: DataFrame) -> Column:
    return F.coalesce(df["published_at"], df["crawled_at"])


def news_feed(arts: DataFrame, source: str | None = None, n: int = 20) -> DataFrame:
    a = arts if source is None else arts.filter(F.col("source") == F.lit(source))
    a = a.withColumn("score", score(a))
    top = a.orderBy(F.col("score").desc(), "id").limit(n)
    w = Window.orderBy(F.col("score").desc(), "id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "title", "url", "source", "score")


def news_trim(arts: DataFrame, keep_all: int = FEED_ALL, keep_source: int = FEED_PER_SOURCE) -> DataFrame:
    """Flags for the bounded feeds: newest ``keep_all`` overall, newest ``keep_source`` per source."""
    a = arts.select("id", "source", score(arts).alias("score"))
    overall = a.orderBy(F.col("score").desc(), "id").limit(keep_all).select(
        "id", "source", "score", F.lit(True).alias("in_all"), F.lit(False).alias("in_source"))
    w = Window.partitionBy("source").orderBy(F.col("score").desc(), "id")
    per = (a.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= keep_source)
           .select("id", "source", "score", F.lit(False).alias("in_all"), F.lit(True).alias("in_source")))
    both = overall.unionByName(per)
    return both.groupBy("id", "source", "score").agg(F.max("in_all").alias("in_all"),
                                                     F.max("in_source").alias("in_source"))


# --------------------------------------------------------------------------- job entry points

def _arts(spark: SparkSession, base_dir: str) -> DataFrame:
    return articles(Catalog(spark, base_dir).crawled_pages)


def news_ingest_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The article table at ``path`` (a new one if not given) after adding the crawled pages."""
    return store_articles(Catalog(spark, base_dir).crawled_pages, path or f"{run_folder(spark, 'news')}/articles")


def news_feed_job(spark, base_dir): return news_feed(_arts(spark, base_dir))
def news_trim_per_source_job(spark, base_dir): return news_trim(_arts(spark, base_dir))
