"""Drops lines that many pages of a site share.

A line's frequency is relative to its site: the pages of a host that contain it,
divided by all pages of the host. Lines are compared by a 128-bit digest, so only
digests are shuffled to count them. The page count and the few boilerplate digests of each
host are stored before they are joined: small ones are then broadcast, so that pages
aren't shuffled at all, and for larger ones adaptive execution can split a large site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.session import run_folder

#: What separates or hides text on a page: elements without readable text, comments,
#: and tags that end a line; then all other tags.
HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
BLOCK_TAGS = (r"(?i)</?(address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr"
              r"|li|main|nav|ol|p|pre|section|table|td|th|tr|ul|body|html)\b[^>]*>")
OTHER_TAGS = r"<[^>]*>"

#: Character references written out in text, in the order in which they are replaced.
REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_lines(html: Column) -> Column:
    """Readable lines of a page, trimmed and without empty ones; null gives none."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BLOCK_TAGS, "\n"), OTHER_TAGS, "")
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    # Given F.trim itself, transform would pass each line's position as the characters to trim.
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def host_of(url: Column) -> Column:
    """Lower-case host of a web address, without its port; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def digest(line: Column) -> Column:
    return F.unhex(F.md5(line))


def drop_boilerplate(pages: DataFrame, ratio: float = 0.3, least_pages: int = 2, key: str = "page_id",
                     url: str = "url", html: str = "html") -> DataFrame:
    """Drop lines on more than ``ratio`` of their host's pages.

    Returns ``key``, host, text (the lines kept), lines and dropped_lines. A line on
    fewer than ``least_pages`` pages of its host always stays. Pages without a host
    form one site; null pages have no lines; repeated rows count as pages of their own.
    Very long pages are read whole; without pages there are no rows.
    """
    folder = run_folder(pages.sparkSession, "page-lines")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    lined = stored(pages.select(F.col(key), host_of(F.col(url)).alias("host"),
                                page_lines(F.col(html)).alias("lines")), "lines")
    hosts = stored(lined.groupBy("host").agg(F.count("*").alias("host_pages")), "hosts")
    counted = (lined.select("host", F.explode(F.array_distinct(F.transform("lines", digest))).alias("line"))
               .groupBy("host", "line").agg(F.count("*").alias("line_pages"))
               .where(F.col("line_pages") >= least_pages))
    # At most (lines of a page on average) / ratio lines of a host are common.
    common = stored(counted.join(hosts, "host").where(F.col("line_pages") > ratio * F.col("host_pages"))
                    .groupBy("host").agg(F.collect_list("line").alias("common")), "common")
    kept = F.when(F.col("common").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains(F.col("common"), digest(line))))
    return (lined.join(common, "host", "left").withColumn("kept", kept)
            .select(key, "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("lines"),
                    (F.size("lines") - F.size("kept")).alias("dropped_lines")))
