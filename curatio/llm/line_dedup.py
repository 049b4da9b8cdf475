"""Dropping a site's boilerplate: lines that stand on too large a share of its pages.

Only Spark functions run here.  Lines are counted by digest, once per page, and the lines
to drop are gathered per host.  Their number is bounded: a host whose pages have ``m``
distinct lines on average has at most ``m / max_share`` lines above that share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.workspace import materialize

MAX_SHARE = 0.2
MIN_PAGES = 3

_HIDDEN = r"(?is)<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>"
_BLOCKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figure|figcaption|footer|form"
           r"|h[1-6]|header|hr|html|li|main|nav|ol|option|p|pre|section|table|tbody|td|tfoot|th|thead|tr|ul)\b[^>]*>")


def url_host(url: Column) -> Column:
    """Host name of a URL in lower case, without user and port; ``''`` if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def html_lines(html: Column) -> Column:
    """The visible lines of a page: one per block element or line break, trimmed, none blank."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, _BLOCKS, "\n"), r"<[^>]*>", "")
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.filter(lines, lambda line: line != "")


def drop_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``(page_id, host, n_lines, n_dropped, text)`` for every row of ``(page_id, host, lines)``.

    A line is dropped where more than ``max_share`` of its host's pages have it, and
    ``min_pages`` at least, so small sites keep their text.  A line that a page repeats
    counts once for it, and all its repeats go or stay.  Pages without host form one site.
    A page with null or no lines gives an empty text.  Repeated rows count as pages of
    their own.  Other columns are ignored.
    """
    pages = materialize(pages.select(
        "page_id", F.coalesce("host", F.lit("")).alias("host"),
        F.filter(F.coalesce("lines", F.array().cast("array<string>")), lambda line: line.isNotNull()).alias("lines")), "page-lines")
    digests = F.array_distinct(F.transform("lines", F.md5))
    per_host = pages.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    on_pages = pages.select("host", F.explode(digests).alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("on_pages"))
    # Read back from files, the small tables are broadcast while small, and else Spark can split a hot host.
    frequent = on_pages.where(F.col("on_pages") >= min_pages).join(materialize(per_host, "host-pages"), "host").where(
        F.col("on_pages") > max_share * F.col("host_pages"))
    boilerplate = materialize(frequent.groupBy("host").agg(F.collect_set("line").alias("boilerplate")), "boilerplate")
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("boilerplate", F.md5(line))))
    return pages.join(boilerplate, "host", "left").withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
