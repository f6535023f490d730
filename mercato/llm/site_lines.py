"""Drop lines that a large share of a site's pages repeat: menus, notices and footers.

A line's share is the number of pages of the host that contain it over the number of pages of the host.
A page has a limited number of lines, so few lines can exceed the share: at most the
host's mean number of lines per page, divided by the share.  They fit in one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 64
_HIDDEN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->"
_BREAK = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|nav|header|footer|article|section|title|head|body|html)\b[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible lines of a page: text between block elements, without tags, trimmed and not empty."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, _HIDDEN, ""), _BREAK, "\n"), "<[^>]*>", "")
    return F.filter(F.transform(F.split(text, "\n"), F.trim), lambda line: line != "")


def url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def _key(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b"))


def drop_site_lines(pages: DataFrame, host_col: str = "host", lines_col: str = "lines", share: float = 0.3, min_pages: int = 5) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``text``, the lines that stay.

    A line that occurs on more than ``share`` of the host's pages goes from all of them.  Hosts with fewer than
    ``min_pages`` pages, and pages without a host, keep every line.  NULL lines count as none.
    Repeated rows are separate pages.  Existing columns of these names are replaced.
    """
    pages = pages.withColumn("__lines", F.coalesce(lines_col, F.array().cast("array<string>")))
    site = pages.where(F.coalesce(F.col(host_col), F.lit("")) != "").select(F.col(host_col).alias("__host"), "__lines")
    totals = site.groupBy("__host").count().where(F.col("count") >= min_pages).withColumnsRenamed({"__host": "__site", "count": "__pages"})
    counts = site.select("__host", F.explode(F.array_distinct(F.transform("__lines", _key))).alias("key")).groupBy("__host", "key").count()
    common = counts.join(totals, F.col("__host") == F.col("__site")).where(F.col("count") > share * F.col("__pages"))
    common = common.groupBy("__host").agg(F.collect_list("key").alias("__common"))
    # A host may hold most pages, so its pages are dealt over several tasks, each with a copy of the host's row.
    pages = pages.withColumn("__part", F.pmod(F.xxhash64(*pages.columns), F.lit(PARTS)))
    common = common.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    stays = F.filter("__lines", lambda line: ~F.coalesce(F.array_contains("__common", _key(line)), F.lit(False)))
    return (
        pages.join(common, (F.col(host_col) == F.col("__host")) & (F.col("__part") == F.col("__copy")), "left")
        .withColumn("__stays", stays)
        .withColumns({"n_lines": F.size("__lines"), "n_dropped": F.size("__lines") - F.size("__stays"), "text": F.concat_ws("\n", "__stays")})
        .drop("__host", "__common", "__lines", "__stays", "__part", "__copy")
    )
