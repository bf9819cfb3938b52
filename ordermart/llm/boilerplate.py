"""Boilerplate lines of web pages, by their frequency within the site.

Menus, notices and footers repeat over the pages of one host. A line on a
large share of a host's pages is boilerplate there, however rare it is
elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.text import saved

UNSEEN = r"(?is)<(script|style|template)\b.*?</\1\s*>|<!--.*?-->"
LINE_ENDS = r"(?i)</?(?:address|article|aside|body|br|div|footer|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|title|tr|ul)\b[^>]*>"
# Signs that HTML text can't hold as they are; the last one would make others of what follows it.
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}
# Host between "//" and the path, without user and port.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:\s]+)"


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, null if there is none. Crawled URLs may
    have underscores in the host or unescaped signs that strict parsing refuses."""
    return F.lower(F.coalesce(F.try_parse_url(url, F.lit("HOST")), F.nullif(F.regexp_extract(url, HOST, 1), F.lit(""))))


def html_lines(html: Column) -> Column:
    """Visible lines of a page: text between block tags, trimmed, none empty."""
    text = F.regexp_replace(html, F.lit(UNSEEN), F.lit(""))
    text = F.regexp_replace(F.regexp_replace(text, F.lit(LINE_ENDS), F.lit("\n")), F.lit("<[^>]*>"), F.lit(""))
    for entity, sign in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def drop_boilerplate(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                     ratio: float = 0.3, least_pages: int = 3) -> DataFrame:
    """Drop lines found on over ``ratio`` of a host's pages and on
    ``least_pages`` of them at least.

    Returns one row per input row: ``page_id``, ``host``, ``n_lines``,
    ``n_dropped`` and ``text``, the lines kept. A line counts once a page.

    Pages without a readable host keep every line; a page without HTML has no
    lines and an empty text; repeated rows count as pages of their own.
    """
    lined = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
        html_lines(F.coalesce(F.col(html_col), F.lit(""))).alias("lines"))
    hosted = lined.where(F.col("host").isNotNull())
    totals = saved(hosted.groupBy("host").agg(F.count("*").alias("pages")))
    # Pages of a large host are spread over parts of at most a thousandth of all pages.
    parts = totals.withColumn("parts", F.ceil(F.col("pages") * 1000 / totals.agg(F.sum("pages")).scalar()))
    large = parts.where("parts > 1").select("host", "parts")  # fewer than 1000 rows
    counts = (hosted.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line"))
                    .groupBy("host", "line").agg(F.count("*").alias("on"))
                    .where(F.col("on") >= least_pages))
    # At most (lines a page / ratio) lines of a host pass, so a host's set is small.
    common = saved(counts.join(parts, "host").where(F.col("on") > F.col("pages") * ratio)
                         .groupBy("host", "parts").agg(F.collect_set("line").alias("common")))
    common = common.select("host", "common", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    kept = F.filter("lines", lambda line: ~F.array_contains(F.coalesce("common", F.array().cast("array<long>")),
                                                            F.xxhash64(line)))
    part = F.pmod(F.xxhash64("page_id", "lines"), F.coalesce("parts", F.lit(1)))
    return (lined.join(F.broadcast(large), "host", "left").withColumn("part", part)
                 .join(common, ["host", "part"], "left")
                 .select("page_id", "host", F.size("lines").cast("long").alias("n_lines"), "lines", kept.alias("kept"))
                 .select("page_id", "host", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                         F.array_join("kept", "\n").alias("text")))
