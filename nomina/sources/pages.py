"""Fetched list pages: category member links, ranked entries, page chains and merged name lists.

Extraction is regular expressions over the stored HTML (JVM-side); only HTML
entity decoding runs in Python, in Arrow batches. Page chains are followed by
links of doubling length, so a chain of a thousand pages takes ten joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nomina.functions.html import html_unescape

CATEGORY_TAGS = ("anglicised", "irish_origin", "welsh")
RANKED_TAG = "eaw_top250"
DEFAULT_HOST = "https://names-wiki.example.org"

MEMBER_BLOCK = '<div id="mw-pages">'
MEMBER_LINK = r"(?s)<li><a[^>]*>(.*?)</a>"
RANKED_ENTRY = r"(?s)<dd>\s*[0-9]+\..*?</dd>"
ANY_LINK = r"<a\s([^>]*)>([^<]*)"


def extract_category_links(pages: DataFrame, tags: Sequence[str] = CATEGORY_TAGS,
                           opening: str = MEMBER_BLOCK) -> DataFrame:
    """Link texts of the member block of each category page, in page order, entities kept."""
    rows = pages.filter(F.col("list_tag").isin(*tags))
    # The member block ends at the third closing div after its opening; without one it is no such block.
    begin = F.instr("html", opening)
    rest = F.col("html").substr(begin, F.length("html"))
    block = F.when((begin > 0) & (F.regexp_count(rest, F.lit("</div>")) >= 3), F.substring_index(rest, "</div>", 3))
    links = F.regexp_extract_all(block, F.lit(MEMBER_LINK), 1)
    return rows.select("page_id", F.posexplode(links).alias("_pos", "text")).select(
        "page_id", (F.col("_pos") + 1).cast("int").alias("position"), "text")


def extract_ranked_entries(pages: DataFrame, tag: str = RANKED_TAG) -> DataFrame:
    """`<dd>RANK. <a>NAME</a> COUNT</dd>` entries: rank, decoded name, count without thousands commas."""
    rows = pages.filter(F.col("list_tag") == tag)
    entries = rows.select("page_id", F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(RANKED_ENTRY), 0)).alias("_pos", "_e"))
    count_text = F.regexp_replace(F.regexp_extract(F.col("_e"), r"(?s)</a>\s*([0-9][0-9,]*)", 1), ",", "")
    return entries.select(
        "page_id", "_pos",
        F.regexp_extract(F.col("_e"), r"<dd>\s*([0-9]+)\.", 1).cast("int").alias("rank"),
        html_unescape(F.regexp_extract(F.col("_e"), r"(?s)<a[^>]*>(.*?)</a>", 1)).alias("name"),
        F.when(count_text != "", count_text.try_cast("bigint")).alias("count"),
        F.lit(tag).alias("origin"),
    )


def next_page_url(html: Column, host: str = DEFAULT_HOST) -> Column:
    """The decoded href of the first 'next page' link, host-prefixed when rooted; NULL when absent."""
    labels = F.regexp_extract_all(html, F.lit(ANY_LINK), 2)
    place = F.array_position(labels, "next page").cast("int")
    attributes = F.when(place > 0, F.try_element_at(F.regexp_extract_all(html, F.lit(ANY_LINK), 1), place))
    href = F.coalesce(F.replace(F.regexp_extract(attributes, 'href="([^"]*)"', 1), F.lit("&amp;"), F.lit("&")), F.lit(""))
    return F.when(href == "", F.lit(None)).when(href.startswith("/"), F.concat(F.lit(host), href)).otherwise(href)


def _positions(pages: DataFrame) -> DataFrame:
    """Place of each page (url, next_url) in its chain, counted from a page that no other links to.

    Each round follows links twice as long as the one before, until no more pages are reached. A page
    on several chains takes its earliest place. Pages on a ring without a start are left out.
    """
    jumps = pages.select(F.col("url").alias("here"), F.col("next_url").alias("there")).join(pages.select(F.col("url").alias("there")), "there")
    starts = pages.join(jumps.select(F.col("there").alias("url")), "url", "left_anti")
    reached = starts.select("url", F.col("url").alias("first_url"), F.lit(1).alias("position")).checkpoint()
    step, before, now = 1, -1, reached.count()
    while now > before:
        further = reached.join(jumps, F.col("url") == F.col("here")).select(F.col("there").alias("url"), "first_url", (F.col("position") + step).alias("position"))
        best = reached.union(further).groupBy("url").agg(F.min(F.struct("position", "first_url")).alias("best"))
        reached = best.select("url", "best.first_url", "best.position").checkpoint()
        longer = jumps.join(jumps.select(F.col("here").alias("there"), F.col("there").alias("end")), "there")
        jumps = longer.select("here", F.col("end").alias("there")).checkpoint()
        step, before, now = step * 2, now, reached.count()
    return reached


def category_page_order(spark: SparkSession, pages: DataFrame, tags: Sequence[str] = CATEGORY_TAGS,
                        host: str = DEFAULT_HOST) -> DataFrame:
    """Pages of each category chained by their next-page links: first_url, position, missing links."""
    rows = pages.filter(F.col("list_tag").isin(*tags))
    latest = rows.withColumn("_r", F.row_number().over(Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())))
    nodes = latest.filter(F.col("_r") == 1).select("url", "page_id", next_page_url(F.col("html"), host).alias("next_url"))
    nodes = nodes.checkpoint()
    first = _positions(nodes)
    first = first.join(nodes, "url")
    known = nodes.select(F.col("url").alias("_known"))
    return first.join(known, first.next_url == known._known, "left").select(
        "url", "page_id", "next_url", "first_url", F.col("position").cast("int").alias("position"),
        (F.col("next_url").isNotNull() & F.col("_known").isNull()).alias("next_missing"),
    )


def clean_entry(text: Column) -> Column:
    """Decode entities, cut from the first '(' and trim."""
    decoded = html_unescape(text)
    return F.trim(F.regexp_replace(decoded, r"(?s)\(.*$", ""))


def _ordered_entries(spark: SparkSession, pages: DataFrame, tags: Sequence[str]) -> DataFrame:
    links = extract_category_links(pages, tags)
    order = category_page_order(spark, pages, tags).select("page_id", "first_url", F.col("position").alias("page_position"))
    tag_order = F.lit(None).cast("int")
    for i, t in enumerate(tags):
        tag_order = F.when(F.col("list_tag") == t, F.lit(i)).otherwise(tag_order)
    tagged = links.join(pages.select("page_id", "list_tag"), "page_id").join(order, "page_id")
    return tagged.select("list_tag", tag_order.alias("tag_order"), "first_url", "page_position", "position",
                         clean_entry(F.col("text")).alias("name"))


def merge_tagged_lists(spark: SparkSession, pages: DataFrame, tags: Sequence[str] = ("anglicised", "irish_origin")) -> DataFrame:
    """Names of several tagged lists merged case-insensitively: first spelling wins, tags joined in tag order."""
    entries = _ordered_entries(spark, pages, tags)
    lowered = F.lower(F.col("name"))
    meta = (lowered == "") | (lowered == "irish surnames") | lowered.startswith("list of ") | lowered.startswith("clan ") | lowered.startswith("category:")
    kept = entries.filter(~meta)
    order = F.struct("tag_order", "first_url", "page_position", "position")
    merged = kept.groupBy(F.upper(F.col("name")).alias("_key")).agg(
        F.min_by(F.col("name"), order).alias("name"),
        F.array_sort(F.collect_set(F.struct("tag_order", "list_tag"))).alias("_tags"),
    )
    return merged.select("name", F.array_join(F.transform("_tags", lambda t: t["list_tag"]), ",").alias("origin"))


def merge_prefer_ranked(spark: SparkSession, pages: DataFrame, plain_tag: str = "welsh", ranked_tag: str = RANKED_TAG) -> DataFrame:
    """A plain tagged list merged with a ranked list; ranked data wins and tags are joined."""
    plain = _ordered_entries(spark, pages, (plain_tag,))
    lowered = F.lower(F.col("name"))
    plain = plain.filter((lowered != "") & (lowered != "welsh surnames")).select(
        "name", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("bigint").alias("count"),
        F.lit(1).alias("_priority"), F.struct(F.col("first_url"), F.col("page_position").cast("bigint").alias("a"),
                                             F.col("position").cast("bigint").alias("b")).alias("_order"))
    ranked = extract_ranked_entries(pages, ranked_tag).select(
        "name", "rank", "count", F.lit(0).alias("_priority"),
        F.struct(F.lit("").alias("first_url"), F.col("page_id").cast("bigint").alias("a"), F.col("rank").cast("bigint").alias("b")).alias("_order"))
    both = ranked.unionByName(plain)
    merged = both.groupBy(F.upper(F.col("name")).alias("_key")).agg(
        F.min_by(F.struct("name", "rank", "count"), F.struct("_priority", "_order")).alias("_best"),
        F.max(F.col("_priority") == 0).alias("_has_ranked"),
        F.max(F.col("_priority") == 1).alias("_has_plain"),
    )
    origin = (F.when(F.col("_has_ranked") & F.col("_has_plain"), F.lit(f"{plain_tag},{ranked_tag}"))
              .when(F.col("_has_ranked"), F.lit(ranked_tag)).otherwise(F.lit(plain_tag)))
    return merged.select("_best.name", F.col("_best.rank").cast("int").alias("rank"),
                         F.col("_best.count").cast("bigint").alias("count"), origin.alias("origin"))


def harvest_surname_lists(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The two merged surname lists (ni and wales) as one table with a list column."""
    ni = merge_tagged_lists(spark, pages).select(F.lit("ni").alias("list"), "name", F.lit(None).cast("int").alias("rank"),
                                                 F.lit(None).cast("bigint").alias("count"), "origin")
    wales = merge_prefer_ranked(spark, pages).select(F.lit("wales").alias("list"), "name", "rank", "count", "origin")
    return ni.unionByName(wales)
