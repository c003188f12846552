"""Report-file links found in landed index pages, and each area's file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Links ending in .csv or .xlsx inside an href attribute.
DEFAULT_LINK_PATTERN = r'(?<=href=")[^"]+\.(?:csv|xlsx)(?=")'

# The current year's file of areas with ``twocol_ascii`` reports, which no index page links to.
ROLLING_FILE = "eria_jyukyu.csv"


def extract_file_links(pages: DataFrame, pattern: str = DEFAULT_LINK_PATTERN) -> DataFrame:
    """Every match of ``pattern`` in each page, in page order, duplicates kept.

    ``link`` is the page URL followed directly by the matched text.
    """
    matches = pages.select(
        "page_id", "utility", "url",
        F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(pattern), F.lit(0))).alias("position", "text"),
    )
    return matches.select(
        "page_id", F.col("position").cast("int").alias("position"), "utility",
        F.concat(F.col("url"), F.col("text")).alias("link"),
    )


def newest_pages(pages: DataFrame) -> DataFrame:
    """Each area's latest index page (ties: highest page_id)."""
    winners = (
        pages.select("utility", F.struct("fetched_at", "page_id").alias("_k"))
        .groupBy("utility")
        .agg(F.max("_k").alias("_k"))
        .select(F.col("_k.page_id").alias("page_id"))
    )
    return pages.join(winners, "page_id", "left_semi")


def file_manifest(pages: DataFrame, landed: DataFrame, sorted: bool = False) -> DataFrame:
    """Ordered report files of each area from its newest index page, marking landed ones.

    ``seq`` follows page order, or ascending link text (stable) when
    ``sorted``. The window runs over the links of one page per area.
    """
    links = extract_file_links(newest_pages(pages))
    order = [F.col("link").asc(), F.col("position").asc()] if sorted else [F.col("position").asc()]
    seq = F.row_number().over(Window.partitionBy("utility").orderBy(*order))
    numbered = links.withColumn("seq", seq.cast("int"))
    paths = landed.select(F.col("path").alias("link")).distinct().withColumn("landed", F.lit(True))
    out = numbered.join(paths, "link", "left")
    return out.select("utility", "seq", "link", F.coalesce(F.col("landed"), F.lit(False)).alias("landed"))


def report_download_list(pages: DataFrame, grid_areas: DataFrame, landed: DataFrame,
                         fixed_files: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every report file a refresh must fetch: links of each area's newest page, then its fixed files.

    ``fixed_files`` are pairs of area and URL in the wanted order, for files that no page
    links to, such as the rolling file of the current year. By default each
    ``twocol_ascii`` area has one beside its index page. A link that is also a fixed file is
    listed once, as fixed. ``fetches`` and ``last_fetched_at`` tell what has landed.
    """
    areas = grid_areas.select("utility").distinct()
    if fixed_files is None:
        fixed = grid_areas.filter("layout = 'twocol_ascii'").select(
            "utility", F.concat("index_url", F.lit(ROLLING_FILE)).alias("link"), F.lit(0).alias("place"))
    else:
        rows = [(utility, url, place) for place, (utility, url) in enumerate(fixed_files)]
        fixed = grid_areas.sparkSession.createDataFrame(rows, "utility string, link string, place int").join(areas, "utility", "left_semi")
    found = extract_file_links(newest_pages(pages)).select("utility", "link").distinct().join(areas, "utility", "left_semi")
    found = found.join(fixed, ["utility", "link"], "left_anti").withColumn("place", F.lit(-1))
    order = Window.partitionBy("utility").orderBy("place", "link")
    fetched = landed.groupBy(F.col("path").alias("link")).agg(
        F.count(F.lit(1)).alias("fetches"), F.max("fetched_at").alias("last_fetched_at"))
    listed = found.unionByName(fixed).withColumn("seq", F.row_number().over(order))
    return listed.join(fetched, "link", "left").select(
        "utility", "seq", "link", (F.col("place") >= 0).alias("is_fixed"),
        F.coalesce("fetches", F.lit(0)).alias("fetches"), "last_fetched_at")


def extract_file_links_sql(pattern: str = DEFAULT_LINK_PATTERN) -> str:
    """A statement of the link extraction without regular-expression lookaround.

    The default pattern is rewritten as a capture group, which means the same
    for non-overlapping matches; used to check the Spark version independently.
    """
    assert pattern == DEFAULT_LINK_PATTERN
    return r"""
SELECT page_id, CAST(pos - 1 AS INTEGER) AS position, utility, url || m AS link
FROM (SELECT page_id, utility, url,
             unnest(regexp_extract_all(html, 'href="([^"]+\.(?:csv|xlsx))"', 1)) AS m,
             generate_subscripts(regexp_extract_all(html, 'href="([^"]+\.(?:csv|xlsx))"', 1), 1) AS pos
      FROM index_pages) x
"""
