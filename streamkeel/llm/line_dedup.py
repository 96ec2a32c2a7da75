"""Remove boilerplate lines: lines that a large share of one site's pages contain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.session import stored


def _line_key(line: Column) -> Column:
    """Lines are equal if their text is, white space at either end aside."""
    return F.md5(F.trim(line))


def _line_keys(text: Column) -> Column:
    """The keys of a page's distinct lines, blank ones aside."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    return F.array_distinct(F.transform(lines, _line_key))


def _page_key(text: Column) -> Column:
    """Pages are copies if they have the same set of lines."""
    return F.md5(F.array_join(F.sort_array(_line_keys(text)), ""))


def boilerplate_lines(
    docs: DataFrame, site_col: str, text_col: str, boilerplate_ratio: float, min_pages: int
) -> DataFrame:
    """``(site, total, counts, lines)``: per site, the keys of lines on more than ``boilerplate_ratio`` of its pages.

    ``total`` counts the site's pages, and ``counts`` has each line with the
    number of pages that contain it.  A site has at most its mean number of
    lines per page, divided by the ratio, of such lines, however many pages it
    has.
    """
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text"))
    on_pages = (
        pages.select("site", F.explode(_line_keys(F.col("text"))).alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    totals = pages.groupBy(F.col("site").alias("of_site")).agg(F.count(F.lit(1)).alias("total"))
    return (
        on_pages.join(totals, F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("pages") > boilerplate_ratio * F.col("total"))
        .groupBy("site", "total")
        .agg(F.collect_list(F.struct("line", "pages")).alias("counts"))
        .withColumn("lines", F.col("counts.line"))
    )


def copied_pages(
    docs: DataFrame, found: DataFrame, site_col: str, text_col: str, boilerplate_ratio: float, min_pages: int
) -> DataFrame:
    """``(copy_site, copy, spared)``: pages with so many copies that these alone make every line boilerplate.

    ``spared`` has the lines of ``found`` that are no boilerplate once the
    copies count as one page.  A site has at most ``1 / boilerplate_ratio``
    such pages.
    """
    copies = (
        docs.groupBy(F.col(site_col).alias("copy_site"), _page_key(F.col(text_col)).alias("copy"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= min_pages)
    )
    further = F.col("copies") - 1
    rare = F.filter(
        "counts",
        lambda line: (line["pages"] - further < min_pages)
        | (line["pages"] - further <= boilerplate_ratio * (F.col("total") - further)),
    )
    return (
        copies.join(found, F.col("copy_site").eqNullSafe(F.col("site")))
        .where(F.col("copies") > boilerplate_ratio * F.col("total"))
        .select("copy_site", "copy", rare["line"].alias("spared"))
    )


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    boilerplate_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text_col``, and ``n_dropped_lines`` added.

    A line is boilerplate where more than ``boilerplate_ratio`` of the site's
    pages, and at least ``min_pages``, contain it.  It is cut from every page,
    however little of the page is left, with one exception: where that many
    pages have the same set of lines, they are copies, and keep the lines that
    are common only because of them.  Copies are for document de-duplication.
    Blank lines always stay.  A null site is a site of its own; a null text
    stays null and loses no line.  Other columns, whatever their names, pass
    unchanged; an existing ``n_dropped_lines`` is replaced.
    """
    limits = (site_col, text_col, boilerplate_ratio, min_pages)
    found = stored(boilerplate_lines(docs, *limits), "boilerplate")
    copied = stored(copied_pages(docs, found, *limits), "copied-pages")
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("page")
    page = docs.select(
        own,
        F.col(site_col).alias("of_site"),
        _page_key(F.col(text_col)).alias("page_key"),
        F.split(text_col, "\n").alias("all_lines"),
    )
    joined = page.join(found.select("site", "lines"), F.col("of_site").eqNullSafe(F.col("site")), "left").join(
        copied, F.col("of_site").eqNullSafe(F.col("copy_site")) & (F.col("page_key") == F.col("copy")), "left"
    )
    kept = F.filter(
        "all_lines",
        lambda line: ~F.array_contains("lines", _line_key(line))
        | (F.trim(line) == "")
        | F.coalesce(F.array_contains("spared", _line_key(line)), F.lit(False)),
    )
    text = F.col("page").getField(text_col)
    cut = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    is_cut = F.coalesce(F.size("kept") < F.size("all_lines"), F.lit(False))
    columns = [
        F.when(is_cut, F.array_join("kept", "\n")).otherwise(text).alias(c)
        if c == text_col
        else F.col("page").getField(c).alias(c)
        for c in docs.columns
        if c != "n_dropped_lines"
    ]
    dropped = F.when(is_cut, F.size("all_lines") - F.size("kept")).otherwise(0)
    return cut.select(*columns, dropped.alias("n_dropped_lines"))
