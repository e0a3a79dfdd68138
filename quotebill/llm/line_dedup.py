"""Remove boilerplate lines: lines that too many pages of the same host carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import free_name, saved_table

#: A line on more than this share of a host's pages is boilerplate of that host. Notices and
#: menus that only some sections of a site carry are on few of its pages, ordinary lines on fewer.
MAX_PAGE_RATIO = 0.01
#: No line on fewer pages than this is boilerplate, however few pages its host has.
MIN_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(
    pages: DataFrame, host: str, text: str, max_ratio: float = MAX_PAGE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``(host, lines)``: per host, the 64-bit keys of its boilerplate lines.

    A page counts once for each different line it has; outer blanks don't tell lines
    apart and blank lines never count. A host's list has at most ``1 / max_ratio`` times
    as many lines as one of its pages has on average, however many pages there are.
    """
    known = pages.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), F.col(text).alias("text"))
    blank = _line_key(F.lit(""))
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    counts = (
        known.select("host", F.explode(keys).alias("line"))
        .where(F.col("line") != blank)
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
    )
    totals = known.groupBy("host").agg(F.count("*").alias("pages"))
    return (
        counts.join(totals, "host")
        .where(F.col("n") > F.col("pages") * max_ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    max_ratio: float = MAX_PAGE_RATIO,
    min_pages: int = MIN_PAGES,
    dropped: str | None = None,
) -> DataFrame:
    """``docs`` with the boilerplate lines of their host taken out of ``text``.

    Every row and column stays; ``dropped``, if given, names a column (replaced if it
    exists) for the number of lines taken out. A text of nothing but boilerplate becomes
    ``''``. Null texts stay null; rows without a host stay as they are, as there is no
    site to compare them with. Repeated rows count as so many pages.
    """
    key, lines = free_name(docs, "boilerplate_host"), free_name(docs, "boilerplate_keys")
    found = saved_table(boilerplate_lines(docs, host, text, max_ratio, min_pages), "boilerplate")
    joined = docs.join(found.toDF(key, lines), F.col(host) == F.col(key), "left")
    before = F.split(F.col(text), "\n")
    kept = F.filter(before, lambda line: ~F.array_contains(F.col(lines), _line_key(line)))
    out = joined
    if dropped:
        out = out.withColumn(dropped, F.when(F.col(lines).isNull() | F.col(text).isNull(), 0).otherwise(
            F.size(before) - F.size(kept)))
    out = out.withColumn(text, F.when(F.col(lines).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
    return out.drop(key, lines)
