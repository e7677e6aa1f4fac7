"""Site-level line deduplication: lines that appear on many of a site's pages are boilerplate.

A line's frequency is the fraction of the site's pages that contain it. Only 64-bit line hashes are
shuffled, and their counts are pre-aggregated before the shuffle. A site can have at most
1 / `max_ratio` times as many boilerplate lines as its average page has lines, so they fit in a
single array regardless of the site's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from strayscan.llm.frames import WORD, nest_columns, text_or_empty, unnest_columns
from strayscan.operators.grouping import Grouping
from strayscan.sources.scratch import ScratchTables, materialize

MAX_RATIO = 0.05
# On a small site a single page can exceed the ratio, so also require a minimum page count.
MIN_PAGES = 3

_SITE_GROUPING = Grouping(("site",))
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host, without user info or port. Return null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def remove_boilerplate(
    pages: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of the site's pages.

    Returns every row with the cleaned `text`, `n_lines` and `n_dropped_lines`, which overwrite any
    columns of the same name. Lines are split on newlines and matched exactly. Blank lines are kept.

    Pages with identical text count once, so duplicates do not inflate line frequencies. Rows with
    a null site are treated as one site. Null text stays null, has no lines and does not count as a
    page. Lines exactly at the threshold are kept. Empty input produces empty output.
    """
    cleaned = _strip_boilerplate(pages, site, max_ratio, min_pages)
    return unnest_columns(cleaned, "text", "n_lines", "n_dropped_lines")


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Like `remove_boilerplate`, but return only the input columns."""
    cleaned = _strip_boilerplate(pages, site, max_ratio, min_pages)
    return unnest_columns(
        cleaned.select(col("row").withField("text", col("text")).alias("row"))
    )


def _strip_boilerplate(
    pages: DataFrame, site: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must lie in (0, 1], not {max_ratio}")
    sites = _boilerplate_by_site(pages, site, max_ratio, min_pages)
    max_hashes = sites.agg(F.max(size("boilerplate"))).first()[0] or 1
    df = pages.select(nest_columns(pages.columns), site.alias("site"))
    df = _SITE_GROUPING.counted_in(sites).attach(
        df, sites, size="n_rows", per_group=max_hashes
    )
    df = df.withColumn("lines", split("row.text", "\n"))
    content_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(col("boilerplate"), xxhash64(line)),
    )
    n_lines, n_content_lines = (
        coalesce(array_size(name), lit(0)) for name in ("lines", "kept")
    )
    return df.withColumn("kept", content_lines).select(
        "row",
        array_join("kept", "\n").alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        (n_lines - n_content_lines).cast("bigint").alias("n_dropped_lines"),
    )


def _boilerplate_by_site(
    pages: DataFrame, site: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Materialize one row per `site`, with `n_rows` and the sorted `boilerplate` line hashes."""
    lines = F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    hashed = pages.select(
        site.alias("site"),
        when(col("text").isNotNull(), xxhash64("text")).alias("page"),
        array_distinct(transform(lines, lambda line: xxhash64(line))).alias("lines"),
    )
    with ScratchTables() as scratch:
        distinct_pages = scratch.store(hashed.groupBy("site", "page", "lines").count())
        site_totals = scratch.store(
            distinct_pages.groupBy("site").agg(
                count("page").alias("n_pages"), F.sum("count").alias("n_rows")
            )
        )
        by_line = distinct_pages.select("site", explode("lines").alias("line")).groupBy(
            "site", "line"
        )
        candidates = by_line.count().filter(col("count") >= min_pages)
        candidates = _SITE_GROUPING.counted_in(site_totals).attach(
            candidates, site_totals, size="n_pages"
        )
        frequent = candidates.filter(col("count") / col("n_pages") > max_ratio)
        site_hashes = frequent.groupBy("site").agg(
            sort_array(collect_list("line")).alias("lines")
        )
        site_hashes = site_hashes.withColumnRenamed("site", "own_site")
        sites = site_totals.join(
            site_hashes, col("site").eqNullSafe(col("own_site")), "left"
        )
        boilerplate = coalesce("lines", array().cast("array<bigint>"))
        return materialize(
            sites.select("site", "n_rows", boilerplate.alias("boilerplate"))
        )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, which stays cheap for long pages with large templates."""
    n_steps = length(F.bin(size(sorted_array)))

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    floor_index = aggregate(sequence(n_steps - 1, lit(0)), lit(0), search_step)
    return get(sorted_array, floor_index).eqNullSafe(value)
