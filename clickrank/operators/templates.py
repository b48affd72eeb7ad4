"""Infer each host's article field selectors from its pages.

Boilerplate such as menus, logos and footers repeats on every page, while article content varies. The body selector
is therefore the path with the greatest total length of distinct text. The title, date and image selectors are the
paths with the most distinct headings, dates and images.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lower,
    when,
)

from clickrank.core.joins import lookup_join
from clickrank.core.ranking import first_row_per_group
from clickrank.core.scratch import materialize
from clickrank.functions import urls
from clickrank.functions.html import Selectors, path_values
from clickrank.functions.times import parse_page_date
from clickrank.session import repartition_small_scan

SELECTORS_SCHEMA = ", ".join(f"{name} string" for name in ("host", *Selectors._fields))

# Maps the selector of each single-valued field to the column it extracts.
_SINGLE_FIELDS = {"title": "title", "date": "pub_date", "image": "img_href"}


def compute_path_totals(pages: DataFrame) -> DataFrame:
    """Aggregate page content by `host`, `path` and `tag`. A path is an element with its parent, such as `div.text>p`.

    `pages` counts the pages with a text or image source at the path, `texts` the distinct values, and `text_chars`
    their total length. `leads` and `dates` count the distinct values and dates that appear first at the path on a
    page. Texts are deduplicated by SHA-256, so raw text is never shuffled and each task emits one row per text,
    regardless of how many of its pages contain it.
    """
    parsed = repartition_small_scan(
        pages.filter("html IS NOT NULL").select("url", "html")
    )
    parsed = parsed.select(
        urls.host_key(col("url")).alias("host"), inline(path_values(col("html")))
    )
    nodes = parsed.selectExpr("host", "path", "tag", "posexplode(texts) AS (at, text)")
    nodes = nodes.withColumn("date", when(col("at") == 0, parse_page_date(col("text"))))
    distinct_texts = nodes.groupBy(
        "host", "path", "tag", expr("unhex(sha2(text, 256))")
    ).agg(
        expr("count_if(at = 0) AS pages"),
        expr("max(char_length(text)) AS chars"),
        F.max("date").alias("date"),
    )
    totals = distinct_texts.groupBy("host", "path", "tag").agg(
        F.sum("pages").alias("pages"),
        count("*").alias("texts"),
        F.sum("chars").alias("text_chars"),
        expr("count_if(pages > 0) AS leads"),
        count_distinct("date").alias("dates"),
    )
    return materialize(totals)


def compute_path_statistics(totals: DataFrame) -> DataFrame:
    """Return `host, path, pages, texts, text_chars, is_body` for the non-image paths from `compute_path_totals`."""
    paths = totals.filter("tag != 'img'").select(
        "host", "path", "pages", "texts", "text_chars"
    )
    body_paths = paths.groupBy("host").agg(
        expr("min(struct(-text_chars, path)).path AS body")
    )
    return lookup_join(paths, body_paths, "host").selectExpr(
        *paths.columns, "path = body AS is_body"
    )


def build_selector_table(
    paths: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Build each host's selectors from its inferred body path and any manual `overrides`, which take precedence."""
    inferred = paths.filter("is_body").selectExpr("host", "path")
    if overrides is None:
        overrides = inferred.selectExpr(
            "host", *(f"string(NULL) AS {name}" for name in Selectors._fields)
        ).limit(0)
    manual_selectors = overrides.withColumn("host", lower("host"))
    return (
        manual_selectors.join(inferred, "host", "full")
        .withColumn("body", coalesce("body", "path"))
        .drop("path")
    )


def infer_single_field_selectors(
    selectors: DataFrame, totals: DataFrame, extracted: DataFrame
) -> DataFrame:
    """Infer the title, date and image paths missing from `selectors`, given the fields already `extracted`.

    For each field, select the path with the most distinct headings, dates or image sources in first position. Ties
    go to the path with the fewest other values, which favours the article's own field over a list of teasers. The
    path replaces the default only if it varies across pages and yields more than twice as many distinct values.
    """
    count_exprs = "'title', if(tag RLIKE '^h[1-6]$', leads, 0), 'date', dates, 'image', if(tag = 'img', leads, 0)"
    candidates = totals.selectExpr(
        "host", "path", "tag", "texts", f"stack(3, {count_exprs}) AS (field, offered)"
    )
    best_paths = first_row_per_group(
        candidates.filter("offered > 1"),
        ["host", "field"],
        "offered DESC, texts, tag, path",
    )

    value_exprs = ", ".join(
        f"'{field}', string({column})" for field, column in _SINGLE_FIELDS.items()
    )
    baseline = extracted.select(
        urls.host_key(col("url")).alias("host"),
        expr(f"stack(3, {value_exprs}) AS (field, own)"),
    )
    baseline = baseline.dropna().distinct().groupBy("host", "field").count()
    accepted = best_paths.join(baseline, ["host", "field"], "left").filter(
        "offered > 2 * ifnull(count, 0)"
    )
    inferred = accepted.groupBy("host").agg(
        expr("map_from_entries(collect_list(struct(field, path))) AS inferred")
    )
    filled_columns = {
        field: coalesce(field, col("inferred")[field]) for field in _SINGLE_FIELDS
    }
    return (
        selectors.join(inferred, "host", "left")
        .withColumns(filled_columns)
        .drop("inferred")
    )
