"""Story threads: link each article to its most similar earlier article and to the root of the resulting chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from clickrank.core.joins import lookup_join, union_by_name
from clickrank.core.scratch import materialize, materialize_with_metrics
from clickrank.operators.related import THRESHOLD
from clickrank.operators.threshold_join import WordVectors


def build_story_threads(articles: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return `news_id, related, source_id, similarity, story_id` given `news_id, pub_date` and sorted `terms`.

    Articles are related if their cosine similarity is at least `threshold`, and no such pair is missed. An article's
    source is the most similar related article that precedes it by date and then id, with ties going to the earliest.
    Articles with identical terms are deduplicated before the join, so duplicates are counted but never paired.
    """
    articles, metrics = materialize_with_metrics(articles, articles="count(*)")
    texts = articles.filter("size(terms) > 0").groupBy("terms")
    texts = texts.agg(
        expr("min(struct(pub_date, news_id)) AS original"), count("*").alias("copies")
    )
    texts = materialize(texts.withColumn("text", monotonically_increasing_id()))
    pairs = WordVectors.of(texts, metrics["articles"]).pairs(threshold)

    symmetric_pairs = pairs.selectExpr(
        "similarity", "stack(2, a, b, b, a) AS (text, other)"
    )
    neighbours = texts.selectExpr("text AS other", "original AS relative", "copies")
    edges = lookup_join(
        lookup_join(symmetric_pairs, neighbours, "other"),
        texts.select("text", "original"),
        "text",
    )
    closest_expr = "min(struct(-similarity AS distance, relative)) FILTER (WHERE relative < original) AS closest"
    neighbour_stats = edges.groupBy("text").agg(
        F.sum("copies").alias("relatives"), expr(closest_expr)
    )
    originals = texts.join(neighbour_stats, "text", "left").selectExpr(
        "terms",
        "original.news_id AS original_id",
        "ifnull(relatives, 0) + copies - 1 AS related",
        "closest.relative.news_id AS source_id",
        "-closest.distance AS similarity",
    )
    originals = materialize(originals)
    roots = find_roots(originals.select("original_id", "source_id")).toDF(
        "original_id", "story_id"
    )

    joined = lookup_join(
        lookup_join(articles, originals, "terms", "left").drop("terms"),
        roots,
        "original_id",
        "left",
    )
    links_to_original = "news_id != original_id AND similarity IS DISTINCT FROM 1"
    return joined.selectExpr(
        "news_id",
        "ifnull(related, 0) AS related",
        f"if({links_to_original}, original_id, source_id) AS source_id",
        f"if({links_to_original}, 1D, similarity) AS similarity",
        "ifnull(story_id, news_id) AS story_id",
    )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return `node, root` for a forest given as (node, parent) rows, where roots have a null parent.

    Uses pointer jumping: each iteration points unresolved nodes at their ancestor's ancestor. A chain of length n
    takes log n iterations, and resolved nodes are not rewritten.
    """
    current = edges.toDF("node", "parent").selectExpr(
        "node", "ifnull(parent, node) AS root", "parent IS NULL AS done"
    )
    resolved = []
    while True:
        current, metrics = materialize_with_metrics(
            current, waiting="count_if(NOT done)"
        )
        resolved.append(current.filter("done"))
        if not metrics["waiting"]:
            return union_by_name(resolved).drop("done")
        unresolved = current.filter("NOT done")
        ancestors = union_by_name([*resolved, unresolved]).withColumnRenamed(
            "node", "ancestor"
        )
        current = lookup_join(
            unresolved.selectExpr("node", "root AS ancestor"), ancestors, "ancestor"
        ).drop("ancestor")
