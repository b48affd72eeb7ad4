"""Topic coherence evaluation, based on the co-occurrence of each topic's top terms in held-out articles.

Term pairs are scored by normalised pointwise mutual information (NPMI): -1 if they never co-occur, 0 if independent,
and 1 if they only occur together. Unlike training likelihood, NPMI does not simply grow with the number of topics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, broadcast, collect_set, expr, lower

from clickrank.core.scratch import materialize, materialize_with_metrics
from clickrank.functions.text import split_words
from clickrank.operators.corpus import filter_by_side

TERMS_PER_TOPIC = 10

_TOPIC_KEYS = ["topics", "topic"]


def unseen_articles(articles: DataFrame) -> DataFrame:
    """Return the test articles whose ID does not appear in the train split."""
    return filter_by_side(articles, "test").join(
        filter_by_side(articles, "train").select("news_id"), "news_id", "left_anti"
    )


def score_topics(topic_terms: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add `unseen_articles, coherence, model_coherence, chosen` to each model's `topics, topic, terms` rows.

    A topic's coherence is the mean NPMI of its term pairs; topics with fewer than two terms are dropped. The model
    with the highest mean coherence is chosen, with ties going to fewer `topics`. The term lists are bounded by
    model size and are broadcast. The articles are scanned once, and tasks shuffle only the article count for each
    subset of a topic's terms.
    """
    topic_terms = materialize(topic_terms.filter("size(terms) > 1"))
    exploded_terms = topic_terms.selectExpr(
        *_TOPIC_KEYS, "terms", "explode(terms) AS term"
    )
    all_terms = exploded_terms.agg(collect_set("term")).scalar()
    article_terms = held_out.select(
        array_intersect(split_words(lower("words")), all_terms).alias("held")
    )
    article_terms, metrics = materialize_with_metrics(
        article_terms, articles="count(*)"
    )
    num_articles = f"{metrics['articles']}L"

    matches = article_terms.selectExpr("held", "explode(held) AS term").join(
        broadcast(exploded_terms), "term"
    )
    subsets = matches.selectExpr(
        *_TOPIC_KEYS, "term", "array_intersect(terms, held) AS terms"
    ).filter("term = get(terms, 0)")
    subsets = (
        subsets.groupBy(*_TOPIC_KEYS, "terms")
        .count()
        .union(topic_terms.selectExpr(*_TOPIC_KEYS, "terms", "0L"))
    )
    # Include self-pairs, which give each term's document frequency.
    pairs = subsets.selectExpr("*", "explode(terms) AS one").selectExpr(
        "*", "explode(terms) AS other"
    )
    pairs = pairs.groupBy(*_TOPIC_KEYS, "one", "other").agg(
        F.sum("count").cast("double").alias("together")
    )
    doc_freq_exprs = (
        f"max(together) OVER (PARTITION BY topics, topic, {column}) AS with_{column}"
        for column in ("one", "other")
    )
    npmi_expr = f"ln(together * {num_articles} / (with_one * with_other)) / ln({num_articles} / together)"
    score_expr = f"CASE together WHEN 0 THEN -1D WHEN {num_articles} THEN 1D ELSE {npmi_expr} END"
    scores = pairs.selectExpr("*", *doc_freq_exprs).filter("one < other")
    scores = scores.groupBy(*_TOPIC_KEYS).agg(expr(f"avg({score_expr}) AS coherence"))

    scored_topics = topic_terms.join(scores, _TOPIC_KEYS).selectExpr(
        *_TOPIC_KEYS,
        "terms",
        f"{num_articles} AS unseen_articles",
        "coherence",
        "avg(coherence) OVER (PARTITION BY topics) AS model_coherence",
    )
    best_model_expr = "first(topics) OVER (PARTITION BY unseen_articles ORDER BY model_coherence DESC, topics)"
    return materialize(scored_topics).selectExpr(
        "*", f"topics = {best_model_expr} AS chosen"
    )
