"""Jobs that segment the site's articles and detect out-of-vocabulary words. Inputs are Parquet tables."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from clickrank.core import storage
from clickrank.core.scratch import materialize, scope
from clickrank.defaults import SEED
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import lexicon_growth, new_words
from clickrank.operators.character_model import CharacterModel
from clickrank.operators.segmentation import segment_by_probability
from clickrank.session import run_concurrently, repartition_small_scan
from clickrank.sources import tables


@scope()
def segment_unknown_words(
    spark: SparkSession,
    *,
    articles: str,
    lexicon: str,
    output: str,
    character_model: str | None = None,
    withheld_percent: int = new_words.HOLDOUT_PERCENT,
    seed: int = SEED,
) -> JobResult:
    """Segment and tag each article body, including out-of-vocabulary words such as new names.

    Loads `character_model` if it exists, otherwise fits it on the lexicon and saves it. Overwrites the tables `pieces`
    and `new_words` (out-of-vocabulary words). Holds out `withheld_percent` of the lexicon and reports how well those
    words are recovered. This evaluation costs two extra segmentation passes; set the percentage to 0 to skip it.
    """
    bodies = repartition_small_scan(
        tables.read_with_schema(spark, articles, "site_news").select("news_id", "body")
    )
    text_args = (bodies, "news_id", col("body"))
    lexicon_df = tables.read_with_schema(spark, lexicon, "lexicon")

    def segment_articles():
        path = character_model or f"{output}/character_model"
        is_saved = storage.is_write_complete(spark, path)
        model = (
            CharacterModel.load(spark, path)
            if is_saved
            else CharacterModel.fit(lexicon_df).save(path)
        )
        segmented = tables.replace(
            segment_by_probability(*text_args, lexicon_df, model).drop("body"),
            f"{output}/pieces",
        )
        return segmented, tables.replace(
            new_words.find_lexicon_candidates(segmented, lexicon_df),
            f"{output}/new_words",
        )

    def evaluate_holdout() -> dict | None:
        is_held_out = new_words.is_held_out(withheld_percent, seed)
        return (
            new_words.evaluate_word_recovery(*text_args, lexicon_df, is_held_out)
            if withheld_percent
            else None
        )

    (segmented, candidates), holdout_metrics = run_concurrently(
        spark, segment_articles, evaluate_holdout
    )
    return finalize_job(
        segmented, output, new_words=candidates.count(), withheld_words=holdout_metrics
    )


@scope()
def grow_lexicon(
    spark: SparkSession,
    *,
    articles: str,
    lexicon: str,
    output: str,
    min_variety: int = lexicon_growth.MIN_VARIETY,
) -> JobResult:
    """Extend the lexicon with new words that occur in diverse contexts, for use in later segmentation runs.

    A word needs at least `min_variety` distinct neighbours on each side. Overwrites `candidates` with statistics for
    every candidate, and `lexicon` with the existing and accepted entries. That lexicon can be the next run's input.
    """
    bodies = repartition_small_scan(
        tables.read_with_schema(spark, articles, "site_news").select("news_id", "body")
    )
    # Materialize the input lexicon because this job may overwrite the same path.
    lexicon_df = materialize(tables.read_with_schema(spark, lexicon, "lexicon"))
    segmented = segment_by_probability(
        bodies, "news_id", col("body"), lexicon_df, CharacterModel.fit(lexicon_df)
    )
    evaluated = lexicon_growth.evaluate_candidates(
        materialize(segmented.select("pieces", "tags")), lexicon_df, min_variety
    )
    candidates = tables.replace(evaluated, f"{output}/candidates")
    tables.replace(lexicon_growth.grown(lexicon_df, candidates), f"{output}/lexicon")
    metrics = candidates.selectExpr(
        "count(*) AS candidates", "count_if(accepted) AS accepted"
    )
    return finalize_job(candidates, output, **metrics.first().asDict())
