"""Text queries: word segmentation, vocabularies, TF-IDF and topic models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from clickrank.core.scratch import materialize
from clickrank.functions.text import is_plain_word, letter_runs, extract_word_tokens
from clickrank.jobs import segmenting
from clickrank.jobs import topics as jobs
from clickrank.operators import corpus, dump, lines, segmentation, tfidf
from clickrank.operators.topics import TopicSettings
from clickrank.plans import inputs
from clickrank.session import repartition_small_scan
from clickrank.sources import files, tables
from clickrank.sources.tables import load, get_table_path


def segment_most_probable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each site article's body into its most probable word sequence, with part-of-speech tags."""
    articles_df = repartition_small_scan(
        load(spark, data_dir, "site_news").select("news_id", "body")
    )
    segmented_df = segmentation.segment_by_probability(
        articles_df, "news_id", col("body"), load(spark, data_dir, "lexicon")
    )
    return segmented_df.drop("body")


def segment_unknown_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Segment site articles, detecting and tagging out-of-vocabulary words with a character model of the lexicon."""
    articles_path = get_table_path(data_dir, "site_news")
    lexicon_path = get_table_path(data_dir, "lexicon")
    output_dir = inputs.resolve_output_dir(spark, output)
    return segmenting.segment_unknown_words(
        spark, articles=articles_path, lexicon=lexicon_path, output=output_dir
    ).rows


def grow_lexicon(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return out-of-vocabulary words, their context diversity and whether they are added to `lexicon`."""
    articles_path = get_table_path(data_dir, "site_news")
    lexicon_path = get_table_path(data_dir, "lexicon")
    output_dir = inputs.resolve_output_dir(spark, output)
    return segmenting.grow_lexicon(
        spark, articles=articles_path, lexicon=lexicon_path, output=output_dir
    ).rows


def plain_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site article's distinct words, filtered by their characters rather than by part of speech."""
    articles_df = repartition_small_scan(
        load(spark, data_dir, "site_news").select("news_id", "title", "body")
    )
    word_lists = load(spark, data_dir, "lexicon"), load(spark, data_dir, "stop_words")
    text_col = concat_ws("_", "title", "body")
    return segmentation.with_word_sets(
        articles_df, "news_id", text_col, *word_lists, keep=is_plain_word()
    ).drop("title", "body")


def own_tokenizer_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize the raw documents into letter sequences instead of using the lexicon, and write the corpus as CSV."""
    documents_df = load(spark, data_dir, "documents")
    stop_words_df = load(spark, data_dir, "stop_words")
    corpus_df = materialize(
        dump.tokenize_corpus(
            documents_df, "doc_id", ["text"], stop_words_df, tokenizer=letter_runs
        )
    )
    files.DOCUMENT_CORPUS.write(
        corpus_df, f"{inputs.resolve_output_dir(spark, output)}/corpus"
    )
    return corpus_df.selectExpr("*", "regexp_count(words, '[^ ]+') AS word_count")


def article_word_clouds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each site article's word cloud weights and save them as the `word_clouds` table, sorted by article."""
    articles_df = repartition_small_scan(
        load(spark, data_dir, "site_news").select("news_id", "body")
    )
    word_lists = load(spark, data_dir, "lexicon"), load(spark, data_dir, "stop_words")
    word_clouds_df = segmentation.word_clouds(
        articles_df, "news_id", expr("replace(body, '?')"), *word_lists
    )
    return tables.replace(
        word_clouds_df.sortWithinPartitions("news_id"),
        f"{inputs.resolve_output_dir(spark, output)}/word_clouds",
    )


def vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the topic model's vocabulary from the training corpus and save it as the `vocabulary` table."""
    vocabulary_df = corpus.build_train_vocabulary(
        inputs.load_corpus_articles(spark, data_dir),
        load(spark, data_dir, "stop_words"),
    )
    return tables.replace(
        vocabulary_df, f"{inputs.resolve_output_dir(spark, output)}/vocabulary"
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both training and test articles as sparse term count vectors using the training vocabulary."""
    articles_df = inputs.load_corpus_articles(spark, data_dir)
    return corpus.Vocabulary.of(
        corpus.build_train_vocabulary(articles_df, load(spark, data_dir, "stop_words"))
    ).encode(articles_df)


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabularies of the test and training corpora. Drift indicates a stale model."""
    term_stats_df = corpus.compute_term_statistics(
        inputs.load_corpus_articles(spark, data_dir),
        load(spark, data_dir, "stop_words"),
    )
    return corpus.compare_vocabularies(materialize(term_stats_df))


def doc_lines_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return TF-IDF weights for the document lines, and save them as the `vectors` table with one row per document."""
    documents_df = inputs.load_raw_lines(spark, data_dir, "docs")
    weights_df = materialize(
        tfidf.compute_plain_weights(documents_df, ["line_no"], lines.document_terms())
    )
    vectors_df = tfidf.as_vectors(weights_df, documents_df.select("line_no"), "line_no")
    tables.replace(vectors_df, f"{inputs.resolve_output_dir(spark, output)}/vectors")
    return weights_df


def smooth_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed, L2-normalized TF-IDF weights for raw documents in any space-delimited language."""
    return tfidf.compute_smoothed_weights(
        repartition_small_scan(load(spark, data_dir, "documents")),
        ["doc_id"],
        extract_word_tokens(col("text")),
    )


def topic_exploration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a six-topic model to the training corpus and return the ten most probable terms per topic."""
    return jobs.topic_exploration(
        spark,
        corpus=inputs.corpus_files(spark, data_dir),
        form="numbered",
        stop_words=inputs.stop_word_file(spark, data_dir),
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def article_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer each article's distribution over four topics, using the model saved in `output` or fitting a new one."""
    articles_df = inputs.load_corpus_articles(spark, data_dir)
    stop_words_df = load(spark, data_dir, "stop_words")
    mixtures_df = jobs.learn_mixtures(
        articles_df,
        stop_words_df,
        TopicSettings(),
        inputs.resolve_output_dir(spark, output),
    )
    return mixtures_df.drop("pub_time")


def topic_count_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the likelihood and perplexity of models with 4, 6 and 8 topics for model selection."""
    articles_df = inputs.load_corpus_articles(spark, data_dir)
    stop_words_df = load(spark, data_dir, "stop_words")
    return jobs.compare_topic_counts(
        articles_df, stop_words_df, inputs.resolve_output_dir(spark, output)
    )


def topic_coherence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the 4-, 6- and 8-topic models by coherence on held-out articles and save the best as `topic_model`."""
    articles_df = inputs.load_corpus_articles(spark, data_dir)
    stop_words_df = load(spark, data_dir, "stop_words")
    return jobs.choose_by_coherence(
        articles_df, stop_words_df, inputs.resolve_output_dir(spark, output)
    ).rows
