"""Live site queries: crawling, database access and text similarity recommendations."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.core.joins import add_membership_flag
from clickrank.core.scratch import materialize, scope
from clickrank.functions.urls import CrawlScope
from clickrank.jobs import live_site
from clickrank.jobs import site as jobs
from clickrank.operators import crawl, evaluation, live, pages, related, similarity
from clickrank.operators.live_index import LiveIndex
from clickrank.plans import inputs
from clickrank.sources import files, replay, tables
from clickrank.sources.tables import load, get_table_path


def _build_tfidf_vectors(spark: SparkSession, data_dir: str) -> similarity.Wording:
    source_dfs = (
        load(spark, data_dir, name) for name in ("site_news", "lexicon", "stop_words")
    )
    return similarity.Wording.of(*source_dfs).weighted()


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article fields from each crawled page. Missing fields are null."""
    return crawl.extract_fields(load(spark, data_dir, "crawl_pages")).drop(
        "url", "fetched_at"
    )


def infer_page_selectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure the distinct text per host and element path, and identify the path of the article body."""
    output_dir = inputs.resolve_output_dir(spark, output)
    return jobs.infer_page_selectors(
        spark, pages=get_table_path(data_dir, "crawl_pages"), output=output_dir
    ).rows


def crawl_frontier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the unfetched article links and write them to the `frontier` list."""
    frontier_df = materialize(
        crawl.frontier(load(spark, data_dir, "crawl_pages"), CrawlScope())
    )
    files.write_list(
        frontier_df, "url", f"{inputs.resolve_output_dir(spark, output)}/frontier"
    )
    return frontier_df


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's link depth from a section front page, up to the maximum crawl depth of five."""
    return crawl.depths(load(spark, data_dir, "crawl_pages"), CrawlScope())


def crawl_to_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new articles from the crawled pages to the site's article table and return the table."""
    return jobs.crawl_to_articles(
        spark,
        pages=get_table_path(data_dir, "crawl_pages"),
        initial_articles=get_table_path(data_dir, "site_news"),
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def upsert_recrawled_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each article's latest complete page in batches and return the site's updated article table."""
    batches = replay.split_into_batches(
        load(spark, data_dir, "crawl_pages"), "fetch_id"
    )
    initial_df = load(spark, data_dir, "site_news")
    return jobs.merge_recrawls(
        spark,
        batches,
        initial_df,
        CrawlScope(),
        inputs.resolve_output_dir(spark, output),
    ).rows


def database_reads_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate reads per user and topic from articles and reads stored in a relational database."""
    return jobs.database_reads_by_topic(
        spark,
        articles=get_table_path(data_dir, "site_news"),
        reads=get_table_path(data_dir, "site_reads"),
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def refresh_live_site(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly crawled articles to the site's database and return each user's live recommendations."""
    recommendations_df = live_site.refresh_live_site(
        spark,
        site_tables=data_dir,
        pages=get_table_path(data_dir, "crawl_pages"),
        lexicon=get_table_path(data_dir, "lexicon"),
        stop_words=get_table_path(data_dir, "stop_words"),
        output=inputs.resolve_output_dir(spark, output),
    ).rows
    flagged_df = add_membership_flag(
        recommendations_df, load(spark, data_dir, "site_news"), "news_id", "was_stored"
    )
    return flagged_df.selectExpr(*recommendations_df.columns, "NOT was_stored AS added")


def topic_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site user's candidate pool and quota, showing which users get no live recommendations."""
    return live.candidate_pools(
        load(spark, data_dir, "site_reads"), load(spark, data_dir, "site_news")
    )


def similar_to_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the live recommender for all users, ranking articles by text similarity to each one they have read."""
    return jobs.similar_to_read(
        spark,
        articles=get_table_path(data_dir, "site_news"),
        reads=get_table_path(data_dir, "site_reads"),
        lexicon=get_table_path(data_dir, "lexicon"),
        stop_words=get_table_path(data_dir, "stop_words"),
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def live_word_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append articles to the stored `word_index` by date and return each one's words with document frequencies."""
    word_lists = load(spark, data_dir, "lexicon"), load(spark, data_dir, "stop_words")
    index = LiveIndex.open_or_create(
        f"{inputs.resolve_output_dir(spark, output)}/word_index", *word_lists
    )
    for batch_df in replay.split_into_batches(
        load(spark, data_dir, "site_news"), "pub_date"
    ):
        index.append(batch_df, *word_lists)
    return index.entries()


def live_recommendation_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each site user's page of deduplicated live recommendations, with title, image and snippet."""
    return pages.live_entries(
        similar_to_read(spark, data_dir, output), load(spark, data_dir, "site_news")
    )


def similar_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find each site article's ten nearest neighbours within its topic and save them as the `neighbours` table."""
    path = f"{inputs.resolve_output_dir(spark, output)}/neighbours"
    with scope():
        return tables.replace(
            similarity.neighbours(_build_tfidf_vectors(spark, data_dir)), path
        )


def similar_articles_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per topic how often a user's next click is among the previous article's ten nearest neighbours."""
    neighbour_lists = similarity.neighbour_lists(_build_tfidf_vectors(spark, data_dir))
    return evaluation.next_click_hits(
        load(spark, data_dir, "site_reads"),
        load(spark, data_dir, "site_news"),
        neighbour_lists,
    )


def similar_unread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten distinct unread articles to each site user, including heavy readers."""
    reads_df = similarity.read_articles(
        load(spark, data_dir, "site_reads"), load(spark, data_dir, "site_news")
    )
    return similarity.closest_unread(reads_df, _build_tfidf_vectors(spark, data_dir))


def approx_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of similar site articles across all topics. The search is approximate and may miss a few."""
    return related.find_related_pairs(_build_tfidf_vectors(spark, data_dir))


def story_threads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link each site article to the most similar earlier article in any topic and to the root of its story thread."""
    return jobs.story_threads(
        spark,
        articles=get_table_path(data_dir, "site_news"),
        lexicon=get_table_path(data_dir, "lexicon"),
        stop_words=get_table_path(data_dir, "stop_words"),
        output=inputs.resolve_output_dir(spark, output),
    ).rows
