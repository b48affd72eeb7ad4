"""Adapt stored tables to the input formats of operators and file-based jobs without modifying rows."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.core.scratch import materialize, create_scratch_dir
from clickrank.operators import corpus
from clickrank.operators.profiles import Catalogue
from clickrank.operators.reads import Holdout, split_by_time
from clickrank.operators.recommenders import Period
from clickrank.session import run_concurrently
from clickrank.sources import files, replay
from clickrank.sources.tables import load


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set, otherwise a scratch directory that lasts for the application's lifetime."""
    return output or create_scratch_dir(spark, "output")


def split_log(spark: SparkSession, data_dir: str, store_test: bool = False) -> Holdout:
    """Split the read log by time. `store_test` materializes the test reads so repeated scans skip the join."""
    holdout = split_by_time(load(spark, data_dir, "read_log"))
    return replace(holdout, test=materialize(holdout.test)) if store_test else holdout


def catalogue(spark: SparkSession, data_dir: str) -> Catalogue:
    """Load the article catalogue from the vector store."""
    return Catalogue.from_store(load(spark, data_dir, "article_vectors"))


def load_periods(
    spark: SparkSession, data_dir: str, store_test: bool = False
) -> tuple[Period, Period]:
    """Load the train and test periods, both using the stored article vectors."""
    holdout = split_log(spark, data_dir, store_test)
    articles = catalogue(spark, data_dir)
    return Period(holdout.train, articles), Period(holdout.test, articles)


def load_corpus_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus with one row per split (`side`) and article."""
    return corpus.articles(load(spark, data_dir, "news_corpus"))


def load_raw_lines(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the unparsed lines for the given kind of file."""
    return load(spark, data_dir, "text_lines").filter(col("kind") == kind).drop("kind")


def dump_files(spark: SparkSession, data_dir: str) -> str:
    """Write the click dump as line-numbered TSV files and return their path."""
    path = f"{create_scratch_dir(spark, 'files')}/dump"
    files.DUMP.write(load(spark, data_dir, "click_dump"), path, "numbered")
    return path


def recommendation_files(spark: SparkSession, data_dir: str) -> str:
    """Write the external recommender's output as plain CSV files and return their path."""
    path = f"{create_scratch_dir(spark, 'files')}/recommendations"
    files.RECOMMENDATIONS.write(load(spark, data_dir, "served_recs"), path)
    return path


def stop_word_file(spark: SparkSession, data_dir: str) -> str:
    """Write the stop words, one per line, and return their path."""
    path = f"{create_scratch_dir(spark, 'files')}/stop_words"
    files.write_list(load(spark, data_dir, "stop_words"), "word", path)
    return path


def corpus_files(spark: SparkSession, data_dir: str) -> str:
    """Write the corpus as line-numbered files in the prepared layout and return the directory."""
    corpus_dir = create_scratch_dir(spark, "files")
    corpus_df = load(spark, data_dir, "news_corpus")

    def write_split(side: str) -> int:
        return files.CORPUS.write(
            corpus.filter_by_side(corpus_df, side), f"{corpus_dir}/{side}", "numbered"
        )

    run_concurrently(spark, *(partial(write_split, side) for side in corpus.SIDES))
    return corpus_dir


def log_files(spark: SparkSession, data_dir: str) -> str:
    """Write the read log as line-numbered files in the prepared layout and return the directory."""
    log_dir = create_scratch_dir(spark, "files")
    holdout = split_log(spark, data_dir)
    run_concurrently(
        spark,
        partial(files.READ_LOG.write, holdout.train, f"{log_dir}/train", "numbered"),
        partial(files.READ_LOG.write, holdout.test, f"{log_dir}/test_old", "numbered"),
        partial(
            files.USER_IDS.write,
            holdout.test.select("user_id").distinct(),
            f"{log_dir}/old_users",
        ),
    )
    return log_dir


def prepare_input_files(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write the offline recommender jobs' input files and return their `corpus`, `logs` and `form` arguments."""
    input_dirs = run_concurrently(
        spark,
        partial(corpus_files, spark, data_dir),
        partial(log_files, spark, data_dir),
    )
    return dict(zip(("corpus", "logs"), input_dirs), form="numbered")


def prepare_record_replay(
    spark: SparkSession, data_dir: str, table: str, layout: files.Layout
) -> dict:
    """Stage a table as batches of delimited files and return the arguments for a new streaming job run."""
    input_dir = create_scratch_dir(spark, "inbox")
    files_per_batch = replay.write_batches(
        load(spark, data_dir, table),
        "line_no",
        input_dir,
        partial(layout.write, form="numbered"),
    )
    return {
        "inbox": input_dir,
        "form": "numbered",
        "files_per_batch": files_per_batch,
        "output": create_scratch_dir(spark, "output"),
    }


def prepare_event_replay(
    spark: SparkSession,
    data_dir: str,
    table: str = "site_reads",
    arrival: str = "event_id",
) -> dict:
    """Stage the site's click events as Parquet batches and return the arguments for a new streaming job run."""
    input_dir = create_scratch_dir(spark, "inbox")
    events = load(spark, data_dir, table)
    files_per_batch = replay.write_batches(
        events, arrival, input_dir, lambda batch, path: batch.write.parquet(path)
    )
    return {
        "inbox": input_dir,
        "files_per_batch": files_per_batch,
        "output": create_scratch_dir(spark, "output"),
    }
