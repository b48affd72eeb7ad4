"""Queries that prepare and audit the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from clickrank.jobs import preparation as jobs
from clickrank.operators import audits, dump, lines, reads
from clickrank.plans import inputs
from clickrank.sources import replay
from clickrank.sources.daily_log import DailyLog
from clickrank.sources.tables import load, get_table_path


def prepare_read_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the dump's complete rows into a train log and test logs for returning and new users."""
    dump_path = inputs.dump_files(spark, data_dir)
    return jobs.prepare_read_logs(
        spark,
        dump=dump_path,
        form="numbered",
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def prepare_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the dump's articles by split and headline, and extract content words and publication times."""
    return jobs.prepare_corpus(
        spark,
        dump=inputs.dump_files(spark, data_dir),
        form="numbered",
        lexicon=get_table_path(data_dir, "lexicon"),
        stop_words=inputs.stop_word_file(spark, data_dir),
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def negative_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pair each train read with a different article, sampled by popularity, as a negative example."""
    log_path = get_table_path(data_dir, "read_log")
    return jobs.negative_samples(
        spark,
        log=log_path,
        form="parquet",
        output=inputs.resolve_output_dir(spark, output),
    ).rows


def parse_read_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the read log file, returning each line's parse status and, if valid, its values."""
    records = lines.read_records(inputs.load_raw_lines(spark, data_dir, "reads"))
    return jobs.write_parsed_records(
        records, inputs.resolve_output_dir(spark, output)
    ).rows


def parse_corpus_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the corpus file, returning each line's parse status and, if valid, its values."""
    records = lines.corpus_records(inputs.load_raw_lines(spark, data_dir, "corpus"))
    return jobs.write_parsed_records(
        records, inputs.resolve_output_dir(spark, output)
    ).rows


def listed_user_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the read log file's valid records to the users listed in the user ID file."""
    records = lines.read_records(
        inputs.load_raw_lines(spark, data_dir, "reads")
    ).accepted.drop("line_text")
    return reads.filter_by_users(
        records, lines.parse_user_ids(inputs.load_raw_lines(spark, data_dir, "users"))
    )


def merge_reads_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the read log in batches into a deduplicated table partitioned by day."""
    table = DailyLog(spark, f"{inputs.resolve_output_dir(spark, output)}/reads")
    for batch in replay.split_into_batches(
        load(spark, data_dir, "read_log"), "line_no"
    ):
        table.merge(batch)
    return table.read()


def dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw dump's row counts, missing values and duplicates per split."""
    return audits.profile_dump(load(spark, data_dir, "click_dump"))


def headline_dedup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the articles dropped by headline deduplication and count the reads left without article text."""
    return audits.find_articles_without_headline(
        dump.filter_complete_rows(load(spark, data_dir, "click_dump"))
    )


def read_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads that the models cannot use, by day and reason."""
    read_log = load(spark, data_dir, "read_log")
    corpus = load(spark, data_dir, "news_corpus")
    return audits.unusable_reads(read_log, corpus, inputs.catalogue(spark, data_dir))
