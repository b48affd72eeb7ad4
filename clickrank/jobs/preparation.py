"""Jobs that transform the raw click dump into input files for the recommenders."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickrank.core.joins import union_by_name
from clickrank.core.scratch import materialize
from clickrank.core.screening import Screened
from clickrank.defaults import SEED, SPLIT_TIME
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import lines, sampling
from clickrank.operators.character_model import CharacterModel
from clickrank.operators.corpus import SIDES, articles, filter_by_side
from clickrank.operators.dump import (
    tokenize_corpus,
    filter_complete_rows,
    extract_corpus_articles,
    assign_log_names,
    with_verdicts,
)
from clickrank.operators.reads import filter_by_users
from clickrank.operators.segmentation import SegmentationMode, Tokenizer
from clickrank.session import run_concurrently
from clickrank.sources import files, tables
from clickrank.sources.daily_log import DailyLog
from clickrank.sources.files import FileFormat


def prepare_read_logs(
    spark: SparkSession,
    *,
    dump: str,
    output: str,
    form: FileFormat = "plain",
    split_time: int = SPLIT_TIME,
) -> JobResult:
    """Split the tab-separated dump into a training log and test logs for returning and new users.

    Overwrites `train`, `test_old` and `test_new` (CSV of user, article and time, in source order), the
    ID lists `old_users` and `new_users`, and `quarantine` (rows with missing values).
    """
    rows = files.DUMP.read(spark, dump, form, narrow=with_verdicts)
    logs = materialize(assign_log_names(rows.filter("reason IS NULL"), split_time))

    def write_log(name: str) -> int:
        return files.READ_LOG.write(
            logs.filter(col("log_name") == name).orderBy("line_no"), f"{output}/{name}"
        )

    def write_users(cohort: str) -> int:
        users = (
            logs.filter(col("log_name") == f"test_{cohort}")
            .select("user_id")
            .distinct()
        )
        return files.USER_IDS.write(users, f"{output}/{cohort}_users")

    write_tasks = {
        name: partial(write_log, name) for name in ("train", "test_old", "test_new")
    }
    write_tasks |= {
        f"{cohort}_users": partial(write_users, cohort) for cohort in ("old", "new")
    }
    write_tasks["quarantine"] = lambda: tables.replace(
        rows.filter("reason IS NOT NULL"), f"{output}/quarantine"
    ).count()
    return finalize_job(
        logs,
        output,
        **dict(zip(write_tasks, run_concurrently(spark, *write_tasks.values()))),
    )


def prepare_corpus(
    spark: SparkSession,
    tokenizer: Tokenizer | None = None,
    *,
    dump: str,
    lexicon: str,
    stop_words: str,
    output: str,
    form: FileFormat = "plain",
    cutting: SegmentationMode = "longest",
    character_model: str | None = None,
    split_time: int = SPLIT_TIME,
) -> JobResult:
    """Tokenize the dump's articles into content words, deduplicating by headline within each split.

    `lexicon` is a Parquet table and `stop_words` is a file with one word per line. Overwrites `train` and
    `test` (CSV of article, words and publication time) and `quarantine` (articles with an unparseable
    publication time). `cutting` selects longest-match (`longest`) or maximum-probability (`probable`) segmentation.
    Pass a `character_model` saved by `segment-unknown-words` to also detect out-of-vocabulary words.
    Python callers can supply a custom `tokenizer` instead.
    """
    segmenter = tokenizer or (
        CharacterModel.load(spark, character_model) if character_model else cutting
    )
    rows = (
        files.DUMP.read(spark, dump)
        if form == "plain"
        else files.DUMP.scan(spark, dump, form)
    )
    validated = extract_corpus_articles(
        filter_complete_rows(rows, split_time)
    ).materialized()
    word_lists = files.read_list(spark, stop_words, "word"), tables.read_with_schema(
        spark, lexicon, "lexicon"
    )
    tokenized = tokenize_corpus(
        validated.accepted,
        "line_no",
        ["news_title", "news_content"],
        *word_lists,
        segmenter,
    )
    corpus = materialize(
        tokenized.select("line_no", "side", "news_id", "words", "pub_time")
    )

    def write_split(split: str) -> int:
        return files.CORPUS.write(
            filter_by_side(corpus, split).orderBy("line_no"), f"{output}/{split}"
        )

    write_tasks = {split: partial(write_split, split) for split in SIDES}
    write_tasks["quarantine"] = lambda: tables.replace(
        validated.rejected, f"{output}/quarantine"
    ).count()
    return finalize_job(
        corpus,
        output,
        **dict(zip(write_tasks, run_concurrently(spark, *write_tasks.values()))),
    )


def negative_samples(
    spark: SparkSession,
    *,
    log: str,
    output: str,
    form: FileFormat = "plain",
    seed: int = SEED,
    split_time: int = SPLIT_TIME,
) -> JobResult:
    """Sample one negative article for each training read in a log, weighted by popularity.

    Overwrites `negatives` (CSV of user, sampled article and time).
    """
    train = files.READ_LOG.read(spark, log, form).filter(col("read_time") < split_time)
    negatives = materialize(sampling.draw_negatives(train, seed))
    return finalize_job(
        negatives,
        output,
        negatives=files.READ_LOG.write(
            sampling.as_log(negatives), f"{output}/negatives"
        ),
    )


def parse_lines(
    spark: SparkSession, *, text: str, kind: Literal["reads", "corpus"], output: str
) -> JobResult:
    """Parse log or corpus files that may contain malformed lines. Overwrites the `records` and `quarantine` tables."""
    parse = lines.read_records if kind == "reads" else lines.corpus_records
    return write_parsed_records(parse(files.read_lines(spark, text)), output)


def write_parsed_records(records: Screened, output: str) -> JobResult:
    """Write parsed lines to `records` and malformed lines, with their text and rejection reason, to `quarantine`."""
    rejected = records.rejected.select(
        "line_no", "line_text", col("reason").alias("outcome")
    )
    valid, quarantined = run_concurrently(
        rejected.sparkSession,
        partial(
            tables.replace, records.accepted.drop("line_text"), f"{output}/records"
        ),
        partial(tables.replace, rejected, f"{output}/quarantine"),
    )
    outcomes = quarantined.drop("line_text").unionByName(
        valid.withColumn("outcome", lit("ok")), allowMissingColumns=True
    )
    return finalize_job(
        outcomes, output, records=valid.count(), quarantine=quarantined.count()
    )


def merge_reads(
    spark: SparkSession, *, log: str, output: str, form: FileFormat = "numbered"
) -> JobResult:
    """Merge a batch of reads into the `reads` table, which is deduplicated and partitioned by day."""
    table = DailyLog(spark, f"{output}/reads")
    table.merge(files.READ_LOG.read(spark, log, form))
    return finalize_job(table.read(), output, superseded=table.superseded())


def read_corpus(
    spark: SparkSession, folder: str, form: FileFormat, sides: tuple[str, ...] = SIDES
) -> DataFrame:
    """Read the articles written by `prepare_corpus`, returning one row per split and article ID."""

    def read_split(split: str) -> DataFrame:
        return files.CORPUS.read(spark, f"{folder}/{split}", form).withColumn(
            "side", lit(split)
        )

    return articles(
        union_by_name(
            run_concurrently(spark, *(partial(read_split, split) for split in sides))
        )
    )


def read_logs(
    spark: SparkSession, folder: str, form: FileFormat
) -> tuple[DataFrame, DataFrame]:
    """Read the train and test logs written by `prepare_read_logs`, filtering the test log to `old_users`."""
    train, test = run_concurrently(
        spark,
        *(
            partial(files.READ_LOG.read, spark, f"{folder}/{name}", form)
            for name in ("train", "test_old")
        ),
    )
    return train, materialize(
        filter_by_users(test, files.USER_IDS.scan(spark, f"{folder}/old_users"))
    )
