"""Resumable end-to-end pipeline from the raw dump to the application's recommendation table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from clickrank.core import scratch, storage
from clickrank.defaults import SEED, SPLIT_TIME
from clickrank.jobs.loading import AppDatabase, load_app_database
from clickrank.jobs.preparation import prepare_corpus, prepare_read_logs
from clickrank.jobs.recommending import content_hot_recommend
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators.topics import TopicSettings
from clickrank.session import run_concurrently
from clickrank.sources import files, tables
from clickrank.sources.files import FileFormat


def _parse_dump(
    spark: SparkSession, *, dump: str, form: FileFormat, output: str
) -> JobResult:
    parsed = tables.replace(files.DUMP.read(spark, dump, form), f"{output}/rows")
    return finalize_job(parsed, output, rows=parsed.count())


def dump_to_served_slates(
    spark: SparkSession,
    *,
    dump: str,
    lexicon: str,
    stop_words: str,
    output: str,
    form: FileFormat = "plain",
    split_time: int = SPLIT_TIME,
    topics: int = TopicSettings.topics,
    iterations: int = TopicSettings.iterations,
    seed: int = SEED,
) -> JobResult:
    """Prepare the logs and corpus, fit a topic model, build slates and load them into the application's tables.

    Each stage writes to a subdirectory of `output`. A restart skips completed stages, and the slate stage
    reuses its topic model if one was already saved.
    """
    model_params = {"topics": topics, "iterations": iterations, "seed": seed}
    settings = {
        "inputs": [dump, form, lexicon, stop_words],
        "split_time": split_time,
        **model_params,
    }
    storage.check_or_save_settings(spark, f"{output}/run", settings)
    reports = {}

    def run_stage(name: str, job: Callable[..., JobResult], **kwargs) -> str:
        stage_dir = f"{output}/{name}"
        skipped = storage.is_write_complete(spark, stage_dir)
        if not skipped:
            with scratch.scope():
                job(spark, output=stage_dir, **kwargs)
            storage.mark_finished(spark, stage_dir)
        reports[name] = storage.read_json(spark, f"{stage_dir}/report.json") | {
            "skipped": skipped
        }
        return stage_dir

    parsed_path = (
        dump
        if form == "parquet"
        else run_stage("dump", _parse_dump, dump=dump, form=form) + "/rows"
    )
    source_params = {"dump": parsed_path, "form": "parquet", "split_time": split_time}
    logs_dir, corpus_dir = run_concurrently(
        spark,
        partial(run_stage, "logs", prepare_read_logs, **source_params),
        partial(
            run_stage,
            "corpus",
            prepare_corpus,
            lexicon=lexicon,
            stop_words=stop_words,
            **source_params,
        ),
    )
    slates_dir = run_stage(
        "slates",
        content_hot_recommend,
        corpus=corpus_dir,
        logs=logs_dir,
        stop_words=stop_words,
        **model_params,
    )
    app_dir = run_stage(
        "application",
        load_app_database,
        recommendations=f"{slates_dir}/slates",
        **source_params,
    )
    return finalize_job(
        AppDatabase(spark, app_dir)["recommendations"].read(), output, **reports
    )
