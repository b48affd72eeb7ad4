"""Command-line interface. Run `python -m clickrank JOB --help` for a job's description and options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import SparkSession

from clickrank.jobs import (
    end_to_end,
    live_site,
    loading,
    preparation,
    publishing,
    readership,
    recommending,
    segmenting,
    site,
    topics,
    tuning,
    word_index,
)
from clickrank.jobs.result import JobResult
from clickrank.plans.directory import named_queries
from clickrank.session import get_session
from clickrank.sources import tables
from clickrank.streaming import closed_days, hit_rate
from clickrank.streaming import reading as reading_streams
from clickrank.streaming import site as site_streams


def query(spark: SparkSession, *, name: str, data_dir: str, output: str) -> JobResult:
    """Run a named query over the Parquet tables in `data_dir` and overwrite the `result` table in `output`."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(queries))}."
        )
    accepts_output = "output" in inspect.signature(queries[name]).parameters
    result_df = (
        queries[name](spark, data_dir, output)
        if accepts_output
        else queries[name](spark, data_dir)
    )
    saved_df = tables.replace(result_df, f"{output}/result")
    return JobResult(saved_df, {"rows": saved_df.count()})


JOBS = (
    preparation.prepare_read_logs,
    preparation.prepare_corpus,
    preparation.negative_samples,
    preparation.parse_lines,
    preparation.merge_reads,
    segmenting.segment_unknown_words,
    segmenting.grow_lexicon,
    topics.topic_exploration,
    topics.choose_topic_count,
    tuning.choose_ranker_penalty,
    recommending.content_hot_recommend,
    recommending.learned_rank_recommend,
    recommending.keyword_recommend,
    loading.load_app_database,
    loading.export_app_database,
    end_to_end.dump_to_served_slates,
    publishing.front_pages,
    publishing.history_pages,
    publishing.recommendation_pages,
    publishing.look_up_page,
    readership.summarise_readers,
    readership.estimate_readers,
    site.infer_page_selectors,
    site.crawl_to_articles,
    site.refresh_articles,
    site.similar_to_read,
    word_index.append_to_word_index,
    word_index.compact_word_index,
    word_index.recommend_from_word_index,
    site.story_threads,
    site.database_reads_by_topic,
    live_site.refresh_live_site,
    reading_streams.stream_dump_articles,
    reading_streams.stream_hot_list,
    reading_streams.stream_user_profiles,
    reading_streams.stream_transitions,
    reading_streams.stream_content_top_five,
    site_streams.stream_collect_reads,
    site_streams.stream_daily_popularity,
    closed_days.stream_closed_day_counts,
    site_streams.stream_similar_to_latest,
    hit_rate.stream_live_hit_rate,
    query,
)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a job's keyword parameter, using the type and default from its signature."""
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if get_origin(param_type) is Literal:
        options = {"choices": get_args(param_type)}
    else:
        options = {"type": date.fromisoformat if param_type is date else param_type}
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, **options)
    else:
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def build_parser(
    jobs: Sequence[Callable[..., JobResult]] = JOBS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="clickrank", description="News recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is inspect.Parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as a line of JSON."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result = job(get_session(f"clickrank {job.__name__}"), **options)
    print(json.dumps(result.report, ensure_ascii=False))
