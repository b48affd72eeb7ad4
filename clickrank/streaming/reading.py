"""Streaming jobs that incrementally update tables from read logs and click dumps.

Each job monitors the `inbox` directory, stores its tables and checkpoint in `output`, and resumes from that
checkpoint. Late rows are never dropped, and results are independent of batch boundaries.
Running aggregates live in Spark's state store, so a batch reads and writes only the keys that it changes.
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by
from pyspark.sql.streaming.state import GroupState

from clickrank.core.joins import union_by_name, stream_lookup_join
from clickrank.core.ranking import explode_picks
from clickrank.core.scratch import materialize
from clickrank.defaults import HOT_SLOTS, SLATE_SIZE, VECTOR_SIZE
from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import popularity, transitions
from clickrank.operators.content import ContentSearch, scorable_requests
from clickrank.operators.dump import validate_rows
from clickrank.operators.profiles import Catalogue
from clickrank.session import run_concurrently
from clickrank.sources import files, tables
from clickrank.sources.files import FileFormat
from clickrank.sources.incremental import AppendTable, ChangeLog
from clickrank.streaming.runner import run_stream, source_options

# Jobs that depend on line order need a file format that includes line numbers.
OrderedFileFormat = Literal["numbered", "parquet"]

_READ_FIELDS = ["read_time", "line_no", "news_id"]


def stream_hot_list(
    spark: SparkSession,
    *,
    inbox: str,
    output: str,
    form: FileFormat = "plain",
    list_length: int = HOT_SLOTS,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Maintain each day's most-read articles in the `hot_lists` table, updating past days as late reads arrive.

    The table has only a few rows per calendar day, so every batch writes a full snapshot.
    """
    hot_lists_table = AppendTable(
        spark,
        f"{output}/hot_lists",
        "read_day date, rank int, news_id bigint, day_reads bigint",
    )

    def read_previous_snapshot(batch_id: int) -> DataFrame:
        return (
            hot_lists_table.batch(batch_id - 1)
            if batch_id
            else tables.empty(spark, hot_lists_table.schema)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so a day's new top k must come from its previous top k and the articles in this batch.
        candidates = (
            read_previous_snapshot(batch_id)
            .drop("rank")
            .unionByName(batch_df)
            .groupBy("read_day", "news_id")
        )
        hot_lists_table.write(
            batch_id,
            popularity.get_daily_top_k(
                candidates.agg(F.max("day_reads").alias("day_reads")), list_length
            ),
        )

    reads = files.READ_LOG.stream(spark, inbox, form, **source_options(files_per_batch))
    run_stream(
        popularity.count_daily_reads(reads),
        process_batch,
        output,
        follow,
        mode="update",
    )
    return finalize_job(
        read_previous_snapshot(hot_lists_table.next_batch()),
        output,
        batches=hot_lists_table.next_batch(),
    )


def _aggregate_profile_sums(
    reads: DataFrame, catalogue: Catalogue, how: str
) -> DataFrame:
    """Join reads to article vectors with join type `how`, then aggregate each user's last read time and profile sums."""
    joined_df = stream_lookup_join(
        reads, catalogue.vectors, "news_id", f"{8 * catalogue.size + 48}", how
    )
    return joined_df.groupBy("user_id").agg(
        F.max("read_time").alias("last_read"), *catalogue.sums()
    )


def stream_user_profiles(
    spark: SparkSession,
    *,
    inbox: str,
    vectors: str,
    output: str,
    form: FileFormat = "plain",
    vector_size: int = VECTOR_SIZE,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Maintain each user's mean article vector, stored as sums and a count, in the `profiles` table."""
    catalogue = Catalogue.from_store(
        tables.read_with_schema(spark, vectors, "article_vectors"), vector_size
    )
    reads = files.READ_LOG.stream(spark, inbox, form, **source_options(files_per_batch))
    profile_sums = _aggregate_profile_sums(reads, catalogue, "inner")
    profiles_table = ChangeLog(
        spark, f"{output}/profiles", profile_sums.schema, ["user_id"]
    )
    run_stream(
        profile_sums,
        lambda batch_df, batch_id: profiles_table.write(batch_id, batch_df),
        output,
        follow,
        mode="update",
    )
    profiles = profiles_table.read().select(
        "user_id", "read_count", "last_read", catalogue.mean()
    )
    return finalize_job(profiles, output, batches=profiles_table.next_batch())


def stream_content_top_five(
    spark: SparkSession,
    *,
    inbox: str,
    vectors: str,
    output: str,
    form: FileFormat = "plain",
    vector_size: int = VECTOR_SIZE,
    list_length: int = SLATE_SIZE,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Refresh a user's content recommendations in the `lists` table whenever one of their reads arrives."""
    catalogue = Catalogue.from_store(
        tables.read_with_schema(spark, vectors, "article_vectors"), vector_size
    )
    schema = "user_id bigint, last_read bigint, picks array<struct<news_id: bigint, score: double>>"
    recs_table = ChangeLog(spark, f"{output}/lists", schema, ["user_id"])
    search = ContentSearch.over(catalogue, list_length)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        profiles = batch_df.select(
            "user_id", col("last_read").alias("read_time"), catalogue.mean()
        )
        recs = search.best(scorable_requests(profiles)).hint("merge")
        # Left join so that users with no candidates still get a row, which supersedes their previous recommendations.
        recs_table.write(
            batch_id,
            batch_df.select("user_id", "last_read").join(recs, "user_id", "left"),
        )

    reads = files.READ_LOG.stream(spark, inbox, form, **source_options(files_per_batch))
    run_stream(
        _aggregate_profile_sums(reads, catalogue, "left"),
        process_batch,
        output,
        follow,
        mode="update",
    )
    ranked_recs = explode_picks(recs_table.read()).select(
        "user_id", "rank", "last_read", "news_id", "score"
    )
    return finalize_job(ranked_recs, output, batches=recs_table.next_batch())


def _track_previous_read(reads: DataFrame) -> DataFrame:
    """For each user in a batch, emit their latest read from earlier batches. State holds only that one read per user."""

    def get_latest_reads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.sort_values(_READ_FIELDS).drop_duplicates("user_id", keep="last")
            for batch in batches
        )

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        prev_reads = [state.get] if state.exists else []
        state.update(
            max(
                prev_reads
                + [
                    max(zip(*(batch[name].tolist() for name in _READ_FIELDS)))
                    for batch in batches
                ]
            )
        )
        return (
            pd.DataFrame([(*key, *read)], columns=["user_id", *_READ_FIELDS])
            for read in prev_reads
        )

    state_schema = ", ".join(f"{name} bigint" for name in _READ_FIELDS)
    reads_by_user = reads.mapInPandas(get_latest_reads, reads.schema).groupBy("user_id")
    return reads_by_user.applyInPandasWithState(
        update_state,
        f"user_id bigint, {state_schema}",
        state_schema,
        "append",
        "NoTimeout",
    )


def stream_transitions(
    spark: SparkSession,
    *,
    inbox: str,
    output: str,
    form: OrderedFileFormat = "numbered",
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Maintain article-to-article transition counts in the `steps` table, handling out-of-order reads.

    Each batch writes count deltas, which `read_transition_counts` sums.
    """
    history_table = AppendTable(
        spark,
        f"{output}/followed_reads",
        tables.SCHEMAS["read_log"] + ", next_time bigint",
    )
    deltas_table = _get_transition_deltas_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_reads, prev_reads = (
            batch_df.where(condition).drop("is_new")
            for condition in ("is_new", "is_new IS NULL")
        )
        changes = transitions.Arrival.of(
            new_reads, history_table.read(before=batch_id), prev_reads
        )
        run_concurrently(
            spark,
            partial(deltas_table.write, batch_id, changes.step_changes),
            partial(history_table.write, batch_id, changes.followed),
        )

    reads = files.READ_LOG.stream(spark, inbox, form, **source_options(files_per_batch))
    run_stream(
        union_by_name(
            [reads.selectExpr("*", "true AS is_new"), _track_previous_read(reads)]
        ),
        process_batch,
        output,
        follow,
    )
    return finalize_job(
        read_transition_counts(spark, output), output, batches=deltas_table.next_batch()
    )


def _get_transition_deltas_table(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(
        spark, f"{output}/steps", "prev_news_id bigint, news_id bigint, steps bigint"
    )


def read_transition_counts(spark: SparkSession, output: str) -> DataFrame:
    """Sum the deltas that `stream_transitions` wrote to `output`, excluding pairs whose net count is zero."""
    deltas_by_pair = (
        _get_transition_deltas_table(spark, output).read().groupBy(*transitions.STEP)
    )
    return deltas_by_pair.agg(F.sum("steps").alias("steps")).where("steps > 0")


def stream_dump_articles(
    spark: SparkSession,
    *,
    inbox: str,
    output: str,
    form: OrderedFileFormat = "numbered",
    files_per_batch: int | None = None,
    follow: bool = False,
) -> JobResult:
    """Maintain the `articles` table from dump files: first line number, latest title and read counts.

    Article bodies stay out of the state store. An article's text is written to `texts` only when a batch contains
    its earliest line so far.
    """
    validation = validate_rows(
        files.DUMP.stream(spark, inbox, form, **source_options(files_per_batch))
    )
    summaries = validation.accepted.groupBy("news_id").agg(
        F.min("line_no").alias("line_no"),
        max_by("news_title", "line_no").alias("latest_title"),
        count("*").alias("read_count"),
        F.min("read_time").alias("first_read"),
        F.max("read_time").alias("last_read"),
    )
    articles_table = ChangeLog(
        spark, f"{output}/articles", summaries.schema, ["news_id"]
    )
    join_keys = ["news_id", "line_no"]
    texts_table = AppendTable(
        spark,
        f"{output}/texts",
        "news_id bigint, line_no bigint, title string, body string",
    )
    quarantine_table = AppendTable(
        spark, f"{output}/quarantine", tables.SCHEMAS["click_dump"] + ", reason string"
    )

    def get_earliest_texts(df: DataFrame, title_col: str, body_col: str) -> DataFrame:
        earliest_text = expr(
            f"min_by(struct(line_no, {title_col} AS title, {body_col} AS body), line_no) AS first"
        )
        return df.groupBy("news_id").agg(earliest_text).select("news_id", "first.*")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_summaries = batch_df.where("read_count IS NOT NULL")
        dump_rows = batch_df.where("read_count IS NULL")
        candidates = get_earliest_texts(
            dump_rows.where("reason IS NULL"), "news_title", "news_content"
        )
        run_concurrently(
            spark,
            partial(
                texts_table.write,
                batch_id,
                candidates.join(updated_summaries, join_keys, "left_semi"),
            ),
            partial(
                quarantine_table.write, batch_id, dump_rows.where("reason IS NOT NULL")
            ),
        )
        articles_table.write(batch_id, updated_summaries)

    run_stream(
        union_by_name([summaries, validation.judged]),
        process_batch,
        output,
        follow,
        mode="update",
    )
    articles = (
        get_earliest_texts(texts_table.read(), "title", "body")
        .drop("line_no")
        .join(articles_table.read(), "news_id")
    )
    return finalize_job(
        articles.drop("line_no"), output, batches=articles_table.next_batch()
    )
