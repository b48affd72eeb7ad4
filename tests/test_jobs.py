"""End-to-end job tests: CLI, output files, reruns and restarts, and hit rates on held-out reads."""

import json
import math
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import split

from clickrank import cli
from clickrank.defaults import SPLIT_TIME
from clickrank.jobs import end_to_end, preparation
from clickrank.jobs.loading import ARTICLE_TABLES, RECORD_TABLES, AppDatabase
from clickrank.plans import application, comparison, content, content_sql, reading, text
from clickrank.sources.tables import get_table_path
from tests.comparing import (
    assert_rows,
    expected_random_hit_rate,
    read_job_report,
    rows_of,
    run_sql,
)
from tests.failures import Stop, fail_once
from tests.odd_tables import numbered, read_table_rows, write_table

TEST_SPLIT_SQL = "(SELECT DISTINCT ON (news_id) * FROM news_corpus WHERE side = 'test' ORDER BY line_no)"


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a job through the CLI and returns the report it prints."""

    def run(job: str, **options) -> dict:
        cli.main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_preparation_from_text_files_overwrites_outputs(command, tmp_path):
    dump_path = tmp_path / "dump.tsv"
    logs_dir = tmp_path / "logs"
    corpus_dir = tmp_path / "corpus"
    train_time = SPLIT_TIME - 1
    dump_path.write_text(
        f"1\t10\t{train_time}\t经济\t增长的经济但是\t2014年03月20日08:00\n"
        f"2\t10\t{train_time}\t\t增长\t2014年03月20日\n"
        f"2\t11\t{SPLIT_TIME}\t增长\t的\t2014年03月20日\n"
        f"1\t12\t{SPLIT_TIME}\t但是\t的\t2014年02月30日\n"
    )
    expected_counts = dict.fromkeys(
        ["train", "test_old", "test_new", "old_users", "new_users", "quarantine"], 1
    )
    for _ in range(2):
        assert (
            command("prepare-read-logs", dump=dump_path, output=logs_dir)
            == expected_counts
        )
    assert [read_output_lines(logs_dir / name) for name in ("train", "test_new")] == [
        [f"1,10,{train_time}"],
        [f"2,11,{SPLIT_TIME}"],
    ]
    assert [
        read_output_lines(logs_dir / name) for name in ("old_users", "new_users")
    ] == [["1"], ["2"]]

    lexicon_path = write_table(
        tmp_path,
        "lexicon",
        [("经济", 1, "n"), ("增长", 1, "v"), ("但是", 1, "d"), ("的", 1, "n")],
    )
    (tmp_path / "stop.txt").write_text("但是 \n\n")
    report = command(
        "prepare-corpus",
        dump=dump_path,
        lexicon=lexicon_path,
        stop_words=tmp_path / "stop.txt",
        output=corpus_dir,
    )
    assert report == {"train": 1, "test": 1, "quarantine": 1}
    assert read_output_lines(corpus_dir / "train") + read_output_lines(
        corpus_dir / "test"
    ) == ["10,增长 经济,1395273600", "11,增长,1395244800"]


def test_malformed_lines_are_quarantined_with_raw_text(spark, command, tmp_path):
    (tmp_path / "log.txt").write_text("user,article,time\n1,2,3\n\n")
    report = command(
        "parse-lines", text=tmp_path / "log.txt", kind="reads", output=tmp_path
    )
    assert report == {"records": 1, "quarantine": 2}
    expected = [(1, "user,article,time", "bad_number"), (3, "", "short")]
    assert_rows(spark.read.parquet(str(tmp_path / "quarantine")), expected)


def test_named_query_runs_from_cli(command, small_dir, tmp_path):
    users = {str(read[1]) for read in read_table_rows(small_dir, "read_log")}
    assert command(
        "query", name="user_cohorts", data_dir=small_dir, output=tmp_path
    ) == {"rows": len(users)}
    assert sorted(
        line
        for cohort in tmp_path.glob("users/cohort=*")
        for line in read_output_lines(cohort)
    ) == sorted(users)


@pytest.mark.parametrize(
    "name, stored",
    [
        ("load_users", ["users"]),
        ("load_news_tables", ARTICLE_TABLES.values()),
        ("load_read_records", RECORD_TABLES.values()),
        ("load_recommendations", ["recommendations"]),
    ],
)
def test_load_is_idempotent(spark, odd_dir, tmp_path, name, stored):
    def load() -> list[list[tuple]]:
        getattr(application, name)(spark, odd_dir, str(tmp_path))
        return [
            rows_of(AppDatabase(spark, str(tmp_path))[table].read()) for table in stored
        ]

    first_result = load()
    assert all(first_result) and load() == first_result


def test_slates_are_written_as_csv(spark, tmp_path):
    write_table(
        tmp_path,
        "read_log",
        numbered([(1, 7, 0), (1, 8, SPLIT_TIME), (1, 9, SPLIT_TIME + 60)]),
    )
    write_table(tmp_path, "article_vectors", [(7, SPLIT_TIME - 1, [1.0] * 8)])
    content.blended_slates(spark, str(tmp_path), str(tmp_path))
    expected = [f"1,{SPLIT_TIME},7", f"1,{SPLIT_TIME + 60},7", f"1,{SPLIT_TIME + 60},8"]
    assert sorted(read_output_lines(tmp_path / "slates")) == expected


def test_click_times_are_written_as_json(spark, tmp_path):
    times = (0, SPLIT_TIME + 5, SPLIT_TIME)
    write_table(tmp_path, "read_log", numbered((1, 7, time) for time in times))
    reading.click_times_json(spark, str(tmp_path), str(tmp_path))
    (record,) = map(json.loads, read_output_lines(tmp_path / "click_times"))
    assert (record["user_id"], json.loads(record["payload"])) == (
        1,
        [SPLIT_TIME, SPLIT_TIME + 5],
    )


def test_tfidf_writes_one_row_per_document(spark, tmp_path):
    write_table(
        tmp_path,
        "text_lines",
        numbered(("docs", line) for line in ("1 a a b", "2 a", "3")),
    )
    text.doc_lines_tfidf(spark, str(tmp_path), str(tmp_path))
    idf = math.log(4 / 3)
    expected = [(1, ["a", "b"], [2 * idf, 0.0]), (2, ["a"], [idf]), (3, [], [])]
    assert_rows(spark.read.parquet(str(tmp_path / "vectors")), expected)


def test_custom_tokenizer_applies_to_dump_and_raw_documents(spark, tmp_path):
    dump_path = write_table(
        tmp_path, "click_dump", [(1, 1, 7, 0, "zz-a", "the-Ab-zz", "1970年01月02日")]
    )
    (tmp_path / "stop.txt").write_text("the \n")
    paths = {
        "lexicon": write_table(tmp_path, "lexicon", []),
        "stop_words": str(tmp_path / "stop.txt"),
    }
    tokenizer = partial(split, pattern="[-_]")
    preparation.prepare_corpus(
        spark, tokenizer, dump=dump_path, form="parquet", output=str(tmp_path), **paths
    )
    assert read_output_lines(tmp_path / "train") == ["7,Ab zz,57600"]

    write_table(tmp_path, "documents", [(1, "the l'été2Été e\u0301 été"), (2, None)])
    write_table(tmp_path, "stop_words", [("the ",)])
    corpus_df = text.own_tokenizer_corpus(spark, str(tmp_path), str(tmp_path))
    assert_rows(corpus_df, [(1, "e\u0301 Été été", 3), (2, "", 0)])
    assert sorted(read_output_lines(tmp_path / "corpus")) == ["1,e\u0301 Été été", "2,"]


def test_word_clouds_count_overlapping_words_and_are_saved(spark, tmp_path):
    write_table(
        tmp_path,
        "site_news",
        [("1", "", None, "aa?abc", "", "", ""), ("2", "", None, "A", "", "", "")],
    )
    write_table(
        tmp_path,
        "lexicon",
        [(word, 1, "u") for word in ("a", "aa", "aab", "ab", "bc", "bcd")],
    )
    write_table(tmp_path, "stop_words", [(" ab",)])
    text.article_word_clouds(spark, str(tmp_path), str(tmp_path))
    expected = [("1", "aa", 2, 1.0), ("1", "aab", 1, 0.5), ("1", "bc", 1, 0.5)]
    assert_rows(spark.read.parquet(str(tmp_path / "word_clouds")), expected)


def test_front_pages_overwrites_only_requested_day_partition(
    command, odd_dir, tmp_path
):
    options = {"articles": get_table_path(odd_dir, "site_news"), "output": tmp_path}
    command("front-pages", **options)
    files_before = set(tmp_path.glob("front_pages/*/*.parquet"))
    command("front-pages", **options, day="2017-05-20")
    files_after = set(tmp_path.glob("front_pages/*/*.parquet"))
    assert {path.parent.name for path in files_before ^ files_after} == {
        "pub_day=2017-05-20"
    } and len(files_after) == len(files_before)


def test_page_lookup_returns_articles_in_order(spark, command, odd_dir, tmp_path):
    def get_page_news_ids(**request) -> list[int]:
        command(
            "look-up-page", published=tmp_path, output=tmp_path, user_id=1, **request
        )
        return [
            json.loads(line)["news_id"] for line in read_output_lines(tmp_path / "page")
        ]

    histories = sorted(
        application.history_view(spark, odd_dir, str(tmp_path)).collect()
    )
    assert get_page_news_ids() == [row.news_id for row in histories if row.user_id == 1]
    application.recommendation_view(spark, odd_dir, str(tmp_path))
    assert get_page_news_ids(read_time=SPLIT_TIME) == [1, 100, 200, 101]


def test_pipeline_restart_skips_completed_stages(
    spark, small_dir, medium_dir, tmp_path, monkeypatch
):
    fail_once(monkeypatch, end_to_end, "load_app_database")
    with pytest.raises(Stop):
        application.dump_to_served_slates(spark, medium_dir, str(tmp_path))
    served = rows_of(
        application.dump_to_served_slates(spark, medium_dir, str(tmp_path))
    )
    skipped = {
        stage: report["skipped"] for stage, report in read_job_report(tmp_path).items()
    }
    assert skipped == {
        "logs": True,
        "corpus": True,
        "slates": True,
        "application": False,
    }
    entries = {f"{user},{time},{article}" for user, time, article, _ in served}
    assert 0 < len(served) == len(entries) and entries <= set(
        read_output_lines(tmp_path / "slates" / "slates")
    )
    with pytest.raises(ValueError, match="other settings"):
        application.dump_to_served_slates(spark, small_dir, str(tmp_path))


@pytest.fixture(scope="module")
def workspace(tmp_path_factory) -> Path:
    """Provide a shared output directory so the topic recommenders reuse the saved topic model."""
    return tmp_path_factory.mktemp("recommenders")


@pytest.fixture(scope="module")
def reads(medium_dir) -> Counter:
    return Counter(
        (user, time, article)
        for _, user, article, time in read_table_rows(medium_dir, "read_log")
    )


def test_personalized_topic_recommendations_beat_random_baseline(
    spark, medium_dir, workspace, reads
):
    slots = rows_of(content.content_hot_recommend(spark, medium_dir, str(workspace)))
    assert all(
        slot <= 5 and (score is None if origin == "hot" else score > 0)
        for *_, slot, _, origin, score in slots
    )
    report = read_job_report(workspace)
    assert report["hits"] == sum(
        reads[entry] for entry in {(slot[0], slot[1], slot[3]) for slot in slots}
    )
    assert (
        report["slate_entries"]
        == len(slots)
        == len(read_output_lines(workspace / "slates"))
    )
    personal_hits = sum(
        reads[slot[0], slot[1], slot[3]] for slot in slots if slot[4] == "personal"
    )
    assert personal_hits / report["evaluated"] > 1.5 * expected_random_hit_rate(
        medium_dir, TEST_SPLIT_SQL, 3
    )


def test_recommenders_are_compared_on_the_same_reads(spark, medium_dir, workspace):
    rows = comparison.recommender_comparison(
        spark, medium_dir, str(workspace)
    ).collect()
    daily_baseline = rows_of(
        run_sql(
            medium_dir,
            content_sql.HOT_BASELINE_HIT_RATE.replace("rank <= 2", "rank <= 5"),
        )
    )
    hits = {row.recommender: row.hits for row in rows}
    assert hits.keys() == {"hot", "keyword", "topic", "learned"} and hits["hot"] == sum(
        day[2] for day in daily_baseline
    )
    for row in rows:
        assert (
            0
            < row.hits
            <= row.evaluated
            <= row.test_reads
            == sum(day[1] for day in daily_baseline)
        )
        assert (
            0 < row.catalogue_coverage <= 1
            and row.hit_rate == row.hits / row.test_reads
        )
