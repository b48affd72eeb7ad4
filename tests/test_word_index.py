"""Tests for the persisted word index: out-of-order appends, failure recovery and per-user recommendations."""

import json
import math
import random
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from clickrank import cli
from clickrank.core import storage
from clickrank.operators import live_index
from clickrank.operators.live_index import LiveIndex
from clickrank.plans import site
from clickrank.sources.tables import load, get_table_path
from tests.comparing import assert_rows, rows_of
from tests.failures import Stop, fail_once
from tests.odd_tables import numbered, write_table

NOON = datetime(2017, 5, 20, 12)
WORDS = [f"w{i:02}" for i in range(30)]
_rng = random.Random(0)
ARTICLES = {
    str(key): ("abcd"[key % 4], _rng.sample(WORDS, _rng.randrange(9)))
    for key in range(48)
}
ARTICLES |= {"100": ARTICLES["5"], "101": ARTICLES["5"], "102": ("a", [])}
READS = {1: ["5"], 2: ["102", "7", "7", "unknown", None], 3: list(map(str, range(11)))}


def build_news_rows(keys) -> list[tuple]:
    return [
        (key, "", NOON, " ".join(ARTICLES[key][1] * 2), ARTICLES[key][0], "", "")
        for key in keys
    ]


def reference_index_entries() -> list[tuple]:
    topic_sizes = Counter(topic for topic, _ in ARTICLES.values())
    postings = [
        (key, word, topic) for key, (topic, words) in ARTICLES.items() for word in words
    ]
    topic_doc_freqs = Counter(row[1:] for row in postings)
    doc_freqs = Counter(row[1] for row in postings)
    return [
        (*row, topic_sizes[row[2]], topic_doc_freqs[row[1:]], doc_freqs[row[1]])
        for row in postings
    ]


def reference_nearest_neighbors(
    read_history: list, budget: int = 10, exclude_read: bool = False
) -> list[tuple]:
    read_ids = sorted(ARTICLES.keys() & read_history)
    candidate_ids = [
        key
        for key in ARTICLES
        if ARTICLES[key][0] in {ARTICLES[read_id][0] for read_id in read_ids}
    ]
    doc_freqs = Counter(
        word for key in read_ids + candidate_ids for word in ARTICLES[key][1]
    )

    def dot_product(left: str, right: str) -> float:
        shared_words = set(ARTICLES[left][1]) & set(ARTICLES[right][1])
        return sum(
            (math.log((1 + len(read_ids + candidate_ids)) / (1 + doc_freqs[word])) + 1)
            ** 2
            for word in shared_words
        )

    def cosine(left: str, right: str) -> float:
        return round(
            dot_product(left, right)
            / (math.sqrt(dot_product(left, left) * dot_product(right, right)) or 1),
            9,
        )

    eligible_ids = [
        key for key in candidate_ids if not (exclude_read and key in read_ids)
    ]
    neighbors = {
        read_id: sorted(eligible_ids, key=lambda key: (-cosine(read_id, key), key))[
            : budget // len(read_ids)
        ]
        for read_id in read_ids
    }
    return [
        (read_id, rank, key, cosine(read_id, key))
        for read_id in read_ids
        for rank, key in enumerate(neighbors[read_id], 1)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("site"))
    write_table(root, "site_news", build_news_rows(ARTICLES))
    write_table(root, "lexicon", [(word, 1, "n") for word in WORDS])
    write_table(root, "stop_words", [])
    write_table(
        root,
        "site_reads",
        numbered(
            (user_id, key, NOON) for user_id, keys in READS.items() for key in keys
        ),
    )
    return root


@pytest.fixture(scope="module")
def index(spark, frame, folder) -> LiveIndex:
    """Build the index from two overlapping appends; the second fails just before commit and is retried."""
    word_lists = (load(spark, folder, "lexicon"), load(spark, folder, "stop_words"))
    keys = list(ARTICLES)
    index = LiveIndex.open_or_create(f"{folder}/index", *word_lists, buckets=4)
    assert (
        index.append(frame(build_news_rows(keys[20:] * 2), "site_news"), *word_lists)
        == len(keys) - 20
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        fail_once(patch, storage, "mark_finished")
        index.append(frame(build_news_rows(keys[:30]), "site_news"), *word_lists)
    assert (
        LiveIndex(spark, index.folder).append(
            frame(build_news_rows(keys[:30]), "site_news"), *word_lists
        )
        == 20
    )
    return index


def test_incremental_and_compacted_indexes_match_full_build(index, tmp_path):
    assert len(index.appends()) == 2
    assert_rows(index.entries(), reference_index_entries())
    compacted_index = index.compacted(str(tmp_path), buckets=2)
    assert len(compacted_index.appends()) == 1
    assert_rows(compacted_index.entries(), reference_index_entries())


def test_withdrawn_articles_are_removed_from_counts_and_can_be_reindexed(
    spark, frame, index, folder, tmp_path, monkeypatch
):
    withdrawn_path = write_table(
        tmp_path, "site_news", build_news_rows(["5", "7", "7"])
    )
    output_dir = str(tmp_path / "copy")
    cli.main(
        [
            "compact-word-index",
            f"--index={index.folder}",
            f"--withdrawn={withdrawn_path}",
            f"--output={output_dir}",
        ]
    )
    monkeypatch.delitem(ARTICLES, "7")
    monkeypatch.setitem(ARTICLES, "5", ("c", WORDS[:3]))
    compacted_index = LiveIndex(spark, output_dir)
    word_lists = (load(spark, folder, "lexicon"), load(spark, folder, "stop_words"))
    assert (
        compacted_index.append(
            frame(build_news_rows(ARTICLES), "site_news"), *word_lists
        )
        == 1
    )
    assert_rows(compacted_index.entries(), reference_index_entries())
    with pytest.raises(ValueError, match="already holds withdrawn"):
        index.compacted(output_dir, withdrawn=frame([("9",)], "news_id string"))


def test_append_is_idempotent_and_rejects_mismatched_word_lists(
    spark, frame, index, folder, capsys
):
    word_list_options = (
        f"--{name.replace('_', '-')}={get_table_path(folder, name)}"
        for name in ("lexicon", "stop_words")
    )
    options = (
        f"--articles={get_table_path(folder, 'site_news')}",
        *word_list_options,
        f"--output={index.folder}",
    )
    cli.main(["append-to-word-index", *options])
    assert json.loads(capsys.readouterr().out) == {"added": 0, "appends": 2}
    with pytest.raises(ValueError, match="other word lists"):
        index.append(
            load(spark, folder, "site_news"),
            load(spark, folder, "lexicon"),
            frame([("w01",)], "stop_words"),
        )


def test_user_recommendations_match_batch_recommender(spark, index, folder, tmp_path):
    batch_rows = rows_of(site.similar_to_read(spark, folder))
    for user_id, read_history in READS.items():
        options = (
            f"--index={index.folder}",
            f"--reads={get_table_path(folder, 'site_reads')}",
            f"--output={tmp_path}",
        )
        cli.main(["recommend-from-word-index", *options, f"--user-id={user_id}"])
        actual = spark.read.parquet(str(tmp_path / "recommendations")).toArrow()
        assert_rows(actual, [row for row in batch_rows if row[0] == user_id])
        assert_rows(
            actual,
            [(user_id, *row) for row in reference_nearest_neighbors(read_history)],
        )


def test_query_scans_only_buckets_for_user_topics(index, frame, monkeypatch):
    monkeypatch.setattr(live_index, "_NAMED_IDS", 1)
    neighbors_df = index.closest_to_each(
        frame([("5",), ("9",)], "news_id string"), budget=7, exclude_read=True
    )
    assert_rows(
        neighbors_df,
        reference_nearest_neighbors(["5", "9"], budget=7, exclude_read=True),
    )
    scanned_partitions = {
        Path(path).parts[-3:-1]
        for path in neighbors_df.inputFiles()
        if "/append-" in path
    }
    assert len(scanned_partitions) == 1 and scanned_partitions.pop()[0] == "postings"
    assert "body" not in neighbors_df._jdf.queryExecution().executedPlan().toString()
