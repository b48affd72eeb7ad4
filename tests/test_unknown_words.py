"""Tests for the character model: parity with brute-force segmentation and out-of-vocabulary word discovery."""

import math
import random
from collections import Counter
from functools import cache
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col

from clickrank.jobs.preparation import prepare_corpus
from clickrank.operators.character_model import CharacterModel
from clickrank.operators.new_words import (
    find_lexicon_candidates,
    evaluate_word_recovery,
)
from clickrank.operators.segmentation import segment_by_probability
from clickrank.plans import text as queries
from tests.comparing import assert_rows, read_job_report, rows_of
from tests.odd_tables import read_table_rows, write_table

# Synthetic person names and nouns; only 王明 and 电车 are left out of the lexicon.
NAME_LEXICON = [(word, 9, "nr") for word in ("王华", "李明", "李华")] + [
    (word, 9, "n") for word in ("电话", "火车", "火话")
]


def make_brute_force_resegmenter(lexicon: list[tuple]):
    """Return a function that resegments the baseline `tokens` and `tags` by trying every prefix with every tag."""

    def to_states(word: str, tag: str) -> list[tuple]:
        return [
            (tag, position)
            for position in (
                "A" if len(word) == 1 else "F" + "I" * (len(word) - 2) + "L"
            )
        ]

    word_states = {word: to_states(word, tag) for word, _, tag in lexicon}
    start_counts = Counter(states[0] for states in word_states.values())
    transition_counts = Counter(
        transition for states in word_states.values() for transition in pairwise(states)
    )
    emission_counts = Counter(
        pair for word, states in word_states.items() for pair in zip(word, states)
    )
    state_counts = Counter(state for states in word_states.values() for state in states)
    alphabet_size = len(set("".join(word_states)))
    all_tags = {tag for _, _, tag in lexicon}

    def compute_cost(token: str, tag: str) -> float:
        states = to_states(token, tag)
        factors = [
            start_counts[states[0]] / len(word_states),
            *(
                transition_counts[transition] / (state_counts[transition[0]] or 1)
                for transition in pairwise(states)
            ),
        ]
        factors += [
            (emission_counts[pair] + 1) / (state_counts[pair[1]] + alphabet_size)
            for pair in zip(token, states)
        ]
        return (
            sum(round(-math.log(factor) * 1e6) for factor in factors)
            if all(factors)
            else math.inf
        )

    @cache
    def find_best_path(span: str) -> tuple:
        prefix_options = (
            (length, tag, *find_best_path(span[length:]))
            for length in range(1, len(span) + 1)
            for tag in all_tags
        )
        candidates = (
            (
                compute_cost(span[:length], tag) + suffix_cost,
                [(-length, tag, span[:length]), *suffix_path],
            )
            for length, tag, suffix_cost, suffix_path in prefix_options
        )
        return min(candidates, default=(math.inf if span else 0, []))

    def resegment(tokens: list[str], tags: list[str]) -> tuple[list, list]:
        result = []
        for is_single_cjk, group in groupby(
            zip(tokens, tags),
            lambda pair: len(pair[0]) == 1 and "一" <= pair[0] <= "鿿",
        ):
            group = list(group)
            span = "".join(token for token, _ in group)
            should_resegment = (
                is_single_cjk
                and len(span) > 1
                and span not in word_states
                and find_best_path(span)[0] < math.inf
            )
            result += (
                [(token, tag) for _, tag, token in find_best_path(span)[1]]
                if should_resegment
                else group
            )
        return [token for token, _ in result], [tag for _, tag in result]

    return resegment


def generate_random_lexicon(rng: random.Random) -> list[tuple]:
    words = sorted(
        {
            "".join(rng.choices("甲乙丙丁戊a𠀀", k=rng.choice([1, 2, 2, 3, 4])))
            for _ in range(25)
        }
    )
    return [
        (word, rng.choice([1, 500]), rng.choice(["n", "nr", "v"])) for word in words
    ]


@pytest.mark.parametrize(
    "lexicon, limit",
    [
        (generate_random_lexicon(random.Random(1)), 10**6),
        (generate_random_lexicon(random.Random(2)), 0),
        (
            [
                ("甲乙", 1, "v"),
                ("乙甲", 1, "n"),
                ("丙丁戊", 1, "v"),
                ("戊丁丙", 1, "n"),
            ],
            10**6,
        ),
        ([("甲乙", 1, "n")], 10**6),
        ([], 10**6),
    ],
    ids=["broadcast", "joined", "ties", "odd runs have no cut", "no lexicon"],
)
def test_segmentation_matches_brute_force(frame, lexicon, limit):
    rng = random.Random(3)
    bodies = [
        "".join(rng.choices("甲乙丙丁戊己己庚一鿿" * 3 + "a𠀀， ", k=rng.randrange(14)))
        for _ in range(300)
    ]
    texts_df = frame(enumerate([None, *bodies, "己" * 5]), "key bigint, text string")
    lexicon_df = frame(lexicon, "lexicon")
    resegment = make_brute_force_resegmenter(lexicon)
    baseline_rows = rows_of(
        segment_by_probability(texts_df, "key", col("text"), lexicon_df)
    )
    actual_df = segment_by_probability(
        texts_df, "key", col("text"), lexicon_df, CharacterModel.fit(lexicon_df), limit
    )
    assert_rows(
        actual_df,
        [
            (key, text, *resegment(tokens, tags))
            for key, text, tokens, tags in baseline_rows
        ],
    )


def test_saved_model_adds_new_nouns_to_corpus_excluding_names_and_stop_words(
    spark, frame, tmp_path
):
    CharacterModel.fit(frame(NAME_LEXICON, "lexicon")).save(str(tmp_path / "model"))
    (tmp_path / "stop.txt").write_text("电影\n")
    prepared = prepare_corpus(
        spark,
        dump=write_table(
            tmp_path,
            "click_dump",
            [(1, 1, 7, 1, "王明电车", "火车，电影", "2014年03月09日")],
        ),
        form="parquet",
        lexicon=write_table(tmp_path, "lexicon", NAME_LEXICON),
        stop_words=str(tmp_path / "stop.txt"),
        character_model=str(tmp_path / "model"),
        output=str(tmp_path / "corpus"),
    )
    assert_rows(prepared.rows.select("words"), [("火车 电车",)])


def test_word_recovery_and_lexicon_candidates_match_hand_computed_values(frame):
    texts_df = frame(
        [(1, "王明，王明，电车"), (2, "火车，甲乙丙")], "key bigint, text string"
    )
    lexicon_df = frame(
        [*NAME_LEXICON, ("王明", 9, "nr"), ("电车", 9, "v"), ("甲乙丙", 9, "n")],
        "lexicon",
    )
    metrics = evaluate_word_recovery(
        texts_df,
        "key",
        col("text"),
        lexicon_df,
        col("word").isin("王明", "电车", "甲乙丙"),
    )
    assert metrics == {"occurrences": 4, "recovered": 3, "tagged": 2, "recall": 0.75}
    segmented_rows = [
        (["王明", "的", "王明", "火车"], ["nr", "u", "n", "n"]),
        (["王明", "电车", "电车"], ["nr", "v", "n"]),
    ]
    candidates_df = find_lexicon_candidates(
        frame(segmented_rows, "pieces array<string>, tags array<string>"),
        frame(NAME_LEXICON, "lexicon"),
    )
    assert_rows(candidates_df, [("王明", "nr", 3, 2), ("电车", "n", 2, 1)])


def test_query_matches_brute_force_and_recovers_held_out_words(
    spark, small_dir, tmp_path
):
    resegment = make_brute_force_resegmenter(read_table_rows(small_dir, "lexicon"))
    baseline_rows = rows_of(queries.segment_most_probable(spark, small_dir))
    actual_df = queries.segment_unknown_words(spark, small_dir, str(tmp_path))
    assert_rows(
        actual_df,
        [(key, *resegment(tokens, tags)) for key, tokens, tags in baseline_rows],
    )
    report = read_job_report(tmp_path)
    assert report["new_words"] > 0 and report["withheld_words"]["recall"] > 0.5
