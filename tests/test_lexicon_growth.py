"""Test lexicon expansion with hand-computed cases, a plain Python reference and held-out words."""

from collections import Counter, defaultdict

from clickrank.jobs.segmenting import grow_lexicon
from clickrank.operators.lexicon_growth import evaluate_candidates
from clickrank.plans import text as queries
from clickrank.sources.tables import get_table_path
from tests.comparing import assert_rows, rows_of
from tests.odd_tables import read_table_rows, write_table
from tests.plain_log import leading
from tests.test_crawl import article
from tests.test_unknown_words import NAME_LEXICON, make_brute_force_resegmenter

SEGMENTATION_SCHEMA = "pieces array<string>, tags array<string>"


def test_rejects_word_fragments_and_candidates_from_duplicate_texts(frame):
    word_samples = [["王明"], ["火车", "王明", "𠀀"], ["，", "王明", "电话"]]
    fragment_samples = [[prev_token, "电车", "站"] for prev_token in "甲乙丙"]
    segmented_rows = [
        (tokens, ["n"] * len(tokens))
        for tokens in [
            *word_samples,
            *fragment_samples,
            *[["甲", "华明", "乙"]] * 50,
            [],
        ]
    ]
    assert_rows(
        evaluate_candidates(
            frame(segmented_rows, SEGMENTATION_SCHEMA), frame(NAME_LEXICON, "lexicon")
        ),
        [
            ("王明", "n", 3, 3, 3, 3, 81, True),
            ("电车", "n", 3, 3, 3, 1, 81, False),
            ("华明", "n", 50, 50, 1, 1, 1350, False),
        ],
    )
    assert not rows_of(
        evaluate_candidates(frame([], SEGMENTATION_SCHEMA), frame([], "lexicon"))
    )


def test_expanded_lexicon_can_be_expanded_again_in_place(spark, tmp_path):
    articles_path = write_table(
        tmp_path, "site_news", [article("1", "王明，火车王明电话。王明；电车")]
    )
    lexicon_path = write_table(tmp_path, "lexicon", NAME_LEXICON)
    for expected_report in (
        {"candidates": 2, "accepted": 1},
        {"candidates": 1, "accepted": 0},
    ):
        assert (
            grow_lexicon(
                spark,
                articles=articles_path,
                lexicon=lexicon_path,
                output=str(tmp_path),
            ).report
            == expected_report
        )
        lexicon_path = str(tmp_path / "lexicon")
        assert_rows(
            spark.read.parquet(lexicon_path), [*NAME_LEXICON, ("王明", 81, "nr")]
        )


def test_grow_lexicon_matches_python_reference(spark, small_dir):
    lexicon = read_table_rows(small_dir, "lexicon")
    known_freqs = {word: max(freq, 1) for word, freq, _ in lexicon}
    resegment = make_brute_force_resegmenter(lexicon)
    occurrences = defaultdict(list)
    for text_id, *segmentation in rows_of(
        queries.segment_most_probable(spark, small_dir)
    ):
        tokens, tags = resegment(*segmentation)
        for prev_token, token, next_token, tag in zip(
            ["", *tokens], tokens, [*tokens[1:], ""], tags
        ):
            occurrences[token].append((tag, text_id, prev_token[-1:], next_token[:1]))
    total_freq = sum(known_freqs.values())
    known_count = sum(
        len(occurrences[word]) for word in occurrences.keys() & known_freqs
    )
    expected = []
    for word in (
        word for word in occurrences if len(word) > 1 and word not in known_freqs
    ):
        tags, *contexts = zip(*occurrences[word])
        text_count, distinct_left, distinct_right = (
            len(set(values)) for values in contexts
        )
        freq = -(-len(tags) * total_freq // known_count)
        expected.append(
            (
                word,
                *leading(Counter(tags), 1),
                len(tags),
                text_count,
                distinct_left,
                distinct_right,
                freq,
                min(distinct_left, distinct_right) >= 3,
            )
        )
    assert expected
    assert_rows(queries.grow_lexicon(spark, small_dir), expected)


def test_candidate_evaluation_favours_held_out_words(spark, medium_dir, tmp_path):
    lexicon = sorted(read_table_rows(medium_dir, "lexicon"))
    held_out = {word for word, _, _ in lexicon[::10] if len(word) > 1}
    reduced_lexicon_path = write_table(
        tmp_path, "lexicon", [entry for entry in lexicon if entry[0] not in held_out]
    )
    candidates_df = grow_lexicon(
        spark,
        articles=get_table_path(medium_dir, "site_news"),
        lexicon=reduced_lexicon_path,
        output=str(tmp_path),
    ).rows
    confusion_matrix = Counter(
        (accepted, word in held_out)
        for word, accepted in rows_of(candidates_df.select("word", "accepted"))
    )
    precision, false_omission_rate = (
        confusion_matrix[accepted, True]
        / (confusion_matrix[accepted, True] + confusion_matrix[accepted, False])
        for accepted in (True, False)
    )
    assert confusion_matrix[True, True] > 20 and precision > max(
        0.5, 2 * false_omission_rate
    )
