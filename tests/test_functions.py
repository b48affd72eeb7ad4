"""Tests for column expressions against hand-computed results."""

from datetime import date, datetime

from pyspark.sql.functions import col

from clickrank.functions import text, times, vectors
from tests.comparing import assert_rows


def test_dates_and_times_use_reader_timezone(frame):
    expected = [
        (1395331199, date(2014, 3, 20), datetime(2014, 3, 20, 23, 59, 59), 1395331199),
        (1395331200, date(2014, 3, 21), datetime(2014, 3, 21), 1395331200),
        (1394303400, date(2014, 3, 9), datetime(2014, 3, 9, 2, 30), 1394303400),
        (-28801, date(1969, 12, 31), datetime(1969, 12, 31, 23, 59, 59), -28801),
        (None, None, None, None),
    ]
    df = frame([row[:1] for row in expected], "read_time bigint")
    round_trip = times.epoch_seconds(times.local_time(), 8 * 3600)
    assert_rows(
        df.select("*", times.read_day(), times.local_time(), round_trip), expected
    )


def test_date_parsing(frame):
    morning = datetime(2014, 3, 9, 8, 5)
    midnight = datetime(2014, 3, 9)
    expected = [
        ("2014年03月09日08:05", morning, morning, None),
        ("2014年03月09日08:05:59", morning, morning, None),
        ("2014年03月09日", midnight, midnight, None),
        ("2014年03月09日\n", midnight, None, None),
        ("at 2014年3月9日 8:5 by", morning, None, morning),
        ("2014年03月09日08", None, None, None),
        ("2014年02月29日 08:05", None, None, None),
        ("2014年03月09日24:00", None, None, None),
        ("0000年03月09日", None, None, None),
        (None, None, None, None),
    ]
    parsers = (times.parse_loose_date, times.parse_padded_date, times.parse_page_date)
    df = frame([row[:1] for row in expected], "written string")
    assert_rows(df.select("*", *(parse(col("written")) for parse in parsers)), expected)


def test_integer_parsing_requires_ascii_digits(frame):
    expected = [("007", 7, 7), ("7.9", None, 7), ("9" * 18, 10**18 - 1, None)]
    expected += [
        (invalid, None, None)
        for invalid in ("", " 7", "7\n", "+7", "7.", "７", "9" * 19, None)
    ]
    value = col("value")
    df = frame([row[:1] for row in expected], "value string")
    assert_rows(
        df.select(value, text.whole_number(value), text.parse_integer_part(value)),
        expected,
    )


def test_tokenization_and_display_text(frame):
    value = col("value")
    df = frame([(" Ab\tc_  é　?　　x？",), (None,)], "value string")
    assert_rows(
        df.select(
            text.split_words(value),
            text.extract_word_tokens(value),
            text.display_text(value),
            text.snippet(value, 3),
        ),
        [
            (["Ab", "c_", "é　?　　x？"], ["ab", "c_"], " Ab\tc_  é\n　　　x？", " Ab"),
            ([], [], None, None),
        ],
    )


def test_vector_arithmetic(frame):
    rows = [([3.5, 4.5], None, 3, 4), ([0.0, 0.0], [0.0, -2.0], 0, 0)]
    df = frame(rows, "a array<double>, b array<double>, x int, y int")
    assert_rows(
        df.select(
            vectors.distance("a", "b", 2),
            vectors.has_nonzero_norm("a"),
            vectors.unit_vector(["x", "y"]),
        ),
        [(5.0, True, [0.6, 0.8]), (2.0, False, [0.0, 0.0])],
    )
