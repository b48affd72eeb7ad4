"""Parse raw text lines (`line_no, line_text`) by field position, without quote handling or whitespace trimming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, get, size, split

from clickrank.core.screening import Screened
from clickrank.functions.text import split_words, whole_number, parse_integer_part

_HAS_TOO_FEW_FIELDS = "size(split(line_text, ',', 3)) < 3"


def _first_fields() -> list[Column]:
    fields = split("line_text", ",", 4)
    return [get(fields, position) for position in range(3)]


def read_records(lines: DataFrame) -> Screened:
    """Parse `user,article,time`."""
    columns = dict(
        zip(("user_id", "news_id", "read_time"), map(whole_number, _first_fields()))
    )
    rejection_rules = {
        "short": _HAS_TOO_FEW_FIELDS,
        "bad_number": "user_id IS NULL OR news_id IS NULL OR read_time IS NULL",
    }
    return Screened(
        lines.select("line_no", "line_text").withColumns(columns), rejection_rules
    )


def corpus_records(lines: DataFrame) -> Screened:
    """Parse `article,words,time`, where the time may be written as a decimal."""
    article, words, time = _first_fields()
    columns = {
        "news_id": whole_number(article),
        "words": split_words(words),
        "pub_time": parse_integer_part(time),
    }
    rejection_rules = {
        "short": _HAS_TOO_FEW_FIELDS,
        "bad_id": "news_id IS NULL",
        "bad_time": "pub_time IS NULL",
    }
    return Screened(
        lines.select("line_no", "line_text").withColumns(columns), rejection_rules
    )


def parse_user_ids(lines: DataFrame) -> DataFrame:
    """Parse each line as an integer `user_id`, dropping invalid lines."""
    return lines.select(whole_number(col("line_text")).alias("user_id")).dropna()


def document_terms() -> Column:
    """Split the line on single spaces and return the non-empty tokens after the leading document id."""
    tokens = split("line_text", " ")
    return array_remove(F.slice(tokens, 2, size(tokens)), "")
