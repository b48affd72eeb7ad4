"""Column expressions for tokenization, word filtering and text formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Part-of-speech tags for content words: nouns, organisations, proper nouns, adjectives, adverbs and verbs.
CONTENT_TAGS = ("n", "nt", "nz", "a", "ad", "an", "d", "v", "vd", "vn", "vi", "vl")

# The Chinese numerals from one to ten.
NUMERALS = "一二三四五六七八九十"

# Two ideographic spaces mark the start of a paragraph.
INDENT = "　　"

SNIPPET_LENGTH = 255


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, preserving order. Null input returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")


def extract_word_tokens(text: Column) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores. Null returns an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}_]{2,}"), 0
    )


def letter_runs(text: Column) -> Column:
    """Extract maximal sequences of Unicode letters and marks, preserving case."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)


def is_content_word() -> Column:
    """Check whether a lexicon entry's part-of-speech tag is in `CONTENT_TAGS`."""
    return col("tag").isin(*CONTENT_TAGS)


def is_plain_word() -> Column:
    """Check that a lexicon entry contains no Chinese numerals, ASCII letters, digits or underscores."""
    return ~col("word").rlike(f"[{NUMERALS}A-Za-z0-9_]")


def whole_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Any other input returns null."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_integer_part(text: Column) -> Column:
    """Parse the integer part of an unsigned decimal such as `1395331200.0`. Any other input returns null."""
    return regexp_extract(text, r"\A([0-9]{1,15})(?:\.[0-9]+)?\z", 1).try_cast("bigint")


def display_text(body: Column) -> Column:
    """Format article text for display: strip the `?` left by decoding errors and put each paragraph on a new line."""
    return replace(replace(body, lit("?"), lit("")), lit(INDENT), lit("\n" + INDENT))


def snippet(body: Column, length: int = SNIPPET_LENGTH) -> Column:
    """Truncate the display text to `length` characters for use in listings."""
    return substring(display_text(body), 1, length)
