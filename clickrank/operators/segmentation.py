"""Segment text written without spaces into words using a lexicon (`word, freq, tag`).

The lexicon is broadcast if it fits within the size limit, and joined to the texts otherwise.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, repeat
from math import log
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    char_length,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    octet_length,
    sort_array,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from clickrank.core.arrays import slices_by_size
from clickrank.core.joins import add_membership_flag, lookup_join
from clickrank.defaults import MAX_BROADCAST_BYTES
from clickrank.functions.text import is_content_word
from clickrank.operators.character_model import COST_UNITS, CharacterModel, StateCosts

_BYTES_PER_ENTRY = 32
# As Python objects, tokens use about twenty times as much memory as their source text.
_TEXT_BYTES_AT_ONCE = 2**17
UNKNOWN_TAG = "x"

# Inclusive bounds of the CJK Unified Ideographs block. Out-of-vocabulary words are built from these characters.
IDEOGRAPHS = ("\u4e00", "\u9fff")

# Forward maximum matching, or the slower but more accurate algorithm of `segment_by_probability`.
SegmentationMode = Literal["longest", "probable"]

# A custom tokenizer that maps a text column to a column of token arrays.
Tokenizer = Callable[[Column], Column]

# Maps words to values, and two-character prefixes to candidate word lengths. Uses built-in
# containers because executors unpickle the broadcast without this package.
_Dictionary = tuple[dict[str, object], dict[str, list[int]]]


def _build_dictionary(entries: Iterable[dict]) -> _Dictionary:
    values = {entry["word"]: entry["value"] for entry in entries}
    lengths = defaultdict(set)
    for word in values:
        if len(word) > 1:
            lengths[word[:2]].add(len(word))
    return values, {
        prefix: sorted(sizes, reverse=True) for prefix, sizes in lengths.items()
    }


def _longest_matches(text: str, dictionary: _Dictionary) -> list[str]:
    keep_flags, lengths = dictionary
    matches, start, end = set(), 0, len(text)
    while start < end:
        for length in lengths.get(text[start : start + 2], ()):
            word = text[start : start + length]
            if word in keep_flags:
                matches.add(word)
                start += length
                break
        else:
            start += 1
    return sorted(word for word in matches if keep_flags[word])


def _count_all_matches(text: str, dictionary: _Dictionary) -> list[tuple[str, int]]:
    words, lengths = dictionary
    spans = (
        (start, start + size)
        for start in range(len(text))
        for size in lengths.get(text[start : start + 2], ())
    )
    substrings = (text[start:stop] for start, stop in spans if stop <= len(text))
    return list(Counter(word for word in substrings if word in words).items())


def _segment_min_cost(
    text: str, dictionary: _Dictionary, unknown: dict
) -> tuple[list[str], list[str]]:
    (entries, lengths), end = dictionary, len(text)
    # Dynamic programming from right to left, so each suffix cost is final before earlier positions use it.
    suffix_cost = [0] * (end + 1)
    token_length = [1] * end
    for start in range(end - 1, -1, -1):
        min_cost = entries.get(text[start], unknown)["cost"] + suffix_cost[start + 1]
        for length in reversed(lengths.get(text[start : start + 2], ())):
            entry = (
                entries.get(text[start : start + length])
                if start + length <= end
                else None
            )
            if entry and entry["cost"] + suffix_cost[start + length] <= min_cost:
                min_cost, token_length[start] = (
                    entry["cost"] + suffix_cost[start + length],
                    length,
                )
        suffix_cost[start] = min_cost
    tokens, start = [], 0
    while start < end:
        tokens.append(text[start : start + token_length[start]])
        start += token_length[start]
    return tokens, [entries.get(token, unknown)["tag"] for token in tokens]


def _segment_with_new_words(
    text: str, dictionary: _Dictionary, unknown: dict, states: StateCosts
) -> tuple[list, list]:
    def is_single_ideograph(tagged_token: tuple[str, str]) -> bool:
        return (
            len(tagged_token[0]) == 1
            and IDEOGRAPHS[0] <= tagged_token[0] <= IDEOGRAPHS[1]
        )

    entries, tagged_tokens = dictionary[0], []
    for is_ideograph_run, group in groupby(
        zip(*_segment_min_cost(text, dictionary, unknown)), is_single_ideograph
    ):
        group = list(group)
        if (
            is_ideograph_run
            and len(group) > 1
            and (run := "".join(token for token, _ in group)) not in entries
        ):
            emissions = [
                entries.get(character, unknown).get("emissions") or []
                for character in run
            ]
            group = [
                (run[start:stop], tag)
                for start, stop, tag in states.cheapest_words(emissions)
            ] or group
        tagged_tokens += group
    return [token for token, _ in tagged_tokens], [tag for _, tag in tagged_tokens]


def _extract_min_cost_words(
    text: str, dictionary: _Dictionary, unknown: dict
) -> list[str]:
    return sorted(
        {
            token
            for token, should_keep in zip(*_segment_min_cost(text, dictionary, unknown))
            if should_keep
        }
    )


def _compute_entry_costs(
    lexicon: DataFrame, tag: Column, unknown_tag: object
) -> tuple[DataFrame, dict]:
    """Return entries with a `cost, tag` value, and the fallback value for out-of-vocabulary characters."""
    frequency = greatest("freq", lit(1))
    total = lexicon.agg(F.sum(frequency)).first()[0] or 1
    cost = F.round(F.log(total / frequency) * COST_UNITS).cast("bigint")
    entries = lexicon.select(
        "word", struct(cost.alias("cost"), tag.alias("tag")).alias("value")
    )
    return entries, {"cost": round(log(total) * COST_UNITS), "tag": unknown_tag}


def _with_matching_entries(texts: DataFrame, key: str, entries: DataFrame) -> DataFrame:
    """Add `_entries`: the lexicon entries that occur in a row's `_text`. The text length bounds their number."""
    lengths = entries.agg(collect_set(char_length("word"))).scalar()
    exploded = texts.select(
        key, split("_text", "").alias("characters"), explode(lengths).alias("length")
    )
    substrings = transform(
        "characters",
        lambda _, i: array_join(F.slice("characters", i + 1, "length"), ""),
    )
    matches = lookup_join(
        exploded.select(key, explode(array_distinct(substrings)).alias("word")),
        entries,
        "word",
    )
    return texts.join(
        matches.groupBy(key).agg(
            collect_list(struct("word", "value")).alias("_entries")
        ),
        key,
        "left",
    )


def _segment_batch(
    segmenter: Callable,
    texts: pa.Array,
    dictionaries: Iterator[_Dictionary],
    return_type: pa.DataType,
) -> pa.Array:
    """Segment each text with its dictionary, converting the results to Arrow in small chunks."""
    chunks = slices_by_size(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_AT_ONCE)
    return pa.concat_arrays(
        [
            pa.array(
                list(map(segmenter, texts[chunk].to_pylist(), dictionaries)),
                return_type,
            )
            for chunk in chunks
        ]
    )


def _cut(
    texts: DataFrame,
    key: str,
    text: Column,
    entries: DataFrame,
    segmenter: Callable,
    return_type: pa.DataType,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Add `_cut`, the result of `segmenter(text, dictionary)` for a dictionary of `word, value` entries."""
    df = texts.withColumn("_text", coalesce(text, lit("")))
    estimated_bytes = (
        entries.agg(F.sum(octet_length("word") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        broadcast_dict = texts.sparkSession.sparkContext.broadcast(
            _build_dictionary(entries.toArrow().to_pylist())
        )

        def segment_with_broadcast(values: pa.Array) -> pa.Array:
            return _segment_batch(
                segmenter, values, repeat(broadcast_dict.value), return_type
            )

        segments = arrow_udf(segment_with_broadcast, from_arrow_type(return_type))(
            "_text"
        )
    else:

        def segment_with_joined_entries(
            values: pa.Array, joined_entries: pa.Array
        ) -> pa.Array:
            dictionaries = (
                _build_dictionary(row_entries.as_py() or [])
                for row_entries in joined_entries
            )
            return _segment_batch(segmenter, values, dictionaries, return_type)

        df = _with_matching_entries(df, key, entries)
        segments = arrow_udf(segment_with_joined_entries, from_arrow_type(return_type))(
            "_text", "_entries"
        )
    return df.select(*texts.columns, segments.alias("_cut"))


def _with_usable_flag(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Add `is_usable`: whether `word` has at least two characters and is not a stop word."""
    flagged = add_membership_flag(
        words, stop_words.selectExpr("trim(word) AS word"), "word", "is_stop_word"
    )
    return flagged.selectExpr(
        "* EXCEPT (is_stop_word)",
        "char_length(word) > 1 AND NOT is_stop_word AS is_usable",
    )


def _with_token_sets(
    texts: DataFrame, key: str, tokens: DataFrame, stop_words: DataFrame
) -> DataFrame:
    flagged = _with_usable_flag(tokens.select(key, "word"), stop_words)
    word_sets = (
        flagged.where("is_usable")
        .groupBy(key)
        .agg(sort_array(collect_set("word")).alias("words"))
    )
    return texts.join(word_sets, key, "left").selectExpr(
        *texts.columns, "ifnull(words, array()) AS words"
    )


def with_word_sets(
    texts: DataFrame,
    key: str,
    text: Column,
    lexicon: DataFrame | None,
    stop_words: DataFrame,
    keep: Column | None = None,
    cutting: SegmentationMode | CharacterModel | Tokenizer = "longest",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `words`: the distinct words of a text in code point order.

    Single-character words, stop words and words that fail `keep` are dropped after segmentation. `keep` is
    a predicate on lexicon entries that selects content words by default. `key` must uniquely identify a row.
    A `CharacterModel` also detects out-of-vocabulary words, for which `keep` is evaluated on `word` and the
    predicted `tag`. With a `Tokenizer`, `lexicon` and `keep` are ignored.
    """
    if callable(cutting):
        tokens = array_distinct(cutting(coalesce(text, lit(""))))
        return _with_token_sets(
            texts, key, texts.select(key, explode(tokens).alias("word")), stop_words
        )
    keep = is_content_word() if keep is None else keep
    if isinstance(cutting, CharacterModel):
        segmented = segment_by_probability(
            texts, key, text, lexicon, cutting, max_broadcast_bytes
        )
        tagged_tokens = segmented.selectExpr(
            key, "inline(arrays_zip(pieces, tags)) AS (word, tag)"
        )
        return _with_token_sets(texts, key, tagged_tokens.where(keep), stop_words)
    flagged = _with_usable_flag(lexicon, stop_words)
    should_keep = keep & col("is_usable")
    if cutting == "longest":
        entries = flagged.select("word", should_keep.alias("value"))
        segmenter = _longest_matches
    else:
        entries, unknown = _compute_entry_costs(
            flagged, tag=should_keep, unknown_tag=False
        )
        segmenter = partial(_extract_min_cost_words, unknown=unknown)
    segmented = _cut(
        texts, key, text, entries, segmenter, pa.list_(pa.string()), max_broadcast_bytes
    )
    return segmented.withColumnRenamed("_cut", "words")


def word_clouds(
    texts: DataFrame,
    key: str,
    text: Column,
    lexicon: DataFrame,
    stop_words: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `key, word, occurrences, weight` per lexicon word in a text, including overlapping and nested matches.

    Single-character words and stop words are excluded. Weights are normalised to a maximum of 1 per text.
    """
    entries = (
        _with_usable_flag(lexicon, stop_words)
        .where("is_usable")
        .selectExpr("word", "true AS value")
    )
    return_type = pa.list_(
        pa.struct([("word", pa.string()), ("occurrences", pa.int64())])
    )
    word_counts = _cut(
        texts, key, text, entries, _count_all_matches, return_type, max_broadcast_bytes
    )
    with_max_count = word_counts.selectExpr(
        key, "_cut", "array_max(_cut.occurrences) AS most"
    )
    words = with_max_count.selectExpr(key, "most", "inline(_cut)")
    return words.selectExpr(key, "word", "occurrences", "occurrences / most AS weight")


def segment_by_probability(
    texts: DataFrame,
    key: str,
    text: Column,
    lexicon: DataFrame,
    model: CharacterModel | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `pieces` and `tags`: the most probable segmentation of a text given the lexicon's word frequencies.

    Any single character can be a token, with a default frequency of 1. Costs are integers so that ties are
    exact. Ties are broken in favour of the longer token at the first position where the segmentations differ.

    Out-of-vocabulary words are split into single ideographs. If given, `model` re-segments and tags each run of
    two or more of them, unless the run is a lexicon word or the model finds no valid segmentation.
    """
    entries, unknown = _compute_entry_costs(lexicon, col("tag"), UNKNOWN_TAG)
    segmenter = partial(_segment_min_cost, unknown=unknown)
    if model is not None:
        # Store each character's emissions in its entry so they are broadcast or joined along with the lexicon.
        states, characters = model.for_decoding()
        entry_value = coalesce(
            "value",
            struct(*(lit(value).alias(name) for name, value in unknown.items())),
        )
        entries = entries.join(
            characters.withColumnRenamed("character", "word"), "word", "full"
        )
        entries = entries.select(
            "word", entry_value.withField("emissions", col("emissions")).alias("value")
        )
        segmenter = partial(_segment_with_new_words, unknown=unknown, states=states)
    return_type = pa.struct(
        [("pieces", pa.list_(pa.string())), ("tags", pa.list_(pa.string()))]
    )
    return _cut(
        texts, key, text, entries, segmenter, return_type, max_broadcast_bytes
    ).select(*texts.columns, "_cut.*")
