"""Detect benchmark contamination in training documents by searching their positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from clickrank.core.joins import add_membership_flag, lookup_join
from clickrank.core.scratch import materialize
from clickrank.llm.corpus import deduplicate_by_id, exclude_documents
from clickrank.llm.positional_index import SEPARATORS, PositionalIndex, tokenize_words

WINDOW_WORDS = 10

_DOC_WINDOW_SPEC = "PARTITION BY doc_id ORDER BY start"


def benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find the word spans in each indexed document that match a window of a benchmark item `(item_id, text)`.

    A window is an n-gram of `window` consecutive words; a shorter item forms a single window. `slop` allows words
    to be displaced by up to that many positions (see `PositionalIndex.matches`). The index can be reused across
    benchmarks, and a window shared by several items is searched only once.

    Items with null text or no words match nothing. Rows with the same `item_id` are treated as one item. Items with
    a null id still produce matches but are omitted from `item_ids`. Texts are never truncated, and words in
    overlapping matches are counted once. Other columns are ignored. An empty benchmark marks no document as
    contaminated, and an empty index returns no rows.

    Returns:
        One row per document: `doc_id`, `n_words`, `n_hit`, the sorted `spans` of matched words (zero-based `start`
        and `stop`), the sorted `item_ids` of the matching items, and a `contaminated` flag.
    """
    phrase_items, matches = _match_benchmark_windows(index, benchmark, window, slop)
    item_matches = lookup_join(
        matches.select("doc_id", "phrase_id").distinct(), phrase_items, "phrase_id"
    )
    item_ids = item_matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    overlap = (
        index.lengths()
        .join(_merge_match_spans(matches), "doc_id", "left")
        .join(item_ids, "doc_id", "left")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "ifnull(n_hit, 0) AS n_hit",
        "ifnull(spans, array()) AS spans",
        "ifnull(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents that contain any benchmark window. The result is deduplicated by id and keeps all columns."""
    return exclude_documents(
        docs,
        benchmark_overlap(PositionalIndex.build(docs), benchmark, window, slop).filter(
            "contaminated"
        ),
    )


def remove_contaminated_passages(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Remove only the `spans` found by `benchmark_overlap`, so that one match does not discard a whole document.

    Each matched word is removed with its trailing separators. All other characters and columns are unchanged, as
    are null texts and documents missing from `overlap`. A fully matched text keeps only its leading separators.
    The remaining text is not searched again. The result has one row per id (see `deduplicate_by_id`), and empty
    input produces empty output.
    """
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    text = col("row.text")
    word_pattern = lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*")
    with_spans = rows.join(
        overlap.filter("contaminated").select("doc_id", "spans"), "doc_id", "left"
    )
    with_spans = with_spans.withColumn(
        "words",
        when(col("spans").isNotNull(), regexp_extract_all(text, word_pattern, 0)),
    )
    clean_segments = expr(
        "zip_with(array_prepend(spans.stop, 0), array_append(spans.start, size(words)),"
        " (start, stop) -> array_join(slice(words, start + 1, stop - start), ''))"
    )
    clean_text = concat(
        regexp_extract(text, rf"\A[{SEPARATORS}]*", 0), array_join(clean_segments, "")
    )
    clean_row = col("row").withField(
        "text", when(col("spans").isNotNull(), clean_text).otherwise(text)
    )
    return with_spans.select(clean_row.alias("row")).select("row.*")


def find_leaked_items(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Report overlap per benchmark item, to identify items that have leaked into the training corpus.

    Windows and edge cases are handled as in `benchmark_overlap`. Items with a null id or no words are omitted.

    Returns:
        One row per `item_id`: `n_windows` (distinct windows), `n_found` (those found in the corpus), and
        `n_documents` (documents that contain at least one of them).
    """
    phrase_items, matches = _match_benchmark_windows(
        index, benchmark.filter("item_id IS NOT NULL"), window, slop
    )
    windows_by_item = add_membership_flag(
        phrase_items, matches, "phrase_id", "is_found"
    ).groupBy("item_id")
    window_counts = windows_by_item.agg(
        count("*").alias("n_windows"), count_if("is_found").alias("n_found")
    )
    item_matches = lookup_join(
        matches.select("doc_id", "phrase_id").distinct(), phrase_items, "phrase_id"
    )
    doc_counts = item_matches.groupBy("item_id").agg(
        count_distinct("doc_id").alias("n_documents")
    )
    return window_counts.join(doc_counts, "item_id", "left").fillna(0, "n_documents")


def _match_benchmark_windows(
    index: PositionalIndex, benchmark: DataFrame, window: int, slop: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `(phrase_id, item_id)` mapping for all distinct windows, and their `PositionalIndex.matches`."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        "item_id", tokenize_words(col("text")).alias("all_words")
    ).filter("size(all_words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(all_words) - {window - 1:d}, 1))) AS at",
    )
    windows = materialize(
        starts.selectExpr(
            "item_id", f"slice(all_words, at, {window:d}) AS words"
        ).distinct()
    )
    phrases = materialize(
        windows.select("words")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = materialize(index.matches(phrases, slop))
    return lookup_join(windows, phrases, "words").drop("words"), matches


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's matches (the longest per start position) into `spans` with total length `n_hit`."""
    longest_matches = matches.groupBy("doc_id", "start").agg(
        F.max("stop").alias("stop")
    )
    prev_max_stop = f"max(stop) OVER ({_DOC_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached"
    with_span_ids = longest_matches.selectExpr("*", prev_max_stop).selectExpr(
        "*", f"count_if(start > reached) OVER ({_DOC_WINDOW_SPEC}) AS span"
    )
    spans = with_span_ids.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans.groupBy("doc_id").agg(
        expr("sum(stop - start) AS n_hit"),
        expr("sort_array(collect_list(struct(start, stop))) AS spans"),
    )
