"""A positional inverted index with phrase and proximity search, using only native Spark expressions.

Each task sorts the postings of its own documents by term and writes them, so building needs no shuffle and the
posting list of a very common word is spread across all files. A search starts from each phrase's rarest word, whose
postings give the candidate start positions, and intersects them with the other words' posting lists, each shifted
back by its offset. The long posting lists of common words are read last, when few candidate documents remain.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    translate,
    xxhash64,
)

from clickrank.core import storage
from clickrank.core.joins import lookup_join
from clickrank.core.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_dir,
)
from clickrank.llm.corpus import select_doc_texts

# Word separators, for use in a regex character class: all non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_POSTINGS_SCHEMA = "term_hash bigint, term string, doc_id bigint, position int"
_CANDIDATE_COLUMNS = ["phrase_id", "doc_id", "origin", "length"]
# Maximum number of 64-bit rows in a term or document Bloom filter, which bounds its broadcast size.
_BLOOM_FILTER_ROWS = 1 << 20
# Up to this many query words are pushed down to the Parquet reader, which then skips the pages of all other terms.
_NAMED_WORDS = 256


def tokenize_words(text: Column) -> Column:
    """Split text into runs of letters, digits and non-ASCII characters, lowercasing A-Z. Null yields no words."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


class PositionalIndex:
    """An index of `(term, doc_id, position)` postings, persisted in a folder that any later session can search.

    Positions are zero-based word offsets. Each document also has a sentinel posting with the empty term, just after
    its last word. Multiple folders, such as one per crawl, are searched as one index. They must not share document ids.
    """

    def __init__(self, spark: SparkSession, *folders: str):
        for folder in folders:
            if not storage.is_write_complete(spark, folder):
                raise ValueError(f"{folder} holds no finished index.")
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(*folders)

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> "PositionalIndex":
        """Index `(doc_id, text)` rows into a new `folder`, which defaults to a scratch folder.

        Null and empty texts have no words, and texts are never truncated. Rows with a null id are dropped and the
        rest are deduplicated by id (`deduplicate_by_id`). Other columns are ignored.
        """
        spark = docs.sparkSession
        folder = folder or f"{create_scratch_dir(spark, 'index')}/postings"
        terms = posexplode(array_append(tokenize_words(col("text")), "")).alias(
            "position", "term"
        )
        postings = (
            select_doc_texts(docs)
            .select("doc_id", terms)
            .withColumn("term_hash", xxhash64("term"))
        )
        # A single numeric sort key enables radix sort, which is several times faster than sorting by the term itself.
        postings.sortWithinPartitions("term_hash").write.option(
            "compression", "zstd"
        ).parquet(folder)
        storage.mark_finished(spark, folder)
        return cls(spark, folder)

    def lengths(self) -> DataFrame:
        """Return `(doc_id, n_words)` for every document."""
        sentinels = self.postings.filter("term_hash = xxhash64('') AND term = ''")
        return sentinels.selectExpr("doc_id", "bigint(position) AS n_words")

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of the phrases `(phrase_id, words)`. Ids must be unique, and empty phrases never match.

        With a `slop` of 0 the words must be adjacent and in order. Otherwise each word may occur up to `slop`
        positions later, which allows insertions and transpositions. If the phrase repeats a word within that
        distance, a single word in the text may match both occurrences.

        Returns:
            Distinct rows of `phrase_id`, `doc_id`, and the matched span of word positions, from `start` (inclusive)
            to `stop` (exclusive).
        """
        if slop < 0:
            raise ValueError("The slop cannot be negative.")
        query_terms = phrases.selectExpr(
            "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, term)"
        )
        query_terms, metrics = materialize_with_metrics(
            query_terms.withColumn("term_hash", xxhash64("term")), words="count(*)"
        )
        postings = self.postings.filter("term != ''")
        if metrics["words"] <= _NAMED_WORDS:
            postings = postings.filter(
                col("term_hash").isin([row.term_hash for row in query_terms.collect()])
            )

        frequencies = (
            _bloom_filter_postings(postings, query_terms, "term_hash")
            .groupBy("term")
            .count()
        )
        rarity_expr = "row_number() OVER (PARTITION BY phrase_id ORDER BY ifnull(count, 0), offset) AS rarity"
        probes = materialize(
            lookup_join(query_terms, frequencies, "term", "left").selectExpr(
                *query_terms.columns, rarity_expr
            )
        )

        rarest, second_rarest, other_terms = (
            probes.filter(f"rarity {condition}") for condition in ("= 1", "= 2", "> 2")
        )
        anchors = lookup_join(
            _bloom_filter_postings(postings, rarest, "term_hash"), rarest, "term"
        )
        candidates = anchors.selectExpr(
            "*",
            f"explode(sequence(position - offset - {slop:d}, position - offset)) AS origin",
        )
        candidates = candidates.groupBy(*_CANDIDATE_COLUMNS).agg(
            expr("min(position) AS start"), expr("max(position) + 1 AS stop")
        )
        candidates = materialize(
            _filter_candidates(
                materialize(candidates), second_rarest, postings, slop, known=1, due="1"
            )
        )
        other_terms = materialize(
            lookup_join(
                other_terms,
                candidates.select("phrase_id").distinct(),
                "phrase_id",
                "left_semi",
            )
        )
        candidates = _filter_candidates(
            candidates,
            other_terms,
            _bloom_filter_postings(postings, candidates, "doc_id"),
            slop,
            known=2,
            due="length - 2",
        )
        return candidates.select("phrase_id", "doc_id", "start", "stop").distinct()


def _bloom_filter_postings(
    postings: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Keep postings whose `key_col` is in `keys_df`, using a pre-shuffle Bloom filter that allows false positives."""
    filter_row = expr(f"pmod(xxhash64({key_col}), {_BLOOM_FILTER_ROWS})")
    bit_mask = expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key_col}), 58)))")
    bloom_filter = keys_df.groupBy(filter_row.alias("filter_row")).agg(
        bit_or(bit_mask).alias("bits")
    )
    might_contain = (filter_row == col("filter_row")) & (
        col("bits").bitwiseAND(bit_mask) != 0
    )
    return postings.join(broadcast(bloom_filter), might_contain, "left_semi")


def _filter_candidates(
    candidates: DataFrame,
    probes: DataFrame,
    postings: DataFrame,
    slop: int,
    known: int,
    due: str,
) -> DataFrame:
    """Keep candidates that match `due` more words within `slop`, or need only the `known` words already matched.

    The join key includes document and position, so even very common words and passages cannot create a hot key.
    """
    positions_expr = (
        f"explode(sequence(origin + offset, origin + offset + {slop:d})) AS position"
    )
    expected = lookup_join(
        candidates, probes.select("phrase_id", "offset", "term"), "phrase_id"
    ).selectExpr("*", positions_expr)
    matched = expected.join(
        _bloom_filter_postings(postings, probes, "term_hash"),
        ["doc_id", "position", "term"],
        "left_semi",
    )
    spans = matched.groupBy(*_CANDIDATE_COLUMNS).agg(
        expr("count(DISTINCT offset) AS words" if slop else "count(*) AS words"),
        expr("min(least(start, position)) AS start"),
        expr("max(greatest(stop, position + 1)) AS stop"),
    )
    return (
        spans.filter(f"words = {due}")
        .drop("words")
        .unionByName(candidates.filter(f"length <= {known}"))
    )
