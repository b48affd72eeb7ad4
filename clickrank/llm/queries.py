"""Queries that run each operator with production settings on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from clickrank.llm import chat_format, importance, piece_codec, sharding, source_audit
from clickrank.llm.decontamination import benchmark_overlap
from clickrank.llm.embedding_dedup import find_near_duplicate_vectors
from clickrank.llm.exact_dedup import DigestIndex
from clickrank.llm.language_id import LanguageModel, identify_languages
from clickrank.llm.packing import pack_documents
from clickrank.llm.positional_index import PositionalIndex
from clickrank.llm.recount import TermCounts
from clickrank.llm.simhash import find_near_duplicate_groups
from clickrank.llm.substring_dedup import remove_repeated_passages
from clickrank.llm.token_counts import count_tokens
from clickrank.llm.unigram import Vocabulary, resolve_tokenizer_path
from clickrank.session import repartition_small_scan
from clickrank.sources.tables import get_table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
PASSAGE_WORDS = 13
MIN_COSINE = 0.93
SHARDS = 24
DRAWN_PERCENT = 5
MIN_DRAWN_WORDS = 20
DRAW_SEED = 42
MIN_TERM_DOCUMENTS, LISTED_TERMS = 3, 200
BENCHMARK_WINDOW_WORDS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table `name` from `data_dir`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token `ids` and whether they decode to the original text (null is treated as empty)."""
    vocabulary = Vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    decoded = piece_codec.check_round_trips(docs, vocabulary).withColumn(
        "decoded_sha256", sha2("decoded", 256)
    )
    return decoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "decoded_sha256",
        "decoded_sha256 = text_sha256 AS round_trip",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and map each to the document retained by exact deduplication."""
    return DigestIndex(spark).add(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third of the documents marked `held_out` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 3 = 1")
    model = LanguageModel.fit(docs.filter(~held_out))
    predictions = identify_languages(
        repartition_small_scan(docs.select("doc_id", "text")), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier ones, and hash the whitespace-normalized rest."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    # The pattern skips single spaces, the most common separator, since they need no replacement.
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    groups = find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the log score of its tokens."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return count_tokens(
        docs, Vocabulary(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's number of near duplicates with the same label, and the smallest id in its group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `chat_digests` for all conversations."""
    return chat_digests(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse their turns and loss-span text back from the result, and hash both.

    A single-part conversation is hashed in the partition that formatted it. Only multi-part conversations need their
    text shuffled, because a digest cannot be computed from separately hashed parts.
    """
    formatted = col("formatted")
    newline = lit("\n")
    parsed_turns = chat_format.parse_turns(formatted, col("open_role"))
    lines = transform(
        parsed_turns, lambda turn: concat(turn.role, newline, turn.text, newline)
    )
    parsed_chats = chat_format.format_chats(turns).withColumn("lines", lines)
    parsed_chats = parsed_chats.withColumns(
        {
            "turns": array_join("lines", ""),
            "loss": chat_format.extract_trained_text(formatted, col("loss_spans")),
        }
    )

    def aggregate_digest(column: str) -> Column:
        parts_sql = f"collect_list(struct(part, {column})) FILTER (WHERE NOT is_whole)"
        parts_hash = f"sha2(array_join(sort_array({parts_sql}).{column}, ''), 256)"
        return expr(
            f"ifnull(max(sha2({column}, 256)) FILTER (WHERE is_whole), {parts_hash}) AS {column}_sha256"
        )

    return parsed_chats.groupBy("conv_id").agg(
        F.sum(size("lines")).alias("n_turns"),
        aggregate_digest("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        aggregate_digest("loss"),
        F.sum(length(formatted)).alias("formatted_chars"),
        F.sum("n_blocks").alias("n_blocks"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key-based shard and slot, and its assignment after one more shard is added."""
    manifest = sharding.shard_manifest(
        read_table(spark, data_dir, "documents"), sharding.equal_weights(SHARDS)
    )
    new_shard = sharding.shard_for_key(
        col("doc_id"), sharding.equal_weights(SHARDS + 1)
    )
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return checksummed_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_documents` with production settings and add an `ids_crc32` checksum to each chunk."""
    chunks = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, based on similarity to the benchmark, and its rank if sampled."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    target = read_table(spark, data_dir, "benchmark")
    ranks = importance.resample(docs, target, DRAWN_PERCENT, MIN_DRAWN_WORDS, DRAW_SEED)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other in its language (`pair`) and overrepresented terms (`term`)."""
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("lang", "source", "text")
    )
    counts = TermCounts.of(docs, MIN_TERM_DOCUMENTS)
    pairs = source_audit.source_divergences(counts)
    terms = source_audit.distinctive_terms(counts, LISTED_TERMS)
    return pairs.selectExpr(
        "lang",
        "source",
        "'pair' AS part",
        "other AS item",
        "divergence AS value",
        "rank",
    ).union(terms.selectExpr("lang", "source", "'term'", "term", "excess", "rank"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words that overlap benchmark passages, and a digest of the matched item ids."""
    index = PositionalIndex.build(
        repartition_small_scan(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    return benchmark_overlap(
        index, read_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )
