"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, processes all rows of `docs` and returns a DataFrame. All but the last
preserve the columns of `docs`, including any extra ones. Empty input yields empty output, and long texts are never
truncated. From the second stage on, rows with a null `doc_id` are dropped and rows sharing a `doc_id` count as one.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickrank.core import storage
from clickrank.core.scratch import create_scratch_dir, scope
from clickrank.llm import exact_dedup, language_id, queries, simhash, substring_dedup


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, then drop texts with no letters or a score below 0.5.

    See `language_id` for tie-breaking and the limit on the number of languages.
    """
    return language_id.filter_identified(docs, language_id.LanguageModel.fit(docs))


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, digest_index: str | None = None
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest ID.

    Null is treated as empty. If a text is already in the persistent `digest_index`, its earlier document is kept instead.
    """
    return exact_dedup.drop_exact_duplicates(
        docs, exact_dedup.DigestIndex(spark, digest_index)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each group of SimHash near-duplicates. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID, and recompute `n_chars`.

    Documents that lose all their words are dropped. Null text becomes an empty string.
    """
    trimmed = substring_dedup.trim_documents(docs, queries.PASSAGE_WORDS)
    return (
        trimmed.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else trimmed
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of all documents into sequences, one row per chunk. Null text yields only the end token."""
    return queries.checksummed_pieces(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def _build_stage_config(docs: DataFrame) -> dict:
    """Return all settings that stage outputs depend on, plus a hash of input file paths, sizes and modification times."""
    file_metadata = docs.select(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    ).distinct()
    return {
        "input": file_metadata.selectExpr("bit_xor(xxhash64(*))").first()[0],
        "stages": [name for name, _ in STAGES],
        "near_copies": [queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE],
        "passage_words": queries.PASSAGE_WORDS,
        "packing": [queries.PACKING_TOKENIZER, queries.END_ID, queries.SEQUENCE_TOKENS],
    }


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    digest_index: str | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the result of the last stage.

    Each stage is written to a new Parquet directory under `output` (a scratch directory by default) and read back.
    Rerunning with the same `output` skips completed stages, and fails if the input files or settings have changed.
    With a persistent `digest_index`, exact duplicates of texts from earlier runs are dropped as well.
    """
    output = output or create_scratch_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    storage.check_or_save_settings(
        spark,
        f"{output}/run",
        _build_stage_config(docs) | {"digest_index": digest_index},
    )
    for name, stage in STAGES:
        stage = (
            partial(stage, digest_index=digest_index)
            if stage is drop_exact_copies
            else stage
        )
        stage_dir = min(
            storage.list_completed_dirs(spark, output, f"{name}-"), default=None
        )
        if stage_dir is None:
            stage_dir = f"{name}-{uuid.uuid4().hex[:8]}"
            with scope():
                stage(spark, docs, sf_dir).write.parquet(f"{output}/{stage_dir}")
        docs = spark.read.parquet(f"{output}/{stage_dir}")
    return docs
