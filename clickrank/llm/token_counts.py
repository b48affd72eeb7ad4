"""Compute exact unigram token counts without materializing the tokens.

The distinct pre-tokens of each batch are inserted into a trie. Forward scores are computed once per node, so common
prefixes are processed only once, and each terminal stores the number of pieces in its best segmentation. A text's
token count is the sum over the terminals of its pre-tokens.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from clickrank.llm.batches import offsets_from_lengths, text_udf
from clickrank.llm.tries import PrefixTrie
from clickrank.llm.unigram import SCORE_UNIT, Vocabulary

_FIELDS = {"n_pre_tokens": "bigint", "n_tokens": "bigint", "log_score": "double"}


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of `n_pre_tokens`, `n_tokens` and `log_score` for the best segmentation of the full text.

    `n_tokens` equals the encoded length, even when segmentations tie. All fields are 0 for null or empty text.
    """

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = vocabulary.pre_tokens(texts)
        trie = PrefixTrie(pre_tokens.dictionary)
        paths = vocabulary.viterbi(trie)
        pre_token_ids = pre_tokens.indices.to_numpy()
        terminal_stats = paths.counts()[trie.terminals], paths.scores[trie.terminals]
        n_tokens, scores = (
            np.diff(offsets_from_lengths(values[pre_token_ids])[offsets])
            for values in terminal_stats
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), n_tokens, scores * SCORE_UNIT], list(_FIELDS)
        )

    return text_udf(
        count_batch_tokens,
        ", ".join(f"{name} {dtype}" for name, dtype in _FIELDS.items()),
    )(text)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` and the `token_count` fields for every row, without a shuffle.

    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    return _with_token_counts(docs, vocabulary, ["doc_id"]).select(
        "keys.*", "n_bytes", "counts.*"
    )


def token_totals(
    docs: DataFrame, vocabulary: Vocabulary, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate `n_documents`, `n_bytes` and `n_tokens` by `group_cols`, with partial aggregation before the shuffle."""
    grouped = _with_token_counts(docs, vocabulary, group_cols).groupBy("keys")
    totals = grouped.agg(
        count("*").alias("n_documents"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("counts.n_tokens").alias("n_tokens"),
    )
    return totals.select("keys.*", "n_documents", "n_bytes", "n_tokens")


def _with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, keys: Sequence[str]
) -> DataFrame:
    n_bytes = expr("bigint(ifnull(octet_length(text), 0)) AS n_bytes")
    return docs.select(
        struct(*keys).alias("keys"),
        n_bytes,
        token_count(col("text"), vocabulary).alias("counts"),
    )
