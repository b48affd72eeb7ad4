"""Process the raw click dump, which has one row per read with the full article denormalized into each row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, expr, min_by, struct

from clickrank.core.joins import add_membership_flag
from clickrank.core.scratch import materialize
from clickrank.core.screening import Screened
from clickrank.defaults import SPLIT_TIME, UTC_OFFSET
from clickrank.functions.times import epoch_seconds, parse_loose_date, parse_padded_date
from clickrank.operators.character_model import CharacterModel
from clickrank.operators.segmentation import SegmentationMode, Tokenizer, with_word_sets
from clickrank.session import get_parallelism

READ_COLUMNS = ("user_id", "news_id", "read_time")
TEXT_COLUMNS = ("news_title", "news_content", "news_publi_time")


def is_missing(*column_names: str) -> str:
    """Return a SQL predicate that is true if any given column is null or empty. Whitespace does not count as empty."""
    empty_checks = (f"{name} = ''" for name in column_names if name in TEXT_COLUMNS)
    return " OR ".join([*(f"{name} IS NULL" for name in column_names), *empty_checks])


def split_label(split_time: int = SPLIT_TIME) -> Column:
    """Label a read `train` before `split_time`, `test` at or after it, or `unknown` if `read_time` is null."""
    return expr(
        f"if(read_time < {split_time}, 'train', if(read_time IS NULL, 'unknown', 'test'))"
    )


def validate_rows(dump: DataFrame) -> Screened:
    """Reject rows with missing values."""
    return Screened(
        dump,
        {
            f"missing_{name}": is_missing(name)
            for name in (*READ_COLUMNS, *TEXT_COLUMNS)
        },
    )


def filter_complete_rows(dump: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Return rows with no missing values, with their train/test split label in `side`."""
    return validate_rows(dump).accepted.withColumn("side", split_label(split_time))


def complete_reads(dump: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Materialize the complete rows without their text columns, so later passes avoid scanning the text."""
    return materialize(
        filter_complete_rows(dump, split_time).select("line_no", "side", *READ_COLUMNS)
    )


def with_verdicts(dump: DataFrame) -> DataFrame:
    """Return all rows with their rejection `reason`, if any. Text columns are set to null for valid rows."""
    masked_columns = {
        name: expr(f"if(reason IS NULL, NULL, {name})") for name in TEXT_COLUMNS
    }
    return validate_rows(dump).judged.withColumns(masked_columns)


def assign_log_names(reads: DataFrame, split_time: int = SPLIT_TIME) -> DataFrame:
    """Assign each valid read a `log_name`: train, test_old or test_new."""
    is_train = f"read_time < {split_time}"
    flagged = add_membership_flag(reads, reads.filter(is_train), "user_id", "is_old")
    log_name = f"CASE WHEN {is_train} THEN 'train' WHEN is_old THEN 'test_old' ELSE 'test_new' END AS log_name"
    return flagged.selectExpr("line_no", log_name, *READ_COLUMNS)


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the output of `filter_complete_rows`, keeping the first row per split and `key`.

    Map-side partial aggregation shuffles each text once per task, however often it is repeated.
    Selecting a whole row forces a sort, so a hash aggregate runs first and only distinct versions are sorted.
    """
    columns = [name for name in ("line_no", "news_id", *TEXT_COLUMNS) if name != key]
    versions = df.groupBy("side", "news_id", *TEXT_COLUMNS).agg(
        F.min("line_no").alias("line_no")
    )
    first_rows = versions.groupBy("side", key).agg(
        min_by(struct(*columns), "line_no").alias("first")
    )
    return first_rows.select("side", key, "first.*")


def build_article_tables(df: DataFrame) -> Screened:
    """Return the first version of each article per split with a parsed `pub_date`, rejecting invalid dates."""
    articles = deduplicate_rows(df, "news_id").select(
        "side",
        "news_id",
        col("news_title").alias("title"),
        parse_loose_date(col("news_publi_time")).alias("pub_date"),
        col("news_content").alias("body"),
        "news_publi_time",
    )
    return Screened(articles, {"unreadable_date": "pub_date IS NULL"})


def extract_corpus_articles(df: DataFrame) -> Screened:
    """Return the first article per split and title with a parsed `pub_time`, rejecting invalid dates."""
    pub_time = epoch_seconds(parse_padded_date(col("news_publi_time")), UTC_OFFSET)
    articles = deduplicate_rows(df, "news_title").withColumn("pub_time", pub_time)
    return Screened(articles, {"unreadable_date": "pub_time IS NULL"})


def tokenize_corpus(
    texts: DataFrame,
    key: str,
    text_columns: Sequence[str],
    stop_words: DataFrame,
    lexicon: DataFrame | None = None,
    tokenizer: SegmentationMode | CharacterModel | Tokenizer = "longest",
) -> DataFrame:
    """Replace `text_columns` with `words`: each row's distinct words in order, joined by spaces.

    `tokenizer` is the name of a segmentation mode that uses `lexicon`, a model that also detects out-of-vocabulary
    words, or a custom function that maps texts to tokens.
    """
    repartitioned = texts.repartition(get_parallelism(texts.sparkSession), key)
    tokenized = with_word_sets(
        repartitioned,
        key,
        concat_ws("_", *text_columns),
        lexicon,
        stop_words,
        cutting=tokenizer,
    )
    return tokenized.drop(*text_columns).withColumn("words", array_join("words", " "))
