"""Readers and writers for files exchanged between jobs: headerless delimited records and one-value-per-line lists.

Records support three formats:

plain     Only the declared columns, one record per line. A record's `line_no` is its position across
          all files, sorted by file name.
numbered  `line_no` first and every field quoted. Preserves arbitrary text and record order regardless
          of how the files are split or delivered.
parquet   A table of `line_no` and the declared columns, for inputs that are already parsed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from clickrank.core.joins import lookup_join
from clickrank.core.ordered import add_running_aggregates
from clickrank.core.scratch import materialize

FileFormat = Literal["plain", "numbered", "parquet"]

# A transform that modifies or adds columns without dropping rows.
ScanTransform = Callable[[DataFrame], DataFrame]

_NUMBERED_CSV_OPTIONS = {"quoteAll": True, "multiLine": True, "lineSep": "\n"}


def _create_counting_writer(rows: DataFrame) -> tuple[DataFrameWriter, Observation]:
    observation = Observation()
    return (
        rows.observe(observation, count("*").alias("rows")).write.mode("overwrite"),
        observation,
    )


def _with_split_position(scan_df: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` from a file scan, adding each record's file split and an ID that increases within the split."""
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("_split")
    return scan_df.select(*columns, split, monotonically_increasing_id().alias("_row"))


def _assign_line_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` to materialized `_with_split_position` output, shuffling only one count per file split."""
    split_stats = df.groupBy("_split").agg(
        F.expr("count(*) AS _rows"), F.expr("min(_row) AS _first")
    )
    offsets = add_running_aggregates(
        split_stats, [], ["_split"], totals={"_before": "_rows"}
    )
    offsets = materialize(
        offsets.selectExpr("_split", "_before - _first + 1 AS _shift")
    )
    joined_df = lookup_join(df, offsets, "_split", "left")
    return joined_df.selectExpr(
        "_row + _shift AS line_no", "* EXCEPT (_split, _row, _shift)"
    )


@dataclass(frozen=True)
class Layout:
    """The ordered columns and parsing options for a file type.

    Attributes:
        required: columns where a missing or unparsable value fails the job. In other columns, unparsable
            values become null so the job can quarantine the record.
        decimal_text: integer columns that may be written as decimals, such as `1395331200.0`.
        quoted: whether CSV quoting is enabled in the plain format.
    """

    columns: dict[str, str]
    required: tuple[str, ...] = ()
    decimal_text: tuple[str, ...] = ()
    separator: str = ","
    quoted: bool = True

    def write(self, rows: DataFrame, path: str, form: FileFormat = "plain") -> int:
        """Overwrite the files at `path` and return the number of records written."""
        writer, observation = _create_counting_writer(rows.select(*self._types(form)))
        verbatim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "emptyValue": "",
        }
        writer.save(path, **self._options(form), **verbatim_options)
        return observation.get["rows"]

    def read(
        self,
        spark: SparkSession,
        path: str,
        form: FileFormat = "plain",
        narrow: ScanTransform | None = None,
    ) -> DataFrame:
        """Read `line_no` and the declared columns into a DataFrame suitable for multiple passes.

        Text is parsed once and materialized in a scratch table. `narrow` runs before materialization and
        can prune unneeded values.
        """
        scan_df = spark.read.load(
            path, schema=self._schema(form), **self._options(form)
        )
        if form == "parquet" and narrow is None:
            return scan_df
        parsed_df = (
            _with_split_position(scan_df, *self._values(form))
            if form == "plain"
            else scan_df.select(self._values(form))
        )
        materialized_df = materialize(
            parsed_df if narrow is None else narrow(parsed_df)
        )
        return (
            _assign_line_numbers(materialized_df)
            if form == "plain"
            else materialized_df
        )

    def scan(
        self, spark: SparkSession, path: str, form: FileFormat = "plain"
    ) -> DataFrame:
        """Read records for a single pass, without materializing them. Plain files have no `line_no`."""
        return spark.read.load(
            path, schema=self._schema(form), **self._options(form)
        ).select(self._values(form))

    def stream(
        self, spark: SparkSession, path: str, form: FileFormat, **source_options
    ) -> DataFrame:
        """Stream files as they arrive. Plain files have no `line_no`."""
        stream_df = spark.readStream.load(
            path, schema=self._schema(form), **self._options(form), **source_options
        )
        return stream_df.select(self._values(form))

    def _types(self, form: FileFormat) -> dict[str, str]:
        types = (
            self.columns if form == "plain" else {"line_no": "bigint"} | self.columns
        )
        return (
            types
            if form == "parquet"
            else types | dict.fromkeys(self.decimal_text, "decimal(28,9)")
        )

    def _schema(self, form: FileFormat) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self._types(form).items()
        )

    def _options(self, form: FileFormat) -> dict:
        if form == "parquet":
            return {"format": "parquet"}
        options = {"format": "csv", "sep": self.separator, "escape": '"'}
        if form == "numbered":
            return options | _NUMBERED_CSV_OPTIONS
        return options if self.quoted else options | {"quote": ""}

    def _values(self, form: FileFormat) -> list[Column]:
        columns = []
        for name in self._types(form):
            expr = f"bigint({name})" if name in self.decimal_text else name
            if name in self.required:
                expr = (
                    f"coalesce({expr}, raise_error('A record has no readable {name}.'))"
                )
            columns.append(F.expr(f"{expr} AS {name}"))
        return columns


DUMP = Layout(
    {
        "user_id": "bigint",
        "news_id": "bigint",
        "read_time": "bigint",
        "news_title": "string",
        "news_content": "string",
        "news_publi_time": "string",
    },
    separator="\t",
    quoted=False,
)
READ_LOG = Layout(
    {"user_id": "bigint", "news_id": "bigint", "read_time": "bigint"},
    required=("user_id", "news_id", "read_time"),
)
CORPUS = Layout(
    {"news_id": "bigint", "words": "string", "pub_time": "bigint"},
    required=("news_id", "pub_time"),
    decimal_text=("pub_time",),
)
DOCUMENT_CORPUS = Layout({"doc_id": "bigint", "words": "string"}, required=("doc_id",))
USER_IDS = Layout({"user_id": "bigint"})
RECOMMENDATIONS = Layout(
    {"user_id": "bigint", "read_time": "bigint", "news_id": "bigint"}
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one `line_no, line_text` row per line."""
    return _assign_line_numbers(
        materialize(
            _with_split_position(spark.read.text(path), col("value").alias("line_text"))
        )
    )


def read_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read the untrimmed lines of a list file into a string column named `column`."""
    return spark.read.schema(f"{column} string").text(path)


def write_list(rows: DataFrame, column: str, path: str) -> int:
    """Overwrite the list at `path` with the values of `column`, one per line, and return the row count."""
    writer, observation = _create_counting_writer(
        rows.select(col(column).cast("string"))
    )
    writer.text(path)
    return observation.get["rows"]
