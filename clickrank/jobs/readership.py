"""Jobs that estimate distinct readers per article over any date range from compact daily sketches."""

from datetime import date

from pyspark.sql import SparkSession

from clickrank.jobs.result import JobResult, finalize_job
from clickrank.operators import sketches
from clickrank.sources import files, tables
from clickrank.sources.files import FileFormat


def summarise_readers(
    spark: SparkSession, *, log: str, output: str, form: FileFormat = "plain"
) -> JobResult:
    """Write a distinct-reader sketch for each article and day in a log to the `reader_sketches` table.

    The log must contain complete days, because their partitions are overwritten. Other partitions are preserved.
    """
    daily_sketches = sketches.reader_sketches(files.READ_LOG.scan(spark, log, form))
    stored = tables.replace_partitions(
        daily_sketches, f"{output}/reader_sketches", "read_day", keep_others=True
    )
    return finalize_job(stored, output)


def estimate_readers(
    spark: SparkSession, *, summaries: str, first_day: date, last_day: date, output: str
) -> JobResult:
    """Overwrite the `readers` table with each article's read count and estimated distinct readers over a date range.

    `summaries` is the output directory of `summarise-readers`. Only partitions within the range are scanned.
    """
    daily_sketches = spark.read.parquet(f"{summaries}/reader_sketches")
    readers = tables.replace(
        sketches.estimate_readers_between(daily_sketches, first_day, last_day),
        f"{output}/readers",
    )
    return finalize_job(readers, output, articles=readers.count())
