"""Date and time conversion and parsing. All expressions are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    second,
    size,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from clickrank.defaults import DAY, FRESH_WINDOW, UTC_OFFSET

# A publication time such as 2014年03月28日16:55, or the date alone.
_PADDED_DATE = r"\A([0-9]{4})年([0-9]{2})月([0-9]{2})日(?:\z|([0-9]{2}):([0-9]{2}))"

# The date line of an article page, such as 2017年5月30日 7:05.
_PAGE_DATE = r"([0-9]+)年([0-9]+)月([0-9]+)日 ([0-9]+):([0-9]+)"


def read_day(epoch_sql: str = "read_time") -> Column:
    """Convert a SQL expression in epoch seconds to the readers' local date, aliased as `read_day`."""
    return expr(
        f"date_from_unix_date(int(floor(({epoch_sql} + {UTC_OFFSET}) / {DAY}))) AS read_day"
    )


def local_time(epoch_sql: str = "read_time") -> Column:
    """Convert a SQL expression in epoch seconds to the readers' local timestamp, aliased as `local_time`."""
    return expr(
        f"timestampadd(SECOND, {epoch_sql} + {UTC_OFFSET}, TIMESTAMP_NTZ '1970-01-01 00:00:00') AS local_time"
    )


def epoch_seconds(local_ts: Column, utc_offset: int = 0) -> Column:
    """Convert a `timestamp_ntz` that is `utc_offset` seconds ahead of UTC to epoch seconds, rounding down."""
    days = unix_date(local_ts.cast("date")).cast("bigint")
    return (
        days * DAY
        + (F.hour(local_ts) * 60 + F.minute(local_ts)) * 60
        + second(local_ts)
        - utc_offset
    )


def age() -> Column:
    """Return the article's age in seconds, from `pub_time` to `read_time`."""
    return col("read_time") - col("pub_time")


def is_fresh(window: int = FRESH_WINDOW) -> Column:
    """Check whether the article was published before `read_time` and is less than `window` seconds old."""
    return (age() > 0) & (age() < window)


def parse_loose_date(text: Column) -> Column:
    """Parse digit groups as year, month, day and optionally hour and minute. Invalid timestamps return null."""
    parts = regexp_extract_all(text, lit("[0-9]+"), 0)
    parts = when(size(parts) == 3, concat(parts, array(lit("0"), lit("0")))).otherwise(
        parts
    )
    year, month, day, hour, minute = (get(parts, i).try_cast("int") for i in range(5))
    return when(
        year.between(1, 9999),
        try_make_timestamp_ntz(year, month, day, hour, minute, lit(0)),
    )


def parse_padded_date(text: Column) -> Column:
    """Parse `yyyy年MM月dd日` with an optional `HH:mm` suffix. Invalid timestamps return null."""
    return parse_loose_date(regexp_extract(text, _PADDED_DATE, 0))


def parse_page_date(text: Column) -> Column:
    """Parse the first `Y年M月D日 H:M` match in the text. Invalid timestamps return null."""
    return parse_loose_date(regexp_extract(text, _PAGE_DATE, 0))
