"""Edge-case test data: nulls, ties, boundary values, duplicates, skewed keys and special characters.

All rows are synthetic, including the malformed texts and dates.
"""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from clickrank.defaults import DAY, FRESH_WINDOW, SPLIT_TIME
from clickrank.sources.tables import SCHEMAS, get_table_path

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

EDGE_CASE_TEXTS = [
    'say "so"',
    "a,b",
    "tab\there",
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    '\\"',
    " ",
    "#1",
    "𠀀?　　　x",
]
EDGE_CASE_DATES = [
    "2014年03月09日",
    "2014年03月09日02:30",
    "2014年3月9日8:05",
    "2014年03月09日08",
    "2014年03月09日08:05:59 updated",
    "2014年02月30日08:05",
    "2014年03月09日24:00",
    "2014年03月09日 08:05",
    "２０１４年03月09日",
    "99999999999999年03月09日",
    "yesterday",
]

_PUBLISHED = SPLIT_TIME + DAY
_NOON = datetime(2017, 5, 20, 12)


def build_arrow_table(
    rows: Iterable[tuple], schema: str
) -> tuple[pa.Table, StructType]:
    """Return an Arrow table of `rows` and its Spark schema. `schema` is a DDL string or an input table name."""
    columns = (column.split() for column in SCHEMAS.get(schema, schema).split(","))
    arrow_schema = pa.schema([(name, _TYPES[type_name]) for name, type_name in columns])
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return table, from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read an input table as tuples, with the columns in schema order."""
    table = pq.read_table(
        get_table_path(data_dir, name),
        columns=build_arrow_table([], name)[0].column_names,
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def write_table(data_dir: object, name: str, rows: Iterable[tuple]) -> str:
    """Write rows to the input table `name` in `data_dir` and return its path."""
    path = get_table_path(str(data_dir), name)
    pq.write_table(build_arrow_table(rows, name)[0], path)
    return path


def numbered(rows: Iterable[tuple], start: int = 1) -> list[tuple]:
    """Prepend a line number to each row."""
    return [(line_no, *row) for line_no, row in enumerate(rows, start)]


def _build_read_rows(sample: list[tuple], rng: random.Random) -> list[tuple]:
    articles = [row[2] for row in sample] + list(range(1, 31))
    times = [row[3] for row in sample]
    rows = [(1, rng.choice(articles), rng.choice(times)) for _ in range(len(sample))]
    rows += [(2, 1, _PUBLISHED + 60)] * 300
    rows += [
        (user, article, SPLIT_TIME - 1) for user, article in enumerate(range(1, 31), 2)
    ]
    rows += [
        (user, 1, _PUBLISHED + age)
        for user in range(2, 33)
        for age in (0, 1, FRESH_WINDOW - 1, FRESH_WINDOW)
    ]
    rows += [(3, article, SPLIT_TIME) for article in (5, 4, 5, 6)]
    return rows + [(-1, -1, -1), (-1, 0, 0), (-1, 2**62, SPLIT_TIME + 40 * DAY)]


def _build_vector_rows(rng: random.Random) -> list[tuple]:
    base_vector = [rng.gauss(0, 1) for _ in range(8)]
    bad_vectors = [None, [], base_vector[:7], base_vector + [1.0], [0.0] * 8]
    bad_vectors += [
        base_vector[:7] + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows = (
        [(_PUBLISHED, base_vector)] * 8
        + [(_PUBLISHED + 5, vector) for vector in bad_vectors]
        + [(None, base_vector), (-5, base_vector)]
    )
    rows += [
        (_PUBLISHED - 9, [rng.gauss(0, stddev) for _ in range(8)])
        for stddev in (1e-9, 1e3)
    ]
    return numbered(rows)


def _build_corpus_rows() -> list[tuple]:
    texts = [
        None,
        "",
        " \t ",
        "GDP gdp Gdp",
        "ＡＢ 𠀀𠀁 a　b",
        " x  x\tx y ",
        *EDGE_CASE_TEXTS,
    ] + ["GDP ＡＢ 𠀀𠀁 copy"] * 24
    rows = [
        (split, article, text, _PUBLISHED)
        for split in ("train", "test")
        for article, text in enumerate(texts, 1)
    ]
    return rows + [
        ("test", 1, "a second version", _PUBLISHED + 1),
        ("train", -1, "x", -7),
    ]


def _build_dump_rows(text: str) -> list[tuple]:
    base_row = (1, 1, SPLIT_TIME - 1, "headline", text, EDGE_CASE_DATES[1])
    rows = (
        [base_row] * 50
        + [(2, *base_row[1:i], None, *base_row[i + 1 :]) for i in range(1, 6)]
        + [(None,) * 6]
    )
    rows += [(2, *base_row[1:i], "", *base_row[i + 1 :]) for i in range(3, 6)]
    rows += [
        (2, 1, SPLIT_TIME, "Headline", "changed", EDGE_CASE_DATES[0]),
        (1, 2, SPLIT_TIME - 1, *base_row[3:]),
    ]
    for time in (SPLIT_TIME - 9, SPLIT_TIME):
        rows += [
            (1, 100 + i, time, f"dated {i}", text, date)
            for i, date in enumerate(EDGE_CASE_DATES)
        ]
        rows += [
            (3, 200 + i, time, edge_text, edge_text, EDGE_CASE_DATES[0])
            for i, edge_text in enumerate(EDGE_CASE_TEXTS)
        ]
    return rows


def _build_site_news_rows(sample: list[tuple]) -> list[tuple]:
    body, topic = sample[0][3:5]
    texts = [(body, topic)] * 30 + [
        (body, topic.upper()),
        ("", topic),
        ("?!", "empty"),
        ("", "empty"),
        (body * 9, ""),
    ]
    texts += [(edge_text, topic) for edge_text in EDGE_CASE_TEXTS]
    midnight = datetime(2017, 5, 20)
    return [
        (str(i), "", midnight - timedelta(microseconds=i % 2), *text, "", "")
        for i, text in enumerate(texts, 1)
    ]


def _build_site_read_rows(news: list[tuple]) -> list[tuple]:
    rows = [
        (1, article[0], _NOON + timedelta(seconds=i // 3))
        for i, article in enumerate(news)
        if i % 3
    ]
    rows += [
        (count, str(i), _NOON)
        for count in (3, 10, 11, 16, 17)
        for i in range(1, count + 1)
    ]
    rows += [
        (user, article, _NOON) for user in (20, 21) for article in ("31", "32", "33")
    ]
    rows += [
        (None, "1", _NOON),
        (22, None, _NOON),
        (22, "", _NOON),
        (22, " 1", _NOON),
        (22, "01", _NOON),
    ]
    return rows + [(23, "35", None), (3, "2", datetime(1969, 12, 31, 23, 59, 59, 5))]


def write_with_edge_case_rows(sample_dir: str, output_dir: str) -> None:
    """Copy every input table from `sample_dir` to `output_dir`, adding edge-case rows and randomizing row order."""
    rng, start_id = random.Random(7), 10**9
    tables = {name: read_table_rows(sample_dir, name) for name in SCHEMAS}
    lines = [
        "",
        ",,",
        "7,8",
        "7,8,9,",
        "007,8,9.",
        "7, 8,9",
        "7,a  b,9.5",
        "+7,8,9",
        "７,8,9",
        "1" * 19 + ",8,9",
        "07",
    ]
    texts = [None, "", "a b", "Été été ÉTÉ ete", "x_1 ²² 𠀀𠀁 𠀀 ß-ß", *EDGE_CASE_TEXTS]
    served = [
        (1, SPLIT_TIME, article) for article in (100, 100, 101, 105, 200, 1, None, -5)
    ]

    tables["read_log"] += numbered(_build_read_rows(tables["read_log"], rng), start_id)
    tables["article_vectors"] += _build_vector_rows(rng)
    tables["news_corpus"] += numbered(_build_corpus_rows(), start_id)
    tables["click_dump"] += numbered(
        _build_dump_rows(tables["site_news"][0][3]), start_id
    )
    tables["served_recs"] += (
        served + [(None, None, None)] * 2 + [(1, SPLIT_TIME - 1, 1), (2, SPLIT_TIME, 1)]
    )
    tables["text_lines"] += numbered(
        [
            (kind, line)
            for kind in ("reads", "users", "corpus", "docs")
            for line in lines
        ],
        start_id,
    )
    tables["site_news"] += _build_site_news_rows(tables["site_news"])
    tables["site_reads"] += (
        numbered(_build_site_read_rows(tables["site_news"]), start_id) * 2
    )
    tables["site_users"] += [(1,), (3,), (22,), (23,)]
    tables["documents"] += numbered([(text,) for text in texts], start_id)
    for name, rows in tables.items():
        write_table(output_dir, name, rng.sample(rows, len(rows)))
