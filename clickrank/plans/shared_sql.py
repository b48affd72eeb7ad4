"""Shared CTEs and SQL fragments used by the `*_sql` modules (DuckDB dialect)."""

READ_DAY = "(DATE '1970-01-01' + floor((read_time + 28800) / 86400)::INTEGER)"

LOCAL_TIME = "make_timestamp((read_time + 28800) * 1000000)"

HOLDOUT_CTES = f"""
reads AS (SELECT *, {READ_DAY} AS read_day FROM read_log),
train AS (SELECT * FROM reads WHERE read_time < 1395331140),
test AS (SELECT * FROM reads WHERE read_time >= 1395331140 AND user_id IN (SELECT user_id FROM train))"""

HOT_CTE = """
hot AS (
    SELECT read_day, news_id, count(*) AS day_reads,
           row_number() OVER (PARTITION BY read_day ORDER BY count(*) DESC, news_id)::INTEGER AS rank
    FROM test GROUP BY read_day, news_id)"""

IS_COMPLETE = """coalesce(
    user_id IS NOT NULL AND news_id IS NOT NULL AND read_time IS NOT NULL
    AND news_title <> '' AND news_content <> '' AND news_publi_time <> '', false)"""

DUMP_CTE = f"""
dump AS (SELECT *, if(read_time < 1395331140, 'train', 'test') AS side FROM click_dump WHERE {IS_COMPLETE})"""

DUMP_ARTICLES_CTES = """
first_versions AS (
    SELECT *, [try_cast(run AS INTEGER) FOR run IN regexp_extract_all(news_publi_time, '[0-9]+')] AS runs,
           if(len(runs) = 3, runs || [0, 0], runs) AS t
    FROM dump QUALIFY row_number() OVER (PARTITION BY side, news_id ORDER BY line_no) = 1),
dump_articles AS (
    SELECT side, news_id, news_title AS title, news_content AS body,
           CASE WHEN t[1] BETWEEN 1 AND 9999 AND t[4] < 24 AND t[5] < 60
                THEN try(make_timestamp(t[1], t[2], t[3], t[4], t[5], 0)) END AS pub_date
    FROM first_versions)"""

CORPUS_CTE = """
articles AS (SELECT * FROM news_corpus QUALIFY row_number() OVER (PARTITION BY side, news_id ORDER BY line_no) = 1)"""

VECTORS_CTE = """
vectors AS MATERIALIZED (
    SELECT * FROM article_vectors WHERE len(vec) = 8 AND len([x FOR x IN vec IF isfinite(x)]) = 8)"""

MEAN_VECTOR = "[" + ", ".join(f"avg(vec[{position}])" for position in range(1, 9)) + "]"


def split_words_sql(text_expr: str) -> str:
    """Return a SQL expression that splits text into a list of words on ASCII whitespace."""
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^ \t\n\x0B\f\r]+')"


def display_text_sql(body_expr: str) -> str:
    """Return a SQL expression that formats an article body for display."""
    return f"replace(replace({body_expr}, '?', ''), '　　', chr(10) || '　　')"


def build_longest_match_ctes(texts_query: str, lexicon_filter: str) -> str:
    """Build CTEs that segment a query of `id, text` into `kept_words(id, word)` by forward maximum matching.

    `lexicon_filter` is a predicate on lexicon entries that selects which matched words to keep. The left-to-right
    scan restarts at every match that no earlier match overlaps.
    """
    return f"""
characters AS (
    SELECT id, unnest(range(length(text))) AS start, unnest(string_split(text, '')) AS character FROM ({texts_query})),
openings AS (
    SELECT id, start, string_agg(character, '') OVER (
               PARTITION BY id ORDER BY start
               ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(length(word)), 0) FROM lexicon) FOLLOWING) AS opening
    FROM characters),
matches AS MATERIALIZED (
    SELECT id, start, arg_max(word, length(word)) AS word, start + max(length(word)) AS stop
    FROM (SELECT id, start, left(opening, unnest(range(1, length(opening) + 1))) AS word FROM openings)
    JOIN lexicon USING (word) GROUP BY id, start),
linked AS MATERIALIZED (
    SELECT here.*, ahead.start AS next_start
    FROM matches here ASOF LEFT JOIN matches ahead ON here.id = ahead.id AND here.stop <= ahead.start),
walk AS (
    (SELECT * FROM linked QUALIFY start >= coalesce(
        max(stop) OVER (PARTITION BY id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
    UNION
    SELECT linked.* FROM walk JOIN linked ON linked.id = walk.id AND linked.start = walk.next_start),
kept_words AS MATERIALIZED (
    SELECT DISTINCT id, word FROM walk JOIN lexicon USING (word)
    WHERE length(word) > 1 AND {lexicon_filter} AND word NOT IN (SELECT trim(word, ' ') FROM stop_words))"""


IS_CONTENT_WORD = (
    "tag IN ('n', 'nt', 'nz', 'a', 'ad', 'an', 'd', 'v', 'vd', 'vn', 'vi', 'vl')"
)

SITE_WORDS_CTES = build_longest_match_ctes(
    "SELECT news_id AS id, body AS text FROM site_news", IS_CONTENT_WORD
)

COSINE_CTES = f"""{SITE_WORDS_CTES},
raw_weights AS (
    SELECT *, ln((1 + (SELECT count(*) FROM site_news)) / (1 + count(*) OVER (PARTITION BY word))) + 1 AS raw
    FROM kept_words),
unit_weights AS (SELECT id, word, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM raw_weights),
cosines AS (
    SELECT a.id AS one, b.id AS other, round(sum(a.weight * b.weight), 9) AS similarity
    FROM unit_weights a JOIN unit_weights b USING (word) WHERE a.id <> b.id GROUP BY ALL HAVING similarity > 0),
neighbours AS (
    SELECT one AS news_id, row_number() OVER (PARTITION BY one ORDER BY similarity DESC, other)::INTEGER AS rank,
           other AS similar_id, similarity
    FROM cosines JOIN site_news a ON a.news_id = one JOIN site_news b ON b.news_id = other AND a.topic = b.topic
    QUALIFY rank <= 10)"""


def build_content_score_ctes(profiles_query: str) -> str:
    """Build CTEs for `ranked(user_id, read_time, rank, news_id, score)` from a `user_id, read_time, profile` query."""
    return f"""
scored AS (
    SELECT user_id, read_time, news_id,
           round(list_cosine_similarity(profile, vec) - (read_time - pub_time) / 432000, 9) AS score
    FROM ({profiles_query}) JOIN vectors ON read_time > pub_time AND read_time < pub_time + 432000
    WHERE list_distinct(profile) <> [0] AND list_distinct(vec) <> [0]),
ranked AS (
    SELECT user_id, read_time,
           row_number() OVER (PARTITION BY user_id, read_time ORDER BY score DESC, news_id)::INTEGER AS rank,
           news_id, score
    FROM scored WHERE score > 0 QUALIFY rank <= 20)"""
