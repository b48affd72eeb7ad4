"""Reference SQL for the streaming jobs' final output tables, computed over the full input."""

from clickrank.plans.shared_sql import (
    COSINE_CTES,
    DUMP_CTE,
    MEAN_VECTOR,
    READ_DAY,
    VECTORS_CTE,
    build_content_score_ctes,
)

STREAM_COLLECT_READS = """
SELECT DISTINCT event_id, user_id, news_id, read_time, epoch(date_trunc('second', read_time))::BIGINT AS read_ts, url
FROM site_reads JOIN site_users USING (user_id) JOIN site_news USING (news_id) WHERE read_time IS NOT NULL"""

STREAM_DAILY_POPULARITY = """
SELECT news_id, read_time::DATE AS read_day, count(*) AS day_reads, count(*) FILTER (user_id IS NULL) AS anonymous
FROM (SELECT DISTINCT * FROM site_reads) WHERE read_time IS NOT NULL AND news_id <> '' GROUP BY news_id, read_day"""

STREAM_SIMILAR_TO_LATEST = f"""
WITH RECURSIVE {COSINE_CTES},
latest AS (
    SELECT user_id, arg_max(news_id, (read_time, event_id)) AS read_news_id
    FROM site_reads JOIN site_news USING (news_id) WHERE user_id IS NOT NULL AND read_time IS NOT NULL GROUP BY user_id)
SELECT user_id, rank, read_news_id, similar_id AS news_id, similarity
FROM latest JOIN neighbours ON neighbours.news_id = read_news_id"""

STREAM_DUMP_ARTICLES = f"""
WITH {DUMP_CTE}
SELECT news_id, arg_min(news_title, line_no) AS title, arg_min(news_content, line_no) AS body,
       arg_max(news_title, line_no) AS latest_title, count(*) AS read_count,
       min(read_time) AS first_read, max(read_time) AS last_read
FROM dump GROUP BY news_id"""

STREAM_HOT_LIST = f"""
SELECT read_day, row_number() OVER (PARTITION BY read_day ORDER BY day_reads DESC, news_id)::INTEGER AS rank,
       news_id, day_reads
FROM (SELECT {READ_DAY} AS read_day, news_id, count(*) AS day_reads FROM read_log GROUP BY ALL) QUALIFY rank <= 2"""

STREAM_USER_PROFILES = f"""
WITH {VECTORS_CTE}
SELECT user_id, count(*) AS read_count, max(read_time) AS last_read, {MEAN_VECTOR} AS profile
FROM read_log JOIN vectors USING (news_id) GROUP BY user_id"""

STREAM_TRANSITIONS = """
SELECT prev_news_id, news_id, count(*) AS steps
FROM (SELECT lag(news_id) OVER (PARTITION BY user_id ORDER BY read_time, line_no) AS prev_news_id, news_id
      FROM read_log)
WHERE prev_news_id IS NOT NULL GROUP BY ALL"""

_PROFILES_AT_LAST_READ = f"""
SELECT user_id, max(read_time) AS read_time, CASE WHEN count(vec) > 0 THEN {MEAN_VECTOR} END AS profile
FROM read_log LEFT JOIN vectors USING (news_id) GROUP BY user_id"""

STREAM_CONTENT_TOP_FIVE = f"""
WITH {VECTORS_CTE}, {build_content_score_ctes(_PROFILES_AT_LAST_READ)}
SELECT user_id, rank, read_time AS last_read, news_id, score FROM ranked WHERE rank <= 5"""

STREAM_LIVE_HIT_RATE = f"""
WITH {DUMP_CTE},
judged AS (
    SELECT dump.read_time, count(offer.news_id) > 0 AS is_evaluated, bool_or(offer.news_id = dump.news_id) AS is_hit
    FROM dump LEFT JOIN served_recs offer
      ON offer.user_id = dump.user_id AND dump.read_time - offer.read_time BETWEEN 0 AND 1800
    GROUP BY line_no, dump.read_time)
SELECT {READ_DAY} AS read_day, count(*) AS day_reads, count(*) FILTER (is_evaluated) AS evaluated,
       count(*) FILTER (is_hit) AS hits, hits / nullif(evaluated, 0) AS hit_rate
FROM judged GROUP BY read_day"""
