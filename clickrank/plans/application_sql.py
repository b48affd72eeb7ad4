"""DuckDB reference queries for the application's table loads and pages."""

from clickrank.plans.shared_sql import (
    DUMP_CTE,
    DUMP_ARTICLES_CTES,
    LOCAL_TIME,
    display_text_sql,
)

_TRAIN_USERS = "SELECT user_id FROM dump WHERE side = 'train'"

LOAD_NEWS_TABLES = f"""
WITH {DUMP_CTE}, {DUMP_ARTICLES_CTES}
SELECT side, news_id, title, pub_date, body FROM dump_articles WHERE pub_date IS NOT NULL"""

LOAD_USERS = f"""
WITH {DUMP_CTE}
SELECT user_id, user_id NOT IN (SELECT user_id FROM site_users) AS added
FROM (SELECT user_id FROM site_users UNION {_TRAIN_USERS})"""

LOAD_READ_RECORDS = f"""
WITH {DUMP_CTE}
SELECT if(side = 'train', 'records', 'click_records') AS table_name,
       row_number() OVER (PARTITION BY side ORDER BY line_no) AS record_id,
       user_id, news_id, read_time AS read_ts, {LOCAL_TIME} AS local_time
FROM dump WHERE user_id IN ({_TRAIN_USERS})"""

LOAD_RECOMMENDATIONS = f"""
WITH {DUMP_CTE}
SELECT user_id, read_time AS read_ts, news_id, {LOCAL_TIME} AS local_time, copies,
       CASE WHEN user_id IS NULL OR read_time IS NULL OR news_id IS NULL THEN 'incomplete'
            WHEN user_id NOT IN (SELECT user_id FROM site_users) THEN 'unknown_user'
            WHEN news_id NOT IN (SELECT news_id FROM dump WHERE side = 'test') THEN 'unknown_article'
            ELSE 'loaded' END AS outcome
FROM (SELECT user_id, read_time, news_id, count(*) AS copies FROM served_recs GROUP BY ALL)"""

LOAD_APP_DATABASE = f"""
WITH {DUMP_CTE}, {DUMP_ARTICLES_CTES},
offered(table_name, ok) AS (
    SELECT if(side = 'train', 'news', 'test_news'), pub_date IS NOT NULL FROM dump_articles
    UNION ALL
    SELECT 'users', true FROM (SELECT DISTINCT * FROM ({_TRAIN_USERS}))
    UNION ALL
    SELECT if(side = 'train', 'records', 'click_records'), pub_date IS NOT NULL
    FROM dump JOIN dump_articles USING (side, news_id) WHERE user_id IN ({_TRAIN_USERS})
    UNION ALL
    SELECT 'recommendations', coalesce(
        read_time IS NOT NULL AND user_id IN ({_TRAIN_USERS})
        AND news_id IN (SELECT news_id FROM dump_articles WHERE side = 'test' AND pub_date IS NOT NULL), false)
    FROM (SELECT DISTINCT * FROM served_recs)),
names AS (SELECT unnest(['news', 'test_news', 'users', 'records', 'click_records', 'recommendations']) AS table_name)
SELECT table_name, count(*) FILTER (ok) AS loaded, count(*) FILTER (NOT ok) AS rejected
FROM names LEFT JOIN offered USING (table_name) GROUP BY table_name"""

FRONT_PAGES = f"""
SELECT news_id, pub_date::DATE AS pub_day, count(*) OVER (PARTITION BY pub_date::DATE) AS day_articles,
       title, pub_date, topic, img_href, left({display_text_sql("body")}, 255) AS snippet
FROM site_news"""

HISTORY_VIEW = f"""
WITH {DUMP_CTE}, {DUMP_ARTICLES_CTES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY read_time, line_no) AS entry_no, news_id,
       {LOCAL_TIME} AS local_time, title, {display_text_sql("body")} AS body
FROM dump JOIN dump_articles USING (side, news_id) WHERE side = 'train'"""

RECOMMENDATION_VIEW = f"""
WITH {DUMP_CTE}, {DUMP_ARTICLES_CTES}
SELECT user_id, read_time,
       row_number() OVER (PARTITION BY user_id, read_time ORDER BY pub_date, news_id)::INTEGER AS entry_no,
       news_id, pub_date, title, {display_text_sql("body")} AS body
FROM (SELECT DISTINCT * FROM served_recs) JOIN dump_articles USING (news_id)
WHERE side = 'test' AND pub_date IS NOT NULL AND user_id IS NOT NULL AND read_time IS NOT NULL"""
