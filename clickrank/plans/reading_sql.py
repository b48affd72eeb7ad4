"""Reference SQL for the reading behaviour queries."""

from clickrank.plans.shared_sql import DUMP_CTE, HOLDOUT_CTES, HOT_CTE

ARTICLE_POPULARITY = f"""
WITH {HOLDOUT_CTES}
SELECT news_id, count(*) FILTER (read_time < 1395331140) AS train_reads,
       count(*) FILTER (line_no IN (SELECT line_no FROM test)) AS test_reads,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM train)) AS new_user_reads,
       count(DISTINCT user_id) AS readers
FROM reads GROUP BY news_id"""

DAILY_POPULARITY = f"""
WITH {HOLDOUT_CTES},
days AS (SELECT news_id, read_day, count(*) AS day_reads FROM reads GROUP BY ALL)
SELECT today.*, coalesce(yesterday.day_reads, 0) AS previous_day_reads,
       sum(today.day_reads) OVER (PARTITION BY today.news_id ORDER BY today.read_day)::BIGINT AS reads_to_date
FROM days today LEFT JOIN days yesterday
     ON today.news_id = yesterday.news_id AND today.read_day = yesterday.read_day + 1"""

HOT_LIST_DAILY = f"WITH {HOLDOUT_CTES}, {HOT_CTE} SELECT read_day, rank, news_id, day_reads FROM hot WHERE rank <= 2"

TRANSITION_PROBABILITIES = f"""
WITH {HOLDOUT_CTES},
sequence AS (SELECT lag(news_id) OVER (PARTITION BY user_id ORDER BY read_time, line_no) AS prev_news_id, * FROM train),
origins AS (SELECT news_id AS prev_news_id, count(*) AS total FROM train GROUP BY ALL)
SELECT prev_news_id, news_id, count(*) AS steps, count(*) / any_value(total) AS probability
FROM sequence JOIN origins USING (prev_news_id) GROUP BY prev_news_id, news_id"""

PREVIOUS_READ_ASOF = f"""
WITH {DUMP_CTE},
requests AS (SELECT DISTINCT user_id, read_time FROM served_recs WHERE user_id IS NOT NULL AND read_time IS NOT NULL)
SELECT r.user_id, r.read_time, d.news_id AS prev_news_id, d.read_time AS prev_time
FROM requests r LEFT JOIN dump d ON d.user_id = r.user_id AND d.read_time < r.read_time
QUALIFY row_number() OVER (PARTITION BY r.user_id, r.read_time ORDER BY d.read_time DESC, line_no DESC) = 1"""

READING_HISTORIES = """
SELECT user_id, count(*) AS read_count, list(news_id ORDER BY read_time, line_no) AS news_ids,
       list(read_time ORDER BY read_time, line_no) AS read_times
FROM read_log GROUP BY user_id"""

READING_HISTORY_PAGES = """
SELECT user_id, (entry_no + 99) // 100 AS page_no, list(news_id ORDER BY entry_no) AS news_ids,
       list(read_time ORDER BY entry_no) AS read_times
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY read_time, line_no) AS entry_no FROM read_log)
GROUP BY user_id, page_no"""

USER_COHORTS = """
SELECT user_id,
       CASE WHEN min(read_time) >= 1395331140 THEN 'new' WHEN max(read_time) < 1395331140 THEN 'train_only'
            ELSE 'old' END AS cohort,
       count(*) FILTER (read_time < 1395331140) AS reads_before,
       count(*) FILTER (read_time >= 1395331140) AS reads_after,
       min(read_time) AS first_read, max(read_time) AS last_read
FROM read_log GROUP BY user_id"""

CLICK_TIMES_JSON = f"""
WITH {HOLDOUT_CTES}
SELECT user_id, count(*) AS click_count, '[' || string_agg(read_time, ',' ORDER BY read_time) || ']' AS payload
FROM test GROUP BY user_id"""
