"""Reference SQL for evaluating an external recommender."""

from clickrank.plans.shared_sql import DUMP_CTE, READ_DAY

SERVED_HIT_RATE = f"""
WITH {DUMP_CTE},
lists AS (SELECT user_id, read_time, list(news_id) AS news_ids FROM served_recs WHERE news_id IS NOT NULL GROUP BY ALL)
SELECT {READ_DAY} AS read_day, count(*) AS test_reads, count(news_ids) AS evaluated,
       count(*) FILTER (list_contains(news_ids, news_id)) AS hits, hits / nullif(evaluated, 0) AS hit_rate
FROM dump LEFT JOIN lists USING (user_id, read_time) WHERE side = 'test' GROUP BY read_day"""
