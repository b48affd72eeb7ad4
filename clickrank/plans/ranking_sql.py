"""Reference SQL for the learned ranker's deterministic queries, using exhaustive candidate scoring."""

from clickrank.plans.shared_sql import HOLDOUT_CTES, MEAN_VECTOR, VECTORS_CTE

_UNIFORM_VECTOR = "[0.125::DOUBLE FOR position IN range(8)]"
_DISTANCE = f"list_distance(coalesce(profile, {_UNIFORM_VECTOR}), coalesce(vectors.vec, {_UNIFORM_VECTOR}))"


def _build_statistics_ctes(log_table: str) -> str:
    return f"""{HOLDOUT_CTES}, {VECTORS_CTE},
profiles AS (SELECT user_id, {MEAN_VECTOR} AS profile FROM train JOIN vectors USING (news_id) GROUP BY user_id),
totals AS (SELECT news_id, count(*) AS total FROM {log_table} GROUP BY ALL),
days AS (SELECT news_id, read_day, count(*) AS day_reads FROM {log_table} GROUP BY ALL),
sequence AS (SELECT *, lag(news_id) OVER (PARTITION BY user_id ORDER BY read_time, line_no) AS origin FROM {log_table}),
steps AS (
    SELECT origin, s.news_id, count(*) / any_value(total) AS share
    FROM sequence s JOIN totals ON totals.news_id = origin GROUP BY origin, s.news_id),
requests AS (
    SELECT user_id, read_time, read_day,
           lag(arg_max(news_id, line_no)) OVER (PARTITION BY user_id ORDER BY read_time) AS origin
    FROM {log_table} GROUP BY user_id, read_time, read_day)"""


RANKING_FEATURES = f"""
WITH {_build_statistics_ctes("train")}
SELECT line_no, total AS long_pop, day_reads AS day_pop, round({_DISTANCE}, 9) AS distance,
       (read_time - coalesce(dated.pub_time, 0)) / 3600 AS fresh_hours, coalesce(share, 0) AS trans_prob
FROM train JOIN requests USING (user_id, read_time, read_day) JOIN totals USING (news_id)
JOIN days USING (news_id, read_day) LEFT JOIN profiles USING (user_id) LEFT JOIN vectors USING (news_id)
LEFT JOIN article_vectors dated USING (news_id) LEFT JOIN steps USING (origin, news_id)"""

_PRECEDING_WINDOW = (
    "ORDER BY read_time RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_FEATURES = f"""
WITH {_build_statistics_ctes("reads")},
so_far AS (
    SELECT reads.*, count(*) OVER (PARTITION BY news_id {_PRECEDING_WINDOW}) AS long_pop,
           CASE WHEN count(vec) OVER own > 0 THEN {MEAN_VECTOR.replace("])", "]) OVER own")} END AS profile
    FROM reads LEFT JOIN vectors USING (news_id) WINDOW own AS (PARTITION BY user_id {_PRECEDING_WINDOW})),
origin_totals AS (
    SELECT DISTINCT news_id AS origin, read_time + 1 AS read_time,
           count(*) OVER (PARTITION BY news_id ORDER BY reads.read_time) AS origin_reads
    FROM reads),
step_totals AS (
    SELECT DISTINCT origin, news_id, read_time + 1 AS read_time,
           count(*) OVER (PARTITION BY origin, news_id ORDER BY sequence.read_time) AS taken
    FROM sequence)
SELECT line_no, long_pop, coalesce(day_reads, 0) AS day_pop, round({_DISTANCE}, 9) AS distance,
       coalesce(taken / origin_reads, 0) AS trans_prob
FROM so_far JOIN requests USING (user_id, read_time, read_day) LEFT JOIN vectors USING (news_id)
LEFT JOIN (SELECT * REPLACE (read_day + 1 AS read_day) FROM days) USING (news_id, read_day)
ASOF LEFT JOIN origin_totals USING (origin, read_time) ASOF LEFT JOIN step_totals USING (origin, news_id, read_time)"""

RANKER_TOP_FIVE = f"""
WITH {_build_statistics_ctes("test")},
candidates AS (
    SELECT user_id, read_time, news_id,
           [coalesce(total, 0), coalesce(day_reads, 0), {_DISTANCE}, (read_time - dated.pub_time) / 3600,
            coalesce(share, 0)] AS features
    FROM requests JOIN article_vectors dated ON read_time > dated.pub_time AND read_time < dated.pub_time + 432000
    LEFT JOIN totals USING (news_id) LEFT JOIN days USING (news_id, read_day) LEFT JOIN profiles USING (user_id)
    LEFT JOIN vectors USING (news_id) LEFT JOIN steps USING (origin, news_id)),
scored AS (
    SELECT user_id, read_time, news_id,
           list_dot_product(features, [1, 6, -10, -0.5, 200]) / sqrt(list_dot_product(features, features)) AS z,
           round(1 / (1 + exp(2 - z)), 9) AS probability
    FROM candidates)
SELECT user_id, read_time,
       row_number() OVER (PARTITION BY user_id, read_time ORDER BY probability DESC, news_id)::INTEGER AS rank,
       news_id, probability
FROM scored QUALIFY rank <= 5"""

NEXT_READ_RECOMMEND = f"""
WITH {_build_statistics_ctes("reads")},
latest AS (SELECT user_id, arg_max(news_id, (read_time, line_no)) AS origin FROM reads GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY share DESC, news_id)::INTEGER AS rank,
       origin AS last_id, news_id, share AS probability
FROM latest JOIN steps USING (origin) ANTI JOIN reads USING (user_id, news_id) QUALIFY rank <= 5"""
