"""Reference SQL for the content recommender queries, using exhaustive candidate scoring."""

from clickrank.plans.shared_sql import (
    CORPUS_CTE,
    HOLDOUT_CTES,
    HOT_CTE,
    MEAN_VECTOR,
    READ_DAY,
    VECTORS_CTE,
    build_content_score_ctes,
)

_PROFILES_CTES = f"""{HOLDOUT_CTES}, {VECTORS_CTE},
profiles AS (
    SELECT user_id, count(*) AS read_count, {MEAN_VECTOR} AS profile
    FROM train JOIN vectors USING (news_id) GROUP BY user_id)"""

_RANKED_CTES = f"""{_PROFILES_CTES}, {HOT_CTE},
{build_content_score_ctes("SELECT DISTINCT user_id, read_time, profile FROM test JOIN profiles USING (user_id)")}"""

_EVALUATION_CTES = f"""{_RANKED_CTES},
judged AS (
    SELECT ranked.rank AS personal_rank, hot.rank AS hot_rank,
           test.read_day - 1 IN (SELECT read_day FROM hot) AS has_hot
    FROM test SEMI JOIN ranked served USING (user_id, read_time)
    LEFT JOIN ranked USING (user_id, read_time, news_id)
    LEFT JOIN hot ON hot.read_day = test.read_day - 1 AND hot.news_id = test.news_id),
mixes AS (
    SELECT h::INTEGER AS hot_slots, count(has_hot) AS evaluated,
           count(*) FILTER (personal_rank <= if(has_hot, 5 - h, 5) OR hot_rank <= h) AS hits,
           hits / nullif(evaluated, 0) AS hit_rate
    FROM range(6) slots(h) LEFT JOIN judged ON true GROUP BY h)"""

USER_PROFILES = f"WITH {_PROFILES_CTES} SELECT * FROM profiles"

CANDIDATE_WINDOWS = f"""
WITH {HOLDOUT_CTES}, {CORPUS_CTE},
requests AS (SELECT user_id, read_time, list(news_id) AS opened FROM test GROUP BY ALL)
SELECT user_id, read_time, count(news_id) AS candidates, arg_max(news_id, (pub_time, -news_id)) AS newest_id,
       coalesce(bool_or(list_contains(opened, news_id)), false) AS reachable
FROM requests LEFT JOIN (SELECT news_id, pub_time FROM articles WHERE side = 'test')
     ON read_time > pub_time AND read_time < pub_time + 432000
GROUP BY user_id, read_time"""

FRESHNESS_WINDOW_SWEEP = f"""
WITH {HOLDOUT_CTES}, {CORPUS_CTE},
dated AS (SELECT news_id, pub_time FROM articles WHERE side = 'test'),
pairs AS (
    SELECT (read_time - pub_time) // 86400 AS days, count(*) AS pairs
    FROM (SELECT DISTINCT user_id, read_time FROM test) JOIN dated ON read_time > pub_time GROUP BY days),
ages AS (SELECT read_time - pub_time AS age FROM test JOIN dated USING (news_id))
SELECT w::INTEGER AS window_days, (SELECT coalesce(sum(pairs), 0) FROM pairs WHERE days < w)::BIGINT AS candidate_pairs,
       reachable_reads, reachable_reads / nullif((SELECT count(*) FROM test), 0) AS reachable_share
FROM (SELECT w, (SELECT count(*) FROM ages WHERE age > 0 AND age < w * 86400) AS reachable_reads
      FROM range(1, 11) windows(w))"""

CONTENT_TOP_FIVE = f"WITH {_RANKED_CTES} SELECT * FROM ranked WHERE rank <= 5"

BLENDED_SLATES = f"""
WITH {_RANKED_CTES},
entries AS (
    SELECT user_id, read_time, rank, news_id, 'personal' AS origin FROM ranked
    WHERE rank <= if({READ_DAY} - 1 IN (SELECT read_day FROM hot), 3, 5)
    UNION ALL
    SELECT user_id, read_time, hot.rank, hot.news_id, 'hot'
    FROM ranked JOIN hot ON hot.read_day = {READ_DAY} - 1 WHERE ranked.rank = 1 AND hot.rank <= 2)
SELECT user_id, read_time,
       row_number() OVER (PARTITION BY user_id, read_time ORDER BY origin DESC, rank)::INTEGER AS slot,
       news_id, origin
FROM entries"""

NEW_USER_HOT_SLATES = f"""
WITH {HOLDOUT_CTES},
slates AS (
    SELECT read_day + 1 AS read_day, list(news_id ORDER BY day_reads DESC, news_id)[:5] AS hottest
    FROM (SELECT read_day, news_id, count(*) AS day_reads FROM reads GROUP BY ALL) GROUP BY ALL)
SELECT line_no, user_id, coalesce(hottest, []) AS slate, list_contains(slate, news_id) AS hit
FROM reads LEFT JOIN slates USING (read_day) WHERE user_id NOT IN (SELECT user_id FROM train)"""

SLATE_HIT_RATE = f"""
WITH {_EVALUATION_CTES}
SELECT (SELECT count(*) FROM test) AS test_reads, evaluated, hits, hit_rate FROM mixes WHERE hot_slots = 2"""

HOT_BASELINE_HIT_RATE = f"""
WITH {HOLDOUT_CTES}, {HOT_CTE}
SELECT test.read_day, count(*) AS test_reads, count(*) FILTER (rank <= 2) AS hits, hits / test_reads AS hit_rate
FROM test LEFT JOIN hot ON hot.read_day = test.read_day - 1 AND hot.news_id = test.news_id GROUP BY test.read_day"""

SLATE_MIX_SWEEP = f"WITH {_EVALUATION_CTES} SELECT * FROM mixes"

LIST_LENGTH_SWEEP = f"""
WITH {_EVALUATION_CTES},
shown AS (SELECT min(rank) AS best FROM ranked GROUP BY news_id)
SELECT k::INTEGER AS list_length, count(has_hot) AS evaluated, count(*) FILTER (personal_rank <= k) AS hits,
       hits / nullif(evaluated, 0) AS hit_rate, (SELECT count(*) FROM shown WHERE best <= k) AS articles_shown
FROM range(1, 21) lengths(k) LEFT JOIN judged ON true GROUP BY k"""

ROLLING_BACKTEST = f"""
WITH {HOLDOUT_CTES}, {VECTORS_CTE},
profiles AS (
    SELECT days.user_id, days.read_day, {MEAN_VECTOR} AS profile
    FROM (SELECT DISTINCT user_id, read_day FROM reads) days
    JOIN reads ON reads.user_id = days.user_id AND reads.read_day < days.read_day JOIN vectors USING (news_id)
    GROUP BY days.user_id, days.read_day),
{build_content_score_ctes("SELECT DISTINCT user_id, read_time, profile FROM reads JOIN profiles USING (user_id, read_day)")},
lists AS (SELECT user_id, read_time, list(news_id) AS news_ids FROM ranked WHERE rank <= 5 GROUP BY ALL)
SELECT read_day, count(*) AS day_reads, count(news_ids) AS evaluated,
       count(*) FILTER (list_contains(news_ids, news_id)) AS hits, hits / nullif(evaluated, 0) AS hit_rate
FROM reads LEFT JOIN lists USING (user_id, read_time) GROUP BY read_day"""
