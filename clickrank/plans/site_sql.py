"""Reference SQL for the live site queries, using all-pairs article comparison."""

from clickrank.plans.shared_sql import COSINE_CTES, SITE_WORDS_CTES, display_text_sql

_OPENED_CTE = """
opened AS (
    SELECT DISTINCT user_id, news_id, topic FROM site_reads JOIN site_news USING (news_id) WHERE user_id IS NOT NULL)"""

DATABASE_READS_BY_TOPIC = """
SELECT user_id, topic, sum(events)::BIGINT AS events, count(*) AS articles, sum(length(body))::BIGINT AS body_chars,
       max(last_read) AS last_read
FROM (SELECT user_id, news_id, count(DISTINCT event_id) AS events, max(read_time) AS last_read
      FROM site_reads WHERE user_id IS NOT NULL GROUP BY ALL)
JOIN site_news USING (news_id) GROUP BY user_id, topic"""

TOPIC_CANDIDATES = f"""
WITH {_OPENED_CTE},
users AS (
    SELECT user_id, count(news_id) AS read_articles, list_sort(list_distinct(list(topic))) AS topics
    FROM (SELECT DISTINCT user_id FROM site_reads WHERE user_id IS NOT NULL) LEFT JOIN opened USING (user_id)
    GROUP BY user_id)
SELECT *, (SELECT count(*) FROM site_news WHERE list_contains(topics, topic)) AS candidates,
       coalesce(10 // nullif(read_articles, 0), 0)::INTEGER AS quota
FROM users"""

SIMILAR_TO_READ = f"""
WITH RECURSIVE {SITE_WORDS_CTES}, {_OPENED_CTE},
served AS (SELECT *, 10 // count(*) OVER (PARTITION BY user_id) AS quota FROM opened QUALIFY quota > 0),
candidates AS (
    SELECT user_id, news_id AS id FROM (SELECT DISTINCT user_id, topic FROM served) JOIN site_news USING (topic)),
collections AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT user_id, id, false AS is_read FROM candidates UNION ALL SELECT user_id, news_id, true FROM served)),
raw_weights AS (
    SELECT *, ln((1 + n) / (1 + count(*) OVER (PARTITION BY user_id, word))) + 1 AS raw
    FROM collections JOIN kept_words USING (id)),
weights AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY user_id, id, is_read)) AS weight FROM raw_weights),
cosines AS (
    SELECT user_id, a.id AS news_id, b.id, round(sum(a.weight * b.weight), 9) AS cosine
    FROM weights a JOIN weights b USING (user_id, word) WHERE a.is_read AND NOT b.is_read GROUP BY ALL)
SELECT user_id, served.news_id AS read_news_id,
       row_number() OVER (PARTITION BY user_id, served.news_id ORDER BY coalesce(cosine, 0) DESC, id)::INTEGER AS rank,
       id AS news_id, coalesce(cosine, 0) AS similarity
FROM served JOIN candidates USING (user_id) LEFT JOIN cosines USING (user_id, news_id, id) QUALIFY rank <= quota"""

LIVE_RECOMMENDATION_PAGES = f"""
SELECT DISTINCT user_id, news_id, title, pub_date, img_href, left({display_text_sql("body")}, 255) AS snippet
FROM ({SIMILAR_TO_READ}) JOIN site_news USING (news_id)"""

SIMILAR_ARTICLES = f"WITH RECURSIVE {COSINE_CTES} SELECT * FROM neighbours"

SIMILAR_ARTICLES_HIT_RATE = f"""
WITH RECURSIVE {COSINE_CTES},
clicks AS (
    SELECT lag(news_id) OVER own AS news_id, lag(topic) OVER own AS topic, news_id AS similar_id, topic AS next_topic
    FROM (SELECT DISTINCT * FROM site_reads WHERE user_id IS NOT NULL AND read_time IS NOT NULL)
    JOIN site_news USING (news_id) WINDOW own AS (PARTITION BY user_id ORDER BY read_time, event_id))
SELECT topic, count(*) AS moves, count(*) FILTER (next_topic = topic) AS within_topic, count(rank) AS hits,
       hits / moves AS hit_rate
FROM clicks LEFT JOIN neighbours USING (news_id, similar_id) WHERE news_id <> similar_id GROUP BY topic"""

SIMILAR_UNREAD = f"""
WITH RECURSIVE {COSINE_CTES}, {_OPENED_CTE},
closest AS (
    SELECT user_id, other AS news_id, max(similarity) AS similarity
    FROM opened JOIN cosines ON one = opened.news_id GROUP BY user_id, other)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, news_id)::INTEGER AS rank,
       news_id, similarity
FROM closest JOIN site_news USING (news_id)
SEMI JOIN opened topics USING (user_id, topic) ANTI JOIN opened USING (user_id, news_id) QUALIFY rank <= 10"""

# Exact result for `approx_similar_articles`, which may miss a few of these pairs.
ALL_RELATED_PAIRS = f"""
WITH RECURSIVE {COSINE_CTES}
SELECT one AS news_id, other AS similar_id, similarity FROM cosines WHERE one < other AND similarity >= 0.3"""

LIVE_WORD_INDEX = f"""
WITH RECURSIVE {SITE_WORDS_CTES}
SELECT news_id, word, topic, topic_articles,
       count(*) OVER (PARTITION BY topic, word) AS topic_df, count(*) OVER (PARTITION BY word) AS df
FROM (SELECT news_id, topic, count(*) OVER (PARTITION BY topic) AS topic_articles FROM site_news)
JOIN kept_words ON id = news_id"""

STORY_THREADS = f"""
WITH RECURSIVE {COSINE_CTES},
relatives AS (SELECT * FROM cosines WHERE similarity >= 0.3),
sources AS MATERIALIZED (
    SELECT one AS news_id, other AS source_id, similarity
    FROM relatives JOIN site_news a ON a.news_id = one JOIN site_news b ON b.news_id = other
    WHERE (b.pub_date, other) < (a.pub_date, one)
    QUALIFY row_number() OVER (PARTITION BY one ORDER BY similarity DESC, b.pub_date, other) = 1),
stories AS (
    SELECT news_id, news_id AS story_id FROM site_news ANTI JOIN sources USING (news_id)
    UNION ALL SELECT sources.news_id, story_id FROM stories JOIN sources ON source_id = stories.news_id)
SELECT news_id, (SELECT count(*) FROM relatives WHERE one = news_id) AS related, source_id, similarity, story_id
FROM stories LEFT JOIN sources USING (news_id)"""
