"""Reference SQL for the keyword recommender queries."""

from clickrank.plans.shared_sql import CORPUS_CTE, HOLDOUT_CTES, split_words_sql

_KEYWORDS_CTES = f"""{CORPUS_CTE}, {HOLDOUT_CTES},
weights AS (
    SELECT side, news_id, word, count(*) OVER (PARTITION BY side, word) AS df,
           if(df = 1, 0, round(count(*) * ln((any_value(m) + 1) / (df + 1)), 9)) AS weight
    FROM (SELECT side, news_id, count(*) OVER (PARTITION BY side) AS m, unnest({split_words_sql("words")}) AS word
          FROM articles)
    GROUP BY side, news_id, word),
article_keywords AS (
    SELECT side, news_id, row_number() OVER (PARTITION BY side, news_id ORDER BY weight DESC, word)::INTEGER AS rank,
           word, weight
    FROM weights QUALIFY rank <= 20),
user_keywords AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, word)::INTEGER AS rank, word, weight
    FROM train JOIN (SELECT news_id, word, weight FROM article_keywords WHERE side = 'train') USING (news_id)
    QUALIFY rank <= 10),
shared AS (
    SELECT user_id, news_id, count(DISTINCT word)::INTEGER AS overlap
    FROM user_keywords JOIN article_keywords USING (word)
    WHERE side = 'test' AND user_id IN (SELECT user_id FROM test) GROUP BY ALL),
recommended AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY overlap DESC, news_id)::INTEGER AS rank,
           news_id, overlap,
           EXISTS (SELECT 1 FROM test WHERE test.user_id = shared.user_id AND test.news_id = shared.news_id) AS was_read
    FROM shared QUALIFY rank <= 20)"""

ARTICLE_KEYWORDS = f"WITH {_KEYWORDS_CTES} SELECT * FROM article_keywords"

USER_KEYWORDS = f"WITH {_KEYWORDS_CTES} SELECT * FROM user_keywords"

KEYWORD_RECOMMEND = f"WITH {_KEYWORDS_CTES} SELECT * FROM recommended"

KEYWORD_TRUE_POSITIVES = f"""
WITH {_KEYWORDS_CTES}
SELECT user_id, count(*) FILTER (was_read) AS true_positives, true_positives / count(*) AS precision,
       true_positives / any_value(relevant) AS recall
FROM recommended JOIN (SELECT user_id, count(DISTINCT news_id) AS relevant FROM test GROUP BY ALL) USING (user_id)
GROUP BY user_id"""
