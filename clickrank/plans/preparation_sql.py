"""Reference SQL for the preparation and audit queries."""

from clickrank.plans.shared_sql import (
    DUMP_CTE,
    IS_COMPLETE,
    IS_CONTENT_WORD,
    READ_DAY,
    VECTORS_CTE,
    build_longest_match_ctes,
    split_words_sql,
)

PREPARE_READ_LOGS = f"""
WITH {DUMP_CTE}
SELECT line_no,
       CASE WHEN side = 'train' THEN 'train'
            WHEN user_id IN (SELECT user_id FROM dump WHERE side = 'train') THEN 'test_old'
            ELSE 'test_new' END AS log_name,
       user_id, news_id, read_time
FROM dump"""

PREPARE_CORPUS = f"""
WITH RECURSIVE {DUMP_CTE},
headlines AS (
    SELECT *, try_strptime(
               regexp_extract(news_publi_time, '^[0-9]{{4}}年[0-9]{{2}}月[0-9]{{2}}日($|[0-9]{{2}}:[0-9]{{2}})'),
               ['%Y年%m月%d日%H:%M', '%Y年%m月%d日']) AS published
    FROM dump QUALIFY row_number() OVER (PARTITION BY side, news_title ORDER BY line_no) = 1),
{build_longest_match_ctes("SELECT line_no AS id, news_title || '_' || news_content AS text FROM headlines", IS_CONTENT_WORD)}
SELECT line_no, side, news_id,
       coalesce((SELECT string_agg(word, ' ' ORDER BY word) FROM kept_words WHERE id = line_no), '') AS words,
       epoch(published)::BIGINT - 28800 AS pub_time
FROM headlines WHERE year(published) > 0"""

_READ_LINES_CTE = """
read_lines AS (
    SELECT line_no, string_split(line_text, ',') AS fields,
           CASE WHEN len(fields) < 3 THEN 'short'
                WHEN regexp_matches(line_text, '^[0-9]{1,18},[0-9]{1,18},[0-9]{1,18}(,|$)') THEN 'ok'
                ELSE 'bad_number' END AS outcome,
           if(outcome = 'ok', try_cast(fields[1] AS BIGINT), NULL) AS user_id,
           if(outcome = 'ok', try_cast(fields[2] AS BIGINT), NULL) AS news_id,
           if(outcome = 'ok', try_cast(fields[3] AS BIGINT), NULL) AS read_time
    FROM text_lines WHERE kind = 'reads')"""

PARSE_READ_LINES = f"WITH {_READ_LINES_CTE} SELECT line_no, outcome, user_id, news_id, read_time FROM read_lines"

PARSE_CORPUS_LINES = f"""
WITH corpus_lines AS (
    SELECT line_no, string_split(line_text, ',') AS fields,
           CASE WHEN len(fields) < 3 THEN 'short'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN 'bad_id'
                WHEN NOT regexp_full_match(fields[3], '[0-9]{{1,15}}([.][0-9]+)?') THEN 'bad_time'
                ELSE 'ok' END AS outcome
    FROM text_lines WHERE kind = 'corpus')
SELECT line_no, outcome,
       if(outcome = 'ok', try_cast(fields[1] AS BIGINT), NULL) AS news_id,
       if(outcome = 'ok', {split_words_sql("fields[2]")}, NULL) AS words,
       if(outcome = 'ok', try_cast(split_part(fields[3], '.', 1) AS BIGINT), NULL) AS pub_time
FROM corpus_lines"""

LISTED_USER_READS = f"""
WITH {_READ_LINES_CTE}
SELECT line_no, user_id, news_id, read_time FROM read_lines
WHERE user_id IN (
    SELECT try_cast(line_text AS BIGINT) FROM text_lines
    WHERE kind = 'users' AND regexp_full_match(line_text, '[0-9]{{1,18}}'))"""

MERGE_READS_BY_DAY = f"""
SELECT user_id, news_id, read_time, {READ_DAY} AS read_day, min(line_no) AS line_no FROM read_log GROUP BY ALL"""

DUMP_AUDIT = f"""
SELECT CASE WHEN read_time IS NULL THEN 'unknown' WHEN read_time < 1395331140 THEN 'train' ELSE 'test' END AS side,
       count(*) AS total_rows,
       count(*) FILTER (user_id IS NULL OR news_id IS NULL) AS missing_ids,
       count(*) FILTER (coalesce(news_title, '') = '' OR coalesce(news_content, '') = '') AS missing_text,
       count(*) FILTER (coalesce(news_publi_time, '') = '') AS missing_date,
       count(*) FILTER (ok) AS accepted,
       count(DISTINCT user_id) FILTER (ok) AS users,
       count(DISTINCT news_id) FILTER (ok) AS articles,
       count(DISTINCT news_title) FILTER (ok) AS titles,
       accepted - count(DISTINCT (user_id, news_id, read_time)) FILTER (ok) AS repeats
FROM (SELECT *, {IS_COMPLETE} AS ok FROM click_dump) GROUP BY side"""

HEADLINE_DEDUP_LOSSES = f"""
WITH {DUMP_CTE},
owners AS (SELECT side, news_title AS title, arg_min(news_id, line_no) AS kept_id FROM dump GROUP BY ALL),
articles AS (SELECT side, news_id, arg_min(news_title, line_no) AS title, count(*) AS lost_reads FROM dump GROUP BY ALL)
SELECT side, news_id, title, kept_id, lost_reads
FROM articles JOIN owners USING (side, title)
WHERE NOT EXISTS (SELECT 1 FROM owners own WHERE own.side = articles.side AND own.kept_id = articles.news_id)"""

READ_LOG_AUDIT = f"""
WITH {VECTORS_CTE},
reads AS (
    SELECT {READ_DAY} AS read_day, read_time - pub_time AS age,
           news_id IN (SELECT news_id FROM vectors) AS has_vector,
           EXISTS (SELECT 1 FROM news_corpus c
                   WHERE c.news_id = r.news_id AND c.side = if(read_time < 1395331140, 'train', 'test')) AS has_text
    FROM read_log r LEFT JOIN article_vectors USING (news_id))
SELECT read_day, count(*) AS day_reads, count(*) FILTER (NOT has_text) AS no_text,
       count(*) FILTER (NOT has_vector) AS no_vector, count(*) FILTER (age IS NULL) AS no_date,
       count(*) FILTER (age <= 0) AS too_early, count(*) FILTER (age >= 432000) AS too_old
FROM reads GROUP BY read_day"""
