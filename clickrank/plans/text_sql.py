"""Reference SQL for the text queries."""

from clickrank.plans.shared_sql import (
    CORPUS_CTE,
    build_longest_match_ctes,
    split_words_sql,
)

_IS_PLAIN_WORD = "NOT regexp_matches(word, '[一二三四五六七八九十A-Za-z0-9_]')"

PLAIN_WORD_SETS = f"""
WITH RECURSIVE {build_longest_match_ctes("SELECT news_id AS id, title || '_' || body AS text FROM site_news", _IS_PLAIN_WORD)}
SELECT news_id, coalesce((SELECT list(word ORDER BY word) FROM kept_words WHERE id = news_id), []) AS words
FROM site_news"""

_IS_USABLE = "length(word) > 1 AND word NOT IN (SELECT trim(word, ' ') FROM stop_words)"

OWN_TOKENIZER_CORPUS = rf"""
WITH tokens AS (SELECT DISTINCT doc_id, unnest(regexp_extract_all(text, '[\pL\pM]+')) AS word FROM documents)
SELECT doc_id, coalesce(string_agg(word, ' ' ORDER BY word), '') AS words, count(word)::INTEGER AS word_count
FROM documents LEFT JOIN (SELECT * FROM tokens WHERE {_IS_USABLE}) USING (doc_id) GROUP BY doc_id"""

ARTICLE_WORD_CLOUDS = f"""
WITH characters AS (
    SELECT news_id, unnest(range(length(text))) AS start, unnest(string_split(text, '')) AS character
    FROM (SELECT news_id, replace(body, '?', '') AS text FROM site_news)),
openings AS (
    SELECT news_id, string_agg(character, '') OVER (
               PARTITION BY news_id ORDER BY start
               ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(length(word)), 0) FROM lexicon) FOLLOWING) AS opening
    FROM characters)
SELECT news_id, word, count(*) AS occurrences, count(*) / max(count(*)) OVER (PARTITION BY news_id) AS weight
FROM (SELECT news_id, left(opening, unnest(range(1, length(opening) + 1))) AS word FROM openings)
JOIN (SELECT word FROM lexicon WHERE {_IS_USABLE}) USING (word) GROUP BY news_id, word"""

_VOCABULARY_CTES = f"""{CORPUS_CTE},
terms AS (
    SELECT * FROM (SELECT side, news_id, unnest({split_words_sql("lower(words)")}) AS term FROM articles)
    WHERE term NOT IN (SELECT lower(word) FROM stop_words)),
statistics AS (SELECT side, term, count(*) AS occurrences, count(DISTINCT news_id) AS articles FROM terms GROUP BY ALL),
vocabularies AS (
    SELECT *, (row_number() OVER (PARTITION BY side ORDER BY occurrences DESC, term) - 1)::INTEGER AS term_index
    FROM statistics WHERE articles >= 5 QUALIFY term_index < 10000)"""

VOCABULARY = f"""
WITH {_VOCABULARY_CTES} SELECT term, term_index, occurrences, articles FROM vocabularies WHERE side = 'train'"""

COUNT_VECTORS = f"""
WITH {_VOCABULARY_CTES},
counts AS (
    SELECT terms.side, news_id, term_index, count(*)::INTEGER AS term_count
    FROM terms JOIN vocabularies v USING (term) WHERE v.side = 'train' GROUP BY ALL),
encoded AS (
    SELECT side, news_id, list(term_index ORDER BY term_index) AS indices,
           list(term_count ORDER BY term_index) AS counts
    FROM counts GROUP BY ALL)
SELECT side, news_id, coalesce(indices, []) AS term_indices, coalesce(counts, []) AS term_counts
FROM articles LEFT JOIN encoded USING (side, news_id)"""

VOCABULARY_DRIFT = f"""
WITH {_VOCABULARY_CTES}
SELECT term, max(term_index) FILTER (side = 'train') AS train_index,
       max(term_index) FILTER (side = 'test') AS test_index,
       coalesce(max(s.articles) FILTER (side = 'train'), 0) AS train_articles,
       coalesce(max(s.articles) FILTER (side = 'test'), 0) AS test_articles
FROM statistics s LEFT JOIN vocabularies USING (side, term) GROUP BY term HAVING count(term_index) > 0"""

DOC_LINES_TFIDF = """
WITH docs AS (SELECT line_no, string_split(line_text, ' ')[2:] AS pieces FROM text_lines WHERE kind = 'docs'),
counts AS (
    SELECT line_no, term, count(*)::INTEGER AS occurrences, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT line_no, unnest(pieces) AS term FROM docs) WHERE term <> '' GROUP BY line_no, term)
SELECT line_no, term, occurrences,
       if(df = 1, 0, occurrences * ln(((SELECT count(*) FROM docs) + 1) / (df + 1))) AS weight
FROM counts"""

SMOOTH_TFIDF_VECTORS = r"""
WITH weights AS (
    SELECT doc_id, term,
           count(*) * (ln((1 + (SELECT count(*) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS raw
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
    GROUP BY doc_id, term)
SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM weights"""
