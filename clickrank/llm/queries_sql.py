"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digested"""

REPEATED_PASSAGES = r"""
WITH lists AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM lists),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS whole
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

SOURCE_DIVERGENCE = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, lang_count, coalesce(uses, 0) AS n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM uses GROUP BY ALL) USING (lang, source, term)),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000 * (lang_count + 1) // sum(lang_count + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
pairs AS (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source != item),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::bigint AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::int AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS list, least(len(list), 10) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, array_to_string(list[place : place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(list) - size + 2)) AS place FROM items)),
docs AS (SELECT doc_id, {_WORDS_SQL} AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM docs),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words),
passages AS (
    SELECT doc_id, place, size, array_to_string(run[:size], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT size FROM items) ON size <= len(run)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM passages JOIN windows USING (phrase))
SELECT doc_id, any_value(len(list)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::text, ',' ORDER BY item_id::text), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id"""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
placed AS (
    SELECT *, row_number() OVER chat AS place, role IS DISTINCT FROM lag(role) OVER chat AS opens
    FROM turns
    WINDOW chat AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text))
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
       sum(if(role = 'assistant', length(text), 0))::bigint AS loss_chars,
       sha256(string_agg(if(role = 'assistant', text, ''), '' ORDER BY place)) AS loss_sha256,
       sum(length(if(opens, '<turn role=""></turn>' || chr(10), '<break/>'))
           + length(replace(replace(replace(if(opens, role, '') || text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'))
           )::bigint AS formatted_chars,
       count(*) FILTER (opens) AS n_blocks
FROM placed
GROUP BY conv_id"""
