"""DuckDB reference queries for the parts of the text query results that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

TEXT_STATISTICS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, {_WORDS} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id
"""

FILTER_INTERACTIONS_SQL = f"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole, {_WORDS} AS words FROM documents
), judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           concat(if(len(words) < 200, 'A', ''), if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
                  if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')) AS failed
    FROM texts
), alike AS (
    SELECT part, good, toxic, failed, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS filters
    FROM letters a, letters b, letters c, letters d, letters e WHERE len(list_distinct(filters)) = 5
), steps AS (
    SELECT *, contains(failed, filters[step]) AS fails,
           coalesce(list_position([contains(failed, letter) FOR letter IN filters], true), 6) AS falls_at
    FROM alike, orders, range(1, 6) AS numbers(step)
), counts AS (
    SELECT part, filters, step, sum(if(falls_at > step, n, 0)) AS kept, sum(if(falls_at = step, n, 0)) AS removed,
           sum(if(fails AND falls_at < step, n, 0)) AS redundant,
           sum(if(failed = filters[step], n, 0)) AS unique_fails,
           sum(if(falls_at = step AND good, n, 0)) AS good_lost, sum(if(falls_at = step AND toxic, n, 0)) AS toxic_lost
    FROM steps GROUP BY part, filters, step
)
SELECT part, array_to_string(filters, '') AS filter_order, step::INT AS step,
       COLUMNS(* EXCLUDE (part, filters, step))::BIGINT,
       (sum(removed) OVER (PARTITION BY part, filters[step]))::BIGINT AS shapley
FROM counts
"""
