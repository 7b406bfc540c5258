"""DuckDB SQL for the text profiling queries."""

from corpuslab.queries import common_sql as sql
from corpuslab.queries.common_sql import (
    PREPARED_LANGUAGE,
    TEXT_PROFILE,
    TOKENS,
    TRAIN_TOKENS,
)

_ENGLISH_TOKEN_COUNTS = f"""
SELECT token, count(*) AS n, min(appearance) AS first_seen FROM {TRAIN_TOKENS} WHERE language = 'en' GROUP BY token"""
_TEXT_LENGTHS = sql.histogram(
    "SELECT language AS chart, length(text) AS value FROM train_posts", 50
)
_WORD_LENGTHS = sql.histogram(
    f"SELECT language AS chart, length(token) AS value FROM {TRAIN_TOKENS} WHERE {sql.IS_WORD}",
    30,
)

ENGLISH_PROFILE = f"""
WITH counts AS ({_ENGLISH_TOKEN_COUNTS})
SELECT {TEXT_PROFILE},
       (SELECT coalesce(list(token ORDER BY n DESC, first_seen), [])[:20] FROM counts) AS top_tokens,
       (SELECT coalesce(list(n ORDER BY n DESC), [])[:20] FROM counts) AS top_counts,
       (SELECT coalesce(list(token ORDER BY first_seen), [])[:20] FROM counts WHERE n = 1) AS rare_tokens
FROM train_posts WHERE language = 'en'"""

ENGLISH_CHARTS = f"""
WITH counts AS ({_ENGLISH_TOKEN_COUNTS}),
formats AS (SELECT {sql.FORMAT_CLASS} AS item, count(*) AS n FROM train_posts WHERE language = 'en' GROUP BY ALL),
listed AS (
    SELECT 'top_token' AS section, * FROM counts UNION ALL SELECT 'top_emoji', * FROM counts WHERE {sql.IS_EMOJI})
SELECT 'text_length' AS section, bin AS position, NULL::VARCHAR AS item, bin_start, bin_end, n
FROM {_TEXT_LENGTHS} WHERE chart = 'en'
UNION ALL SELECT 'word_length', bin, NULL, bin_start, bin_end, n FROM {_WORD_LENGTHS} WHERE chart = 'en'
UNION ALL SELECT 'format', place::INT, item, NULL, NULL, coalesce(n, 0)
          FROM (SELECT unnest({sql.FORMAT_CLASSES}) AS item, unnest(range(5)) AS place) LEFT JOIN formats USING (item)
UNION ALL SELECT section, (row_number() OVER (PARTITION BY section ORDER BY n DESC, first_seen) - 1)::INT AS place,
                 token, NULL, NULL, n
          FROM listed QUALIFY place < 20"""

FORMAT_FLAGS = f"""
SELECT row_id, length(text)::INT AS text_length, {sql.HAS_HTML} AS has_html, {sql.HAS_MARKDOWN} AS has_markdown,
       {sql.HAS_LATEX_LOOSE} AS has_latex_loose, {sql.HAS_LATEX} AS has_latex, {sql.HAS_EMOJI} AS has_emoji,
       {sql.FORMAT_CLASS} AS format_class
FROM train_posts"""

LENGTH_DENSITY = """
WITH lengths AS (SELECT language, length(text) AS value FROM train_posts WHERE language = 'en' AND text IS NOT NULL),
shape AS (
    SELECT language, count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS h
    FROM lengths GROUP BY language HAVING lo < hi),
grid AS (SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point FROM shape)),
curve AS (
    SELECT point, x, n * (hi - lo) / 50 AS scale, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS raw
    FROM grid JOIN lengths USING (language) GROUP BY ALL)
SELECT point, x, if(raw < 1e-12, 0, raw) AS density, density * scale AS scaled_count FROM curve"""

PROFILE_BY_LANGUAGE_LABEL = f"""
SELECT language, label, {TEXT_PROFILE} FROM train_posts WHERE {PREPARED_LANGUAGE} AND label IN (0, 1) GROUP BY ALL"""

LENGTH_HISTOGRAMS = f"""
SELECT * FROM (
    SELECT chart AS language, 'text' AS kind, * EXCLUDE (chart) FROM {_TEXT_LENGTHS}
    UNION ALL SELECT chart, 'word', * EXCLUDE (chart) FROM {_WORD_LENGTHS})
WHERE {PREPARED_LANGUAGE}"""

FORMATS_BY_ORIGIN = f"""
WITH counts AS (
    SELECT origin, {sql.FORMAT_CLASS} AS format_class, count(*) AS texts
    FROM train_posts WHERE origin IS NOT NULL AND text IS NOT NULL GROUP BY ALL)
SELECT origin, format_class, coalesce(texts, 0) AS n, n / sum(texts) OVER (PARTITION BY origin) AS share
FROM (SELECT DISTINCT origin, unnest({sql.FORMAT_CLASSES}) AS format_class FROM counts)
LEFT JOIN counts USING (origin, format_class)"""

TRAIN_AND_DEV_COMPARISON = f"""
WITH train AS (SELECT * FROM train_posts WHERE {sql.IS_EXAMPLE}),
dev AS (SELECT * FROM dev_posts WHERE {sql.IS_EXAMPLE}),
t AS (SELECT language, count(*) AS n, avg(label) AS positive, avg(length(text)) AS length FROM train GROUP BY ALL),
d AS (SELECT language, count(*) AS n, avg(label) AS positive, avg(length(text)) AS length FROM dev GROUP BY ALL),
tokens AS (
    SELECT language, count(*) AS n, count(*) FILTER (seen IS NULL) AS unseen
    FROM (SELECT language, unnest({TOKENS}) AS token FROM dev)
    LEFT JOIN (SELECT DISTINCT language, unnest({TOKENS}) AS token, true AS seen FROM train) USING (language, token)
    GROUP BY language)
SELECT language, coalesce(t.n, 0) AS train_rows, coalesce(d.n, 0) AS dev_rows,
       t.positive AS train_positive_share, d.positive AS dev_positive_share,
       t.length AS train_avg_length, d.length AS dev_avg_length,
       coalesce(tokens.n, 0) AS dev_tokens, coalesce(unseen, 0) AS unseen_tokens
FROM {sql.EACH_LANGUAGE} LEFT JOIN t USING (language) LEFT JOIN d USING (language) LEFT JOIN tokens USING (language)"""

REAL_AND_GENERATED_PROFILES = f"""
SELECT source, label, {TEXT_PROFILE}, coalesce(sum(len({TOKENS})), 0)::BIGINT AS n_tokens,
       list_unique(flatten(list({TOKENS})))::BIGINT AS distinct_tokens
FROM (SELECT 'real' AS source, text, label FROM train_posts WHERE language = 'en'
      UNION ALL SELECT 'generated', question, label FROM generated_posts)
WHERE label IN (0, 1) GROUP BY source, label"""
