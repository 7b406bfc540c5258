"""DuckDB SQL for the preparation queries."""

from corpuslab.queries.common_sql import (
    EACH_LANGUAGE,
    IS_EXAMPLE,
    PREPARED_LANGUAGE,
    TOKENS,
)

CLEAN_TRAIN_SETS = f"""
SELECT language AS output, row_id, NULL::VARCHAR AS language, nullif(text, '') AS text, label
FROM train_posts WHERE {PREPARED_LANGUAGE}
UNION ALL
SELECT 'all', row_id, nullif(language, ''), nullif(text, ''), label FROM train_posts"""

CLEAN_DEV_SETS = f"""
SELECT language AS output, row_id, nullif(text, '') AS text, label FROM dev_posts WHERE {PREPARED_LANGUAGE}
UNION ALL
SELECT 'all', row_id, nullif(text, ''), label FROM dev_posts"""

LABEL_SETS = f"""
SELECT row_id, language, if(label = 1, 'positive', 'negative') AS polarity,
       row_number() OVER (PARTITION BY language, label ORDER BY row_id) - 1 AS ordinal, nullif(text, '') AS text, label
FROM train_posts WHERE {PREPARED_LANGUAGE} AND label IN (0, 1)"""

CLASS_WEIGHTS_BY_LANGUAGE = f"""
SELECT language, label, n, sum(n) OVER (PARTITION BY language) / nullif(2 * n, 0) AS weight
FROM (SELECT language, label, count(row_id) AS n
      FROM (SELECT language, unnest([0, 1]) AS label FROM {EACH_LANGUAGE})
      LEFT JOIN (SELECT * FROM train_posts WHERE {IS_EXAMPLE}) USING (language, label)
      GROUP BY ALL)"""

_SUBWORD_PIECES = f"""
WITH RECURSIVE texts AS (
    SELECT row_id, language, label, {TOKENS} AS tokens FROM train_posts WHERE text IS NOT NULL AND {PREPARED_LANGUAGE}),
occurrences AS (SELECT row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts),
starts AS (
    SELECT token, unnest(range(1, length(token) + 1)) AS start
    FROM (SELECT DISTINCT token FROM occurrences WHERE length(token) <= 100)),
longest AS (
    SELECT token, start, max(width) AS width, arg_max(piece_id, width) AS piece_id
    FROM (SELECT *, unnest(range(1, length(token) - start + 2)) AS width FROM starts)
    JOIN vocab_pieces ON piece = if(start = 1, '', '##') || substr(token, start, width)
    GROUP BY ALL),
walks AS (
    SELECT token, start, []::BIGINT[] AS ids FROM starts WHERE start = 1
    UNION ALL
    SELECT token, start + width, list_append(ids, piece_id) FROM walks JOIN longest USING (token, start)),
cut_texts AS (
    SELECT row_id, flatten(list(coalesce(ids, [1]) ORDER BY place)) AS ids
    FROM occurrences LEFT JOIN (SELECT * FROM walks WHERE start > length(token)) USING (token) GROUP BY row_id),
pieces AS (SELECT texts.*, coalesce(ids, []) AS ids FROM texts LEFT JOIN cut_texts USING (row_id))"""

ENCODED_TEXTS = f"""{_SUBWORD_PIECES}
SELECT row_id, label, list_resize([2] || ids[:254] || [3], 256, 0)::BIGINT[] AS input_ids,
       list_resize(repeat([1], least(len(ids), 254) + 2), 256, 0) AS attention_mask
FROM pieces WHERE language = 'en'"""

ENCODING_COVERAGE = f"""{_SUBWORD_PIECES}
SELECT language, count(*) AS n_texts, sum(len(tokens))::BIGINT AS n_tokens, sum(len(ids))::BIGINT AS n_pieces,
       sum(len([id FOR id IN ids IF id = 1]))::BIGINT AS unknown_pieces,
       count(*) FILTER (len(ids) > 254) AS truncated_texts, sum(greatest(len(ids) - 254, 0))::BIGINT AS lost_pieces
FROM pieces GROUP BY language"""
