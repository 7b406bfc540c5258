"""DuckDB SQL for the vocabulary queries."""

from corpuslab.queries.common_sql import (
    IS_EMOJI,
    IS_WORD,
    PREPARED_LANGUAGE,
    TOKENS,
    TRAIN_TOKENS,
)

TOKENIZED_TEXTS = f"""
SELECT row_id, {TOKENS} AS tokens, len(tokens)::INT AS n_tokens FROM train_posts WHERE text IS NOT NULL"""

TOKEN_FREQUENCIES = f"""
SELECT token, count(*) AS n, row_number() OVER (ORDER BY min(appearance)) AS first_rank,
       {IS_WORD} AS is_alpha, {IS_EMOJI} AS is_emoji
FROM {TRAIN_TOKENS} GROUP BY token"""

EMOJI_FREQUENCIES = f"""
SELECT language, token AS emoji, count(*) AS n,
       row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, min(appearance))::INT AS rank
FROM {TRAIN_TOKENS} WHERE {PREPARED_LANGUAGE} AND {IS_EMOJI} GROUP BY language, token"""

TOP_AND_RARE_TOKENS = f"""
WITH counts AS (
    SELECT language, label, token, count(*) AS n, min(appearance) AS first_seen
    FROM {TRAIN_TOKENS} WHERE {PREPARED_LANGUAGE} AND label IN (0, 1) GROUP BY ALL)
SELECT language, label, kind,
       row_number() OVER (PARTITION BY language, label, kind ORDER BY n DESC, first_seen)::INT AS rank, token, n
FROM (SELECT 'top' AS kind, * FROM counts UNION ALL SELECT 'rare', * FROM counts WHERE n = 1)
QUALIFY rank <= 20"""

DISTINCTIVE_TOKENS = f"""
SELECT language, row_number() OVER (PARTITION BY language ORDER BY ratio DESC, n_positive DESC, token)::INT AS rank,
       token, n_positive, n_negative, ratio
FROM (SELECT language, token, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
             (n_positive + 1) / (n_negative + 1) AS ratio
      FROM {TRAIN_TOKENS} WHERE {PREPARED_LANGUAGE} AND label IN (0, 1) GROUP BY language, token)
QUALIFY rank <= 20"""
