"""DuckDB SQL for the exploration queries."""

from corpuslab.queries.common_sql import histogram

_COLUMN_NAMES = (
    "['id', 'file_name', 'origin', 'type', 'split', 'language', 'text', 'label']"
)
_NON_NULL_COUNTS = """[
    count(id), count(file_name), count(origin), count(type), count(split), count(language), count(text), count(label)
]"""

FIRST_ROWS = """
SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1)::INT AS position,
       id, file_name, origin, type, split, language, text, label
FROM train_posts ORDER BY row_id LIMIT 20"""

COLUMN_SUMMARY = f"""
SELECT unnest(range(9))::INT AS position, unnest(['row_id'] || {_COLUMN_NAMES}) AS column_name,
       unnest(['bigint'] || repeat(['string'], 7) || ['int']) AS data_type, n_rows, unnest(filled) AS n_non_null
FROM (SELECT count(*) AS n_rows, [count(row_id)] || {_NON_NULL_COUNTS} AS filled FROM train_posts)"""

CORPUS_OUTLINE = f"""
WITH languages AS (SELECT language, count(*) AS n, min(row_id) AS first_row FROM train_posts GROUP BY language)
SELECT 'shape' AS section, 1 AS position, 'rows' AS item, NULL::INT AS label, count(*) AS n FROM train_posts
UNION ALL SELECT 'shape', 2, 'columns', NULL, 8
UNION ALL SELECT 'non_null', unnest(range(1, 9))::INT, unnest({_COLUMN_NAMES}), NULL, unnest(filled)
          FROM (SELECT {_NON_NULL_COUNTS} AS filled FROM train_posts)
UNION ALL SELECT 'label', row_number() OVER (ORDER BY count(*) DESC, label)::INT, NULL, label, count(*)
          FROM train_posts WHERE label IS NOT NULL GROUP BY label
UNION ALL SELECT 'language', row_number() OVER (ORDER BY language)::INT, language, NULL, n
          FROM languages WHERE language IS NOT NULL
UNION ALL SELECT 'first_seen', row_number() OVER (ORDER BY first_row)::INT, language, NULL, n FROM languages
UNION ALL SELECT 'language_label', row_number() OVER (ORDER BY first_row, label)::INT, language, label, count(*)
          FROM train_posts JOIN languages USING (language) WHERE label IS NOT NULL
          GROUP BY language, label, first_row"""

LABEL_HISTOGRAM = f"SELECT * EXCLUDE (chart) FROM {histogram('SELECT 0 AS chart, label AS value FROM train_posts', 30)}"

CLASS_QUOTA_SAMPLE = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS ordinal, polarity, text
FROM (SELECT *, if(label = 1, 'positive', 'negative') AS polarity FROM train_posts WHERE language = 'ru')
WINDOW earlier AS (ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER (polarity = 'positive') OVER earlier < 10
     OR count(*) FILTER (polarity = 'negative') OVER earlier < 10"""

CLASS_BALANCE_BY_FILE = """
SELECT *, n_positive / nullif(n_positive + n_negative, 0) AS positive_share,
       n_rows / sum(n_rows) OVER (PARTITION BY language) AS language_share
FROM (SELECT file_name, language, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
             count(*) FILTER (label = 0) AS n_negative,
             count(*) FILTER (label IS NULL OR label NOT IN (0, 1)) AS n_other
      FROM train_posts WHERE file_name IS NOT NULL AND language IS NOT NULL GROUP BY ALL)"""
