"""DuckDB SQL for Naive Bayes, the only classifier with a closed-form solution."""

from corpuslab.queries.common_sql import IS_EXAMPLE, TOKENS

NAIVE_BAYES_SCORES = f"""
WITH train AS (SELECT * FROM train_posts WHERE language = 'en' AND {IS_EXAMPLE}),
dev AS (SELECT * FROM dev_posts WHERE language = 'en' AND text IS NOT NULL),
counts AS (
    SELECT token, count(*) FILTER (label = 0) AS n_0, count(*) FILTER (label = 1) AS n_1
    FROM (SELECT row_id, label, unnest({TOKENS}[:256]) AS token FROM train)
    GROUP BY token HAVING count(DISTINCT row_id) >= 2),
weights AS (
    SELECT token, ln((n_0 + 1) / (sum(n_0) OVER () + count(*) OVER ())) AS weight_0,
           ln((n_1 + 1) / (sum(n_1) OVER () + count(*) OVER ())) AS weight_1
    FROM counts),
sums AS (
    SELECT row_id, sum(weight_0) AS sum_0, sum(weight_1) AS sum_1
    FROM (SELECT row_id, unnest({TOKENS}[:256]) AS token FROM dev) JOIN weights USING (token) GROUP BY row_id)
SELECT *, (logit_1 > logit_0)::INT AS prediction FROM (
    SELECT row_id, label,
           (SELECT ln((count(*) FILTER (train.label = 0) + 1) / (count(*) + 2)) FROM train)
               + coalesce(sum_0, 0) AS logit_0,
           (SELECT ln((count(*) FILTER (train.label = 1) + 1) / (count(*) + 2)) FROM train)
               + coalesce(sum_1, 0) AS logit_1
    FROM dev LEFT JOIN sums USING (row_id))"""

_POST_TYPE = (
    "list_position(['short post', 'forum post', 'review', 'question'], type) - 1"
)
_SELECT_CLASS_AND_TOKENS = (
    f"SELECT row_id, {_POST_TYPE} AS class, {TOKENS}[:256] AS tokens"
)
_VALID_POSTS_FILTER = "WHERE language = 'en' AND text IS NOT NULL AND class >= 0"
POST_TYPE_REPORT = f"""
WITH train AS ({_SELECT_CLASS_AND_TOKENS} FROM train_posts {_VALID_POSTS_FILTER}), dev AS ({_SELECT_CLASS_AND_TOKENS} FROM dev_posts {_VALID_POSTS_FILTER}),
classes AS (SELECT range AS class FROM range(4)),
occurrences AS (SELECT row_id, class, unnest(tokens) AS token FROM train),
vocabulary AS (SELECT token FROM occurrences GROUP BY token HAVING count(DISTINCT row_id) >= 2),
weights AS (
    SELECT class, token, ln((count(row_id) + 1) / sum(count(row_id) + 1) OVER (PARTITION BY class)) AS weight
    FROM (FROM vocabulary, classes) LEFT JOIN occurrences USING (token, class) GROUP BY class, token
    UNION ALL
    SELECT class, '[CLS]', ln((count(row_id) + 1) / sum(count(row_id) + 1) OVER ())
    FROM classes LEFT JOIN train USING (class) GROUP BY class),
logits AS (
    SELECT row_id, label, class, round(sum(weight), 9) AS logit
    FROM (SELECT row_id, class AS label, unnest(['[CLS]'] || tokens) AS token FROM dev) JOIN weights USING (token)
    GROUP BY ALL),
scored AS (SELECT label, first(class ORDER BY logit DESC, class) AS prediction FROM logits GROUP BY row_id, label),
per_class AS (
    SELECT class, count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = prediction) AS hits, coalesce(hits / nullif(predicted, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, 2 * hits / (predicted + support) AS f
    FROM scored JOIN classes ON class IN (label, prediction) GROUP BY class),
entries(entry, p, r, f, support) AS (
    SELECT class::VARCHAR, p, r, f, support FROM per_class
    UNION ALL SELECT 'micro', sum(hits) / sum(support) AS accuracy, accuracy, accuracy, sum(support) FROM per_class
    UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(support) FROM per_class
    UNION ALL SELECT 'weighted', wavg(p, support), wavg(r, support), wavg(f, support), sum(support) FROM per_class)
SELECT entry, coalesce(p, 0) AS precision, coalesce(r, 0) AS recall, coalesce(f, 0) AS f1,
       coalesce(support, 0)::BIGINT AS support
FROM entries"""
