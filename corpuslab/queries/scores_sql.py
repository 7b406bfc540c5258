"""DuckDB SQL for the queries on model scores."""

from corpuslab.queries import common_sql as sql
from corpuslab.queries.common_sql import (
    ACCURACY,
    CONFUSION_COUNTS,
    LABELLED_PREDICTIONS,
    LOSS,
    POSITIVE_F1,
    VALID_LOGITS,
)

_MODEL_CLASSES = f"(SELECT DISTINCT model_name, unnest([label, prediction]) AS class FROM {LABELLED_PREDICTIONS})"
_STEP_COUNTS = f"""(
    SELECT model_name, step, {CONFUSION_COUNTS}, avg({LOSS}) AS loss
    FROM (SELECT *, (logits[2] > logits[1])::INT AS prediction FROM step_scores)
    WHERE label IN (0, 1) AND {VALID_LOGITS}
    GROUP BY ALL)"""

ALIGNED_PREDICTIONS = f"""
SELECT model_name, row_id, score_id, label, prediction, prediction = label AS is_correct FROM {LABELLED_PREDICTIONS}"""

SCORE_AUDIT = f"""
WITH delivered AS (
    SELECT model_name, count(*) AS n_rows, count(*) - count(DISTINCT score_id) AS n_copies,
           count(DISTINCT score_id) - count(DISTINCT row_id) AS n_superseded
    FROM dev_scores GROUP BY model_name),
standing AS (
    SELECT model_name, count(*) FILTER (post.row_id IS NULL) AS n_unknown_post,
           count(post.row_id) FILTER (NOT {VALID_LOGITS}) AS n_bad_logits,
           count(post.row_id) FILTER ({VALID_LOGITS} AND (label IS NULL OR label NOT IN (0, 1))) AS n_bad_label,
           count(*) FILTER ({VALID_LOGITS} AND label IN (0, 1)) AS n_usable,
           (SELECT count(*) FROM dev_posts) - count(post.row_id) AS n_unscored
    FROM {sql.LATEST_SCORES} AS score LEFT JOIN dev_posts AS post ON score.row_id = post.row_id GROUP BY model_name)
SELECT * FROM delivered JOIN standing USING (model_name)"""

CONFUSION_MATRICES = f"""
SELECT model_name, label, prediction, count(row_id) AS n
FROM (SELECT model_name, class AS label FROM {_MODEL_CLASSES})
JOIN (SELECT model_name, class AS prediction FROM {_MODEL_CLASSES}) USING (model_name)
LEFT JOIN {LABELLED_PREDICTIONS} USING (model_name, label, prediction)
GROUP BY ALL"""

CLASSIFICATION_REPORTS = f"""
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (label = class AND prediction = class) AS hits,
           count(*) FILTER (prediction = class) AS predicted, count(*) FILTER (label = class) AS n,
           hits / greatest(predicted, 1) AS p, hits / greatest(n, 1) AS r, 2 * hits / (predicted + n) AS f
    FROM {_MODEL_CLASSES} JOIN {LABELLED_PREDICTIONS} USING (model_name) GROUP BY model_name, class)
SELECT model_name, class::VARCHAR AS entry, p AS "precision", r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
          FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'micro', sum(hits) / sum(n), sum(hits) / sum(n), sum(hits) / sum(n), sum(n)::BIGINT
          FROM classes GROUP BY model_name"""

CROSS_ENTROPY = f"""
WITH weights AS (
    SELECT label, if(count(*) OVER () = 2, sum(count(*)) OVER () / (2 * count(*)), NULL) AS weight
    FROM train_posts WHERE language = 'en' AND {sql.IS_EXAMPLE} GROUP BY label)
SELECT model_name, count(*) AS n, avg({LOSS}) AS loss, sum(weight * {LOSS}) / sum(weight) AS weighted_loss
FROM {LABELLED_PREDICTIONS} LEFT JOIN weights USING (label) GROUP BY model_name"""

METRICS_BY_LANGUAGE = f"""
SELECT language, model_name,
       row_number() OVER (PARTITION BY language ORDER BY {ACCURACY} DESC, model_name DESC)::INT AS rank,
       tn + fp + fn + tp AS n, {sql.REPORT_METRICS}
FROM (SELECT language, model_name, {CONFUSION_COUNTS} FROM {LABELLED_PREDICTIONS} GROUP BY ALL)
WHERE {sql.PREPARED_LANGUAGE}"""

METRICS_BY_FORMAT_CLASS = f"""
SELECT *, {ACCURACY} AS accuracy, {POSITIVE_F1} AS label_1_f1
FROM (SELECT model_name, {sql.FORMAT_CLASS} AS format_class, {CONFUSION_COUNTS}
      FROM {LABELLED_PREDICTIONS} WHERE text IS NOT NULL GROUP BY ALL)"""

HIGHEST_LOSSES = f"""
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY {sql.LOGIT_GAP} DESC, row_id)::INT AS rank,
       row_id, label, prediction, {LOSS} AS loss, text
FROM {LABELLED_PREDICTIONS} QUALIFY rank <= 20"""

BEST_THRESHOLDS = f"""
WITH margins AS (SELECT *, logits[2] - logits[1] AS threshold FROM {LABELLED_PREDICTIONS}),
candidates AS (
    SELECT DISTINCT model_name, threshold,
           count(*) FILTER (label = 1) OVER from_top AS tp, count(*) FILTER (label = 0) OVER from_top AS fp,
           count(*) FILTER (label = 1) OVER (PARTITION BY model_name) - tp AS fn
    FROM margins WINDOW from_top AS (PARTITION BY model_name ORDER BY threshold DESC)),
usual AS (
    SELECT model_name, {POSITIVE_F1} AS default_f1
    FROM (SELECT model_name, {CONFUSION_COUNTS} FROM margins GROUP BY ALL))
SELECT candidates.*, {POSITIVE_F1} AS best_f1, default_f1 FROM candidates JOIN usual USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY best_f1 DESC, threshold DESC) = 1"""

MODEL_AGREEMENT = f"""
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 0) AS both_0,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 0) AS only_a,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 1) AS only_b,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_1, (both_0 + both_1) / n AS agreement
FROM {sql.VOTES} AS a JOIN {sql.VOTES} AS b ON a.row_id = b.row_id AND a.model_name < b.model_name
GROUP BY model_a, model_b"""

MAJORITY_VOTES = f"""
SELECT row_id, label, count(vote) AS n_votes, count(*) FILTER (vote = 1) AS positive_votes,
       (avg(vote) > 0.5)::INT AS prediction
FROM dev_posts LEFT JOIN (SELECT row_id, prediction AS vote FROM {sql.VOTES}) USING (row_id) GROUP BY row_id, label"""

VALIDATION_METRICS_BY_STEP = f"""
SELECT model_name, step, tn + fp + fn + tp AS n, {ACCURACY} AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, {ACCURACY} AS f1_micro,
       list_avg([if(tn + fp + fn > 0, {sql.NEGATIVE_F1}, NULL), if(tp + fp + fn > 0, {POSITIVE_F1}, NULL)]) AS f1_macro,
       loss
FROM {_STEP_COUNTS}"""

BEST_CHECKPOINTS = f"""
SELECT model_name, count(*) OVER model AS n_candidates, step, path, {POSITIVE_F1} AS label_1_f1,
       max({POSITIVE_F1}) FILTER (step = 2000) OVER model AS f1_at_2000
FROM {_STEP_COUNTS} JOIN result_paths ON path = './results/' || model_name || '/checkpoint-' || step
WINDOW model AS (PARTITION BY model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY label_1_f1 DESC, step) = 1"""
