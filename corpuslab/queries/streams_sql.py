"""DuckDB SQL for the expected output of the streaming jobs after all input has been processed."""

from corpuslab.queries import common_sql as sql
from corpuslab.queries.common_sql import PREPARED_LANGUAGE, VALID_LOGITS

CLEANED_POSTS = (
    f"SELECT row_id, language, text, label FROM train_posts WHERE {PREPARED_LANGUAGE}"
)

CLASS_BALANCE = """
SELECT language, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY language) AS share
FROM train_posts WHERE language IS NOT NULL AND label IS NOT NULL GROUP BY language, label"""

LANGUAGE_PROFILES = f"SELECT language, {sql.TEXT_PROFILE} FROM train_posts WHERE {PREPARED_LANGUAGE} GROUP BY language"

TOKEN_COUNTS = f"""
SELECT language, token, count(*) AS n, min(row_id) AS first_row_id
FROM {sql.TRAIN_TOKENS} WHERE {PREPARED_LANGUAGE} GROUP BY ALL"""

STORED_PREDICTIONS = f"""
SELECT row_id, coalesce(logit_0, 0) AS logit_0, coalesce(logit_1, 0) AS logit_1, coalesce(prediction, 0) AS prediction
FROM (SELECT row_id FROM dev_posts WHERE language = 'en' AND text IS NOT NULL)
LEFT JOIN (SELECT * FROM {sql.CHECKPOINT_SCORES} WHERE path = './results/torvane-base_results/checkpoint-2000')
USING (row_id)"""

MODEL_METRICS = f"""
SELECT *, {sql.ACCURACY} AS accuracy, {sql.POSITIVE_F1} AS label_1_f1
FROM (SELECT model_name, {sql.CONFUSION_COUNTS} FROM {sql.LABELLED_PREDICTIONS} GROUP BY ALL)"""

HOURLY_PREDICTIONS = f"""
SELECT *, n_positive / nullif(n_scores - n_broken, 0) AS positive_share
FROM (SELECT model_name, date_trunc('hour', make_timestamp(epoch_us(scored_at))) AS hour_start, count(*) AS n_scores,
             count(*) FILTER (NOT {VALID_LOGITS}) AS n_broken,
             count(*) FILTER ({VALID_LOGITS} AND logits[2] > logits[1]) AS n_positive
      FROM (SELECT DISTINCT ON (score_id) * FROM dev_scores) GROUP BY ALL)"""
