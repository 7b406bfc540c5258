"""DuckDB SQL for the queries on the evaluation report and results directory."""

from corpuslab.queries.common_sql import (
    ACCURACY,
    CHECKPOINT_SCORES,
    CONFUSION_COUNTS,
    LABELLED_PREDICTIONS,
    REPORT_METRICS,
)

EXTENDED_REPORT = f"""
SELECT * FROM eval_report
UNION ALL BY NAME
SELECT (SELECT coalesce(max(line_id), -1) FROM eval_report) + row_number() OVER (ORDER BY model_name) AS line_id,
       model_name, {REPORT_METRICS}, 0 AS use_generation
FROM (SELECT model_name, {CONFUSION_COUNTS} FROM {LABELLED_PREDICTIONS} GROUP BY ALL)"""

REPORT_THROUGH_CSV = """
SELECT row_number() OVER (ORDER BY line_id) - 1 AS record_no, nullif(model_name, '') AS model_name,
       if(isnan(COLUMNS('accuracy|micro|label')), NULL, COLUMNS('accuracy|micro|label')), use_generation
FROM eval_report"""

BEST_AND_WORST_RUNS = """
WITH runs AS (SELECT model_name, accuracy FROM eval_report WHERE model_name IS NOT NULL AND isfinite(accuracy))
SELECT * FROM (
    SELECT 'best' AS side, row_number() OVER (ORDER BY accuracy DESC, model_name DESC)::INT AS rank, * FROM runs
    UNION ALL SELECT 'worst', row_number() OVER (ORDER BY accuracy, model_name)::INT, * FROM runs)
WHERE rank <= 12"""

METRIC_SUMMARY = """
SELECT model_name, metric, count(*) AS n_runs, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value, 1.96 * stddev_samp(value) / sqrt(count(*)) AS half_width
FROM (UNPIVOT eval_report ON COLUMNS(* EXCLUDE (line_id, model_name, use_generation)) INTO NAME metric VALUE value)
WHERE model_name IS NOT NULL AND isfinite(value) GROUP BY ALL"""

GENERATION_GAIN = """
SELECT model_name,
       count(*) FILTER (use_generation = 0) AS n_plain, avg(label_1_f1) FILTER (use_generation = 0) AS f1_plain,
       count(*) FILTER (use_generation = 1) AS n_generated, avg(label_1_f1) FILTER (use_generation = 1) AS f1_generated,
       f1_generated - f1_plain AS gain
FROM eval_report WHERE model_name IS NOT NULL AND isfinite(label_1_f1) AND use_generation IN (0, 1)
GROUP BY model_name"""

SWEEP_PROGRESS = """
WITH models AS (SELECT DISTINCT model_id, replace(model_id, '/', '-') || '_results' AS model_name FROM sweep_models),
saved AS (
    SELECT split_part(path, '/', 3) AS model_name, list(regexp_extract(path, '[0-9]+$')::INT) AS steps
    FROM result_paths WHERE regexp_full_match(path, '[.]/results/[^/]+/checkpoint-[0-9]{1,9}') GROUP BY ALL),
logged AS (SELECT model_name, count(*) AS n FROM eval_report GROUP BY model_name)
SELECT model_id, model_name, coalesce(len(steps), 0) AS n_checkpoints, list_max(steps) AS last_step,
       path IS NOT NULL AS has_tokenizer, coalesce(n, 0) AS n_reports,
       CASE WHEN steps IS NULL THEN 'untrained' WHEN path IS NULL OR NOT list_contains(steps, 2000) THEN 'not_ready'
            WHEN n IS NULL THEN 'unevaluated' ELSE 'evaluated' END AS status
FROM models LEFT JOIN saved USING (model_name) LEFT JOIN logged USING (model_name)
LEFT JOIN result_paths ON path = './results/' || model_name || '/tokenizer'"""

_CHECKPOINTS_TO_EVALUATE = """
SELECT *,
       CASE WHEN NOT has_tokenizer THEN 'no_tokenizer' WHEN n_weights = 0 THEN 'no_weights' ELSE 'ready' END AS status
FROM (SELECT split_part(path, '/', 3) AS model_name, path,
             './results/' || model_name || '/tokenizer' IN (SELECT path FROM result_paths) AS has_tokenizer,
             (SELECT count(*) FROM checkpoint_weights WHERE checkpoint_weights.path = entry.path) AS n_weights
      FROM result_paths AS entry WHERE regexp_full_match(path, '[.]/results/[^/]+/checkpoint-2000'))"""

CHECKPOINT_PREDICTIONS = (
    f"SELECT path, row_id, label, logit_0, logit_1, prediction FROM {CHECKPOINT_SCORES}"
)

CHECKPOINT_RANKING = f"""
SELECT model_name, row_number() OVER (ORDER BY {ACCURACY} DESC, model_name DESC)::INT AS rank,
       tn + fp + fn + tp AS n, {REPORT_METRICS}, 0 AS use_generation
FROM (SELECT model_name, {CONFUSION_COUNTS}
      FROM {CHECKPOINT_SCORES} JOIN ({_CHECKPOINTS_TO_EVALUATE}) USING (path)
      WHERE status = 'ready' AND language = 'en' AND label IN (0, 1) GROUP BY ALL)"""
