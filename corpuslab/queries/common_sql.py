"""DuckDB SQL fragments shared by several queries, kept as simple as possible."""

from corpuslab.functions.emoji import emoji_character_class

PREPARED_LANGUAGE = "language IN ('en', 'ru', 'fr', 'de')"
EACH_LANGUAGE = "(SELECT unnest(['en', 'ru', 'fr', 'de']) AS language)"
IS_EXAMPLE = "text IS NOT NULL AND label IN (0, 1)"

TOKENS = r"regexp_extract_all(text, '[\p{L}\p{N}_]+|[^\p{Z}\x09-\x0D\x1C-\x1F\x85]')"
IS_WORD = r"regexp_full_match(token, '\p{L}+')"
IS_EMOJI = f"regexp_matches(token, '^{emoji_character_class()}')"

HAS_HTML = "regexp_matches(text, '<[^>]+>')"
HAS_MARKDOWN = r"regexp_matches(text, '\*[^\n]*\*|`[^\n]*`')"
HAS_LATEX_LOOSE = r"regexp_matches(text, '\\|\$[^\n]*\$')"
HAS_LATEX = r"regexp_matches(text, '\\(begin|end)\{[^\n]*\}|\$[^\n]*\$')"
KEYCAP_OR_FLAG = r"[0-9#*]\x{FE0F}?\x{20E3}|[\x{1F1E6}-\x{1F1FF}]{2}"
HAS_EMOJI = f"regexp_matches(text, '{emoji_character_class()}|{KEYCAP_OR_FLAG}')"
FORMAT_CLASS = f"""
    CASE WHEN {HAS_HTML} THEN 'HTML' WHEN {HAS_MARKDOWN} THEN 'Markdown' WHEN {HAS_LATEX} THEN 'LaTeX'
         WHEN {HAS_EMOJI} THEN 'Emoji' WHEN text IS NOT NULL THEN 'None' END"""
FORMAT_CLASSES = "['HTML', 'Markdown', 'LaTeX', 'Emoji', 'None']"

TEXT_PROFILE = f"""
    count(*) AS total_texts,
    sum(length(text)) / count(*) AS avg_length,
    max(length(text))::INT AS max_length,
    min(length(text))::INT AS min_length,
    count(*) FILTER ({HAS_HTML}) AS html_texts,
    count(*) FILTER ({HAS_MARKDOWN}) AS markdown_texts,
    count(*) FILTER ({HAS_LATEX_LOOSE}) AS latex_texts,
    count(*) FILTER ({HAS_EMOJI}) AS emoji_texts"""

# One row per token in each training post; "appearance" is a sort key ordering by post, then token position.
TRAIN_TOKENS = f"""(
    SELECT language, label, row_id, unnest(tokens) AS token,
           row_id::HUGEINT * 4294967296 + generate_subscripts(tokens, 1) AS appearance
    FROM (SELECT *, {TOKENS} AS tokens FROM train_posts))"""

VALID_LOGITS = (
    "coalesce(len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2]), false)"
)
LATEST_SCORES = """(
    SELECT * FROM dev_scores
    QUALIFY row_number() OVER (PARTITION BY model_name, row_id ORDER BY scored_at DESC, score_id DESC) = 1)"""
VOTES = f"(SELECT *, (logits[2] > logits[1])::INT AS prediction FROM {LATEST_SCORES} WHERE {VALID_LOGITS})"
LABELLED_PREDICTIONS = (
    f"(SELECT * FROM {VOTES} JOIN dev_posts USING (row_id) WHERE label IN (0, 1))"
)

LOGIT_GAP = "(logits[2 - label] - logits[1 + label])"
LOSS = f"(greatest({LOGIT_GAP}, 0) + ln(1 + exp(-abs({LOGIT_GAP}))))"

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp"""
ACCURACY = "(tn + tp) / (tn + fp + fn + tp)"
NEGATIVE_F1 = "2 * tn / greatest(2 * tn + fp + fn, 1)"
POSITIVE_F1 = "2 * tp / greatest(2 * tp + fp + fn, 1)"
REPORT_METRICS = f"""
    {ACCURACY} AS accuracy, {ACCURACY} AS micro_f1,
    tn / greatest(tn + fn, 1) AS label_0_precision, tn / greatest(tn + fp, 1) AS label_0_recall,
    {NEGATIVE_F1} AS label_0_f1,
    tp / greatest(tp + fp, 1) AS label_1_precision, tp / greatest(tp + fn, 1) AS label_1_recall,
    {POSITIVE_F1} AS label_1_f1"""

# Score every dev post that has non-null text with every saved checkpoint.
CHECKPOINT_SCORES = f"""(
    SELECT *, (logit_1 > logit_0)::INT AS prediction FROM (
        SELECT path, row_id, language, label,
               sum(if(isfinite(weight_0), weight_0, 0)) AS logit_0, sum(if(isfinite(weight_1), weight_1, 0)) AS logit_1
        FROM (
            SELECT path, row_id, language, label, unnest(['[CLS]'] || tokens[:256]) AS token
            FROM (SELECT *, {TOKENS} AS tokens, unnest((SELECT list(DISTINCT path) FROM checkpoint_weights)) AS path
                  FROM dev_posts WHERE text IS NOT NULL))
        LEFT JOIN checkpoint_weights USING (path, token)
        GROUP BY ALL))"""


def histogram(values_sql: str, n_bins: int) -> str:
    """Build a ``(chart, bin, bin_start, bin_end, n)`` subquery from the ``(chart, value)`` rows of ``values_sql``."""
    return f"""(
        WITH observed AS (SELECT chart, value::BIGINT AS value, count(*) AS n FROM ({values_sql})
                          WHERE value IS NOT NULL GROUP BY ALL),
        doubled AS (SELECT chart, 2 * min(value) - (min(value) = max(value))::INT AS lo,
                           2 * max(value) + (min(value) = max(value))::INT AS hi FROM observed GROUP BY chart),
        bins AS (SELECT *, unnest(range({n_bins})) AS bin FROM doubled)
        SELECT chart, bin::INT AS bin,
               (lo + bin * (hi - lo) / {n_bins}) / 2 AS bin_start, (lo + (bin + 1) * (hi - lo) / {n_bins}) / 2 AS bin_end,
               sum(if((2 * value - lo) * {n_bins} >= bin * (hi - lo)
                      AND ((2 * value - lo) * {n_bins} < (bin + 1) * (hi - lo) OR bin = {n_bins - 1}), n, 0))::BIGINT AS n
        FROM bins JOIN observed USING (chart) GROUP BY chart, bins.bin, lo, hi)"""
