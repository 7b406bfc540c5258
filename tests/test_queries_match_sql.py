"""Compare every SQL-expressible query with its DuckDB reference on sample, edge-case and empty tables."""

import pytest

from corpuslab.queries import (
    exploration,
    exploration_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    vocabulary,
    vocabulary_sql,
)
from tests.helpers import assert_matches_sql, started_together

SQL_BY_QUERY = {
    preparation.clean_train_corpus: preparation_sql.CLEAN_TRAIN_SETS,
    preparation.clean_dev_corpus: preparation_sql.CLEAN_DEV_SETS,
    preparation.split_corpus_by_label: preparation_sql.LABEL_SETS,
    preparation.class_weights_by_language: preparation_sql.CLASS_WEIGHTS_BY_LANGUAGE,
    preparation.encode_texts: preparation_sql.ENCODED_TEXTS,
    preparation.encoding_coverage: preparation_sql.ENCODING_COVERAGE,
    exploration.head_rows: exploration_sql.FIRST_ROWS,
    exploration.table_info: exploration_sql.COLUMN_SUMMARY,
    exploration.explore_corpus: exploration_sql.CORPUS_OUTLINE,
    exploration.label_histogram: exploration_sql.LABEL_HISTOGRAM,
    exploration.class_quota_sample: exploration_sql.CLASS_QUOTA_SAMPLE,
    exploration.class_balance_by_file: exploration_sql.CLASS_BALANCE_BY_FILE,
    profiles.corpus_profile: profiles_sql.ENGLISH_PROFILE,
    profiles.corpus_overview: profiles_sql.ENGLISH_CHARTS,
    profiles.text_format_flags: profiles_sql.FORMAT_FLAGS,
    profiles.text_length_density: profiles_sql.LENGTH_DENSITY,
    profiles.profile_by_language_label: profiles_sql.PROFILE_BY_LANGUAGE_LABEL,
    profiles.length_histograms_by_language: profiles_sql.LENGTH_HISTOGRAMS,
    profiles.format_distribution_by_origin: profiles_sql.FORMATS_BY_ORIGIN,
    profiles.compare_train_and_dev: profiles_sql.TRAIN_AND_DEV_COMPARISON,
    profiles.compare_generated_texts: profiles_sql.REAL_AND_GENERATED_PROFILES,
    vocabulary.tokenize_texts: vocabulary_sql.TOKENIZED_TEXTS,
    vocabulary.token_frequencies: vocabulary_sql.TOKEN_FREQUENCIES,
    vocabulary.emoji_frequencies: vocabulary_sql.EMOJI_FREQUENCIES,
    vocabulary.top_tokens_by_language_label: vocabulary_sql.TOP_AND_RARE_TOKENS,
    vocabulary.label_distinctive_tokens: vocabulary_sql.DISTINCTIVE_TOKENS,
    training.naive_bayes_scores: training_sql.NAIVE_BAYES_SCORES,
    training.post_type_report: training_sql.POST_TYPE_REPORT,
    scores.align_predictions: scores_sql.ALIGNED_PREDICTIONS,
    scores.audit_scores: scores_sql.SCORE_AUDIT,
    scores.confusion_matrices: scores_sql.CONFUSION_MATRICES,
    scores.classification_reports: scores_sql.CLASSIFICATION_REPORTS,
    scores.cross_entropy_loss: scores_sql.CROSS_ENTROPY,
    scores.metrics_by_language: scores_sql.METRICS_BY_LANGUAGE,
    scores.metrics_by_format_class: scores_sql.METRICS_BY_FORMAT_CLASS,
    scores.hardest_examples: scores_sql.HIGHEST_LOSSES,
    scores.best_decision_threshold: scores_sql.BEST_THRESHOLDS,
    scores.model_agreement: scores_sql.MODEL_AGREEMENT,
    scores.ensemble_predictions: scores_sql.MAJORITY_VOTES,
    scores.validation_metrics_by_step: scores_sql.VALIDATION_METRICS_BY_STEP,
    scores.best_saved_checkpoint: scores_sql.BEST_CHECKPOINTS,
    reports.append_report_rows: reports_sql.EXTENDED_REPORT,
    reports.export_csv_report: reports_sql.REPORT_THROUGH_CSV,
    reports.best_and_worst_models: reports_sql.BEST_AND_WORST_RUNS,
    reports.report_metric_summary: reports_sql.METRIC_SUMMARY,
    reports.generation_effect: reports_sql.GENERATION_GAIN,
    reports.sweep_status: reports_sql.SWEEP_PROGRESS,
    reports.predict_batch: reports_sql.CHECKPOINT_PREDICTIONS,
    reports.evaluate_model_sweep: reports_sql.CHECKPOINT_RANKING,
    streams.stream_clean_corpus: streams_sql.CLEANED_POSTS,
    streams.stream_class_balance: streams_sql.CLASS_BALANCE,
    streams.stream_corpus_profile: streams_sql.LANGUAGE_PROFILES,
    streams.stream_token_counts: streams_sql.TOKEN_COUNTS,
    streams.stream_score_posts: streams_sql.STORED_PREDICTIONS,
    streams.stream_model_metrics: streams_sql.MODEL_METRICS,
    streams.stream_hourly_predictions: streams_sql.HOURLY_PREDICTIONS,
}
LOOKUP_QUERIES = [
    preparation.encode_texts,
    preparation.encoding_coverage,
    exploration.class_balance_by_file,
    scores.hardest_examples,
    scores.best_decision_threshold,
    reports.predict_batch,
]


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(folder, query) -> None:
        assert_matches_sql(
            query(spark, data_dirs[folder]), SQL_BY_QUERY[query], data_dirs[folder]
        )

    with started_together(request, test_query_matches_its_sql, compare) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_its_sql(comparisons, folder, query):
    comparisons[folder, query].result()


@pytest.mark.parametrize("query", LOOKUP_QUERIES, ids=name_of)
def test_query_matches_sql_without_broadcast_joins(
    spark, awkward_dir, no_broadcasts, query
):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
