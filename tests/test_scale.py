"""Test that operators stay correct and balanced under data skew, and that plans avoid needless reads and shuffles."""

import itertools
import re
from math import inf

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corpuslab.operators.frames import literal_frame, repartition_small_scan
from corpuslab.operators.lookup import BROADCAST_SETTING, fits_broadcast, lookup_join
from corpuslab.operators.ordering import (
    magnitude_ranges,
    top_k_per_group,
    with_ordinal,
    with_exclusive_prefix_sums,
)
from corpuslab.operators.splitting import split_examples
from corpuslab.queries import (
    exploration,
    preparation,
    profiles,
    reports,
    scores,
    vocabulary,
)
from corpuslab.sources.deliveries import Deliveries
from corpuslab.sources.tables import load_table
from tests.helpers import assert_same_rows, physical_plan, session_settings

AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    Aggregating the last column prevents Spark from pruning the step that computes it.
    """
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(df.columns[-1])
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    return max(sizes) / sum(sizes)


@settings(max_examples=4)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.sampled_from(["a", "b", None]), min_size=50
    )
)
def test_ordinals_are_dense_for_any_ids(spark, key_by_id):
    df = literal_frame(spark, key_by_id.items(), "row_id bigint, key string")
    counters = {key: itertools.count() for key in key_by_id.values()}
    expected = [
        (row_id, key, next(counters[key])) for row_id, key in sorted(key_by_id.items())
    ]
    assert_same_rows(with_ordinal(df, ["key"]), expected)


@settings(max_examples=4)
@given(st.sets(st.floats(allow_nan=False), min_size=50))
def test_prefix_sums_follow_sort_order_for_arbitrary_floats(spark, values):
    values = sorted(values | {-inf, inf, 0.0, 5e-324, -5e-324, 1.0, 1.0 + 2**-52})
    df = literal_frame(spark, enumerate(values), "place bigint, value double")
    sums_df = with_exclusive_prefix_sums(
        df, [], F.col("value"), magnitude_ranges(df, "value"), {"before": F.lit(1)}
    )
    assert_same_rows(
        sums_df.select("place", "before"), [(i, i) for i in range(len(values))]
    )


def test_prefix_sums_balance_partitions_for_nearly_equal_values(spark):
    df = spark.range(100_000).selectExpr("id", "1.5 + id * 1e-13 AS value")
    with session_settings(spark, AQE_DISABLED_SETTINGS):
        sums_df = with_exclusive_prefix_sums(
            df, [], F.col("value"), magnitude_ranges(df, "value"), {"before": F.lit(1)}
        )
        assert sums_df.where("before != id").isEmpty()
        assert largest_task_share(sums_df) < 0.3


def test_ordinals_balance_partitions_for_large_group_with_outlier_id(spark):
    ids_df = spark.range(500_000).union(spark.range(2**60, 2**60 + 1))
    with session_settings(spark, AQE_DISABLED_SETTINGS):
        numbered_df = with_ordinal(
            ids_df.selectExpr("5 * id AS row_id", "'en' AS language"), ["language"]
        )
        assert numbered_df.where("ordinal != least(row_id div 5, 500000)").isEmpty()
        assert largest_task_share(numbered_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    spark, no_broadcasts, how
):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "CASE WHEN id < 40000 THEN 7 WHEN id > 40009 THEN id END AS key"
    )
    lookup_df = spark.range(0, 60_000, 7).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    with session_settings(spark, AQE_DISABLED_SETTINGS):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how).select(
            "key", "value", "id"
        )
        assert "SortMergeJoin" in physical_plan(joined_df)
        assert largest_task_share(joined_df) < 0.3
        assert_same_rows(
            joined_df,
            skewed_df.join(lookup_df, "key", how).select("key", "value", "id"),
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_skips_salting_when_hot_key_lookup_rows_fit_broadcast(
    spark, no_broadcasts, how
):
    skewed_df = spark.range(60_000).selectExpr(
        "id", "CASE WHEN id < 40000 THEN 7 WHEN id > 40009 THEN id END AS key"
    )
    lookup_df = spark.range(0, 60_000, 7).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    with session_settings(spark, {BROADCAST_SETTING: "20000"}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in physical_plan(joined_df) and "_salt" not in physical_plan(
        joined_df
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))


def test_broadcast_check_measures_bytes_not_rows(spark):
    with session_settings(spark, {BROADCAST_SETTING: "1000"}):
        assert fits_broadcast(spark.range(10).selectExpr("'short' AS text"))
        assert not fits_broadcast(
            spark.range(1).selectExpr("repeat('long', 1000) AS text")
        )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(spark, k):
    df = spark.range(20_000).selectExpr("id", "id < 19000 AS hot")
    candidates = [
        (max_id - i, is_hot, i + 1)
        for is_hot, max_id in ((True, 18_999), (False, 19_999))
        for i in range(k)
    ]
    expected = [row for row in candidates if row[1] == (row[0] < 19_000)]
    assert_same_rows(top_k_per_group(df, ["hot"], [F.desc("id")], k), expected)


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    posts_df = spark.range(100).selectExpr(
        "id AS row_id", "'text' AS text", "1 AS label"
    )
    assert "Exchange" not in physical_plan(
        split_examples(repartition_small_scan(posts_df)).parts
    )


def verdicts_before_they_are_stored(spark, data_dir):
    return Deliveries.of_whole_files(
        load_table(spark, data_dir, "corpus_files")
    ).verdicts()


@pytest.mark.parametrize(
    "query",
    [
        profiles.corpus_profile,
        profiles.text_length_density,
        profiles.length_histograms_by_language,
        profiles.format_distribution_by_origin,
        profiles.compare_train_and_dev,
        exploration.explore_corpus,
        preparation.class_weights_by_language,
        verdicts_before_they_are_stored,
        scores.audit_scores,
        scores.confusion_matrices,
        scores.cross_entropy_loss,
        reports.predict_batch,
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, tiny_dir, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|MapIn",
        physical_plan(query(spark, tiny_dir)),
    )


def test_top_tokens_tokenizes_once_and_limits_before_shuffle(spark, tiny_dir):
    plan = physical_plan(vocabulary.top_tokens_by_language_label(spark, tiny_dir))
    assert plan.count("regexp_extract_all") == 1 and "SortAggregate" not in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("query", [scores.align_predictions, scores.audit_scores])
def test_score_deduplication_avoids_sort_aggregate(spark, tiny_dir, query):
    assert "SortAggregate" not in physical_plan(query(spark, tiny_dir))


def test_each_input_file_is_parsed_once_without_shuffle(spark, tiny_dir):
    plan = physical_plan(
        Deliveries.of_whole_files(load_table(spark, tiny_dir, "corpus_files")).rows()
    )
    assert plan.count("regexp_extract_all(content") == 1 and "Exchange" not in plan


def test_metrics_prune_text_column_and_push_down_filters(spark, tiny_dir):
    plan = physical_plan(scores.metrics_by_language(spark, tiny_dir))
    assert "text" not in plan and re.search(
        r"PushedFilters: \[[^\]]*In\(language", plan
    )
