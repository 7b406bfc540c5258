"""Tests for skewed joins, such as when one join key covers a third of the rows."""

import pytest
from pyspark.sql import functions as F

from corpuslab.llm.joins import join_to_counts, skew_join
from tests.helpers import assert_same_rows, physical_plan, session_settings


def skewed_rows(spark, n_rows: int):
    return spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 1000, 7)) AS bucket", "id"
    )


def even_buckets(spark):
    return spark.range(0, 1000, 2).selectExpr("id AS bucket", "-id AS value")


def test_small_table_is_broadcast(spark):
    joined = skew_join(skewed_rows(spark, 3000), even_buckets(spark), "bucket")
    assert "Exchange hashpartitioning" not in physical_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how):
    skewed_df = skewed_rows(spark, 3000)
    lookup_df = even_buckets(spark)
    assert_same_rows(
        skew_join(skewed_df, lookup_df, "bucket", how),
        skewed_df.join(lookup_df, "bucket", how),
    )


def test_hot_key_is_spread_across_partitions_without_aqe(spark, no_broadcasts):
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined = skew_join(
            skewed_rows(spark, 90_000), even_buckets(spark), "bucket", "left"
        )
        partition_sizes = [
            count
            for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 9000


def test_join_to_counts_spreads_hot_keys_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 2 = 0, -7, if(id % 3 = 0, 9, id)) AS key"
    )
    counts = skewed_df.groupBy("key").count()
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        joined = join_to_counts(skewed_df, counts, "key")
        assert (
            max(
                count
                for _, count in joined.groupBy(F.spark_partition_id()).count().collect()
            )
            < 5000
        )
        assert_same_rows(joined, skewed_df.join(counts, "key"))
