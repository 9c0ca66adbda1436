from unittest.mock import Mock

import pytest
from pyspark.sql.functions import array, col, expr, lit, spark_partition_id

from halfstar.operators import joins
from halfstar.operators.joins import (
    BROADCAST_BYTES_SETTING,
    Keyed,
    skew_join,
    join_lookups,
    measure_bytes,
)
from halfstar.session import create_local_dataframe
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 6000 rows, of which a third are duplicates with key 7 and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    return spark.range(6000, numPartitions=16).select(
        key.alias("key"), lit("row").alias("note")
    )


@pytest.fixture
def table(spark):
    return spark.range(3000).select(
        col("id").alias("key"), (2 * col("id")).alias("value")
    )


def largest_share(frame) -> float:
    partition_sizes = [
        row["count"] for row in frame.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, table, how):
    assert_same_rows(
        join_lookups(skewed, Keyed(table, "key"), how=how),
        skewed.join(table, "key", how),
    )


def test_hot_key_duplicates_and_null_keys_are_spread_across_partitions(
    as_if_large, configure, skewed, table
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    assert largest_share(skewed.join(table, "key", "left")) > 1 / 3
    assert largest_share(join_lookups(skewed, Keyed(table, "key"))) < 1 / 6


def test_hot_item_in_single_input_partition_is_salted_by_user(
    spark, as_if_large, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    ratings_df = spark.range(6000, numPartitions=1).selectExpr(
        "id AS user_id", "if(id % 2 = 0, 7, id) AS item_id"
    )
    assert (
        largest_share(
            join_lookups(
                ratings_df,
                Keyed(spark.range(100).selectExpr("id AS item_id"), "item_id"),
            )
        )
        < 1 / 6
    )


def test_hot_key_detection_runs_once_for_subsets_of_same_table(
    as_if_large, configure, monkeypatch, skewed, table
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    find_hot_keys_spy = Mock(wraps=joins._find_hot_keys)
    monkeypatch.setattr(joins, "_find_hot_keys", find_hot_keys_spy)
    with joins.sharing_hot_keys(skewed):
        joined_dfs = [
            join_lookups(df, Keyed(table, "key"))
            for df in (skewed, skewed.where("key IS NULL OR key < 5000"))
        ]
    assert find_hot_keys_spy.call_count == 1
    assert max(map(largest_share, joined_dfs)) < 1 / 6


def test_lookup_is_broadcast_only_within_size_limit(configure, skewed, table):
    size_bytes = measure_bytes(table)
    configure({BROADCAST_BYTES_SETTING: str(size_bytes)})
    assert "BroadcastHashJoin" in physical_plan(
        join_lookups(skewed, Keyed(table, "key"))
    )
    configure({BROADCAST_BYTES_SETTING: str(size_bytes - 1)})
    assert "Broadcast" not in physical_plan(join_lookups(skewed, Keyed(table, "key")))


def test_measure_bytes_counts_full_byte_length_of_strings(spark):
    assert (
        measure_bytes(
            create_local_dataframe(
                spark, [(1, "é" * 5000), (2, None)], "key bigint, title string"
            )
        )
        > 10_000
    )


def test_nested_columns_require_explicit_max_bytes(spark):
    with pytest.raises(TypeError, match="max_bytes"):
        measure_bytes(spark.range(1).select(array("id")))


def test_skew_join_handles_hot_key_on_both_sides(spark, as_if_large):
    left_df = spark.range(300, numPartitions=4).selectExpr(
        "if(id < 200, id % 2, id) AS key", "id AS l"
    )
    right_df = spark.range(300, numPartitions=4).selectExpr(
        "if(id < 200, 1 + 249 * (id % 2), id % 299) AS key", "id AS r"
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )
