from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crivo.errors import AuditInputError
from crivo.runtime.scratch import (
    IterationCheckpointer,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from crivo.runtime.skew import (
    lookup_join,
    with_group_row_numbers,
    salted_join,
    apply_bloom_filter,
    top_n_per_group,
)
from crivo.runtime.tuning import session_settings
from tests.helpers import assert_same_rows, get_executed_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows are duplicates with key 0 and some keys are null."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 301, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, either_route, how):
    lookup_df = spark.range(400).selectExpr("id div 2 AS key", "id AS payload")
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, cramped):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(skewed, spark.range(301).toDF("key"), ["key"])
        row_counts = Counter(
            pid
            for key, pid in joined_df.select("key", F.spark_partition_id()).collect()
            if key == 0
        )
    assert sum(row_counts.values()) > 2000 and max(row_counts.values()) < 700


def test_salted_join_does_not_broadcast_highly_compressible_lookup(spark, skewed):
    lookup_df = materialize(
        spark.range(301).selectExpr("id AS key", "repeat('x', 1000) AS payload")
    )
    assert "SortMergeJoin" in get_executed_plan(salted_join(skewed, lookup_df, ["key"]))


def test_group_row_numbers_are_consecutive_across_blocks(spark, cramped):
    serials = [-7, -2, 0, 1, 2, 3, 40, 2**62]
    df = spark.range(2).select(
        F.col("id").alias("key"), F.explode(F.lit(serials[::-1])).alias("serial")
    )
    expected = [
        (key, serial, row_number, 8)
        for key in (0, 1)
        for row_number, serial in enumerate(serials, start=1)
    ]
    assert (
        sorted(
            collect_tuples(
                with_group_row_numbers(df, ["key"], "serial", "place", "total")
            )
        )
        == expected
    )


def test_top_n_per_group_above_window_group_limit_threshold(spark):
    top_df = top_n_per_group(
        spark.range(0, 9000, 1, 3).selectExpr("id", "id % 2 AS key"),
        ["key"],
        ["id"],
        1200,
    )
    assert sorted(collect_tuples(top_df)) == [
        (n, n % 2, n // 2 + 1) for n in range(2400)
    ]


def test_scratch_scope_removes_only_its_own_tables(spark):
    scratch_root = Path(get_scratch_root(spark))
    outer_df = materialize(spark.range(3))
    paths_before = set(scratch_root.iterdir())
    with scratch_scope():
        materialize(outer_df)
        assert len(set(scratch_root.iterdir()) - paths_before) == 1
    assert set(scratch_root.iterdir()) == paths_before and outer_df.count() == 3


def test_checkpointer_retains_last_successful_step_until_scope_exits(spark):
    scratch_root = Path(get_scratch_root(spark))
    checkpointer = IterationCheckpointer()
    df = input_df = materialize(spark.range(3))
    paths_before = set(scratch_root.iterdir())
    with scratch_scope():
        for _ in range(3):
            with checkpointer.step():
                df = materialize(materialize(df).selectExpr("id + 1 AS id"))
            assert len(set(scratch_root.iterdir()) - paths_before) == 2
        with pytest.raises(InterruptedError), checkpointer.step():
            materialize(df)
            raise InterruptedError
        assert collect_tuples(df) == [(3,), (4,), (5,)]
    assert set(scratch_root.iterdir()) == paths_before and input_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(AuditInputError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_salted_join_distributes_hot_key_from_single_input_partition(spark, cramped):
    df = spark.range(0, 300, numPartitions=1).withColumn("key", F.lit(7))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(df, spark.range(9).selectExpr("int(id) key"), ["key"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300 and max(partition_sizes) < 100


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    passed_ids = {
        row_id
        for (row_id,) in apply_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 10), ["id"]
        ).collect()
    }
    assert passed_ids >= set(range(0, 20_000, 10)) and len(passed_ids) < 2020
