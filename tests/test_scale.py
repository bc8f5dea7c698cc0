"""Tests for scalability, data skew handling and fault tolerance."""

import os
import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from mirrorhouse.operators import bloom, grouping, merge, repair, replay
from mirrorhouse.operators.grouping import skew_join
from mirrorhouse.plans.batches import merge_batch
from mirrorhouse.plans.rewrite import Rewrite
from mirrorhouse.queries import (
    backlogs,
    catalogs,
    merges,
    quality,
    reconciliation,
    transfers,
)
from mirrorhouse.session import WriteMetrics, create_local_dataframe
from tests import models
from tests.support import (
    CHANGES_SCHEMA,
    KEYS,
    TABLE_SCHEMA,
    to_multiset,
    get_executed_plan,
    random_changes,
    random_rows,
    settings,
)

ROW_COUNT = 60_000


def build_skewed_table(spark, hot_id="'hot'"):
    """Build a DataFrame in which a third of the rows are exact duplicates sharing one hot key."""
    return spark.range(0, ROW_COUNT, 1, 64).selectExpr(
        f"if(id % 3 = 0, {hot_id}, string(id)) AS id",
        "'H' AS kind",
        "'Oslo' AS city",
        "1 AS score",
    )


def build_skewed_changes(spark):
    return spark.range(0, ROW_COUNT, 1, 64).selectExpr(
        "id AS change_id",
        "date_add('2024-09-01', int(id % 2)) AS batch_date",
        "if(id % 30 = 1, 'Delete', 'Update') AS file_kind",
        "if(id % 3 = 0, 'hot and new', string(id * 2)) AS id",
        "'H' AS kind",
        "'Bern' AS city",
        "2 AS score",
    )


def mark_duplicates(df):
    row_id = F.monotonically_increasing_id()
    survivors_df = repair.select_survivors(
        df, repair.repeated_keys(df, KEYS), ["score"], row_id
    )
    return repair.flag_duplicates(df, survivors_df, KEYS, row_id)


@pytest.mark.parametrize("hot_id", ["'hot'", "NULL"])
@pytest.mark.parametrize(
    "operator",
    [
        lambda df, changes_df: merge_batch(df, changes_df, KEYS),
        lambda df, changes_df: merge.delete_keys(df, changes_df, KEYS),
        lambda df, changes_df: replay.replay(df, changes_df, KEYS),
        lambda df, changes_df: mark_duplicates(df),
    ],
    ids=["merge", "delete", "replay", "dedupe"],
)
def test_hot_key_is_spread_across_partitions(spark, no_broadcasts, operator, hot_id):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        result_df = operator(
            build_skewed_table(spark, hot_id), build_skewed_changes(spark)
        )
        partition_stats = (
            result_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max(F.hash(*result_df.columns)))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < ROW_COUNT / 6


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how):
    df = build_skewed_table(spark)
    lookup_df = (
        df.where("id = 'hot' OR id LIKE '1%'")
        .selectExpr(*KEYS, "length(id) AS partner")
        .distinct()
    )
    salted_df = skew_join(df, lookup_df, KEYS, how)
    assert "explode" in get_executed_plan(salted_df)
    assert to_multiset(salted_df) == to_multiset(df.join(lookup_df, KEYS, how))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(("most_keys", "is_filtered"), [(1000, True), (10, False)])
def test_bloom_filter_preserves_join_results_and_respects_key_limit(
    spark, monkeypatch, how, most_keys, is_filtered
):
    # Two saturated Bloom filter blocks produce many false positives.
    monkeypatch.setattr(bloom, "blocks_for", lambda key_count: 2)
    monkeypatch.setattr(grouping, "MOST_FILTERED_KEYS", most_keys)
    df = build_skewed_table(spark).union(build_skewed_table(spark, "NULL"))
    lookup_df = spark.range(300).selectExpr(
        "if(id = 0, 'hot', string(id)) AS id", "'H' AS kind", "id AS partner"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        joined_df = skew_join(df, lookup_df, KEYS, how)
        assert ("Broadcast" in get_executed_plan(joined_df)) == (
            is_filtered and how in ("inner", "left_semi")
        )
        assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, KEYS, how))


def test_merge_and_replay_with_bloom_filters_match_reference_models(spark, monkeypatch):
    monkeypatch.setattr(grouping, "LEAST_SIZE_RATIO", 0)
    rows = random_rows(random.Random(9), 80)
    changes = random_changes(random.Random(10), 40)
    input_dfs = create_local_dataframe(
        spark, rows, TABLE_SCHEMA
    ), create_local_dataframe(spark, changes, CHANGES_SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        synced_df = merge.get_surviving_rows(merge_batch(*input_dfs, KEYS))
        assert "bit_or" in get_executed_plan(synced_df)
        assert to_multiset(synced_df) == to_multiset(
            models.sync_changes(rows, changes)[0]
        )
        assert to_multiset(replay.replay(*input_dfs, KEYS)) == to_multiset(
            models.replay(rows, changes)[0]
        )


def test_join_keys_of_different_types_match_by_value(spark, no_broadcasts):
    df = spark.range(90).selectExpr("int(id % 3) AS k")
    lookup_df = spark.range(2).selectExpr("decimal(id) AS k")
    assert skew_join(df, lookup_df, ["k"], "left_semi").count() == 60


def test_hot_key_is_salted_when_joining_decimal_and_integer_keys(spark, no_broadcasts):
    df = spark.range(0, ROW_COUNT, 1, 64).selectExpr(
        "CAST(if(id % 3 = 0, 0, id) AS decimal(19,0)) AS k"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = skew_join(
            df, spark.range(ROW_COUNT).selectExpr("id AS k", "id AS partner"), ["k"]
        )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("partner"))
            .collect()
        ]
    assert sum(partition_sizes) == ROW_COUNT and max(partition_sizes) < ROW_COUNT / 6


def test_merge_scans_full_target_rows_once(spark, warehouse, large_batches):
    target_df = warehouse.table("T").publish(build_skewed_table(spark)).read()
    plan = get_executed_plan(
        merge.get_surviving_rows(
            merge_batch(
                target_df, build_skewed_changes(spark).where("change_id < 99"), KEYS
            )
        )
    )
    assert sum("FileScan" in line and "city" in line for line in plan.splitlines()) == 1


def test_large_batch_merges_against_candidate_target_rows_only(
    spark, warehouse, large_batches
):
    table = warehouse.table("T").publish(
        build_skewed_table(spark, "'0'").withColumn(
            "id", F.col("id").cast("decimal(19,0)")
        )
    )
    changes_df = build_skewed_changes(spark).where(
        "change_id < 999 AND change_id % 3 > 0"
    )
    changes_df = changes_df.withColumn("id", F.col("id").try_cast("bigint"))
    expected, (old_folder,) = (
        to_multiset(
            merge.get_surviving_rows(merge_batch(table.read(), changes_df, KEYS))
        ),
        table.folders,
    )
    rewrite = Rewrite(table, changes_df, KEYS)
    synced_df = merge.get_surviving_rows(merge_batch(rewrite.rows, changes_df, KEYS))
    assert rewrite.rows.count() == ROW_COUNT - rewrite.other_rows() < 700
    assert not [name for name in synced_df.inputFiles() if old_folder in name]
    assert to_multiset(rewrite.publish(synced_df).read()) == expected


def test_reconcile_keys_avoids_sorts_and_does_not_shuffle_value_columns(
    spark, small_dir
):
    plan = get_executed_plan(reconciliation.reconcile_keys(spark, small_dir))
    plan_nodes = [
        line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line
    ]
    assert len(plan_nodes) == 3 and not [
        line for line in plan_nodes if "remark" in line or "Sort" in line
    ]


def test_small_batch_is_broadcast_to_avoid_shuffling_target(spark, warehouse):
    table = warehouse.table("T").publish(build_skewed_table(spark))
    batch = warehouse.log("B").publish(build_skewed_changes(spark).limit(9))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        plan = get_executed_plan(
            merge.get_surviving_rows(merge_batch(table.read(), batch.read(), KEYS))
        )
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0]
    assert any("BroadcastHashJoin" in line and "LeftSemi" in line for line in joins)


def test_task_retries_do_not_affect_rows_or_metrics(
    spark, warehouse, no_broadcasts, tmp_path
):
    failure_marker_dir = str(tmp_path / "failures")

    @F.udf("boolean")
    def fail_on_first_attempt(row_id):
        if TaskContext.get().attemptNumber() == 0 and row_id.endswith("777"):
            os.makedirs(failure_marker_dir, exist_ok=True)
            raise OSError("machine lost")
        return True

    merged_df = merge_batch(
        build_skewed_table(spark), build_skewed_changes(spark), KEYS
    )
    metrics = WriteMetrics(**merge.audit_counts())
    table = warehouse.table("T").publish(
        merge.get_surviving_rows(metrics.watch(merged_df)).where(
            fail_on_first_attempt("id")
        )
    )
    assert os.path.exists(failure_marker_dir)
    assert to_multiset(table.read()) == to_multiset(merge.get_surviving_rows(merged_df))
    assert tuple(metrics.counts().values()) == tuple(
        merged_df.agg(*merge.audit_counts().values()).first()
    )


@pytest.mark.parametrize(
    "query",
    [
        merges.changed_rows,
        merges.preview_sync_counts,
        backlogs.forecast_change_volume,
        backlogs.batch_volume_anomalies,
        catalogs.table_load_order,
        catalogs.stale_tables,
        quality.match_rekeyed_rows,
        reconciliation.checksum_drilldown,
        transfers.validate_change_files,
        transfers.load_file_verdicts,
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, small_dir, no_broadcasts, query
):
    plan = get_executed_plan(query(spark, small_dir))
    assert not [
        keyword
        for keyword in ("Cartesian", "NestedLoop", "Python", "Pandas", "Broadcast")
        if keyword in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            reconciliation.reconcile_control_totals(spark, small_dir)
        )
    assert "EqualTo(src_sys_id,CS)" in plan
    assert "remark" not in plan


def test_hot_key_salting_supports_unhashable_columns(spark, no_broadcasts):
    df = spark.range(300).selectExpr(
        "greatest(id, 99) AS key", "struct(array(map('id', id))) AS details"
    )
    unmatched_df = skew_join(
        df, spark.range(100, 300).toDF("key"), ["key"], "left_anti"
    )
    assert sorted(row.details[0][0]["id"] for row in unmatched_df.collect()) == list(
        range(100)
    )
