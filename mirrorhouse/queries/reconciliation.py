"""Reconcile the warehouse against the source, from row counts down to individual values."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorhouse.operators import compare, counts, sketches
from mirrorhouse.plans import drilldown, reconcile
from mirrorhouse.queries.campus import (
    ADDRESS,
    ADDRESS_TEXTS,
    ENROLLMENT,
    HOUSEKEEPING,
    PERSON,
    TABLES,
    Campus,
)

KEYS = ENROLLMENT.keys


def reconcile_live_counts(
    spark: SparkSession,
    data_dir: str,
    watch_list: Collection[str] = (ENROLLMENT.name, PERSON.name),
    system: str = HOUSEKEEPING.system,
) -> DataFrame:
    """Compare live source row counts with the warehouse for the watched tables, and list the empty DWH tables."""
    return _build_count_report(
        Campus(spark, data_dir), watch_list, "DWH", counts.AuditColumns(system)
    )


def reconcile_all_counts(
    spark: SparkSession, data_dir: str, watch_list: Collection[str] = tuple(TABLES)
) -> DataFrame:
    """Compare total source row counts with the warehouse for the watched tables, and list the empty APP tables."""
    return _build_count_report(Campus(spark, data_dir), watch_list, "APP", None)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouse tables by row count and flag the empty ones. The three watched tables are recounted."""
    campus = Campus(spark, data_dir)
    row_counts = [
        counts.count_source_rows({name: campus.copy(table)}).withColumn(
            "table_owner", F.lit(table.owner)
        )
        for name, table in TABLES.items()
    ]
    return counts.rank_tables_by_row_count(
        campus.warehouse_catalog(), reduce(DataFrame.union, row_counts)
    )


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ENROLLMENT keys that are out of sync, including stale rows that a row count check would miss."""
    return compare.compare_by_key(
        *_read_enrollment_source_and_target(spark, data_dir), KEYS
    ).filter("verdict <> 'equal'")


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ENROLLMENT columns have drifted and how many of the mismatches involve nulls."""
    return compare.measure_column_drift(
        *_read_enrollment_source_and_target(spark, data_dir), KEYS
    )


def reconcile_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ENROLLMENT row counts and fee totals per class, per term and overall."""
    grains = {"term": "term_code", "class": "class_nbr"}
    return compare.compute_control_totals(
        *_read_enrollment_source_and_target(spark, data_dir), grains, "fee"
    )


def sampled_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare full ENROLLMENT rows for the same one-in-eight sample of people in the source and the warehouse."""
    comparison = compare.compare_sample_by_key(
        *_read_enrollment_source_and_target(spark, data_dir),
        KEYS,
        "person_id",
        sixteenths=2,
    )
    return comparison.drop("target_rows")


def checksum_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow ENROLLMENT mismatches down to small ``person_id`` ranges per term using only checksums."""
    source_and_target = _read_enrollment_source_and_target(spark, data_dir)
    return drilldown.find_mismatched_ranges(
        *source_and_target,
        "term_code",
        "person_id",
        step=2,
        longest=10,
        small_enough=50,
    )


def text_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ADDRESS text mismatches against the source to distinguish transfer corruption from real edits."""
    campus = Campus(spark, data_dir)
    return compare.count_text_mismatches(
        campus.source(ADDRESS), campus.copy(ADDRESS), ADDRESS.keys, ADDRESS_TEXTS
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ENROLLMENT keys and people per term in the source and the warehouse.

    Unlike row counts, these are not inflated by duplicates.
    """
    datasets = dict(
        zip(
            ("source", "warehouse"),
            _read_enrollment_source_and_target(spark, data_dir),
            strict=True,
        )
    )
    return sketches.estimate_distinct_counts(
        datasets, "term_code", {"approx_keys": KEYS, "approx_people": ["person_id"]}
    )


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live ENROLLMENT keys missing from the warehouse using a Bloom filter. False positives may hide a few."""
    campus = Campus(spark, data_dir)
    bloom_filter = reconcile.publish_key_bloom_filter(
        campus.copy(ENROLLMENT), KEYS, campus.warehouse.log("key_summary")
    )
    return reconcile.find_missing_keys(campus.live_source(ENROLLMENT), bloom_filter)


def _read_enrollment_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    campus = Campus(spark, data_dir)
    return campus.live_source(ENROLLMENT), campus.copy(ENROLLMENT)


def _build_count_report(
    campus: Campus,
    watch_list: Collection[str],
    owner: str,
    audit_columns: counts.AuditColumns | None,
) -> DataFrame:
    return reconcile.reconcile_watched(
        watch_list,
        lambda name: campus.source(TABLES[name]),
        lambda name: campus.copy(TABLES[name]),
        campus.warehouse_catalog(owner),
        campus.warehouse.log("count_report"),
        audit_columns,
    ).read()
