"""Profile the source tables, and detect and repair data quality issues in their warehouse copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.operators import profile, repair, sketches
from mirrorhouse.operators.key_discovery import find_minimal_keys
from mirrorhouse.operators.linkage import (
    link_unmatched_rows,
    restore_keys,
    find_unmatched_rows,
)
from mirrorhouse.plans.batches import dedupe_table
from mirrorhouse.queries.campus import (
    ADDRESS,
    ADDRESS_TEXTS,
    ENROLLMENT,
    HOUSEKEEPING,
    PERSON,
    TABLES,
    Campus,
)
from mirrorhouse.sources.storage import materialize

# Deduplication keeps the most recently updated row per key. The other columns are only tie-breakers.
ENROLLMENT_PREFERENCE = (
    "updated_at",
    "enrl_status",
    "units",
    "grade",
    "fee",
    "added_on",
    "remark",
    "data_origin",
)

# Per-column match weights for address record linkage. A match on the full key exactly meets the threshold.
ADDRESS_WEIGHTS = {
    "person_id": 3,
    "address_type": 1,
    "street": 3,
    "city": 1,
    "postal": 2,
    "distance_km": 2,
    "eff_date": 2,
}
ADDRESS_LINK_THRESHOLD = 6


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column to help choose types and keys and predict what a CSV transfer will change."""
    campus = Campus(spark, data_dir)
    return profile.profile_columns(
        {name: campus.source(table) for name, table in TABLES.items()}
    )


def unencodable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ADDRESS values with characters that the change file encoding would replace with question marks."""
    return profile.find_unencodable_values(
        Campus(spark, data_dir).source(ADDRESS), ADDRESS.keys, ADDRESS_TEXTS
    )


def suggest_table_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal sets of up to four ADDRESS columns that could serve as a merge key."""
    return find_minimal_keys(Campus(spark, data_dir).source(ADDRESS), max_width=4)


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the class numbers that split ENROLLMENT into 32 evenly sized ranges for a parallel scan."""
    return sketches.estimate_split_points(
        Campus(spark, data_dir).source(ENROLLMENT), "class_nbr", ranges=32
    )


def duplicate_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ENROLLMENT keys in the warehouse."""
    return repair.find_duplicate_keys(
        Campus(spark, data_dir).copy(ENROLLMENT), ENROLLMENT.keys
    )


def dedupe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ENROLLMENT by key, quarantining the duplicates and rows with a null key."""
    campus = Campus(spark, data_dir)
    quarantine = campus.warehouse.log("removed_rows")
    return dedupe_table(
        campus.stored(ENROLLMENT), quarantine, ENROLLMENT.keys, ENROLLMENT_PREFERENCE
    ).read()


def wide_key_leftovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale PERSON rows with an outdated email, which is part of the merge key and so is never updated."""
    campus = Campus(spark, data_dir)
    return repair.stranded_rows(
        campus.source(PERSON), campus.copy(PERSON), "person_sid", "email"
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse enrollments and addresses that have no parent PERSON row in the warehouse."""
    campus = Campus(spark, data_dir)
    child_tables = {table.name: campus.copy(table) for table in (ENROLLMENT, ADDRESS)}
    return repair.find_orphans(
        child_tables,
        campus.copy(PERSON),
        campus.source(PERSON),
        "person_id",
        HOUSEKEEPING.is_live(),
    )


def match_rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link warehouse addresses with a null, corrupted or changed key to their source rows."""
    campus = Campus(spark, data_dir)
    source = campus.source(ADDRESS)
    unmatched_rows = materialize(
        find_unmatched_rows(source, campus.copy(ADDRESS), ADDRESS.keys), "strays"
    )
    return link_unmatched_rows(
        source, unmatched_rows, ADDRESS.keys, ADDRESS_WEIGHTS, ADDRESS_LINK_THRESHOLD
    )


def repair_rekeyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the source keys of linked addresses and store the links as an audit trail."""
    campus = Campus(spark, data_dir)
    links = campus.warehouse.log("address_links").publish(
        match_rekeyed_rows(spark, data_dir)
    )
    table = campus.stored(ADDRESS)
    return table.publish(restore_keys(table.read(), links.read(), ADDRESS.keys)).read()
