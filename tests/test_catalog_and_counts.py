import pytest
from pyspark.sql import functions as F

from mirrorhouse.operators import catalog, catalog_checks, counts
from mirrorhouse.plans import reconcile
from mirrorhouse.session import create_local_dataframe
from tests.support import to_multiset, build_catalog


@pytest.fixture
def source_catalog(spark):
    return build_catalog(
        spark,
        {
            "APP.ACCOUNT": "OPENED DATE, EMAIL VARCHAR2, ID NUMBER 19 0, SHARE NUMBER, ROUGH NUMBER 5 -2, RATE FLOAT",
            "APP.PHOTO": "IMAGE BLOB",
            "OLD.ACCOUNT": "OPENED DATE",
        },
        [
            ("APP.ACCOUNT", "U2", "UNIQUE", "EMAIL ID"),
            ("APP.ACCOUNT", "U10", "UNIQUE", "ID HIDDEN$"),
            ("APP.ACCOUNT", "IX", "NONUNIQUE", "OPENED"),
            ("OLD.ACCOUNT", "IX", "UNIQUE", "OPENED"),
        ],
    )


def test_layout_merges_unique_indexes_from_same_owner(source_catalog):
    (layout,) = catalog.table_layouts(
        source_catalog, "APP", ["ACCOUNT", "PHOTO", "UNKNOWN"]
    ).values()
    assert layout.keys == ["id", "hidden$", "email"]
    assert layout.fields.simpleString() == (
        "struct<id:bigint,hidden$:string,email:string,opened:timestamp_ntz,share:decimal(38,10),"
        "rough:decimal(7,0),rate:string>"
    )
    assert layout.schema.names == [
        "opened",
        "email",
        "id",
        "share",
        "rough",
        "rate",
        "hidden$",
    ]
    visible_schema = layout.schema[:-1]
    assert (
        layout.missing_from(visible_schema),
        layout.with_hidden(visible_schema),
    ) == (["hidden$"], layout.schema)


def test_schema_requires_known_table_and_mapped_column_types(source_catalog):
    with pytest.raises(LookupError):
        catalog.table_schema(source_catalog.columns, "OLD", "PHOTO")
    with pytest.raises(TypeError, match="IMAGE"):
        catalog.table_schema(source_catalog.columns, "APP", "PHOTO")
    overridden = catalog.table_schema(
        source_catalog.columns, "APP", "PHOTO", {"BLOB": "BINARY"}
    )
    assert overridden.simpleString() == "struct<image:binary>"


def test_table_created_from_catalog_has_no_schema_drift(source_catalog, warehouse):
    schema = catalog.table_schema(
        source_catalog.columns, "APP", "ACCOUNT", {"NUMBER": "DECIMAL(38,10)"}
    )
    table = warehouse.table("ACCOUNT").create(schema)

    def detect_drift():
        warehouse_catalog = reconcile.describe_warehouse(warehouse, "APP")
        return to_multiset(
            catalog_checks.detect_schema_drift(
                source_catalog.columns, warehouse_catalog
            ).select("column_name", "drift")
        )

    assert not detect_drift()
    table.publish(table.read().withColumn("id", F.col("id").cast("string")))
    assert detect_drift() == to_multiset([("ID", "type_differs")])


def test_load_order_handles_long_dependency_chain(spark):
    keys = {
        f"T{n}": " ".join(f"C{position}" for position in range(n, 0, -1))
        for n in range(1, 61)
    } | {"TWIN": "C1 C2"}
    chain_catalog = build_catalog(
        spark, {}, [(f"APP.{name}", name, "UNIQUE", key) for name, key in keys.items()]
    )
    load_order = {
        row.table_name: (row.ancestors, row.wave)
        for row in catalog_checks.compute_load_order(chain_catalog).collect()
    }
    assert load_order == {f"T{n}": (n - (n < 3), n) for n in range(1, 61)} | {
        "TWIN": (1, 2)
    }


def test_live_counts_exclude_soft_deletes_other_source_systems_and_nulls(spark):
    audit_values = [
        ("I", "CS"),
        ("U", "CS"),
        ("D", "CS"),
        ("I", "HR"),
        (None, "CS"),
        ("I", None),
        ("I", "cs"),
    ]
    tables = {
        "T": create_local_dataframe(
            spark, audit_values, "data_origin string, src_sys_id string"
        )
    }
    assert to_multiset(counts.count_source_rows(tables)) == to_multiset([("T", 7)])
    assert to_multiset(
        counts.count_live_source_rows(tables, counts.AuditColumns("CS"))
    ) == to_multiset([("T", 2)])
    assert to_multiset(
        counts.count_live_source_rows(tables, counts.AuditColumns("CE"))
    ) == to_multiset([("T", 0)])


def test_unmatched_tables_are_omitted_by_default_and_included_in_full_join(spark):
    source, target = (
        create_local_dataframe(spark, rows, counts.COUNTS_SCHEMA)
        for rows in ([("A", 1), ("B", 5)], [("A", 3), ("C", 0)])
    )
    assert to_multiset(counts.reconcile_counts(source, target)) == to_multiset(
        [("A", 1, 3, -2)]
    )
    assert to_multiset(counts.reconcile_counts(source, target, "full")) == to_multiset(
        [("A", 1, 3, -2), ("B", 5, None, None), ("C", None, 0, None)]
    )


def test_database_row_counts_exclude_views(spark):
    spark.sql("CREATE DATABASE counted")
    assert counts.count_table_rows(spark, "counted").count() == 0
    for name, row_count in {"few": 2, "many": 5, "none": 0}.items():
        spark.range(row_count).write.saveAsTable(f"counted.{name}")
    spark.sql("CREATE VIEW counted.shown AS SELECT * FROM counted.none")
    counts_df = counts.count_table_rows(spark, "counted")
    assert list(map(tuple, counts_df.collect())) == [
        ("many", 5),
        ("few", 2),
        ("none", 0),
    ]
    assert to_multiset(counts.filter_empty_tables(counts_df)) == to_multiset(
        [("none", 0)]
    )
    assert to_multiset(
        counts.filter_watched_tables(counts_df, ["few", "gone"])
    ) == to_multiset([("few", 2)])


def test_count_failure_raises_without_writing_report(spark, warehouse):
    tables = {
        "GOOD": spark.range(1),
        "BAD": spark.range(1).filter(F.raise_error("no access").isNull()),
    }
    warehouse_catalog = create_local_dataframe(
        spark, [], catalog_checks.WAREHOUSE_CATALOG_SCHEMA
    )
    with pytest.raises(Exception, match="no access"):
        reconcile.reconcile_watched(
            tables, tables.get, tables.get, warehouse_catalog, warehouse.log("report")
        )
    assert not warehouse.log("report").exists
