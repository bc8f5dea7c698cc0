"""The campus dataset: source tables, their warehouse copies, change records, and the source and warehouse catalogs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorhouse.operators.catalog import SourceCatalog
from mirrorhouse.operators.catalog_checks import WAREHOUSE_CATALOG_SCHEMA
from mirrorhouse.operators.counts import AuditColumns
from mirrorhouse.plans.sync import Feed
from mirrorhouse.session import work_folder
from mirrorhouse.sources.drops import LANDED_RECORDS, RecordDrop, stream_parquet
from mirrorhouse.sources.tables import Table, Warehouse


@dataclass(frozen=True)
class CampusTable:
    """A source table that is already replicated to the warehouse."""

    name: str
    owner: str
    keys: tuple[str, ...]
    columns: str

    @property
    def schema(self) -> StructType:
        """The schema shared by the source table and its warehouse copy."""
        return StructType.fromDDL(self.columns)


_HOUSEKEEPING_COLUMNS = (
    "src_sys_id string, data_origin string, updated_at timestamp_ntz"
)

ENROLLMENT = CampusTable(
    "ENROLLMENT",
    "DWH",
    ("person_id", "term_code", "class_nbr", "src_sys_id"),
    "person_id string, term_code string, class_nbr bigint, enrl_status string, units decimal(5,2), "
    f"grade string, fee decimal(10,2), added_on timestamp_ntz, remark string, {_HOUSEKEEPING_COLUMNS}",
)
PERSON = CampusTable(
    "PERSON",
    "DWH",
    ("person_sid", "email"),
    "person_sid bigint, person_id string, full_name string, email string, birth_date timestamp_ntz, "
    f"campus string, {_HOUSEKEEPING_COLUMNS}",
)
ADDRESS = CampusTable(
    "ADDRESS",
    "APP",
    ("person_id", "address_type", "eff_date"),
    "person_id string, address_type string, street string, city string, postal string, "
    "distance_km decimal(7,2), eff_date timestamp_ntz, directions string",
)
TABLES = {table.name: table for table in (ADDRESS, ENROLLMENT, PERSON)}

ADDRESS_TEXTS = ("street", "city", "postal", "directions")

# The warehouse replicates rows that originate in the campus system and are not soft-deleted.
HOUSEKEEPING = AuditColumns(system="CS")

# Drop folders for change files, mapped to the catalog owner of their tables, and the drop folder for bulk loads.
FOLDER_OWNERS = {"cs": "DWH", "dw": "DWH", "cs_nohk": "APP", "resend": "APP"}
LOAD_FOLDER = "load"

SCHEMAS = {
    **{
        f"{prefix}_{name.lower()}": table.columns
        for prefix in ("src", "wh")
        for name, table in TABLES.items()
    },
    "enrollment_changes": (
        f"change_id bigint, batch_date date, file_kind string, arrived_at timestamp_ntz, {ENROLLMENT.columns}"
    ),
    "landed_records": LANDED_RECORDS,
    "src_columns": (
        "table_owner string, table_name string, column_name string, data_type string, column_id int, "
        "data_precision int, data_scale int"
    ),
    "src_indexes": "index_owner string, index_name string, uniqueness string",
    "src_index_columns": (
        "index_owner string, index_name string, table_name string, column_name string, column_position int"
    ),
    "wh_catalog": WAREHOUSE_CATALOG_SCHEMA,
}


def copy_schema(owner: str, table_name: str) -> StructType:
    """Return the schema of a source table's warehouse copy, or an empty schema if it has no copy."""
    table = TABLES.get(table_name)
    return table.schema if table and table.owner == owner else StructType()


@dataclass
class Campus:
    """Access to the campus tables in ``data_dir`` (each a Parquet file or folder) and a new scratch warehouse."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that holds all output of this run."""
        return Warehouse(self.spark, work_folder(self.spark, "warehouse"))

    def read(self, name: str) -> DataFrame:
        """Read one of the tables defined in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def source(self, table: CampusTable) -> DataFrame:
        """Read all rows of a source table."""
        return self.read(f"src_{table.name.lower()}")

    def live_source(self, table: CampusTable) -> DataFrame:
        """Read the source rows that should be replicated to the warehouse."""
        return self.source(table).filter(HOUSEKEEPING.is_live())

    def copy(self, table: CampusTable) -> DataFrame:
        """Read the initial warehouse copy of a source table."""
        return self.read(f"wh_{table.name.lower()}")

    def stored(self, table: CampusTable) -> Table:
        """Register the initial copy as the table's first version in this run's warehouse."""
        return self.warehouse.table(table.name).adopt(
            self._path(f"wh_{table.name.lower()}"), table.schema
        )

    def area(self, owner: str) -> Warehouse:
        """Return this run's warehouse, seeded with the initial copies of all tables belonging to ``owner``."""
        for table in TABLES.values():
            if table.owner == owner:
                self.stored(table)
        return self.warehouse

    def changes(self) -> DataFrame:
        """Read the backlog of nightly changes to ENROLLMENT."""
        return self.read("enrollment_changes")

    def change_stream(self) -> DataFrame:
        """Read the ENROLLMENT changes as a streaming DataFrame."""
        return stream_parquet(
            self.spark, self._path("enrollment_changes"), SCHEMAS["enrollment_changes"]
        )

    def drop(self, folder: str) -> RecordDrop:
        """Return the ``RecordDrop`` for a folder of landed files."""
        return RecordDrop(self.spark, self._path("landed_records"), folder)

    def feed(self, folder: str, **options: bool) -> Feed:
        """Build the ``Feed`` for a folder of change files with the given sync ``options``."""
        return Feed(self.drop(folder), FOLDER_OWNERS[folder], **options)

    def catalog(self) -> SourceCatalog:
        """Read the source catalog."""
        return SourceCatalog(
            self.read("src_columns"),
            self.read("src_indexes"),
            self.read("src_index_columns"),
        )

    def warehouse_catalog(self, *owners: str) -> DataFrame:
        """Read the warehouse catalog, optionally filtered to ``owners``."""
        catalog_df = self.read("wh_catalog")
        return (
            catalog_df.filter(F.col("table_owner").isin(*owners))
            if owners
            else catalog_df
        )

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
