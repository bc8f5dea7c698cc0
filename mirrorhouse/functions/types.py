"""Map source column types to warehouse and Spark types.

The expressions read the catalog columns ``data_type``, ``data_precision`` and ``data_scale``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Source type names by family, and the only type that is mapped to a different name in the warehouse.
TEXT_TYPES = ("VARCHAR2", "VARCHAR", "CHAR", "CLOB")
FLOAT_TYPES = ("FLOAT", "BINARY_FLOAT", "BINARY_DOUBLE")
WIDENED_TYPE = "VARCHAR2"
MAX_VARCHAR_TYPE = "VARCHAR (16777216)"

# A NUMBER declared without precision or scale may have decimal places, so never assume a scale of 0.
DEFAULT_DECIMAL_TYPE = "DECIMAL(38,10)"

# Column metadata keys for properties that the Spark type cannot express.
HAS_FRACTIONAL_SECONDS = "has_fractions"
HAS_UNSPECIFIED_SCALE = "has_open_scale"
IS_HIDDEN = "is_hidden"

# Type families used by the warehouse catalog.
_TYPE_FAMILIES = {
    "TEXT": StringType,
    "NUMBER": IntegralType | DecimalType,
    "FLOAT": FloatType | DoubleType,
    "TIMESTAMP": TimestampNTZType | TimestampType | DateType,
    "BINARY": BinaryType,
}


def warehouse_type() -> Column:
    """Return the warehouse DDL type: ``VARCHAR2`` is widened and all other type names are unchanged."""
    type_name = F.col("data_type")
    return F.when(type_name == WIDENED_TYPE, MAX_VARCHAR_TYPE).otherwise(type_name)


def warehouse_type_family() -> Column:
    """Return the warehouse catalog's type family for the source type, or null if there is no fixed mapping."""
    type_name = F.col("data_type")
    return (
        F.when(type_name.isin(*TEXT_TYPES), "TEXT")
        .when(type_name == "NUMBER", "NUMBER")
        .when(type_name == "DATE", "TIMESTAMP")
    )


def spark_type_family(data_type: DataType) -> str:
    """Return the warehouse catalog's type family for a Spark type, falling back to the Spark type name."""
    return next(
        (
            name
            for name, types in _TYPE_FAMILIES.items()
            if isinstance(data_type, types)
        ),
        data_type.simpleString(),
    )


def spark_type(overrides: Mapping[str, str] | None = None) -> Column:
    """Return the Spark type that stores the column losslessly, or null if it needs an entry in ``overrides``."""
    type_name = F.col("data_type")
    precision = F.col("data_precision")
    scale = F.col("data_scale")
    decimal_type = F.when(
        precision.isNull() | scale.isNull(), DEFAULT_DECIMAL_TYPE
    ).when(
        precision.between(1, 38) & scale.between(0, precision),
        F.format_string("DECIMAL(%d,%d)", precision, scale),
    )
    mapped_type = (
        F.when(type_name.isin(*TEXT_TYPES), "STRING")
        .when(type_name.isin(*FLOAT_TYPES), "DOUBLE")
        .when(type_name == "NUMBER", decimal_type)
        .when(type_name.rlike(r"\A(?:DATE|TIMESTAMP\(\d\))\z"), "TIMESTAMP_NTZ")
    )
    for source_type, override in (overrides or {}).items():
        mapped_type = F.when(type_name == source_type, override).otherwise(mapped_type)
    return mapped_type


def field_type() -> Column:
    """Return the column's Spark type in a change file, where everything except numbers and dates is a string.

    The source declares 64-bit integers as ``NUMBER(19,0)``. A scale below 0 or above the precision has
    no Spark equivalent and maps to the narrowest decimal that fits all such values.
    """
    return F.expr(f"""CASE
            WHEN data_type = 'DATE' THEN 'TIMESTAMP_NTZ'
            WHEN data_type IS DISTINCT FROM 'NUMBER' THEN 'STRING'
            WHEN data_scale IS NULL THEN '{DEFAULT_DECIMAL_TYPE}'
            WHEN data_precision = 19 AND data_scale = 0 THEN 'BIGINT'
            ELSE format_string(
                'DECIMAL(%d,%d)',
                least(greatest(coalesce(data_precision, 38) - least(data_scale, 0), data_scale, 1), 38),
                least(greatest(data_scale, 0), 38))
        END""")


def column_metadata_flags() -> Column:
    """Return the metadata keys that apply to the column. A column with no type appears only in an index."""
    type_name = F.col("data_type")
    flags = {
        HAS_FRACTIONAL_SECONDS: type_name.startswith("TIMESTAMP("),
        HAS_UNSPECIFIED_SCALE: (type_name == "NUMBER") & F.isnull("data_scale"),
        IS_HIDDEN: type_name.isNull(),
    }
    return F.array_compact(
        F.array(*(F.when(condition, flag) for flag, condition in flags.items()))
    )
