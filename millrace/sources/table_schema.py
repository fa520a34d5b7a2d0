"""Schema enforcement and evolution rules that keep a table compatible with its readers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from millrace.errors import IncompatibleSchema

# Lossless type widenings that the Parquet reader applies automatically, so existing files need no rewrite.
WIDER_TYPES = {
    "tinyint": {"smallint", "int", "bigint", "double"},
    "smallint": {"int", "bigint", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


def as_nullable(data_type: DataType) -> DataType:
    """Return the type as it is read back from Parquet: nullable at every level and without metadata."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, as_nullable(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(as_nullable(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(as_nullable(data_type.keyType), as_nullable(data_type.valueType))
    return data_type


def can_upcast(source: DataType, target: DataType) -> bool:
    """Return whether `source` can be cast losslessly to `target`."""
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    source_name = source.simpleString()
    return (
        source == target
        or source_name == "void"
        or target.simpleString() in WIDER_TYPES.get(source_name, ())
    )


def reconcile_schema(
    table_schema: StructType, incoming_schema: StructType, evolve: bool
) -> StructType:
    """Merge `incoming_schema` into `table_schema`, or raise `IncompatibleSchema` listing every conflict.

    Missing columns and narrower types are always allowed. New columns and wider types require `evolve`.
    """
    fields = {field.name.lower(): field for field in as_nullable(table_schema)}
    conflicts = []
    for field in as_nullable(incoming_schema):
        existing = fields.get(field.name.lower())
        if existing is not None and can_upcast(field.dataType, existing.dataType):
            continue
        if evolve and (
            existing is None or can_upcast(existing.dataType, field.dataType)
        ):
            fields[field.name.lower()] = StructField(
                (existing or field).name, field.dataType
            )
        elif existing is None:
            conflicts.append(f"{field.name} is not a column of the table")
        else:
            conflicts.append(
                f"{field.simpleString()} doesn't fit the stored {existing.simpleString()}"
            )
    if conflicts:
        raise IncompatibleSchema("; ".join(conflicts))
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project `df` onto `schema`, matching columns by name and filling missing ones with null."""
    return df if as_nullable(df.schema) == schema else df.to(schema)
