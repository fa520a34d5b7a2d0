"""Flat Avro record schemas as column values: parsing, payload validation and compatibility checks.

A schema is an array of fields, each a struct of `name`, `base_type`, `nullable`, `has_default` and
`default`. Because schemas are data, a single pass can validate payloads from any number of topics.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import payloads
from millrace.functions.columns import is_true

# Maps Avro primitive types to Spark SQL types.
SPARK_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
}
# A reader schema may promote a numeric type to any later type in this list.
TYPE_PROMOTION_ORDER = ["int", "long", "float", "double"]


def parse_schema_fields(parsed_schema: Column) -> Column:
    """Extract the field structs from a parsed JSON schema. They are only meaningful if `is_valid_schema` passes."""
    declared = parsed_schema["fields"].try_cast(f"array<{payloads.JSON_OBJECT_TYPE}>")
    return F.transform(declared, _parse_field)


def _parse_field(declared: Column) -> Column:
    union_types = declared["type"].try_cast("array<variant>")
    nullable = is_true(
        (F.size(union_types) == 2)
        & (payloads.as_string(F.get(union_types, 0)) == "null")
    )
    base_type = F.when(nullable, F.get(union_types, 1)).otherwise(declared["type"])
    return F.struct(
        payloads.as_string(declared["name"]).alias("name"),
        payloads.as_string(base_type).alias("base_type"),
        nullable.alias("nullable"),
        declared["default"].isNotNull().alias("has_default"),
        declared["default"].alias("default"),
    )


def is_valid_schema(fields: Column) -> Column:
    """Return true if all field names are unique, all types are supported and all defaults match their field's type."""

    def is_valid_field(field: Column) -> Column:
        has_name_and_type = field["name"].isNotNull() & field["base_type"].isin(
            *SPARK_TYPES
        )
        return is_true(
            has_name_and_type
            & (~field["has_default"] | _matches_field_type(field["default"], field))
        )

    has_unique_names = F.size(F.array_distinct(fields["name"])) == F.size(fields)
    return is_true(has_unique_names & F.forall(fields, is_valid_field))


def _matches_field_type(value: Column, field: Column) -> Column:
    base_type = field["base_type"]
    return (
        F.when(F.is_variant_null(value), field["nullable"])
        .when(base_type == "string", F.schema_of_variant(value) == "STRING")
        .when(base_type == "boolean", payloads.as_boolean(value).isNotNull())
        .when(base_type == "int", payloads.as_int(value).isNotNull())
        .when(base_type == "long", payloads.as_long(value).isNotNull())
        .otherwise(payloads.as_double(value).isNotNull())
    )


def satisfies_field(record: Column, field: Column) -> Column:
    """Return true if the record's value matches the field's type, or is absent for a nullable or defaulted field."""
    value = record[field["name"]]
    return F.when(value.isNull(), field["has_default"] | field["nullable"]).otherwise(
        _matches_field_type(value, field)
    )


def conforms_to_schema(record: Column, fields: Column) -> Column:
    """Return true if the record is a JSON object that satisfies every schema field. Extra fields are ignored."""
    return record.isNotNull() & is_true(
        F.forall(fields, lambda field: satisfies_field(record, field))
    )


def find_field(fields: Column, name: Column) -> Column:
    """Return the field called `name`, or null if there is none."""
    return F.get(F.filter(fields, lambda field: field["name"] == name), 0)


def breaks_backward_compatibility(old: Column, new: Column) -> Column:
    """Return true if a reader using field `new` can't read data written with `old`. Null means the field is absent."""
    promotion_order = F.lit(TYPE_PROMOTION_ORDER)
    old_rank, new_rank = (
        F.array_position(promotion_order, field["base_type"]) for field in (old, new)
    )
    types_compatible = (old["base_type"] == new["base_type"]) | (
        (old_rank > 0) & (old_rank < new_rank)
    )
    return (
        F.when(new.isNull(), False)
        .when(old.isNull(), ~new["has_default"])
        .otherwise(~types_compatible | (old["nullable"] & ~new["nullable"]))
    )


def type_label(field: Column) -> Column:
    """Return the base type, followed by '?' if the field is nullable."""
    return F.concat(field["base_type"], F.when(field["nullable"], "?").otherwise(""))
