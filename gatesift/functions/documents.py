"""Strict JSON parsing into variants, and lenient value extraction from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gatesift.functions.evaluation import let
from gatesift.functions.times import parse_instant

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Allow numbers of any length, but limit nesting depth because variants are built recursively.
_JSON_PARSER_LIMITS = {"maxNumLen": str(2**31 - 1), "maxNestingDepth": "2000"}
_INTEGER_PATTERN = r"^-?\d+\z"


def _parse_single_json_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one JSON value of that type.

    Spark's parser stops after the first value, which would silently truncate a JSON Lines file to its first record.
    To detect trailing content, the text is wrapped in an array with its checksum appended as a sentinel. The sentinel
    is parsed as the second element only if nothing else follows the value.
    """
    sentinel = F.concat(F.lit("["), F.xxhash64(text), F.lit("]"))
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        f"array<{data_type}>",
        _STRICT_JSON_OPTIONS | _JSON_PARSER_LIMITS,
    )
    return let(
        parsed,
        lambda pair: F.when(F.get(pair, 1).cast("string") == sentinel, F.get(pair, 0)),
    )


def parse_document(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value."""
    return _parse_single_json_value(text, "variant")


def parse_array(text: Column) -> Column:
    """Parse ``text`` as an array of variants, returning null unless it is exactly one JSON array."""
    return F.when(
        text.rlike(r"^\s*\["), _parse_single_json_value(text, "array<variant>")
    )


def get_variant(document: Column | str, path: str) -> Column:
    return F.try_variant_get(document, path, "variant")


def text_at(document: Column | str, path: str = "$") -> Column:
    """Return the value at ``path`` cast to a string (including numbers), or null if it is missing or JSON null."""
    return F.try_variant_get(document, path, "string")


def get_array_elements(document: Column | str, path: str = "$") -> Column:
    """Return the elements of the array at ``path``, or null if the value is not an array."""
    return F.try_variant_get(document, path, "array<variant>")


def get_object_fields(record: Column | str) -> Column:
    """Return an object's top-level fields as a map, or null if the value is not an object."""
    return F.try_variant_get(record, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``; SQL null for a missing value."""
    type_by_first_char = {
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "{": "object",
        "[": "array",
        "n": "null",
    }
    type_map = F.create_map(
        *(F.lit(text) for pair in type_by_first_char.items() for text in pair)
    )
    return F.when(
        value.isNotNull(),
        F.coalesce(type_map[F.to_json(value).substr(1, 1)], F.lit("number")),
    )


def try_cast_variant(value: Column, data_type: DataType) -> Column:
    """Convert a variant to ``data_type``, returning null on failure.

    Unlike a regular cast, this never truncates numbers or assumes a time zone.
    """
    text = text_at(value)
    source_type = F.schema_of_variant(value)
    if isinstance(data_type, TimestampType):
        return parse_instant(text)
    if isinstance(data_type, IntegralType):
        return F.when(
            (source_type == "BIGINT")
            | ((source_type == "STRING") & text.rlike(_INTEGER_PATTERN)),
            text.try_cast(data_type),
        )
    if isinstance(data_type, BooleanType):
        return F.when(source_type == "BOOLEAN", text == "true")
    return value.try_cast(data_type)


def extract_typed_fields(record: Column, schema: StructType) -> list[Column]:
    """Extract one column per ``schema`` field, matching names case-sensitively. Missing or invalid values are null.

    All fields are extracted in a single pass over the record, which is much cheaper than one lookup per field.
    """

    def is_string_field(field: StructField) -> bool:
        return isinstance(field.dataType, StringType)

    fields_ddl = ", ".join(
        f"`{field.name}`: {'string' if is_string_field(field) else 'variant'}"
        for field in schema
    )
    extracted = F.try_variant_get(record, "$", f"struct<{fields_ddl}>")
    return [
        (
            extracted[field.name]
            if is_string_field(field)
            else try_cast_variant(extracted[field.name], field.dataType)
        ).alias(field.name)
        for field in schema
    ]
