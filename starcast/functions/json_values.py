"""Strict JSON parsing and type checking based on VARIANT.

``from_json`` is too permissive for record validation: it ignores trailing content after the first
value and coerces numbers and arrays to strings. A variant preserves each value's original JSON
type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, MapType, StringType


def parse_json_with_checksum(text: Column) -> Column:
    """Parse ``[<text>, <checksum of text>]`` as a variant.

    The parser stops after one value, so trailing garbage would go undetected. The checksum is the
    second element only if the text is exactly one JSON value, which
    :func:`extract_verified_object` verifies.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]"))
    )


def extract_verified_object(parsed: Column, text: Column) -> Column:
    """Extract the object from a :func:`parse_json_with_checksum` result as a map of variants.

    Returns null unless the text is exactly one JSON object.
    """
    checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(
        checksum_matches, F.try_variant_get(parsed, "$[0]", "map<string,variant>")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type: "string", "number", "boolean", "null", "array" or "object"."""
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    sql_to_json_type = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(sql_to_json_type, sql_type), F.lit("number"))


def strict_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type does not match.

    A bigint requires an integer literal that fits in 64 bits. A map of bigints requires an object
    containing only such integers and nulls. Quoted numbers are treated as strings.
    """
    if data_type == StringType():
        type_matches = F.schema_of_variant(value) == "STRING"
    elif data_type == LongType():
        type_matches = F.schema_of_variant(value) == "BIGINT"
    elif data_type == DoubleType():
        type_matches = json_type(value) == "number"
    elif data_type == MapType(StringType(), StringType()):
        type_matches = F.lit(True)
    elif data_type == MapType(StringType(), LongType()):
        map_values = F.map_values(F.try_variant_get(value, "$", "map<string,variant>"))
        type_matches = F.forall(
            map_values, lambda x: F.schema_of_variant(x).isin("BIGINT", "VOID")
        )
    else:
        raise TypeError(f"no JSON rule for {data_type.simpleString()}")
    return F.when(type_matches, F.try_variant_get(value, "$", data_type.simpleString()))


def strict_cast_variants(values: Column, data_type: DataType) -> Column:
    """Apply :func:`strict_cast_variant` to each element of an array."""
    return F.transform(values, lambda value: strict_cast_variant(value, data_type))
