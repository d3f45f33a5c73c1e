"""Strict JSON Lines parsing: a line is accepted only if it is exactly one valid JSON object."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.arrays import let, run_end_indices

# Spark continues parsing after some syntax errors; the corrupt record column detects those cases.
_CORRUPT_RECORD_COLUMN = "damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"


def parse_object(line: Column, schema_ddl: str) -> Column:
    """Parse the line as a struct using the case-sensitive ``schema_ddl``; null if not an object."""
    return _parse_single_value(line, f"struct<{schema_ddl}, line_end: string>")


def key_types(line: Column) -> Column:
    """Return the JSON object's top-level keys as structs of ``field_name`` and ``json_type``.

    Returns null if the line is not an object. For duplicate keys, the last value is used.
    """
    # The number 5 and the string "5" are identical when parsed as text, so tag every string first.
    tagged_line = F.regexp_replace(line, _STRING_LITERAL, f'"{_STRING_TAG}$1')

    def describe_field(entry: Column, position: Column) -> Column:
        name = F.substr(entry["key"], F.lit(len(_STRING_TAG) + 1)).alias("field_name")
        return F.struct(
            name, position.alias("place"), _json_type(entry["value"]).alias("json_type")
        )

    def deduplicate_fields(sorted_fields: Column) -> Column:
        last_indices = run_end_indices(sorted_fields["field_name"])
        return F.transform(last_indices, lambda i: sorted_fields[i].dropFields("place"))

    entries = F.map_entries(
        let(tagged_line, lambda text: _parse_single_value(text, "map<string, string>"))
    )
    return let(F.sort_array(F.transform(entries, describe_field)), deduplicate_fields)


def _json_type(value: Column) -> Column:
    return let(
        F.substring(value, 1, 1),
        lambda first_char: F.when(first_char.isNull(), "null")
        .when(first_char == _STRING_TAG, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number"),
    )


def _parse_single_value(line: Column, object_type: str) -> Column:
    # from_json ignores trailing content after the first value. To detect it, parse the line as an
    # array element between two sentinels. They use the line's own hash so it cannot contain them.
    line_hash = F.xxhash64(line).cast("string")
    sentinel = F.concat(F.lit('{"line_end":"'), line_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"parts":['), F.concat_ws(",", sentinel, line, sentinel), F.lit("]}")
    )

    def unwrap_value(parsed: Column) -> Column:
        first, value, last = (F.get(parsed["parts"], index) for index in range(3))
        sentinels_match = (first["line_end"] == line_hash) & (
            last["line_end"] == line_hash
        )
        return F.when(parsed[_CORRUPT_RECORD_COLUMN].isNull() & sentinels_match, value)

    wrapper_schema = f"parts array<{object_type}>, {_CORRUPT_RECORD_COLUMN} string"
    return let(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap_value)
