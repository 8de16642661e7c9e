"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` has three limitations: it ignores content after the first value; read as strings, the
number 12 and the string "12" are indistinguishable; and it reformats numbers as doubles.
``parse_object`` works around them by parsing the text as the first element of an array that must end
with a sentinel. Before parsing, it prefixes every string with a type tag and converts every number to a
string with a different tag. The other functions in this module decode these tagged names and values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TAG = "~"
_NUMBER_TAG = "#"
_SENTINEL = "seal"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Each match resumes where the last ended, so none starts inside a string. Malformed numbers are left to the parser.
_UP_TO_NEXT_NUMBER = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?=\s*+[,}}\]])'
)


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a map of its top-level members, or null unless the text is exactly one valid object.

    Names and values are tagged. For duplicate names, the last value is kept.
    """
    checksum = F.xxhash64(text).cast("string")
    tagged = F.regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_TAG}$1')
    tagged = F.regexp_replace(tagged, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_TAG}$2"')
    wrapped = F.concat(
        F.lit("["), tagged, F.lit(f',{{"{_SENTINEL}":'), checksum, F.lit("}]")
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1)[_SENTINEL] == checksum, _deduplicate_members(F.get(pair, 0))
        )

    # Binding the result to a lambda variable parses the text only once, however often ``unwrap`` references it.
    return F.transform(
        F.array(
            F.from_json(wrapped, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
        ),
        unwrap,
    )[0]


def get_member(parsed: Column, name: str) -> Column:
    """Return the tagged value of the member with exactly this name, or null."""
    return parsed[_TAG + name]


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_TAG), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Convert a tagged name or string to plain text, and other values to compact JSON, preserving number formatting."""
    untagged = F.regexp_replace(
        value, f'"{_NUMBER_TAG}([^"]*)"|("){_TAG}{_REST_OF_STRING}', "$1$2$3"
    )
    return F.when(
        F.left(value, F.lit(1)).isin(_TAG, _NUMBER_TAG), F.substr(value, F.lit(2))
    ).otherwise(untagged)


def as_number(value: Column) -> Column:
    """Convert a tagged JSON number to a double. Returns null for any other type."""
    return F.when(
        value.startswith(_NUMBER_TAG), F.substr(value, F.lit(2)).try_cast("double")
    )


def _deduplicate_members(members: Column) -> Column:
    names = F.map_keys(members)
    entries = F.reverse(F.map_entries(members))
    deduplicated = F.filter(
        entries, lambda entry, n: F.array_position(F.reverse(names), entry.key) == n + 1
    )
    return F.when(
        F.size(F.array_distinct(names)) < F.size(names),
        F.map_from_entries(deduplicated),
    ).otherwise(members)
