"""Strict JSON (RFC 8259) parsing on top of Spark's lenient parser.

Objects are parsed as ``map<string,string>``. Unlike a struct, the map preserves every key in
source order, which is needed to tell which of two variants of a key appears last.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT_SCHEMA = "map<string,string>"

# By default the parser rejects very long strings, very long numbers and deep nesting as invalid.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_PARSER_OPTIONS,
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, else null. Unlike ``when``, this evaluates ``value`` only once."""
    return F.get(F.filter(F.array(value), predicate), 0)


def _parse_wrapped(text: Column, schema: str) -> Column:
    """Parse text into a map with the result under 'value'; null unless it is a single value matching ``schema``.

    ``from_json`` stops after the first value and ignores trailing content. To detect that, the text is
    wrapped in an object that ends with a sentinel key derived from its hash. The sentinel directly
    follows 'value' in the parsed keys only if the text is exactly one value.
    """
    sentinel_key = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"value":'), text, F.lit(',"'), sentinel_key, F.lit('":null}')
    )
    parsed = F.from_json(wrapped, f"map<string,{schema}>", _STRICT_OPTIONS)
    return null_unless(
        parsed,
        lambda entries: F.map_keys(entries) == F.array(F.lit("value"), sentinel_key),
    )


def parse_strict(text: Column, schema: str) -> Column:
    """Parse text with ``schema``; null unless it is strict JSON that matches the schema."""
    return _parse_wrapped(text, schema)["value"]


def is_strict_json(text: Column) -> Column:
    """Check that the text is exactly one JSON value, optionally surrounded by whitespace."""
    return _parse_wrapped(text, "string").isNotNull()


def parse_objects(text: Column) -> Column:
    """Parse a JSON object, or an array containing only objects, into an array of maps; null for any other input."""
    parsed = F.coalesce(
        parse_strict(text, f"array<{JSON_OBJECT_SCHEMA}>"),
        F.array(parse_strict(text, JSON_OBJECT_SCHEMA)),
    )
    return null_unless(
        parsed, lambda objects: F.forall(objects, lambda obj: obj.isNotNull())
    )


def parse_array_members(text: Column) -> Column:
    """Parse a strict JSON array, converting objects to maps and all other elements to null."""
    mixed_elements = F.zip_with(
        parse_strict(text, "array<string>"),
        parse_strict(mark_strings(text), "array<string>"),
        lambda element, marked: F.when(
            marked.startswith("{"), F.from_json(element, JSON_OBJECT_SCHEMA)
        ),
    )
    return F.coalesce(
        parse_strict(text, f"array<{JSON_OBJECT_SCHEMA}>"), mixed_elements
    )


def get_last_value(json_map: Column, key: str) -> Column:
    """Return the value of the last occurrence of ``key`` in a parsed object, or null if the key is missing."""
    keys = F.map_keys(json_map)
    return F.get(
        F.map_values(json_map), F.size(keys) - F.array_position(F.reverse(keys), key)
    )


def deduplicate_entries(keys: Column, values: Column) -> Column:
    """Zip an object's keys and values into entries, keeping the last occurrence of each duplicate key."""
    entries = F.arrays_zip(keys.alias("key"), values.alias("value"))
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )


def mark_strings(text: Column) -> Column:
    """Insert a space after every quote, so a leading space identifies JSON strings among values parsed as text.

    Valid JSON stays valid and keeps its structure, and invalid JSON stays invalid.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def mark_scalars(text: Column) -> Column:
    """Prefix strings in valid JSON with a space and quote numbers, so the parser can't normalize 1.50 to 1.5."""
    marked = F.regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '" $1"')
    return F.regexp_replace(
        marked, rf'"({_STRING_CONTENT_PATTERN})"|(-?\d[\d.eE+-]*+)', '"$1$2"'
    )


def as_written(marked: Column) -> Column:
    """Undo ``mark_scalars`` on a parsed value, returning a string's content or JSON text with its original digits."""
    unmarked_json = F.regexp_replace(
        marked, f'(") ({_STRING_CONTENT_PATTERN}")|"([^"]*+)"', "$1$2$3"
    )
    return F.when(marked.startswith(" "), F.substr(marked, F.lit(2))).otherwise(
        unmarked_json
    )


def json_type_of(marked: Column) -> Column:
    """Infer the JSON type of a value parsed from marked text, based on its first character."""
    first_char = F.substring(marked, 1, 1)
    return (
        F.when(marked.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def to_json_string(text: Column) -> Column:
    """Serialize text as a quoted and escaped JSON string."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]\z", 1)
