"""Strict JSON parsing.

Spark's variant type rejects objects with duplicate keys and does not preserve key order. Its JSON functions
ignore content after the first value and round-trip numbers through a double. These helpers avoid those problems.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Each match is anchored to the end of the previous one, so it never starts inside a string.
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)(-?\d[\d.eE+-]*+)'
_STRING_MARK, _NUMBER_MARK = "s", "n"


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse with ``from_json``, disabling its non-standard JSON extensions."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON value.

    The text is wrapped in an array, followed by a sentinel, and is valid if the sentinel parses as the
    second element. The sentinel is the text's own hash, so the text cannot contain it.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = parse_strict_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")), "array<string>"
    )
    return F.get(elements, 1).eqNullSafe(sentinel)


def is_json_object(text: Column) -> Column:
    """Return whether the text, assumed to be valid JSON, is an object."""
    return text.rlike(r"\A\s*\{")


def extract_json_values(text: Column, keys: Collection[str]) -> Column:
    """Return an array of a valid JSON object's top-level values for ``keys``: strings unquoted, others as JSON text."""

    def extract_values(obj: Column) -> Column:
        return F.transform(
            F.array(*(obj[_STRING_MARK + key] for key in keys)), _untag_value
        )

    # Binding the object to a lambda argument parses it only once, however many keys are extracted.
    parsed = parse_strict_json(
        _tag_literals(text), ", ".join(f"{_STRING_MARK}{key} string" for key in keys)
    )
    return F.flatten(F.transform(F.array(parsed), extract_values))


def extract_json_array(text: Column, *path: str) -> Column:
    """Return the elements of the array at ``path`` in valid JSON, each as compact JSON with numbers kept verbatim."""
    schema = "array<string>"
    for key in reversed(path):
        schema = f"struct<{_STRING_MARK}{key}: {schema}>"
    node = parse_strict_json(_tag_literals(text), schema)
    for key in path:
        node = node[_STRING_MARK + key]
    return F.transform(node, _untag_literals)


def object_fields(text: Column) -> Column:
    """Return the top-level fields of a JSON object as an array of ``(name, json_type, text)``.

    Field order and duplicate keys are preserved.
    """

    def to_field_struct(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith(_STRING_MARK), "string")
            .when(value.startswith(_NUMBER_MARK), "number")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .otherwise("boolean")
        )
        name = _untag_value(entry["key"])
        return F.struct(
            name.alias("name"),
            json_type.alias("json_type"),
            _untag_value(value).alias("text"),
        )

    return F.transform(
        F.map_entries(parse_strict_json(_tag_literals(text), "map<string,string>")),
        to_field_struct,
    )


def _tag_literals(text: Column) -> Column:
    """Quote every number so the parser cannot reformat it, and prefix strings and numbers with a type tag."""
    with_tagged_strings = F.regexp_replace(
        text, f'"({_STRING_BODY})"', f'"{_STRING_MARK}$1"'
    )
    return F.regexp_replace(
        with_tagged_strings, _UP_TO_NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"'
    )


def _untag_literals(text: Column) -> Column:
    return F.regexp_replace(
        text, f'"{_NUMBER_MARK}([^"]*+)"|("){_STRING_MARK}({_STRING_BODY}")', "$1$2$3"
    )


def _untag_value(value: Column) -> Column:
    """Strip the type tag from a parsed string or number, or return the untagged JSON text of any other value."""
    is_tagged = value.startswith(_STRING_MARK) | value.startswith(_NUMBER_MARK)
    return F.when(is_tagged, F.substr(value, F.lit(2))).otherwise(
        _untag_literals(value)
    )
