"""Strict parsing of a single JSON object from a string column.

By default, Spark's JSON parser accepts single quotes and duplicate keys, ignores trailing content
after the first value, and converts numbers through a double. These expressions avoid those problems
while still parsing each string only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
# Matches a key's closing quote and its numeric value. The lookbehind excludes escaped and opening quotes.
_KEYED_NUMBER = r'"(?<![\\:,\[{\s]")[ \t\r\n]*+:[ \t\r\n]*+' + _NUMBER
_STRING = r'"((?:[^"\\]++|\\.)*+)("?)'
# (pattern, replacement) pairs to encode numbers as strings and back: 1.10 <-> "1.10|", "text" <-> "|text".
_QUOTE_NUMBERS = r'"((?:[^"\\]++|\\.)*+)"|' + _NUMBER, '"$2|$1"'
_UNQUOTE_NUMBERS = r'"(?:([^|"]++)\|"|\|((?:[^"\\]++|\\.)*+)("))', "$1$3$2$3"


def _with_members(rows: DataFrame, column: str, json_text: Column) -> DataFrame:
    """Add a ``members`` map of top-level fields, keeping duplicate keys; null unless ``json_text`` is one object.

    The input is parsed as the first element of a two-element array. The second element is a sentinel
    that is only reached if the object has no trailing content.
    """
    sentinel = F.xxhash64(column).cast("string")
    wrapped = F.concat(
        F.lit("["), json_text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    # explode is an optimizer barrier: Spark never inlines through a generator, so later steps cannot re-parse the JSON.
    parsed = rows.withColumn(
        "members",
        F.explode(
            F.array(
                F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
            )
        ),
    )
    return parsed.withColumn(
        "members", F.when(F.get("members", 1)["seal"] == sentinel, F.get("members", 0))
    )


def with_json_members(rows: DataFrame, column: str) -> DataFrame:
    """Add ``members``, a map of top-level keys to string values, preserving numeric literals exactly."""
    return _with_members(
        rows, column, F.regexp_replace(column, _KEYED_NUMBER, '":"$1"')
    )


def with_tagged_members(rows: DataFrame, column: str) -> DataFrame:
    """Like ``with_json_members``, but prefix every key and string value with the type tag ``s``."""
    return _with_members(rows, column, F.regexp_replace(column, _STRING, '"s$1$2'))


def tagged_key(key: Column) -> Column:
    """Strip the type tag from a key produced by ``with_tagged_members``."""
    return F.substr(key, F.lit(2))


def tagged_type(value: Column) -> Column:
    """Return the JSON type of a value produced by ``with_tagged_members``."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def is_well_formed(members: Column) -> Column:
    """Check that ``members`` was parsed from exactly one object with no duplicate top-level keys."""
    return members.isNotNull() & (
        F.size(F.array_distinct(F.map_keys(members))) == F.size(members)
    )


def member_values(members: Column, json_text: Column, keys: Sequence[str]) -> Column:
    """Return an array of the values for ``keys``, with null for missing keys.

    ``with_json_members`` also quotes numbers inside nested values, so those rare values are re-parsed
    from ``json_text``, with numbers temporarily encoded as strings to preserve the exact literals.
    """

    def extract_value(key: Column) -> Column:
        encoded = F.regexp_replace(json_text, *_QUOTE_NUMBERS)
        extracted = F.call_function(
            "get_json_object", encoded, F.concat(F.lit("$['|"), key, F.lit("']"))
        )
        # The "|" prefix distinguishes a string that starts with a bracket from a nested object or array.
        nested = F.when(
            ~extracted.startswith("|"), F.regexp_replace(extracted, *_UNQUOTE_NUMBERS)
        )
        return F.coalesce(
            F.when(F.substring(members[key], 1, 1).isin("{", "["), nested), members[key]
        )

    return F.transform(F.lit(list(keys)), extract_value)
