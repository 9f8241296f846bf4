"""Parse raw JSON records and validate them against a staging table's schema.

The result has the table's columns, the source location (``file_path``, ``line_no``), the ``raw_text``
and a ``fault`` error column that is null for valid records. The first failing check is reported:

``malformed``
    The text is not exactly one JSON object, or has a duplicate key.
``bad_number``
    A numeric column's value is non-numeric or out of range, or an integer has a decimal point or exponent.
``missing_required``
    A required column is null.
``too_long``
    A text column exceeds the byte limit.

Keys are case-sensitive. Missing keys produce null and unknown keys are ignored. Numeric columns also
accept quoted numbers, and treat an empty string as null.
"""

from __future__ import annotations

import dataclasses
import datetime
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.json import is_well_formed, member_values, with_json_members
from starflow.functions.text import is_blank
from starflow.functions.time import DAY_MS, from_epoch_millis_exact, midnight_millis
from starflow.operators.constraints import (
    ERROR_COLUMN,
    coerce_number,
    first_violation,
    not_null_checks,
    text_limit_checks,
)
from starflow.tables import Table

_SOURCE_COLUMNS = "file_path, line_no, raw_text"
_TOP_LEVEL_PATH = re.compile(r"""\$(?:\['([^']+)'\]|\["([^"]+)"\]|\.(\w+))""")


def mapped_keys(json_paths: Sequence[str], table: Table) -> list[str]:
    """Extract the top-level key from each JSONPath, such as ``$['sessionId']`` or ``$.sessionId``."""
    if len(json_paths) != len(table.columns):
        raise ValueError(
            f"{table.name} has {len(table.columns)} columns, but the mapping has {len(json_paths)} paths"
        )
    keys = []
    for path in json_paths:
        match = _TOP_LEVEL_PATH.fullmatch(path) if isinstance(path, str) else None
        if match is None:
            raise ValueError(f"{path!r} is not a path to a top-level key")
        keys.append(match[match.lastindex])
    return keys


def load_json_paths(
    raw_df: DataFrame, table: Table, json_paths: Sequence[str]
) -> DataFrame:
    """Parse and validate raw records, mapping JSONPaths to columns by position. Blank records are skipped."""
    return validate_records(skip_blank(raw_df), table, mapped_keys(json_paths, table))


def load_json_auto(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse and validate raw records, mapping JSON keys to columns by name. Blank records are skipped."""
    return validate_records(skip_blank(raw_df), table, list(table.columns))


def skip_blank(raw_df: DataFrame) -> DataFrame:
    return raw_df.filter(~is_blank("raw_text"))


def validate_records(raw_df: DataFrame, table: Table, keys: Sequence[str]) -> DataFrame:
    """Add the table's columns, parsed from the JSON ``keys``, and the ``fault`` error column to each raw record."""
    numeric_types = {
        name: data_type
        for name, data_type in table.columns.items()
        if data_type != "string"
    }
    members = F.col("members")
    parsed_df = with_json_members(raw_df, "raw_text").select(
        *raw_df.columns,
        is_well_formed(members).alias("_well_formed"),
        member_values(members, F.col("raw_text"), keys).alias("_values"),
    )
    value_exprs = (
        (
            f"trim(_values[{index}]) AS `_{name}`"
            if name in numeric_types
            else f"_values[{index}] AS `{name}`"
        )
        for index, name in enumerate(table.columns)
    )
    extracted_df = parsed_df.selectExpr(*raw_df.columns, "_well_formed", *value_exprs)
    typed_df = extracted_df.withColumns(
        {name: coerce_number(f"_{name}", numeric_types[name]) for name in numeric_types}
    )

    checks = [
        ("NOT _well_formed", "malformed", None),
        *(
            (f"`{name}` IS NULL AND `_{name}` != ''", "bad_number", name)
            for name in numeric_types
        ),
        *not_null_checks(table),
        *text_limit_checks(table),
    ]
    # The explode blocks predicate pushdown, so a filter on the error column cannot duplicate the expressions above.
    error = F.explode(F.array(first_violation(checks, _SOURCE_COLUMNS)))
    return typed_df.select(*table.columns, *raw_df.columns, error.alias(ERROR_COLUMN))


def with_timestamps(table: Table, *columns: str) -> Table:
    """Return a copy of the table definition with the given epoch-millisecond columns typed as timestamps."""
    return dataclasses.replace(
        table, columns=table.columns | dict.fromkeys(columns, "timestamp_ntz")
    )


def parse_load_times(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Convert epoch-millisecond columns to timestamps, flagging values outside years 1 to 9999 as ``bad_time``."""
    min_ms = midnight_millis(datetime.date.min)
    max_ms = midnight_millis(datetime.date.max) + DAY_MS - 1
    checks = [
        (f"`{name}` NOT BETWEEN {min_ms} AND {max_ms}", "bad_time", name)
        for name in columns
    ]
    timestamps = {
        name: from_epoch_millis_exact(F.col(name).cast("bigint")) for name in columns
    }
    return validated_df.withColumns(
        {
            **timestamps,
            ERROR_COLUMN: F.coalesce(
                ERROR_COLUMN, first_violation(checks, _SOURCE_COLUMNS)
            ),
        }
    )


def with_scale(table: Table, scale: int) -> Table:
    """Return a copy of the table definition with every decimal column set to the given ``scale``."""
    columns = {
        name: re.sub(r",\d+\)$", f",{scale})", data_type)
        for name, data_type in table.columns.items()
    }
    return dataclasses.replace(table, columns=columns)
