"""Type coercion, not-null checks, text length limits and primary key audits.

Parquet enforces no constraints, so they are checked on write. Checks populate the ``fault`` column
instead of filtering, and the writer decides whether to quarantine an invalid row or fail the write.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starflow.functions.numbers import parse_integer, truncate_decimal
from starflow.tables import Table

ERROR_COLUMN = "fault"
ERROR_SCHEMA = "struct<reason:string,column_name:string,file_path:string,line_no:bigint,raw_text:string>"

Check = tuple[str, str, str | None]
"""A SQL condition that marks a row as invalid, the reason to report, and the offending column."""


class ConstraintError(ValueError):
    """Raised when a strict write violates a constraint. The table is left unchanged."""

    def __init__(
        self, table_name: str, offered_rows: int, violating_rows: int, example: Row
    ):
        details = ", ".join(
            f"{name}={value}"
            for name, value in example.asDict().items()
            if value is not None
        )
        super().__init__(
            f"{violating_rows} of {offered_rows} rows for {table_name} are faulty, such as: {details}"
        )
        self.table_name = table_name
        self.offered_rows = offered_rows
        self.violating_rows = violating_rows


def coerce_number(column: str, data_type: str) -> Column:
    """Parse a string column as a number, returning null for values that do not fit ``data_type``."""
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
        return truncate_decimal(column, int(decimal_match[1]), int(decimal_match[2]))
    if data_type in ("int", "bigint"):
        return parse_integer(column, data_type)
    raise ValueError(f"cannot load text into a column of type {data_type}")


def not_null_checks(table: Table) -> list[Check]:
    return [
        (f"`{name}` IS NULL", "missing_required", name)
        for name in table.supplied
        if name in table.required
    ]


def text_limit_checks(table: Table) -> list[Check]:
    """Build length checks for string columns. The limit counts UTF-8 bytes; Spark's ``VARCHAR(n)`` counts characters."""
    string_cols = [
        name
        for name, data_type in table.columns.items()
        if data_type == "string" and table.max_text_bytes
    ]
    return [
        (f"octet_length(`{name}`) > {table.max_text_bytes}", "too_long", name)
        for name in string_cols
    ]


def first_violation(checks: list[Check], origin: str = "NULL, NULL, NULL") -> Column:
    """Return an error struct for the first check that a row fails, or null for a valid row.

    ``origin`` lists SQL expressions for the row's source file, line number and raw text.
    """
    if not checks:
        return F.lit(None).cast(ERROR_SCHEMA)
    branches = " ".join(
        f"WHEN {condition} THEN array('{reason}', '{column or ''}')"
        for condition, reason, column in checks
    )
    error_expr = (
        f"IF(failed IS NULL, NULL, struct(failed[0], nullif(failed[1], ''), {origin}))"
    )
    # Inlining a wide table's checks would generate a method too large for the JVM to compile.
    return F.expr(
        f"CAST(transform(array(CASE {branches} END), failed -> {error_expr})[0] AS {ERROR_SCHEMA})"
    )


def coerce_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast and order columns to match the table, recording not-null and text length violations in ``fault``.

    Existing errors are preserved, as is the identity column if present.
    """
    names = [
        name for name in table.columns if name != table.identity or name in rows.columns
    ]
    existing_error = (
        ERROR_COLUMN
        if ERROR_COLUMN in rows.columns
        else f"CAST(NULL AS {ERROR_SCHEMA}) AS {ERROR_COLUMN}"
    )
    typed = rows.selectExpr(
        *(f"CAST(`{name}` AS {table.columns[name]}) AS `{name}`" for name in names),
        existing_error,
    )
    identity_checks = (
        [(f"`{table.identity}` IS NULL", "missing_required", table.identity)]
        if table.identity in names
        else []
    )
    violation = first_violation(
        [*identity_checks, *not_null_checks(table), *text_limit_checks(table)]
    )
    return typed.withColumn(ERROR_COLUMN, F.coalesce(ERROR_COLUMN, violation))


def drop_missing_required(rows: DataFrame, table: Table) -> DataFrame:
    """Drop rows with a null in any required column."""
    return rows.filter(
        " AND ".join(
            f"`{name}` IS NOT NULL" for name in table.supplied if name in table.required
        )
    )


def filter_valid_rows(checked: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the error column."""
    return checked.filter(F.isnull(ERROR_COLUMN)).drop(ERROR_COLUMN)


def audit_primary_key(rows: DataFrame, table: Table) -> DataFrame:
    """Return duplicate primary key values with their row counts."""
    duplicates = (
        rows.groupBy(table.key)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    return duplicates.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).cast("string").alias("key_value"),
        "occurrences",
    )
