"""Parse numeric strings without rounding or floating-point error. Columns are passed by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"


def parse_integer(col_name: str, data_type: str) -> Column:
    """Parse a string as the given integer type. Return null on a decimal point, exponent or overflow."""
    return F.expr(
        f"IF(`{col_name}` RLIKE r'{_INTEGER}', try_cast(`{col_name}` AS {data_type}), NULL)"
    )


def truncate_decimal(col_name: str, precision: int = 18, scale: int = 0) -> Column:
    """Parse a string as a decimal, truncating toward zero. Return null on invalid input or overflow.

    A cast would round 218.93 to 219 and a double loses precision after 15 digits, so the extra
    digits are removed from the string before casting.
    """
    fast_path_sql = rf"regexp_substr(`{col_name}`, r'\A[+-]?[0-9]++(?:\.[0-9]{{0,{scale}}})?+(?=[0-9]*+\z)')"
    truncated_sql = f"coalesce({fast_path_sql}, {_truncate_decimal_sql(col_name, precision, scale)})"
    return F.expr(f"try_cast({truncated_sql} AS decimal({precision},{scale}))")


def _truncate_decimal_sql(col_name: str, precision: int, scale: int) -> str:
    """Build SQL that rewrites a numeric string as ``<digits>E-<scale>``, dropping digits beyond the scale."""
    sign, whole, fraction, exponent = (
        f"regexp_extract(`{col_name}`, r'{_NUMBER}', {group})" for group in (1, 2, 3, 4)
    )
    digits = f"trim(LEADING '0' FROM {whole} || {fraction})"
    shift = f"zeroifnull(try_cast({exponent} AS double)) - length({fraction}) + {scale}"
    truncated_sql = f"""CASE
        WHEN n.digits = '' OR length(n.digits) + n.shift <= 0 THEN '0'
        WHEN length(n.digits) + n.shift <= {precision}
            THEN {sign} || rpad(n.digits, int(length(n.digits) + n.shift), '0') || 'E-{scale}'
    END"""
    parts_sql = f"array(struct({digits} AS digits, {shift} AS shift))"
    return f"IF(`{col_name}` RLIKE r'{_NUMBER}', transform({parts_sql}, n -> {truncated_sql})[0], NULL)"
