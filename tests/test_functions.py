from __future__ import annotations

import datetime
import decimal
import random

import pytest
from pyspark.sql import functions as F

from starflow.functions import time
from starflow.functions.numbers import parse_integer, truncate_decimal
from starflow.functions.text import fingerprint, parent_dir, is_blank, normalize_name
from tests.support import at, make_df, epoch_millis


def evaluate(spark, data_type: str, expression, values) -> dict:
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.select("x", expression).collect())


def test_from_epoch_millis_truncates_toward_zero_in_utc(spark):
    # The last timestamp falls in the spring DST gap of the session time zone.
    expected = {
        1999: at("1970-01-01 00:00:01"),
        -1999: at("1969-12-31 23:59:59"),
        2**63 - 1: None,
        epoch_millis("2021-03-14 02:30:00.5"): at("2021-03-14 02:30"),
    }
    assert evaluate(spark, "bigint", time.from_epoch_millis("x"), expected) == expected


def test_exact_epoch_millis_conversion_round_trips(spark):
    values = [
        0,
        -1,
        1,
        epoch_millis("2021-03-14 02:30:00.123"),
        epoch_millis("0001-01-01"),
        8_999_999_999_999_999,
    ]
    assert evaluate(
        spark, "bigint", time.to_epoch_millis(time.from_epoch_millis_exact("x")), values
    ) == {x: x for x in values}


def test_utc_day_includes_last_millisecond(spark):
    expected = {
        -1: datetime.date(1969, 12, 31),
        86_399_999: datetime.date(1970, 1, 1),
        -(2**63): None,
    }
    assert evaluate(spark, "bigint", time.utc_day("x"), expected) == expected


def test_integer_division_is_exact_beyond_double_precision(spark):
    values = [7, -7, -6, 2**63 - 1, -(2**63)]
    assert evaluate(spark, "bigint", time.floor_divide("x", 3), values) == {
        x: x // 3 for x in values
    }
    assert evaluate(spark, "bigint", time.int_divide("x", 3), [7, -7]) == {7: 2, -7: -2}


def test_calendar_parts_across_year_boundaries(spark):
    timestamps = [
        at("2018-12-20") + datetime.timedelta(hours=17 * step) for step in range(1100)
    ]
    parts = evaluate(
        spark, "timestamp_ntz", F.array(*time.calendar_parts("x").values()), timestamps
    )
    assert parts == {
        t: [t.hour, t.day, t.isocalendar().week, t.month, t.year, t.isoweekday() % 7]
        for t in timestamps
    }


@pytest.mark.parametrize("scale", [0, 3])
def test_truncate_decimal_matches_python_decimal(spark, scale):
    rng = random.Random(scale)

    def random_digits() -> str:
        return "".join(rng.choices("0199", k=rng.choice([1, 2, 5, 15, 16, 18, 19, 45])))

    def expected(text: str) -> decimal.Decimal | None:
        with decimal.localcontext(prec=300):
            value = decimal.Decimal(text).quantize(
                decimal.Decimal(10) ** -scale, decimal.ROUND_DOWN
            )
            return value if abs(value) < 10 ** (18 - scale) else None

    texts = ["218.93", "-73.9599", ".5", "5.", "1.589054273194E12"] + [
        rng.choice(["", "-", "+"])
        + random_digits()
        + rng.choice(["", f".{random_digits()}"])
        + rng.choice(["", "", f"e{rng.randint(-50, 50)}", "E+3"])
        for _ in range(3000)
    ]
    assert evaluate(spark, "string", truncate_decimal("x", 18, scale), texts) == {
        x: expected(x) for x in texts
    }


def test_truncate_decimal_handles_invalid_input_and_extreme_exponents(spark):
    expected = dict.fromkeys(
        [
            "",
            ".",
            "-",
            "e5",
            "1e",
            "1.2.3",
            "1 2",
            "NaN",
            "Infinity",
            "0x10",
            "٣",
            "5\n",
            "1e" + "9" * 400,
        ]
    )
    expected |= {"0e" + "9" * 400: 0, "1e-" + "9" * 400: 0}
    assert evaluate(spark, "string", truncate_decimal("x"), expected) == expected


def test_parse_integer_accepts_only_in_range_integer_strings(spark):
    expected = {"-2147483648": -(2**31), "+7": 7, "007": 7} | dict.fromkeys(
        ["2147483648", "2.0", "2e2", "2\t", "", "2L"]
    )
    assert evaluate(spark, "string", parse_integer("x", "int"), expected) == expected


def test_normalize_name_preserves_accents(spark):
    expected = {
        "  The  BAND ": "the band",
        "BE\u0301TA": "béta",
        "ГАММА\t": "гамма\t",
        "": "",
        None: None,
    }
    assert evaluate(spark, "string", normalize_name(F.col("x")), expected) == expected


def test_only_ascii_whitespace_is_blank(spark):
    expected = {"": True, " \t\r\n\v\f": True, "\u00a0": False, " x": False}
    assert evaluate(spark, "string", is_blank("x"), expected) == expected


def test_parent_dir_strips_last_path_segment(spark):
    expected = {"a/b/c.json": "a/b", "c.json": "", "/c": "", "a\n/b/": "a\n/b"}
    assert evaluate(spark, "string", parent_dir("x"), expected) == expected


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("null", None),
    ]
    assert make_df(spark, "x string, y string", rows * 2).select(
        fingerprint("x", "y")
    ).distinct().count() == len(rows)
