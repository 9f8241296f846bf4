"""Tests for record-level parsing and validation. The malformed JSON in this module is synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from starflow.functions.json import (
    is_well_formed,
    with_json_members,
    with_tagged_members,
)
from starflow.sources import records
from starflow.tables import STAGING_EVENTS, STAGING_SONGS
from tests.support import JSON_PATHS, at, make_df, log_line


def create_raw_lines_df(spark, texts):
    return make_df(
        spark,
        "file_path string, line_no bigint, raw_text string",
        [("f", *line) for line in enumerate(texts)],
    )


def load_songs(spark, texts, table=STAGING_SONGS):
    return (
        records.load_json_auto(create_raw_lines_df(spark, texts), table)
        .orderBy("line_no")
        .collect()
    )


def test_reports_first_error_reason_and_column(spark):
    expected = {
        '{"song_id": "S"}{"song_id": "T"}': ("malformed", None),
        '{"song_id": "S"}, {"seal": "1"}] tail': ("malformed", None),
        '[{"song_id": "S"}]': ("malformed", None),
        "{'song_id': 'S'}": ("malformed", None),
        '{"song_id": "S", "x": 1, "\\u0078": 2}': ("malformed", None),
        '{"song_id": "S", "year": 01}': ("malformed", None),
        '{"song_id": "S", "duration": NaN}': ("malformed", None),
        "null": ("malformed", None),
        '{"year": 1999.0, "duration": 1e18}': ("bad_number", "duration"),
        '{"song_id": "S", "year": 2e3}': ("bad_number", "year"),
        '{"song_id": "S", "year": 3000000000}': ("bad_number", "year"),
        '{"song_id": "S", "year": true}': ("bad_number", "year"),
        '{"song_id": "S", "year": [1]}': ("bad_number", "year"),
        json.dumps({"Song_id": "S", "artist_id": "x" * 257}): (
            "missing_required",
            "song_id",
        ),
        json.dumps({"song_id": "S", "title": "é" * 129}): ("too_long", "title"),
    }
    errors = [row.fault for row in load_songs(spark, expected)]
    assert {
        error.raw_text: (error.reason, error.column_name) for error in errors
    } == expected


def test_text_columns_preserve_source_values(spark):
    expected = {
        '""': "",
        '" a "': " a ",
        f'"{"é" * 128}"': "é" * 128,
        '"\\ud83c\\udfb5"': "🎵",
        '"say \\"x\\": 1.50"': 'say "x": 1.50',
        '":1.50"': ":1.50",
        '"[Intro]"': "[Intro]",
        "1.50": "1.50",
        "1E3": "1E3",
        "false": "false",
        '{"n":[1,{"m":2}]}': '{"n":[1,{"m":2}]}',
        "[1.10,12345678901234567890.5,1e2]": "[1.10,12345678901234567890.5,1e2]",
        '{"x": -1e400, "y|": ["1|", "|", "", "\\"2", null]}': '{"x":-1e400,"y|":["1|","|","","\\"2",null]}',
        '"[\\"|a\\"]"': '["|a"]',
        "null": None,
    }
    rows = load_songs(
        spark, [f'{{"song_id": "",\n "title" : {value}}}\n' for value in expected]
    )
    assert [(row.title, row.fault) for row in rows] == [
        (title, None) for title in expected.values()
    ]


def test_quoted_and_unquoted_numbers_are_truncated_exactly(spark):
    expected = {
        '" 218.93 "': 218,
        '""': None,
        "-0.9": 0,
        "0.99999999999999999999": 0,
        "123456789012345678.9": 123456789012345678,
    }
    rows = load_songs(
        spark, [f'{{"song_id": "S", "duration": {value}}}' for value in expected]
    )
    assert [(row.duration, row.fault) for row in rows] == [
        (duration, None) for duration in expected.values()
    ]


def test_decimal_scale_preserves_fractions_and_narrows_range(spark):
    texts = [
        f'{{"song_id": "S", "duration": {value}}}' for value in ("-73.9599", "1e15")
    ]
    valid_row, overflow_row = load_songs(
        spark, texts, records.with_scale(STAGING_SONGS, 3)
    )
    assert (valid_row.duration, overflow_row.fault.reason) == (
        Decimal("-73.959"),
        "bad_number",
    )


def test_blank_lines_are_skipped(spark):
    assert load_songs(spark, ["", " \r\n\t"]) == []


@pytest.mark.parametrize("parse", [with_json_members, with_tagged_members])
def test_syntax_check_agrees_with_a_strict_parser(spark, parse):
    rng = random.Random(0)

    def mutate(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'"\\:,{}[]01.e- \tab'])
                + text[index + rng.randrange(2) :]
            )
        return text

    def is_valid_json_object(text: str) -> bool:
        try:
            pairs = json.loads(text, object_pairs_hook=tuple)
        except ValueError:
            return False
        return isinstance(pairs, tuple) and len(dict(pairs)) == len(pairs)

    texts = [
        mutate('{"a":1.5,"b": "x\\":2","ab":{"a":[-1e1]},"":0}') for _ in range(20_000)
    ]
    parsed = parse(create_raw_lines_df(spark, texts), "raw_text")
    results = parsed.select("raw_text", is_well_formed(parsed.members)).collect()
    assert [
        text for text, is_valid in results if is_valid != is_valid_json_object(text)
    ] == []


def test_json_paths_map_to_columns_by_position(spark):
    paths = ["$.song", *JSON_PATHS[1:13], '$["artist"]', *JSON_PATHS[14:]]
    row = records.load_json_paths(
        create_raw_lines_df(spark, [log_line(userid="7")]), STAGING_EVENTS, paths
    ).first()
    assert (row.artist, row.song, row.userid, row.fault) == ("First", "Alpha", 7, None)


@pytest.mark.parametrize(
    "first_paths", [[], ["$.a", "$.b"], ["artist"], ["$['a']['b']"], ["$[0]"], [None]]
)
def test_mapping_requires_one_valid_json_path_per_column(first_paths):
    with pytest.raises(ValueError):
        records.mapped_keys([*first_paths, *JSON_PATHS[1:]], STAGING_EVENTS)


def test_parse_load_times_preserves_milliseconds_within_years_1_to_9999(spark):
    lines = [
        log_line(ts=-1, registration="1.9999e3"),
        log_line(registration=""),
        log_line(registration=253402300800000),
    ]
    validated = records.load_json_paths(
        create_raw_lines_df(spark, lines), STAGING_EVENTS, JSON_PATHS
    )
    parsed = records.parse_load_times(validated, "ts", "registration").orderBy(
        "line_no"
    )
    valid, empty, out_of_range = parsed.selectExpr(
        "ts", "string(registration)", "fault"
    ).collect()
    assert valid == (at("1969-12-31 23:59:59.999"), "1970-01-01 00:00:01.999", None)
    assert empty[1:] == (None, None)
    assert (out_of_range["fault"]["reason"], out_of_range["fault"]["column_name"]) == (
        "bad_time",
        "registration",
    )
