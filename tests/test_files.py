from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest

from starflow.sources.archive import SONG_ARCHIVE, archive_song_files
from starflow.sources.delivery import Delivery, read_json_paths
from starflow.sources.files import list_source_files, read_files, read_lines
from tests.support import at, row_multiset, settings, write_data_folder, write_files

SONG_FILES = {
    "songs/A/B/a b+c%20é.json": " {\r\n}\n",
    "songs/B/c.json": "{}",
    "songs_old/d.json": "é",
    "songs.json": "x",
    "songs/B/empty.json": "",
    "songs/A/_b.json": "b",
    "songs/_X/.c.json": "c",
}


@pytest.fixture
def root(tmp_path):
    folder = tmp_path / "in [box]"
    write_files(folder, {**SONG_FILES, "Songs/other.json": "{}"})
    return folder


def test_reads_all_files_matching_prefix(spark, root):
    os.utime(root / "songs.json", (0, 86_400))
    files_df = read_files(spark, f"{root}/songs")
    assert row_multiset(files_df, "file_path", "raw_text") == Counter(
        SONG_FILES.items()
    )
    assert files_df.filter("file_path = 'songs.json'").first().modified_at == at(
        "1970-01-02"
    )


def test_trailing_slash_restricts_prefix_to_directory(spark, root):
    expected_paths = {(path,) for path in SONG_FILES if path.startswith("songs/")}
    assert (
        set(row_multiset(read_files(spark, f"{root}/songs/"), "file_path"))
        == expected_paths
    )
    assert (
        set(row_multiset(list_source_files(spark, f"{root}/songs/"), "file_path"))
        == expected_paths
    )


def test_listing_reports_sizes_in_bytes_and_includes_empty_files(spark, root):
    expected = [
        ("songs", path, path.rpartition("/")[0], len(text.encode()))
        for path, text in SONG_FILES.items()
    ]
    assert row_multiset(list_source_files(spark, f"{root}/songs")) == Counter(expected)


def test_parallel_listing_finds_all_files_in_wide_directory_tree(spark, tmp_path):
    file_contents = {f"songs/{i % 30}/{i}/{i}.json": "x" for i in range(700)}
    write_files(tmp_path, file_contents)
    assert row_multiset(
        read_files(spark, f"{tmp_path}/songs"), "file_path", "raw_text"
    ) == Counter(file_contents.items())


@pytest.mark.parametrize("prefix", ["absent", "hollow"])
def test_prefix_without_files_raises_on_read_but_not_on_listing(
    spark, tmp_path, prefix
):
    (tmp_path / "hollow" / "2021").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{tmp_path}/{prefix}")
    assert list_source_files(spark, f"{tmp_path}/{prefix}").isEmpty()


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, large_data_plans
):
    lines = [f"line {line_no}\r" * (line_no % 4) for line_no in range(1, 3001)]
    write_files(
        tmp_path,
        {"logs/big.json": "\n".join(lines) + "\n", "logs/1/small.json": "a\nb"},
    )
    (tmp_path / "logs/packed.json.gz").write_bytes(gzip.compress(b"z\n"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        numbered_df = read_lines(spark, f"{tmp_path}/logs", numbered=True)
    actual = row_multiset(numbered_df)
    assert row_multiset(
        read_lines(spark, f"{tmp_path}/logs"), "file_path", "raw_text"
    ) == row_multiset(numbered_df, "file_path", "raw_text")
    small_file_rows = [
        ("logs/1/small.json", 1, "a"),
        ("logs/1/small.json", 2, "b"),
        ("logs/packed.json.gz", 1, "z"),
    ]
    assert actual == Counter(
        [("logs/big.json", *line) for line in enumerate(lines, start=1)]
        + small_file_rows
    )


@pytest.mark.parametrize("visible", [{}, {"logs/a.json": "a\n"}])
def test_read_lines_includes_hidden_files_but_skips_checksums(spark, tmp_path, visible):
    hidden = {
        "logs/_b.json": "b\r\n\nbb",
        "logs/.c/c.json": "c\n",
        "logs/_SUCCESS": "",
        "logs/.gone.json.crc": "crc",
    }
    write_files(tmp_path, visible | hidden)
    expected = [
        ("logs/_b.json", 1, "b\r"),
        ("logs/_b.json", 2, ""),
        ("logs/_b.json", 3, "bb"),
    ]
    expected += [("logs/.c/c.json", 1, "c"), *((path, 1, "a") for path in visible)]
    assert row_multiset(
        read_lines(spark, f"{tmp_path}/logs", numbered=True)
    ) == Counter(expected)


def test_archive_is_readable_as_source_and_archiving_is_idempotent(
    spark, root, warehouse
):
    files_df = read_files(spark, f"{root}/songs")
    for _ in range(2):
        archive_song_files(warehouse, files_df)
    assert warehouse.partitions(SONG_ARCHIVE) == ["A", "B", "_X", "other"]
    assert len(warehouse.read(SONG_ARCHIVE).inputFiles()) == 4
    assert row_multiset(
        warehouse.read(SONG_ARCHIVE), "file_path", "file_text"
    ) == Counter(SONG_FILES.items())
    assert row_multiset(
        Delivery(spark, "", "", f"{warehouse.location}/song_archive").raw_songs
    ) == row_multiset(files_df)


def test_rejects_malformed_or_non_contiguous_jsonpaths_mapping(spark, tmp_path):
    write_files(tmp_path, {"mapping.json": '["$.a"]'})
    write_data_folder(tmp_path, log_jsonpaths=[{"column_no": 2, "json_path": "$.a"}])
    for name in ("mapping.json", "log_jsonpaths.parquet"):
        with pytest.raises(ValueError):
            read_json_paths(spark, f"{tmp_path}/{name}")
