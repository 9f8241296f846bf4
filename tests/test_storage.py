from __future__ import annotations

import dataclasses
import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from starflow.operators.constraints import ConstraintError
from starflow.storage.merge import append_missing, upsert
from starflow.storage.scratch import (
    RollingCheckpoint,
    CheckpointScope,
    materialize,
    create_scratch_folder,
)
from starflow.storage.warehouse import MissingTableError, Warehouse
from starflow.tables import ALL_TABLES, TIME, Table
from tests.support import row_multiset, data_files, warehouse_path, make_df, song

NOTES_TABLE = Table(
    "notes", {"n": "bigint", "text": "string"}, key="n", required=("n",)
)
PARTITIONED_TABLE = dataclasses.replace(NOTES_TABLE, partition_by="n div 10")
IDENTITY_TABLE = dataclasses.replace(
    NOTES_TABLE, columns={"id": "bigint", **NOTES_TABLE.columns}, identity="id"
)


def notes(spark, *rows):
    return make_df(spark, "n bigint, text string", list(rows))


def test_create_preserves_existing_rows_across_runs(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    warehouse.append(
        NOTES_TABLE, notes(spark, (1, "a")).select("text", "n", F.lit(0).alias("extra"))
    )
    reopened = Warehouse(spark, warehouse.location)
    reopened.create(NOTES_TABLE)
    reopened.append(NOTES_TABLE, notes(spark, (2, "b")))
    assert reopened.tables() == [NOTES_TABLE]
    assert row_multiset(warehouse.read(NOTES_TABLE)) == Counter([(1, "a"), (2, "b")])


def test_invalid_rows_are_quarantined(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, notes(spark, (1, None), (None, "b")))
    assert row_multiset(warehouse.read(NOTES_TABLE)) == Counter([(1, None)])
    assert row_multiset(
        warehouse.quarantined(NOTES_TABLE), "text", "fault.reason", "fault.column_name"
    ) == Counter([("b", "missing_required", "n")])


def test_strict_append_rejects_entire_batch_on_constraint_violation(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    with pytest.raises(ConstraintError, match="1 of 2 rows for notes .*column_name=n"):
        warehouse.append(NOTES_TABLE, notes(spark, (1, "a"), (None, "b")), strict=True)
    assert warehouse.read(NOTES_TABLE).isEmpty() and not data_files(warehouse)


@pytest.mark.parametrize("rows", [[], [(2, "b"), (21, "c"), (None, "d")]])
def test_append_can_be_rolled_back_and_republished(spark, warehouse, rows):
    warehouse.create(PARTITIONED_TABLE)
    warehouse.append(PARTITIONED_TABLE, notes(spark, (1, "a")))
    warehouse.append(PARTITIONED_TABLE, notes(spark, *rows), mark=("writer", 1))
    staged_write = warehouse.withdraw(PARTITIONED_TABLE)
    assert row_multiset(warehouse.read(PARTITIONED_TABLE)) == Counter([(1, "a")])
    assert (
        warehouse.quarantined(PARTITIONED_TABLE).isEmpty()
        and warehouse.mark(PARTITIONED_TABLE, "writer") is None
    )
    warehouse.publish(staged_write)
    assert row_multiset(warehouse.read(PARTITIONED_TABLE)) == Counter(
        [(1, "a"), *rows[:2]]
    )
    assert row_multiset(
        warehouse.quarantined(PARTITIONED_TABLE), "n", "text"
    ) == Counter(rows[2:])


def test_only_append_by_current_process_can_be_rolled_back(spark, warehouse, tmp_path):
    def assert_rollback_rejected(target: Warehouse) -> None:
        with pytest.raises(ValueError, match="not an append by this process"):
            target.withdraw(NOTES_TABLE)

    warehouse.create(NOTES_TABLE)
    assert_rollback_rejected(warehouse)
    warehouse.append(NOTES_TABLE, notes(spark, (1, "a")))
    assert_rollback_rejected(
        Warehouse(
            spark, str(shutil.copytree(warehouse_path(warehouse), tmp_path / "copy"))
        )
    )
    warehouse.replace(NOTES_TABLE, notes(spark, (2, "b")))
    assert_rollback_rejected(warehouse)


def test_task_failure_during_write_leaves_table_unchanged(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, notes(spark, (1, "a")))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id AS n", "IF(id = 99, raise_error('disk full'), 'x') AS text"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(NOTES_TABLE, failing_df, mark=("writer", 1))
    assert row_multiset(warehouse.read(NOTES_TABLE)) == Counter([(1, "a")])
    assert warehouse.mark(NOTES_TABLE, "writer") is None


def test_publish_fails_on_concurrent_write_conflict(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    staged_write = warehouse.draft(NOTES_TABLE, notes(spark, (1, "slow")))
    Warehouse(spark, warehouse.location).append(NOTES_TABLE, notes(spark, (2, "fast")))
    with pytest.raises(RuntimeError, match="another writer"):
        warehouse.publish(staged_write)
    assert row_multiset(warehouse.read(NOTES_TABLE)) == Counter([(2, "fast")])


def test_append_rejects_mismatched_table_definition(spark, warehouse):
    warehouse.create(NOTES_TABLE)
    with pytest.raises(ValueError, match="another declaration"):
        warehouse.append(PARTITIONED_TABLE, notes(spark, (1, "a")))


def test_identity_column_preserves_explicit_ids_and_continues_from_max(
    spark, warehouse
):
    warehouse.create(IDENTITY_TABLE)
    warehouse.append(
        IDENTITY_TABLE, notes(spark, (40, "a"), (7, "b")).selectExpr("*", "n AS id")
    )
    warehouse.append(IDENTITY_TABLE, notes(spark, (1, "c")))
    assert row_multiset(warehouse.read(IDENTITY_TABLE), "id", "text") == Counter(
        [(40, "a"), (7, "b"), (41, "c")]
    )


def test_drop_deletes_only_table_data_written_by_current_run(spark, warehouse):
    other_table = dataclasses.replace(NOTES_TABLE, name="other")
    warehouse.create(NOTES_TABLE, other_table)
    warehouse.append(other_table, notes(spark, (1, "stays")))
    (warehouse_path(warehouse) / "notes" / "foreign.parquet").write_text(
        "not written by the warehouse"
    )
    expected_files = data_files(warehouse)
    warehouse.append(
        NOTES_TABLE, notes(spark, (2, "goes"), (None, "faulty")), mark=("writer", 1)
    )

    reopened = Warehouse(spark, warehouse.location)
    reopened.drop("notes", NOTES_TABLE, "absent")
    with pytest.raises(MissingTableError):
        reopened.read(NOTES_TABLE)
    reopened.create(NOTES_TABLE)
    assert (
        reopened.read(NOTES_TABLE).isEmpty()
        and reopened.quarantined(NOTES_TABLE).isEmpty()
        and reopened.mark(NOTES_TABLE, "writer") is None
    )
    assert data_files(reopened) == expected_files and reopened.retired_folders() == []


@pytest.mark.parametrize(
    "table",
    [table for table in ALL_TABLES if table != TIME],
    ids=lambda table: table.name,
)
def test_257_byte_string_is_rejected_or_quarantined_without_truncation(
    spark, warehouse, table
):
    column = [
        name for name, data_type in table.columns.items() if data_type == "string"
    ][-1]
    other_exprs = (
        f"CAST('2021' AS {table.columns[name]}) AS {name}"
        for name in table.supplied
        if name != column
    )
    input_df = spark.range(2).selectExpr(
        *other_exprs, f"repeat('é', 128) || repeat(' ', id) AS {column}"
    )
    warehouse.create(table)
    with pytest.raises(ConstraintError, match="1 of 2 rows .*too_long"):
        warehouse.append(table, input_df, strict=True)
    warehouse.append(table, input_df)
    assert row_multiset(warehouse.read(table), column) == Counter([("é" * 128,)])
    assert row_multiset(
        warehouse.quarantined(table), column, "fault.column_name"
    ) == Counter([("é" * 128 + " ", column)])


def test_upsert_does_not_rewrite_unaffected_partitions(spark, warehouse):
    warehouse.create(PARTITIONED_TABLE)
    warehouse.append(PARTITIONED_TABLE, notes(spark, (1, "a"), (2, "b"), (11, "c")))
    unaffected_files = warehouse.read(PARTITIONED_TABLE, ["1"]).inputFiles()
    for text in ("x", "y", "z"):
        upsert(warehouse, PARTITIONED_TABLE, notes(spark, (2, text), (21, text)), ["n"])
    assert row_multiset(warehouse.read(PARTITIONED_TABLE)) == Counter(
        [(1, "a"), (2, "z"), (11, "c"), (21, "z")]
    )
    assert warehouse.read(PARTITIONED_TABLE, ["1"]).inputFiles() == unaffected_files
    assert len(warehouse.retired_folders("notes")) == 1


def test_append_missing_is_idempotent(spark, warehouse):
    warehouse.create(PARTITIONED_TABLE)
    for _ in range(2):
        append_missing(
            warehouse,
            PARTITIONED_TABLE,
            notes(spark, (1, None), (1, ""), (None, "faulty")),
            ["n", "text"],
        )
    assert row_multiset(warehouse.read(PARTITIONED_TABLE)) == Counter(
        [(1, None), (1, "")]
    )
    assert warehouse.quarantined(PARTITIONED_TABLE).count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_rolling_checkpoint_retains_latest_two_states(spark):
    checkpoint = RollingCheckpoint()
    state_df = spark.range(1)
    files = []
    for _ in range(4):
        state_df = checkpoint(state_df.selectExpr("id + 1 AS id"))
        files.append(Path(state_df.inputFiles()[0].removeprefix("file://")))
    assert state_df.first().id == 4
    assert [file.exists() for file in files] == [False, False, True, True]


def test_checkpoint_scope_deletes_its_checkpoints_on_exit(spark):
    with CheckpointScope() as checkpoint:
        intermediate_df = checkpoint(spark.range(3))
        result_df = materialize(intermediate_df)
    assert (
        result_df.count() == 3
        and not Path(intermediate_df.inputFiles()[0].removeprefix("file://")).exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "rows")
