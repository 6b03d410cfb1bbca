"""Tests for directory overwrites, warehouse tables, batch tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support import assert_rows_equal, collect_rows, table
from tillscope.filesystem import Location
from tillscope.schemas import INT, STRING, build_schema
from tillscope.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_space,
    get_scratch_root,
    stored_step,
)
from tillscope.session import settings, run_concurrently
from tillscope.sinks.batches import BatchTable, KeyedTable
from tillscope.sinks.files import replace_csv, replace_parquet, require_disjoint_paths

NOTE_SCHEMA = build_schema(key=INT, text=STRING)


@pytest.fixture
def notes(spark):
    return lambda *rows: table(spark, NOTE_SCHEMA, rows)


def test_replace_parquet_overwrites_existing_output(notes, folder):
    replace_parquet(notes((1, "old"), (2, "old")), folder.path)
    assert collect_rows(replace_parquet(notes((3, "new")), folder.path)) == [(3, "new")]


@pytest.mark.parametrize("replace", [replace_parquet, replace_csv])
@pytest.mark.parametrize("target", ["", "thesis.txt"])
def test_replace_refuses_to_overwrite_unmanaged_files(notes, tmp_path, replace, target):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        replace(notes((1, "a")), str(tmp_path / target))
    assert (tmp_path / "thesis.txt").read_text() == "years of work"


def test_rejects_overlapping_input_and_output_paths(spark, folder):
    require_disjoint_paths(folder / "raw", folder / "raw2")
    for output in (
        folder,
        folder / "raw/clean",
        Location(spark, f"file://{folder.path}/x/../raw"),
    ):
        with pytest.raises(ValueError, match="overlaps"):
            require_disjoint_paths(folder / "raw", output)


def test_batch_table_is_idempotent_and_ignores_uncommitted_batches(
    notes, folder, tmp_path
):
    batch_table = BatchTable(folder, NOTE_SCHEMA)
    assert (
        collect_rows(batch_table.read())
        == collect_rows(batch_table.read_latest())
        == []
    )
    batch_table.add(0, notes((1, "first")))
    batch_table.add(0, notes((1, "again")))
    batch_table.add(1, notes((2, "half written")))
    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()

    reopened_table = BatchTable(folder, NOTE_SCHEMA)
    assert collect_rows(reopened_table.read()) == [(1, "first")]
    reopened_table.add(1, notes((2, "second")))
    assert_rows_equal(reopened_table.read(), [(1, "first"), (2, "second")])
    assert collect_rows(reopened_table.read_latest()) == [(2, "second")]


@pytest.mark.parametrize("max_folders", [2, 64])
def test_keyed_table_returns_latest_row_per_key(notes, folder, max_folders):
    keyed_table = KeyedTable(
        folder, NOTE_SCHEMA, ["key"], "text = 'gone'", max_folders=max_folders
    )
    keyed_table.add("a", notes((1, "old"), (2, "old"), (3, "old"), (None, "old")))
    keyed_table.add("b", notes((1, None), (2, "gone"), (3, "gone")))
    keyed_table.add("c", notes((3, "back"), (None, "new")))
    keyed_table.add("a", notes((1, "replayed")))
    assert_rows_equal(keyed_table.read(), [(1, None), (3, "back"), (None, "new")])
    assert collect_rows(keyed_table.lookup(notes((2, ""), (3, ""), (4, "")))) == [
        (3, "back")
    ]
    assert_rows_equal(keyed_table.read_latest(), [(3, "back"), (None, "new")])
    older_files = set(keyed_table.read().inputFiles()) ^ set(
        keyed_table.read_latest().inputFiles()
    )
    assert all("merged" in name for name in older_files) == (max_folders == 2)


def test_partial_compaction_keeps_tombstones_and_does_not_rewrite_old_files(
    notes, folder
):
    def open_table() -> KeyedTable:
        return KeyedTable(folder, NOTE_SCHEMA, ["key"], "text = 'gone'", max_folders=4)

    for key in range(12):
        open_table().add(key, notes((key, "kept")))
    old_files = set(open_table().read().inputFiles()) - set(
        open_table().read_latest().inputFiles()
    )
    for key in range(3):
        open_table().add(f"delete {key}", notes((key, "gone")))
    files = set(open_table().read().inputFiles()) - set(
        open_table().read_latest().inputFiles()
    )
    assert old_files < files
    assert ["merged" in name for name in files - old_files] == [True]
    assert_rows_equal(open_table().read(), [(key, "kept") for key in range(3, 12)])


def test_compaction_preserves_duplicate_rows_and_batch_ids(notes, folder):
    batch_table = BatchTable(folder, NOTE_SCHEMA, max_folders=2)
    for batch_id in (0, 1, 2, 0, 3):
        batch_table.add(batch_id, notes((1, "same")))
    assert collect_rows(BatchTable(folder, NOTE_SCHEMA).read()) == [(1, "same")] * 4


def test_scratch_space_cleans_up_only_its_own_tables(spark, notes):
    def get_first_file(df) -> Path:
        return Path(urlsplit(df.inputFiles()[0]).path)

    outer_file = get_first_file(materialize(notes((1, "a"))))
    with scratch_space(spark):
        (inner_file,) = run_concurrently(
            spark, lambda: get_first_file(materialize(notes((2, "b"))))
        )
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert outer_file.is_relative_to(checkpoint_dir) and inner_file.is_relative_to(
        checkpoint_dir
    )


def test_stored_step_keeps_result_and_deletes_intermediate_files(notes):
    intermediate_files = []

    @stored_step
    def duplicate_rows(df):
        materialized_df = materialize(df)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.union(materialized_df)

    assert collect_rows(duplicate_rows(notes((1, "a")))) == [(1, "a")] * 2
    assert intermediate_files and not any(
        Path(urlsplit(file).path).exists() for file in intermediate_files
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_scratch_root(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_temporary_child_rejects_existing_directory(folder):
    (folder / "kept").make_folder()
    with pytest.raises(FileExistsError), folder.temporary_child("kept"):
        pass
    assert folder.children() == ["kept"]


def test_settings_restores_spark_conf_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), settings(
        spark, {"spark.sql.shuffle.partitions": 1, "new": "x"}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf
