"""Tests for bulk loads, daily loads, incremental metrics and the working copy."""

import gzip
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.awkward_shop import HEADER
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    list_data_files,
    purchase,
    collect_rows,
    table,
    write_files,
    write_tables,
)
from tillscope.plans import metrics_refresh
from tillscope.plans.consolidation import consolidate_exports
from tillscope.plans.loads import PurchaseHistory
from tillscope.plans.working_copy import list_working_copy, refresh_working_copy
from tillscope.queries.loading import invoice_preview_table
from tillscope.schemas import (
    CLEAN_REVIEW_SCHEMA,
    CSV_LINE_SCHEMA,
    METRICS_SCHEMA,
    PURCHASE_SCHEMA,
    REVIEW_SCHEMA,
    STAGED_PURCHASE_SCHEMA,
)

FIRST_LOAD = date(2025, 4, 9)
SECOND_LOAD = date(2025, 4, 10)
VALID_LINE = '1,007,"", 2 ,4/9/2025 8:05,1.0005,, Norland'


def make_csv_lines_df(spark, **files: list[str]):
    lines = [
        (name, *line) for name in files for line in enumerate([HEADER, *files[name]], 1)
    ]
    return table(
        spark, CSV_LINE_SCHEMA, [(line_id, *line) for line_id, line in enumerate(lines)]
    )


def make_staging_row(
    customer_id: int, load_date: date, date_text: str | None = None
) -> dict:
    return purchase(customer_id) | {
        "load_date": load_date,
        "invoice_date_str": date_text,
    }


def test_exports_are_merged_by_header_name(spark, tmp_path):
    files = {
        "a.csv": "x,y\n1,2\n,\n",
        "b/c.csv": 'z,Y,X\r\n0,"4\r\n",3\r\n',
        "d.csv": "y,z\n5,6\n",
    }
    write_files(tmp_path / "in", files)
    rejected_df = consolidate_exports(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), ["x", "y"]
    )
    assert collect_rows(rejected_df) == [("d.csv", ["x"])]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        [("a.csv", "1", "2"), ("a.csv", None, None), ("b/c.csv", "3", "4\r\n")],
    )


@pytest.mark.parametrize("n_lines", [0, 3, 40])
def test_preview_returns_up_to_five_input_rows(spark, tmp_path, n_lines):
    pairs = [
        (str(n // 2), datetime(2024, 1, n // 2) if n > 1 else None)
        for n in range(n_lines)
    ]
    purchases = [
        purchase(invoice=invoice, at=timestamp) for invoice, timestamp in pairs
    ]
    preview = collect_rows(
        invoice_preview_table(spark, write_tables(tmp_path, user_purchase=purchases))
    )
    assert len(preview) == min(5, n_lines)
    assert Counter(preview) <= Counter(pairs)


def test_append_load_is_idempotent_and_writes_only_affected_partitions(
    spark, folder, tmp_path
):
    history = PurchaseHistory(folder)
    history.import_history(
        table(
            spark,
            PURCHASE_SCHEMA,
            [purchase(at="2025-02-01"), purchase(at="2025-03-01")],
        )
    )
    initial_files = list_data_files(tmp_path)
    staged_rows = [
        make_staging_row(1, FIRST_LOAD, "3/1/2025 9:00"),
        make_staging_row(1, FIRST_LOAD, "junk"),
    ]
    for _ in range(2):
        history.append_load(
            FIRST_LOAD, table(spark, STAGED_PURCHASE_SCHEMA, staged_rows)
        )
    assert initial_files < list_data_files(tmp_path)
    assert not any(
        "2025-02" in str(file) for file in list_data_files(tmp_path) - initial_files
    )
    assert_rows_equal(
        history.daily_summary(),
        [(date(2025, 2, 1), 1, 0, 1), (date(2025, 3, 1), 2, 1, 2), (None, 1, 1, 1)],
    )


def test_import_history_writes_without_sorting(spark, folder):
    purchases = [
        purchase(at=datetime(2023 + i % 2, 1 + i // 2 % 12, 1)) for i in range(48)
    ]
    history = PurchaseHistory(folder)
    history.import_history(table(spark, PURCHASE_SCHEMA, purchases).coalesce(1))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert_rows_equal(history.daily_summary().select("n_lines"), [(2,)] * 24)


def test_incremental_metrics_apply_loads_idempotently_from_persisted_state(
    spark, folder
):
    staged_df = table(
        spark,
        STAGED_PURCHASE_SCHEMA,
        [make_staging_row(1, FIRST_LOAD), make_staging_row(2, FIRST_LOAD)],
    )
    with pytest.raises(ValueError, match="holds no metrics"):
        metrics_refresh.IncrementalMetrics(folder).apply_load(FIRST_LOAD, staged_df)
    metrics_refresh.IncrementalMetrics(folder).start_from(
        table(spark, PURCHASE_SCHEMA, [purchase(1, price=None), purchase(3)]),
        table(
            spark,
            REVIEW_SCHEMA,
            [("1", "good"), ("2", "bad"), ("2", "good"), ("3", None)],
        ),
    )
    for _ in range(2):
        metrics_refresh.IncrementalMetrics(folder).apply_load(FIRST_LOAD, staged_df)
    assert_rows_equal(
        metrics_refresh.IncrementalMetrics(folder).read(),
        [(1, 1, 2, 2, FIRST_LOAD), (2, 2, 1, 2, FIRST_LOAD), (3, 1, 0, 1, None)],
    )


def test_refresh_overwrites_entire_working_copy(spark, tmp_path):
    files = {
        "old/gone.csv": "a\n",
        "new/a.csv": "é\n\n\n",
        "new/deep/er/open.csv": "a\r\nb",
        "new/marked.csv": "\ufeffa\n",
        "newer/outside.csv": "a\n",
        "new/packed.csv.gz": gzip.compress(b"line\n" * 100),
        **dict.fromkeys(["new/_b.csv", "new/.c.csv", "new/_d/e.csv"], "a\n"),
        "new/empty.csv": "",
    }
    lake_dir = tmp_path / "lake"
    copy_dir = str(tmp_path / "copy")
    write_files(lake_dir, files)
    refresh_working_copy(spark, str(lake_dir), "old/", copy_dir)
    refresh_working_copy(spark, str(lake_dir), "new/", copy_dir)
    assert_rows_equal(
        list_working_copy(spark, copy_dir),
        [
            *(("a.csv", 3, 5), ("deep/er/open.csv", 1, 4), ("marked.csv", 1, 5)),
            *((name, 1, 2) for name in ("_b.csv", ".c.csv", "_d/e.csv")),
            *(("packed.csv.gz", 100, 500), ("empty.csv", 0, 0)),
        ],
    )
    modified_df = spark.read.parquet(copy_dir).replace("line", "x")
    modified_df.write.parquet(str(tmp_path / "altered"))
    assert ("packed.csv.gz", 100, 200) in collect_rows(
        list_working_copy(spark, f"{tmp_path}/altered")
    )
    refresh_working_copy(spark, str(lake_dir), "unused/", copy_dir)
    assert list_working_copy(spark, copy_dir).isEmpty()


def test_refresh_fails_on_corrupt_file(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "broken.csv.gz").write_text("not compressed")
    with pytest.raises(Py4JJavaError, match="broken.csv.gz"):
        refresh_working_copy(spark, str(tmp_path), "raw/", str(tmp_path / "copy"))


def test_refresh_copies_parquet_prefix_as_typed_rows(spark, tmp_path):
    (tmp_path / "clean/2024").mkdir(parents=True)
    for name in ("2024/one", "_two"):
        pq.write_table(
            make_arrow_table(CLEAN_REVIEW_SCHEMA, [("1", True, name)]),
            tmp_path / "clean" / name,
        )
    copy_dir = str(tmp_path / "copy")
    copied_df = refresh_working_copy(spark, str(tmp_path), "clean/", copy_dir)
    assert_rows_equal(
        copied_df, [(name, "1", True, name) for name in ("2024/one", "_two")]
    )
    assert_rows_equal(
        list_working_copy(spark, copy_dir), [("2024/one", 1), ("_two", 1)]
    )
    write_files(tmp_path, {"clean/notes.txt": "these are no rows"})
    with pytest.raises(Py4JJavaError, match="notes.txt"):
        refresh_working_copy(spark, str(tmp_path), "clean/", copy_dir)
