"""End-to-end tests for the daily job, including reruns and resuming after interruptions."""

from decimal import Decimal

import pytest

from tests.support import purchase, collect_rows, table
from tillscope.analytics.quality import reconcile_purchases
from tillscope.plans.daily_run import DailyRun
from tillscope.plans.ledger import RunLedger
from tillscope.schemas import METRICS_SCHEMA, PURCHASE_SCHEMA, REVIEW_SCHEMA
from tillscope.session import settings

FRESH_METRICS = [(1, Decimal(10), 2, 4), (2, Decimal(20_000), 0, 1), (3, None, 1, 1)]


@pytest.fixture
def purchases(spark):
    rows = [purchase(1, 2), purchase(1, 3, detail='a,\n"b"'), purchase(2, 20_000)]
    return table(spark, PURCHASE_SCHEMA, [*rows, purchase(3, None), purchase(None)])


@pytest.fixture
def reviews(spark):
    return table(
        spark,
        REVIEW_SCHEMA,
        [("1", "so\ngood"), (" 01", "bad"), ("2", None), ("3", "GOOD")],
    )


def test_dashboard_is_built_from_export(purchases, reviews, tmp_path):
    export_dir = tmp_path / "export"
    for _ in range(2):
        report = DailyRun(purchases, reviews, str(tmp_path)).export_dashboard(
            str(export_dir)
        )
    bins = ["0-9999", "20000-29999", "90000+"]
    assert collect_rows(report) == [(label, 1, 10_005.0) for label in bins]
    lines = [
        line
        for file in export_dir.glob("*.csv")
        for line in file.read_text().splitlines()[1:]
    ]
    assert sorted(lines) == ["1,10.0000,2,4", "2,20000.0000,0,1", "3,,1,1"]


def test_rejects_export_path_overlapping_lake(purchases, reviews, folder):
    with pytest.raises(ValueError, match="overlaps"):
        DailyRun(purchases, reviews, folder.path).export_dashboard(
            (folder / "raw").path
        )


def test_another_run_on_same_lake_invalidates_completed_stages(folder):
    RunLedger(folder, "a/b", resume=False).record("extract")
    assert RunLedger(folder, "a/b", resume=True).is_finished("extract")
    assert not RunLedger(folder, "a", resume=True).is_finished("extract")
    assert not RunLedger(folder, "a/b", resume=True).is_finished("extract")


def test_reconciliation_detects_missing_duplicate_and_modified_rows(spark):
    def make_row(month: int, **overrides) -> dict:
        return purchase(at=f"2024-{month:02d}-01", **overrides)

    source_rows = [
        make_row(1, detail=""),
        make_row(2),
        make_row(3),
        make_row(4, code="x", detail=None),
        make_row(5),
    ]
    target_rows = [
        make_row(1, detail=None),
        *[make_row(3)] * 3,
        make_row(4, code=None, detail="x"),
        make_row(5, code="a"),
    ]
    monthly_df = reconcile_purchases(
        table(spark, PURCHASE_SCHEMA, source_rows),
        table(spark, PURCHASE_SCHEMA, target_rows),
    )
    assert collect_rows(
        monthly_df.orderBy("invoice_month").select("n_copy", "is_identical")
    ) == [
        (1, True),
        (0, False),
        (3, False),
        (1, False),
        (1, False),
    ]
