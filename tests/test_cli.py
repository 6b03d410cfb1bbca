"""End-to-end tests for every CLI command, invoked as a scheduler would invoke it."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.awkward_shop import HEADER
from tests.support import assert_rows_equal, purchase, collect_rows, table, write_tables
from tillscope.cli.commands import COMMANDS
from tillscope.cli.main import main
from tillscope.plans.loads import PurchaseHistory
from tillscope.plans.metrics_refresh import IncrementalMetrics
from tillscope.queries.catalog import QUERIES
from tillscope.schemas import PURCHASE_SCHEMA
from tillscope.scratch import make_unique_name

LOAD_DATE = date(2025, 4, 9)
SOURCES = "--purchases @/user_purchase.parquet --lake @/lake"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands '@' to a small dataset's directory and returns stdout."""
    write_tables(
        tmp_path,
        user_purchase=[purchase(1, 3)],
        movie_review=[("1", "good")],
        purchase_staging=[purchase(1, 4) | {"load_date": LOAD_DATE}],
        labelled_review=[(1, "superb", True, False), (2, "so good", True, False)],
        term_weights=[("superb", 2), ("so", 1)],
        stop_words=[("so",)],
    )
    (tmp_path / "reviews.csv").write_text('cid,review_str\n1,"so\ngood"\n1,superb\n')
    (tmp_path / "files").mkdir()
    (tmp_path / "files/good.csv").write_text(
        f"{HEADER}\n1,A,mug,2,4/9/2025 8:05,1.5,7,Norland\n"
    )
    (tmp_path / "files/bad.csv").write_text(f"{HEADER}\n1,A,mug\n")

    def run_command(command_line: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def name() -> str:
    return make_unique_name("shop.table")


@pytest.fixture
def read(spark, tmp_path):
    return lambda relative_path: spark.read.parquet(str(tmp_path / relative_path))


def test_classify_reviews(run, read):
    run(
        "classify-reviews --input @/reviews.csv --output @/clean --run-id first --keyword superb"
    )
    run("classify-reviews --input @/reviews.csv --output @/clean")
    assert collect_rows(read("clean")) == [
        ("1", True, "2025-04-08"),
        ("1", False, "2025-04-08"),
    ]
    with pytest.raises(ValueError, match="overlaps"):
        run("classify-reviews --input @/reviews.csv --output @")


def test_score_reviews(run, read):
    run(
        "score-reviews --input @/reviews.csv --model @/term_weights.parquet"
        " --stop-words @/stop_words.parquet --output @/scores --run-id now"
    )
    assert_rows_equal(read("scores"), [("1", 0, False, "now"), ("1", 2, True, "now")])


def test_warehouse_run_and_dashboard(spark, run, name):
    run(
        f"warehouse-run {SOURCES} --reviews @/reviews.csv --table {name} --table-root @/table"
    )
    assert collect_rows(spark.table(name)) == [(1, 6, 1, 2)]
    dashboard_output = run(f"show-dashboard --table {name} --table-root @/table")
    assert "0-9999" in dashboard_output
    assert dashboard_output == run(
        f"dashboard-run {SOURCES} --reviews @/reviews.csv --export @/out --resume"
    )


def test_report_export_handles_double_formatted_amounts(run, tmp_path):
    header = "customer_id,amount_spent,num_positive_reviews,num_reviews"
    (tmp_path / "old.csv").write_text(
        f"{header}\n1,19999.999999999996,1,2\n2,-1e3,1,2\n"
    )
    output = run("report-export --input @/old.csv")
    assert "20000-29999" in output and "9500.0" in output


def test_trained_model_replaces_keyword_classifier(spark, run, name):
    run("train-sentiment --data-dir @ --new-model @/model")
    run(
        f"dashboard-run {SOURCES} --reviews @/reviews.csv --export @/out --sentiment-model @/model"
    )
    assert "inserted" in run(
        f"upsert-metrics --lake @/lake --table {name} --table-root @/table"
    )
    assert collect_rows(spark.table(name)) == [(1, 6, 2, 2)]


def test_land_reviews_and_audit_extract(run, tmp_path):
    run("land-reviews --reviews @/reviews.csv --lake @/lake")
    with pytest.raises(ValueError, match="overlaps"):
        run("land-reviews --reviews @/lake/raw/movie_review --lake @/lake")
    run(f"extract-purchases {SOURCES}")
    assert "true" in run(f"audit-extract {SOURCES}")
    write_tables(tmp_path, user_purchase=[purchase(1, 4)])
    with pytest.raises(ValueError, match="differs from its source"):
        run(f"audit-extract {SOURCES}")


def test_load_purchases_and_backfill_dates(spark, run, name):
    table_args = f"--table {name} --table-root @/table"
    assert "bad.csv" in run(
        f"load-purchases --input @/files {table_args} --report @/report"
    )
    run(f"backfill-dates {table_args}")
    assert collect_rows(spark.table(name).select("invoice_date")) == [
        (datetime(2025, 4, 9, 8, 5),)
    ]


def test_quarantine_preview_and_refresh_copy(run):
    assert "malformed" in run(
        "quarantine-rejects --input @/files --output @/quarantine"
    )
    assert "unit_price: double" in run("preview-csv --input @/files/good.csv")
    assert "good.csv" in run("refresh-copy --lake @ --prefix files --output @/copy")


def test_incremental_daily_load(spark, run, name, folder):
    load_args = f"--data-dir @ --load-date {LOAD_DATE}"
    run(f"run-for-date {load_args} --table {name} --table-root @/table")
    run(f"update-metrics {load_args} --table-root @/metrics")
    run("import-history --data-dir @ --table-root @/history")
    run(f"append-load {load_args} --table-root @/history")
    assert collect_rows(spark.table(name)) == [(1, 7, 2, 2, LOAD_DATE)]
    assert collect_rows(IncrementalMetrics(folder / "metrics").read()) == [
        (1, 7, 2, 2, LOAD_DATE)
    ]
    assert PurchaseHistory(folder / "history").read().count() == 2
    with pytest.raises(ValueError, match="no lines were loaded"):
        run("update-metrics --data-dir @ --load-date 2030-01-01 --table-root @/metrics")


def test_stream_processes_new_files(spark, run, tmp_path):
    for expected_total in ("3.0000", "6.0000"):
        batch_df = table(spark, PURCHASE_SCHEMA, [purchase(1, 3)])
        batch_df.write.parquet(
            str(tmp_path / "live/user_purchase.parquet"), mode="append"
        )
        assert expected_total in run(
            "stream --job hourly-revenue --data-dir @/live --job-root @/job"
        )


def test_query_prints_or_saves_results(run, read):
    assert "3.0000" in run("query --name user_behaviour_metrics --data-dir @")
    run("query --name spend_concentration --data-dir @ --save-to @/saved")
    assert collect_rows(read("saved")) == [(1, 3, 1, 3, 1.0)]


@pytest.mark.parametrize("command", COMMANDS)
def test_help_includes_command_docstring(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert COMMANDS[command].__doc__ in capsys.readouterr().out


def test_docs_cover_every_command_and_query():
    repo_root = Path(__file__).parents[1]
    readme, query_docs = (
        repo_root.joinpath(f).read_text("utf-8")
        for f in ("README.md", "docs/queries.md")
    )
    assert [name for name in COMMANDS if f"`{name}" not in readme] == []
    assert [
        name
        for name in QUERIES
        if f"`{name}` | {QUERIES[name].summary}" not in query_docs
    ] == []
