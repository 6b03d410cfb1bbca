"""Tests for resuming pipeline stages after a failure or an input change."""

import pytest

from tests.llm.support import write_corpus
from tests.support import InjectedFailure, assert_rows_equal, with_failing_tasks
from tillscope.llm.stages import resume_stages


def write_dummy_corpus(directory, n_docs: int) -> str:
    directory.mkdir(exist_ok=True)
    return write_corpus(
        directory,
        documents=[(doc_id, "text", None, None, 4) for doc_id in range(n_docs)],
    )


def make_filter_stage(condition: str):
    return lambda spark, docs, data_dir: docs.where(condition)


def stopping(spark, docs, data_dir):
    return with_failing_tasks(docs)


def test_resume_skips_completed_stages(spark, tmp_path):
    data_dir = write_dummy_corpus(tmp_path / "tables", 10)
    work_dir = str(tmp_path / "work")

    def run_pipeline(even_stage, small_stage):
        results = resume_stages(
            spark, data_dir, [("even", even_stage), ("small", small_stage)], work_dir
        )
        assert list(results) == ["documents", "even", "small"]
        return results["small"].select("doc_id")

    with pytest.raises(InjectedFailure):
        run_pipeline(make_filter_stage("doc_id % 2 = 0"), stopping)
    assert_rows_equal(
        run_pipeline(stopping, make_filter_stage("doc_id < 5")), [(0,), (2,), (4,)]
    )
    assert_rows_equal(run_pipeline(stopping, stopping), [(0,), (2,), (4,)])


def test_recomputes_when_input_or_upstream_stages_change(spark, tmp_path):
    even_stage = ("even", make_filter_stage("doc_id % 2 = 0"))
    small_stage = ("small", make_filter_stage("doc_id < 5"))
    for n_docs, stages, expected_count in [
        (0, [even_stage], 0),
        (40, [even_stage], 20),
        (40, [small_stage, even_stage], 3),
    ]:
        data_dir = write_dummy_corpus(tmp_path / "tables", n_docs)
        results = resume_stages(spark, data_dir, stages, str(tmp_path / "work"))
        assert results["even"].count() == expected_count


def test_rejects_work_dir_inside_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        resume_stages(
            spark, write_dummy_corpus(tmp_path, 1), [], str(tmp_path / "work")
        )
