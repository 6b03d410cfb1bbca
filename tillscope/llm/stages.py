"""Checkpoint each stage of a long pipeline so that an interrupted run can resume."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.filesystem import Location
from tillscope.llm.tables import read_corpus_table
from tillscope.scratch import scratch_space, make_unique_name
from tillscope.sinks.files import is_complete, require_disjoint_paths, write_parquet
from tillscope.sources.listing import list_files
from tillscope.sources.tables import read_parquet

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def resume_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage], work_dir: str
) -> dict[str, DataFrame]:
    """Run or resume the stages, returning ``documents`` and each output by name, in stage order.

    Every stage must return the columns of ``documents``. Its output is checkpointed under
    ``work_dir``. A later call reuses the checkpoint if the stage names up to that point and the
    paths and sizes of the files under ``data_dir`` are unchanged. Other changes, such as to a
    stage's settings, do not invalidate checkpoints, so use a new ``work_dir`` after making them.

    Each attempt writes to its own directory, which is only used once it is complete. Nothing under
    ``work_dir`` is ever overwritten or deleted.
    """
    checkpoint_root = Location(spark, work_dir)
    require_disjoint_paths(Location(spark, data_dir), checkpoint_root)
    lineage_hash = hashlib.sha256(repr(list_files(spark, data_dir)).encode())
    docs = read_corpus_table(spark, data_dir, "documents")
    results = {"documents": docs}
    for name, stage in stages:
        lineage_hash.update(repr(name).encode())
        stage_dir = checkpoint_root / f"{name}_{lineage_hash.hexdigest()[:16]}"
        checkpoint = next(
            filter(
                is_complete, (stage_dir / attempt for attempt in stage_dir.children())
            ),
            None,
        )
        if checkpoint is None:
            checkpoint = stage_dir / make_unique_name("attempt")
            with scratch_space(spark):
                write_parquet(stage(spark, docs, data_dir), checkpoint)
        docs = results[name] = read_parquet(spark, docs.schema, checkpoint.path)
    return results
