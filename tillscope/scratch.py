"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillscope.filesystem import Location
from tillscope.session import settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Stack of directories for the active ``scratch_space`` contexts, innermost last.
_active_scratch_dirs: list[str] = []

# Directory of the current thread's innermost ``intermediates`` context.
_step_folder: ContextVar[Location | None] = ContextVar("step_folder", default=None)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
        root = sc.getCheckpointDir()
    return Location(spark, root)


def make_unique_name(label: str) -> str:
    """Return a directory or table name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique scratch path. Outside a scratch context, it is not cleaned up on exit."""
    if step_dir := _step_folder.get():
        return step_dir / make_unique_name(label)
    if _active_scratch_dirs:
        return Location(spark, _active_scratch_dirs[-1]) / make_unique_name(label)
    return (
        get_scratch_root(spark)
        / f"tillscope-{spark.sparkContext.applicationId}/{make_unique_name(label)}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store this process's scratch data in a new directory that is deleted when the block exits.

    DataFrames may read lazily from that directory, so write or show results inside the block.
    """
    with get_scratch_root(spark).temporary_child(
        make_unique_name("tillscope")
    ) as scratch_dir:
        _active_scratch_dirs.append(scratch_dir.path)
        try:
            yield
        finally:
            _active_scratch_dirs.remove(scratch_dir.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage, makes generated IDs stable and gives the optimizer accurate size stats.
    """
    return _store(rows, new_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Clean up the intermediate data that this thread writes in the block as early as possible.

    Spark removes shuffle files once the job that produced them finishes, and scratch tables
    created in the block are deleted on exit.
    """
    with (
        get_scratch_root(spark).temporary_child(
            make_unique_name("tillscope")
        ) as folder,
        settings(spark, _RELEASE_SHUFFLES),
    ):
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and clean up its ``intermediates``."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = new_scratch_folder(rows.sparkSession, "table")
        with intermediates(rows.sparkSession):
            return _store(step(rows, *args, **kwargs), output_dir)

    return wrapper


def _store(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
