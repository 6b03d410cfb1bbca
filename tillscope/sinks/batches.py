"""Incremental Parquet tables with exactly-once batch writes.

Plain Parquet has no ``MERGE`` and no transactions. These two sinks provide the minimal upsert and
atomic commit support that ``foreachBatch`` and the daily loads need.
"""

import re
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_sub, lit, max_by, pmod, unix_date
from pyspark.sql.types import StructType

from tillscope.filesystem import Location
from tillscope.schemas import LONG, STRING, build_schema
from tillscope.sinks.files import is_complete, write_parquet
from tillscope.sources.tables import read_parquet, read_stream

_BATCH_FOLDER_PATTERN = re.compile(r"(\d+)-(.+)")
_MERGED_FROM_PREFIX = "merged-from-"
_PERIOD_COLUMN = "first_day"


class _Batch(NamedTuple):
    sequence: int
    label: str

    @property
    def first(self) -> int:
        """The sequence number of the oldest batch included in this directory."""
        is_compacted = self.label.startswith(_MERGED_FROM_PREFIX)
        return (
            int(self.label.removeprefix(_MERGED_FROM_PREFIX))
            if is_compacted
            else self.sequence
        )


class BatchTable:
    """An append-only table with one directory per batch, named ``<sequence>-<label>``.

    The label identifies the batch: a load date or a streaming batch ID. A directory is visible
    only once committed, so writes are atomic and retrying a batch after a restart is idempotent.
    Concurrent writers are not supported.

    Once the table reaches ``max_folders``, recent directories are compacted into one and are no
    longer read. Compaction never includes the batch being added. Pass ``None`` to disable it for
    snapshot tables, where only the latest batch is read.

    With ``days_per_folder``, each batch is partitioned into ranges of the date column ``day``, and
    reads for specific days prune the other partitions.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        days_per_folder: int | None = None,
        max_folders: int | None = 32,
    ):
        self.root = root
        self.schema = schema
        self.days_per_folder = days_per_folder
        self.max_folders = max_folders
        self._known_complete: set[_Batch] = set()
        self._as_of_own_write: list[_Batch] = []

    def has(self, label: object) -> bool:
        attempts = (batch for batch in self._batches() if batch.label == str(label))
        return any(map(self._is_complete, attempts))

    def add(self, label: object, df: DataFrame) -> None:
        """Append ``df`` as batch ``label``, unless that batch is already committed."""
        if self.has(label):
            return
        if self.max_folders and len(self._live_batches()) >= self.max_folders:
            self._merge_newer_folders()
        self._write(str(label), df)

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """Read all batches, optionally pruned to the partitions covering a ``day`` in ``days``."""
        return self._scan(self._live_batches(), days).select(*self.schema.names)

    def read_latest(self) -> DataFrame:
        """Read the most recently added batch."""
        return self._scan(self._latest()).select(*self.schema.names)

    def stream_latest(self) -> DataFrame:
        """Read the most recently added batch as a stream that emits its rows once."""
        (batch,) = self._latest()
        return read_stream(self.root.spark, self.schema, self._folder(batch).path)

    def _latest(self) -> list[_Batch]:
        appended = (
            batch
            for batch in reversed(self._batches())
            if batch.first == batch.sequence
        )
        return list(islice(filter(self._is_complete, appended), 1))

    def _batches(self) -> list[_Batch]:
        """List all batches, oldest first. As the only writer, an instance can cache the listing."""
        if self._as_of_own_write:
            return self._as_of_own_write
        matches = map(_BATCH_FOLDER_PATTERN.fullmatch, self.root.children())
        return [_Batch(int(match[1]), match[2]) for match in matches if match]

    def _live_batches(self) -> list[_Batch]:
        """List the committed batches not superseded by compaction, newest first."""
        live = []
        for batch in reversed(self._batches()):
            if (not live or batch.sequence < live[-1].first) and self._is_complete(
                batch
            ):
                live.append(batch)
        return live

    def _is_complete(self, batch: _Batch) -> bool:
        if batch not in self._known_complete and is_complete(self._folder(batch)):
            self._known_complete.add(batch)
        return batch in self._known_complete

    def _folder(self, batch: _Batch) -> Location:
        return self.root / f"{batch.sequence:010d}-{batch.label}"

    def _period(self) -> Column:
        """Return the partition column: the start of the date range containing ``day``."""
        day_offset = pmod(unix_date("day"), lit(self.days_per_folder))
        return date_sub("day", day_offset).cast(STRING).alias(_PERIOD_COLUMN)

    def _scan(
        self, batches: Sequence[_Batch], days: DataFrame | None = None
    ) -> DataFrame:
        folders = [self._folder(batch) for batch in batches]
        if self.days_per_folder and folders:
            listings = [(folder, set(folder.children())) for folder in folders]
            if days is None:
                partitions = {
                    name
                    for _, names in listings
                    for name in names
                    if name.startswith(_PERIOD_COLUMN)
                }
            else:
                periods = days.select(self._period()).distinct().collect()
                partitions = {
                    f"{_PERIOD_COLUMN}={first_day}" for (first_day,) in periods
                }
            folders = [
                folder / name
                for folder, names in listings
                for name in sorted(names & partitions)
            ]
        stored_schema = build_schema(*self.schema, batch_sequence=LONG)
        return read_parquet(
            self.root.spark, stored_schema, *(folder.path for folder in folders)
        )

    def _write(self, label: str, df: DataFrame) -> None:
        existing = self._batches()
        batch = _Batch(existing[-1].sequence + 1 if existing else 1, label)
        self._as_of_own_write = [*existing, batch]
        sequence_col = lit(batch.sequence).cast(LONG).alias("batch_sequence")
        df = df.select(*self.schema.names, sequence_col)
        if self.days_per_folder:
            df = df.select("*", self._period()).hint("rebalance", _PERIOD_COLUMN)
        write_parquet(
            df, self._folder(batch), _PERIOD_COLUMN if self.days_per_folder else None
        )

    def _merge_newer_folders(self) -> None:
        """Compact recent directories into one.

        Stops at one that spans more batches than all newer ones, to limit write amplification.
        """
        newest, *older = self._live_batches()
        to_compact = [newest]
        for batch in older:
            if batch.sequence - batch.first > newest.sequence - batch.sequence:
                break
            to_compact.append(batch)
        if len(to_compact) > 1:
            self._write(
                f"{_MERGED_FROM_PREFIX}{to_compact[-1].first}",
                self._condense(self._scan(to_compact)),
            )

    def _condense(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key, upserted by appending changed rows.

    Reads return the latest row for each key, unless the SQL predicate ``deleted_if`` marks it as a
    tombstone. If the table is partitioned by ``day``, that column must be one of the keys.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        keys: Sequence[str],
        deleted_if: str = "false",
        **layout_options,
    ):
        super().__init__(root, schema, **layout_options)
        self.keys = list(keys)
        self.deleted_if = deleted_if

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._scan(self._live_batches(), days))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, filtering before deduplicating."""
        versions = self._scan(self._live_batches(), days=keys_df)
        return self._current(versions.join(keys_df, self.keys, "left_semi"))

    def _current(self, versions: DataFrame) -> DataFrame:
        if len(self._live_batches()) > 1:
            versions = self._condense(versions)
        return versions.where(f"({self.deleted_if}) IS NOT TRUE").select(
            *self.schema.names
        )

    def _condense(self, df: DataFrame) -> DataFrame:
        value_columns = (name for name in self.schema.names if name not in self.keys)
        return df.groupBy(*self.keys).agg(
            *(max_by(name, "batch_sequence").alias(name) for name in value_columns)
        )
