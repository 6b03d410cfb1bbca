"""Exact substring deduplication across a corpus, with one suffix array per shard.

A *window* is a substring of ``min_bytes`` bytes at a given offset in a text. For exact results, all
occurrences of a window must land in the same shard, so windows are partitioned by a content-based
key, the *route*:

1. Windows whose anchor occurs only once in the corpus cannot be duplicates and are filtered out.
2. The rest are routed by the smallest hash among the passages that contain their anchor. Copies of
   a passage therefore share a route and are shuffled in long chunks.
3. Identical chunks are deduplicated. Routes that are still skewed are split into shorter chunks,
   keyed by progressively more of their content, so that no frequent passage overloads a task.
4. Routes are packed into shards. Identical windows are adjacent in a shard's suffix array.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    length,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tillscope.llm.anchors import WINDOWS_PER_SLICE, AnchorFinder, AnchorRuns
from tillscope.llm.induced_sorting import sort_suffixes
from tillscope.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    get_keyed_texts,
    join_by_row_key,
)
from tillscope.llm.spill import SpillConfig
from tillscope.llm.words import rebatch_by_bytes
from tillscope.operators.arrays import to_list_array, lengths, register_pickle_by_value
from tillscope.operators.partitioning import allow_skew_split
from tillscope.scratch import materialize, stored_step

DEFAULT_SPILL = SpillConfig()

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CHUNK_SCHEMA = "start long, route long, text binary, copies long"
_CHUNKS_PER_BATCH = 10_000
_NO_WINDOW, _UNIQUE, _REPEATED = range(3)


class _ShardingConfig(NamedTuple):
    min_bytes: int
    shard_bytes: int
    spill: SpillConfig


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 4 << 20,
    spill: SpillConfig = DEFAULT_SPILL,
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept`` for every row.

    Texts are treated as UTF-8 bytes. A byte is removed if it is part of a ``min_bytes`` substring
    that also occurs at any other position, in the same text or another. All occurrences are
    removed, including the first. ``spans`` are the maximal removed ranges as ``start, end``, and
    ``kept`` is the remaining text as binary, since a span may end inside a multibyte character.

    ``shard_bytes`` may far exceed executor memory; ``spill`` controls what a task keeps in memory.
    Neither affects the result.

    Only ``doc_id`` and ``text`` are read. A null text is treated as empty, and a text shorter than
    ``min_bytes`` is unchanged; longer texts are searched in full, without truncation. Empty input
    returns no rows. The entire text of a duplicate row counts as repeated. Null ids are passed
    through.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = get_keyed_texts(documents).withColumn("text", col("text").cast("binary"))
    repeats_df = _find_repeats_per_text(
        texts, _ShardingConfig(min_bytes, shard_bytes, spill)
    )
    return join_by_row_key(texts, repeats_df, keep_others=True).mapInArrow(
        lambda batches: (
            _remove_windows(batch, min_bytes) for batch in rebatch_by_bytes(batches)
        ),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


@stored_step
def _find_repeats_per_text(texts: DataFrame, sharding: _ShardingConfig) -> DataFrame:
    """Return each text's sorted runs of repeated windows as ``row_key, runs``."""
    chunks = join_by_row_key(
        texts, _assign_routes(texts, sharding.min_bytes)
    ).mapInArrow(
        lambda batches: (
            _split_by_route(batch, sharding.min_bytes)
            for batch in rebatch_by_bytes(batches)
        ),
        f"{ROW_KEY}, {_CHUNK_SCHEMA}",
    )
    steps = sorted(
        {sharding.min_bytes, max(1, sharding.min_bytes // 12), 1}, reverse=True
    )
    return (
        _find_repeated_windows(
            chunks.withColumnRenamed("row_key", "owner"), sharding, steps
        )
        .groupBy(col("owner").alias("row_key"))
        .agg(sort_array(collect_set(struct("start", "n_windows"))).alias("runs"))
    )


@stored_step
def _assign_routes(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each text's sorted runs of candidate windows and their routes as ``row_key, runs``."""
    runs = materialize(
        texts.mapInArrow(
            partial(_find_anchor_runs, min_bytes=min_bytes),
            f"{ROW_KEY}, start long, n_windows long, anchor long, recurs boolean",
        )
    )
    passage_hash = F.hash(
        "row_key.content_hash", floor(col("start") / WINDOWS_PER_SLICE)
    )
    routes = (
        runs.groupBy("anchor")
        .agg(
            F.min(passage_hash).alias("route"),
            F.sum(1 + col("recurs").cast("int")).alias("seen"),
        )
        .where("seen > 1")
    )
    return (
        runs.join(allow_skew_split(routes), "anchor")
        .groupBy("row_key")
        .agg(
            sort_array(collect_set(struct("start", "n_windows", "route"))).alias("runs")
        )
    )


def _find_repeated_windows(
    chunks: DataFrame, sharding: _ShardingConfig, steps: Sequence[int]
) -> DataFrame:
    """Return runs of repeated windows as ``owner, start, n_windows``.

    In both the input and the output, ``start`` is an offset into the parent text or chunk that
    ``owner`` identifies.
    """
    chunks = materialize(chunks.withColumn("digest", unhex(sha2("text", 256))))
    distinct_chunks = chunks.groupBy("route", "digest", "text").agg(
        F.sum("copies").alias("copies")
    )
    skewed_routes = materialize(
        chunks.select("route", "digest", length("text").alias("n_bytes"))
        .distinct()
        .groupBy("route")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .where(col("n_bytes") > sharding.shard_bytes // 4)
    )
    if not steps or skewed_routes.isEmpty():
        repeats_df = _search_shards(distinct_chunks, sharding)
    else:
        skewed_routes = broadcast_if_small(skewed_routes)
        subchunks = distinct_chunks.join(skewed_routes, "route", "semi").mapInArrow(
            partial(_split_chunks, min_bytes=sharding.min_bytes, step=steps[0]),
            f"owner binary, {_CHUNK_SCHEMA}",
        )
        repeats_df = _search_shards(
            distinct_chunks.join(skewed_routes, "route", "anti"), sharding
        )
        repeats_df = repeats_df.union(
            _merge_adjacent_runs(_find_repeated_windows(subchunks, sharding, steps[1:]))
        )
    return chunks.join(
        repeats_df.toDF("digest", "offset", "n_windows"), "digest"
    ).select("owner", (col("start") + col("offset")).alias("start"), "n_windows")


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge contiguous runs that have the same ``owner`` (gaps and islands)."""
    running_total = F.sum("n_windows").over(
        Window.partitionBy("owner").orderBy("start")
    )
    return (
        runs.withColumn("skipped", col("start") + col("n_windows") - running_total)
        .groupBy("owner", "skipped")
        .agg(F.min("start").alias("start"), F.sum("n_windows").alias("n_windows"))
        .drop("skipped")
    )


def _search_shards(chunks: DataFrame, sharding: _ShardingConfig) -> DataFrame:
    """Return each distinct chunk's runs of repeated windows as ``digest, start, n_windows``."""

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        shard_id, shard_size, prev_route = 0, 0, None
        for batch in rebatch_by_bytes(batches):
            for chunk in batch.to_pylist():
                if shard_size >= sharding.shard_bytes and chunk["route"] != prev_route:
                    shard_id, shard_size = shard_id + 1, 0
                shard_size = shard_size + len(chunk["text"])
                prev_route = chunk["route"]
                yield chunk | {"shard_no": shard_id}

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(assign_shards(batches), itemgetter("shard_no")):
            yield from _to_record_batches(
                search_shard(shard, sharding.min_bytes, sharding.spill)
            )

    return (
        chunks.repartition(xxhash64("route"))
        .sortWithinPartitions("route")
        .mapInArrow(search_partition, "digest binary, start long, n_windows long")
    )


def search_shard(
    chunks: Iterable[dict], min_bytes: int, spill: SpillConfig
) -> Iterator[dict]:
    """Spill a shard's chunks to disk, build their suffix array and yield runs of repeated windows."""
    entry_dtype = np.dtype(
        [("digest", "V32"), ("start", int), ("n_windows", int), ("copies", int)]
    )
    with spill.file() as text_file, spill.file() as entry_file:
        for chunk in chunks:
            n_windows = len(chunk["text"]) - min_bytes + 1
            fields = (chunk["digest"], text_file.tell(), n_windows, chunk["copies"])
            entry_file.write(np.array(fields, entry_dtype).tobytes())
            text_file.write(chunk["text"])
        text = np.memmap(text_file, np.uint8, "r").view(np.ndarray)
        entries = np.memmap(entry_file, entry_dtype, "r").view(np.ndarray)

    state = spill.array(len(text), np.uint8, _NO_WINDOW)
    for _, start, n_windows, copies in map(np.void.item, entries):
        state[start : start + n_windows] = _REPEATED if copies > 1 else _UNIQUE

    # Skip suffixes whose window would cross a chunk boundary.
    suffix_array, lcp = sort_suffixes(text, 256, min_bytes, spill)
    window_starts = np.empty(0, int)
    window_groups = np.empty(0, int)
    last_group_id = 0
    for block in spill.blocks(len(text)):
        group_ids = last_group_id + np.cumsum(lcp[block] < min_bytes)
        is_window = state[suffix_array[block]] != _NO_WINDOW
        window_starts = np.concatenate(
            [window_starts[-1:], suffix_array[block][is_window]]
        )
        window_groups = np.concatenate([window_groups[-1:], group_ids[is_window]])
        duplicate_idx = np.flatnonzero(window_groups[1:] == window_groups[:-1])
        state[window_starts[duplicate_idx]] = state[
            window_starts[duplicate_idx + 1]
        ] = _REPEATED
        last_group_id = group_ids[-1]

    for digest, start, n_windows, _ in map(np.void.item, entries):
        is_repeated = state[start : start + n_windows] == _REPEATED
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        for run_start, run_end in boundaries.reshape(-1, 2).tolist():
            yield {
                "digest": digest,
                "start": run_start,
                "n_windows": run_end - run_start,
            }


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    anchor_finder = AnchorFinder(min_bytes)
    for batch in rebatch_by_bytes(batches):
        texts = enumerate(batch["text"].to_pylist())
        if indexed_runs := [
            (i, runs) for i, text in texts for runs in anchor_finder.runs(text)
        ]:
            row_idx, slices = zip(*indexed_runs, strict=True)
            keys = batch["row_key"].take(
                np.repeat(row_idx, [len(runs.start) for runs in slices])
            )
            columns = map(np.concatenate, zip(*slices, strict=True))
            yield pa.record_batch([keys, *columns], ["row_key", *AnchorRuns._fields])


def _split_by_route(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Split texts into one chunk per maximal run of windows in the same route and slice."""
    row_idx = np.repeat(np.arange(len(batch)), lengths(batch["runs"]))
    start, n_windows, route = (
        field.to_numpy() for field in batch["runs"].flatten().flatten()
    )
    end = start + n_windows
    can_merge = (
        (row_idx[1:] == row_idx[:-1])
        & (route[1:] == route[:-1])
        & (start[1:] == end[:-1])
    )
    can_merge &= start[1:] % WINDOWS_PER_SLICE != 0
    is_first = np.append(True, ~can_merge)
    is_last = np.append(~can_merge, True)
    row_idx, start, end = (
        row_idx[is_first],
        start[is_first],
        end[is_last] + min_bytes - 1,
    )
    texts = batch["text"].to_pylist()
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(row_idx),
            "start": start,
            "route": route[is_first].astype(np.int64),
            "text": [
                texts[i][lo:hi]
                for i, lo, hi in np.column_stack([row_idx, start, end]).tolist()
            ],
            "copies": np.ones_like(start),
        }
    )


def _split_chunks(
    batches: Iterable[pa.RecordBatch], min_bytes: int, step: int
) -> Iterator[pa.RecordBatch]:
    anchor_finder = AnchorFinder(min_bytes)
    return _to_record_batches(
        {
            "owner": chunk["digest"],
            "start": start,
            "route": xxhash.xxh3_64_intdigest(core) >> 1,
            "text": chunk["text"][start : start + n_windows + min_bytes - 1],
            "copies": chunk["copies"],
        }
        for batch in rebatch_by_bytes(batches)
        for chunk in batch.to_pylist()
        for start, n_windows, core in anchor_finder.cores(chunk["text"], step)
    )


def _remove_windows(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Merge each text's runs of windows into byte spans and remove those spans from the text."""
    runs = batch["runs"].fill_null([])
    row_idx = np.repeat(np.arange(len(batch)), lengths(runs))
    start, n_windows = (field.to_numpy() for field in runs.flatten().flatten())
    end = start + n_windows + min_bytes - 1
    is_first = np.ones(len(row_idx), bool)
    is_first[1:] = (row_idx[1:] != row_idx[:-1]) | (start[1:] > end[:-1])
    row_idx = row_idx[is_first]
    start = start[is_first]
    end = end[np.roll(is_first, -1)]

    texts = batch["text"].to_pylist()
    kept_parts = [[] for _ in texts]
    offsets = [0] * len(texts)
    for i, lo, hi in np.column_stack([row_idx, start, end]).tolist():
        kept_parts[i].append(texts[i][offsets[i] : lo])
        offsets[i] = hi
    spans = pa.StructArray.from_arrays([start, end], type=_SPAN_TYPE)
    return pa.record_batch(
        {
            "doc_id": batch["row_key"].field("doc_id"),
            "n_bytes": [len(text) for text in texts],
            "spans": to_list_array(spans, np.bincount(row_idx, minlength=len(texts))),
            "kept": [
                b"".join([*kept_parts[i], text[offsets[i] :]])
                for i, text in enumerate(texts)
            ],
        }
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    return map(pa.RecordBatch.from_pylist, batched(rows, _CHUNKS_PER_BATCH))


register_pickle_by_value(__name__)
