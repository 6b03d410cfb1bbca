"""Write a corpus as Huffman-coded token ids sorted by ``doc_id``, and read it back.

The output directory holds files in the ``token_format`` layout and a manifest, which is written
last and lists them in order. Only the token counts and one row per file are collected to the driver.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from tillscope.filesystem import Location
from tillscope.llm.huffman import HuffmanCode, compute_code_lengths
from tillscope.llm.token_format import (
    DOCUMENT_DTYPE,
    encode_frames,
    encode_header,
    read_documents,
)
from tillscope.llm.tokenizing import Encoder
from tillscope.llm.words import rebatch_by_bytes
from tillscope.operators.arrays import register_pickle_by_value
from tillscope.operators.partitioning import MEGABYTE, estimated_bytes
from tillscope.scratch import intermediates, materialize
from tillscope.session import settings
from tillscope.task_files import new_file, open_file

MANIFEST_FILE = "manifest.json"

# Larger tasks get more hits in the encoder's word cache, so fewer words are re-encoded.
_INPUT_BYTES_PER_TASK = 128 * MEGABYTE
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * MEGABYTE}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize every text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    All files share one Huffman code, built from global token counts, with code words of at most
    ``max_code_bits``. Decoding can start at every ``block_ids``-th token. ``folder`` must be empty.

    Only ``doc_id`` and ``text`` are read. A null or empty text produces just ``end_id``, and texts
    are never truncated. Rows with a null ``doc_id`` sort last. Rows with a duplicate ``doc_id`` are
    all written, ordered by text hash. An empty table produces a manifest with no files.
    """
    spark = documents.sparkSession
    target = Location(spark, folder)
    if target.children():
        raise FileExistsError(f"{folder} is not empty")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, end_id)

    with intermediates(spark), settings(spark, _SMALL_ARROW_BATCH_CONF):
        tokenized = materialize(
            _with_ordinals(documents).mapInArrow(
                partial(_tokenize, tokenizer_json=tokenizer_json, end_id=end_id),
                "ordinal long, doc_id long, ids binary",
            )
        )
        lengths = compute_code_lengths(
            _count_token_ids(tokenized, encoder.n_ids, encoder.id_type), max_code_bits
        )
        target.make_folder()
        write_partition = partial(
            _write_token_files, target.uri(), lengths, block_ids, encoder.id_type
        )
        files = tokenized.mapInArrow(
            write_partition, "name string, n_documents long, n_tokens long"
        )
        manifest = {
            "end_id": end_id,
            "files": [file.asDict() for file in sorted(files.collect())],
        }
    (target / MANIFEST_FILE).write_text(json.dumps(manifest, indent=1))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for every document, using one task per file.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. A missing, truncated or corrupt file fails the read.
    """
    source = Location(spark, folder)
    files = json.loads((source / MANIFEST_FILE).read_text())["files"]
    offsets = [0, *accumulate(file["n_tokens"] for file in files)]
    uri = source.uri()

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from _decode_file(
                    f"{uri}/{files[index]['name']}", offsets[index], offsets[index + 1]
                )

    file_indices = spark.range(0, len(files), numPartitions=max(len(files), 1))
    return file_indices.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_ordinals(documents: DataFrame) -> DataFrame:
    """Return sorted ``ordinal, doc_id, text``, with increasing ordinals consecutive per partition."""
    spark = documents.sparkSession
    input_bytes = estimated_bytes(documents)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes // MEGABYTE + 1
    )
    n_partitions = max(
        min_partitions, min(shuffle_partitions, input_bytes // _INPUT_BYTES_PER_TASK)
    )

    text = coalesce("text", lit("")).alias("text")
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    return (
        documents.select(col("doc_id").cast("long"), text)
        # The source partition id breaks ties, so many identical rows can be split across partitions.
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(monotonically_increasing_id().alias("ordinal"), "doc_id", "text")
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(tokenizer_json, end_id)
    for batch in rebatch_by_bytes(batches):
        ids = _to_binary_array(*encoder.encode(batch["text"]))
        yield batch.drop_columns("text").append_column("ids", ids)


def _count_token_ids(
    tokenized: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            local_counts += np.bincount(
                _to_numpy_ids(batch["ids"], id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "seen": local_counts[local_counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, seen long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("seen").alias("seen")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _write_token_files(
    folder: str,
    lengths: np.ndarray,
    block_ids: int,
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one file per run of consecutive ordinals, named by the first. Retries are idempotent."""
    code = HuffmanCode(lengths)
    for first_ordinal, run in groupby(
        _split_consecutive_runs(batches), lambda pair: pair[0]
    ):
        entry = {
            "name": f"tokens-{first_ordinal:016x}.bin",
            "n_documents": 0,
            "n_tokens": 0,
        }
        with new_file(f"{folder}/{entry['name']}") as file:
            file.write(encode_header(code, block_ids))
            for _, batch in run:
                documents = np.zeros(len(batch), DOCUMENT_DTYPE)
                documents["doc_id"] = batch["doc_id"].fill_null(0)
                documents["no_id"] = batch["doc_id"].is_null()
                documents["n_tokens"] = pc.divide(
                    pc.binary_length(batch["ids"]), id_type.itemsize
                )
                ids = _to_numpy_ids(batch["ids"], id_type)
                file.writelines(encode_frames(code, block_ids, documents, ids))
                entry["n_documents"] += len(documents)
                entry["n_tokens"] += len(ids)
        yield pa.RecordBatch.from_pylist([entry])


def _split_consecutive_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at gaps in the ordinals, yielding each slice with its run's first ordinal."""
    first_ordinal = next_ordinal = None
    for batch in rebatch_by_bytes(batches, "ids"):
        ordinals = batch["ordinal"].to_numpy()
        gaps = (np.flatnonzero(np.diff(ordinals) != 1) + 1).tolist()
        for start, stop in zip([0, *gaps], [*gaps, len(batch)], strict=True):
            if ordinals[start] != next_ordinal:
                first_ordinal = int(ordinals[start])
            next_ordinal = ordinals[stop - 1] + 1
            yield first_ordinal, batch[start:stop]


def _decode_file(uri: str, start: int, end: int) -> Iterator[pa.RecordBatch]:
    with open_file(uri) as file:
        for documents, ids in read_documents(file):
            token_counts = documents["n_tokens"].copy()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["no_id"].copy()
                    ),
                    "start": start + np.cumsum(token_counts) - token_counts,
                    "n_tokens": token_counts,
                    "ids": _to_binary_array(
                        ids.astype("<u4", copy=False), token_counts
                    ),
                }
            )
            start += len(ids)
    if start != end:
        raise ValueError(
            f"{uri} does not hold the number of tokens that the manifest states"
        )


def _to_binary_array(ids: np.ndarray, token_counts: np.ndarray) -> pa.Array:
    offsets = pa.array(
        np.append(0, np.cumsum(token_counts)) * ids.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(token_counts), [None, offsets, pa.py_buffer(ids)]
    )


def _to_numpy_ids(column: pa.Array, id_type: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), id_type)


register_pickle_by_value(__name__)
