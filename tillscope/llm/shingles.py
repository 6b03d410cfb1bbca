"""Compute each text's set of word shingles, hashed to 64-bit tokens."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillscope.llm.words import rebatch_by_bytes, split_words
from tillscope.operators.arrays import (
    to_list_array,
    concat_ranges,
    register_pickle_by_value,
)

_SET_SCHEMA = "set_hash long, set_check long, n_shingles long, tokens array<long>"
_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def with_shingle_sets(
    texts: DataFrame, shingle_words: int, prefix_length: Callable[[int], int]
) -> DataFrame:
    """Replace the ``text`` column with ``set_hash, set_check, n_shingles, tokens``.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces a single
    shingle of all its words. ``set_hash`` and ``set_check`` are the two halves of a 128-bit hash of
    the set. ``tokens`` holds the smallest ``prefix_length(n_shingles)`` tokens.
    """
    passthrough_schema = texts.drop("text").schema

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            token_sets = list(_compute_token_sets(batch["text"], shingle_words))
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, token_sets)), "<i8"
            )
            prefixes = [tokens[: prefix_length(len(tokens))] for tokens in token_sets]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    "set_hash": digests[0::2],
                    "set_check": digests[1::2],
                    "n_shingles": [len(tokens) for tokens in token_sets],
                    "tokens": to_list_array(
                        np.concatenate(prefixes), [len(tokens) for tokens in prefixes]
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches,
        StructType([*passthrough_schema, *StructType.fromDDL(_SET_SCHEMA)]),
    )


def _compute_token_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle tokens of each text."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only shingle includes no words from the next text.
    padded_lengths = words.per_text + shingle_words - 1
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded_hashes = np.zeros(padded_lengths.sum() + shingle_words, np.uint64)
    padded_hashes[concat_ranges(starts, words.per_text)] = words.hashes()

    rolling_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]

    for start, n_words in zip(starts.tolist(), words.per_text.tolist(), strict=True):
        n_shingles = max(n_words - shingle_words + 1, min(n_words, 1))
        tokens = np.sort(rolling_hashes[start : start + n_shingles].view(np.int64))
        yield np.concatenate([tokens[:1], tokens[1:][tokens[1:] != tokens[:-1]]])


register_pickle_by_value(__name__)
