"""Test induced suffix sorting and substring deduplication against brute-force references."""

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, apply_random_edits, generate_prose
from tests.support import assert_rows_equal
from tillscope.llm import rows as row_helpers
from tillscope.llm.anchors import AnchorFinder
from tillscope.llm.induced_sorting import sort_suffixes
from tillscope.llm.repeats import remove_repeats
from tillscope.llm.spill import SpillConfig

phrase_strategy = st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=6).map(
    bytes
)
repetitive_texts_strategy = st.lists(
    st.builds(bytes.__mul__, phrase_strategy, st.integers(1, 9)), min_size=1, max_size=8
)


@settings(deadline=None, max_examples=150)
@given(
    repetitive_texts_strategy.map(b"".join),
    st.sampled_from([1, 4, 300]),
    st.sampled_from([2, 7, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(text, max_lcp, block_size):
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, max_lcp, SpillConfig(64, block_size)
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert suffix_array.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    expected_lcp = (
        min(max_lcp, len(os.path.commonprefix(pair))) for pair in pairwise(suffixes)
    )
    assert lcp.tolist() == [0, *expected_lcp, 0]


def test_suffix_sort_peak_memory_is_below_shard_size():
    text = np.tile(np.random.default_rng(7).integers(0, 20, 500_000, np.uint8), 2)
    tracemalloc.start()
    try:
        _, lcp = sort_suffixes(
            text, 256, 200, SpillConfig(array_bytes=8192, block=2048)
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(text)
    assert (lcp == 200).sum() == 500_000 - 199


@settings(deadline=None, max_examples=50)
@given(repetitive_texts_strategy.map(b"".join), st.integers(1, 12), st.integers(1, 12))
def test_equal_windows_have_equal_cores(text, window_length, step):
    window_cores = [
        (text[start : start + window_length], core)
        for first_start, n_windows, core in AnchorFinder(window_length).cores(
            text, step
        )
        for start in range(first_start, first_start + n_windows)
    ]
    assert len(window_cores) == max(len(text) - window_length + 1, 0)
    assert len(set(window_cores)) == len(dict(window_cores))


def compute_expected_rows(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[offset : offset + length] for offset in range(len(text) - length + 1)]
        for text in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    result = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows, strict=True):
        duplicate_mask = bytearray(len(text))
        for offset, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        retained = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                [start for start, _ in spans],
                [end for _, end in spans],
                retained,
            )
        )
    return result


@pytest.mark.parametrize(
    ("length", "shard_bytes", "max_broadcast"), [(200, 4 << 20, 1000), (40, 2000, 0)]
)
def test_removes_all_repeated_windows(
    spark, monkeypatch, length, shard_bytes, max_broadcast
):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = random.Random(8)
    passage, base_text, self_repeat, at_threshold, below_threshold = (
        generate_prose(rng, 60) for _ in range(5)
    )
    long_text = generate_prose(rng, 25_000)
    texts = [
        *(
            f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 20)}"
            for _ in range(40)
        ),
        *(apply_random_edits(rng, base_text, 1) for _ in range(15)),
        *(f"{delimiter}{at_threshold[:length]}{delimiter}" for delimiter in "<>"),
        *(
            f"{delimiter}{below_threshold[: length - 1]}{delimiter}"
            for delimiter in "[]"
        ),
        *(
            long_text,
            long_text[60_000:70_000],
            f"{self_repeat} and {self_repeat}",
            "é" * 300 + "è",
            "x" * length,
        ),
        *("y" * (length + 1), "ab" * 40_000, "short", "short", "", None),
    ]
    rows = [
        *enumerate(texts),
        (None, generate_prose(rng, 70)),
        (None, generate_prose(rng, 70)),
        (0, generate_prose(rng, 70)),
    ]
    rows += [(-1, generate_prose(rng, 70))] * 2
    result_df = remove_repeats(
        make_documents_df(spark, rows),
        length,
        shard_bytes,
        SpillConfig(array_bytes=4096),
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_bytes", "spans.start", "spans.end", "kept"),
        compute_expected_rows(rows, length),
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
