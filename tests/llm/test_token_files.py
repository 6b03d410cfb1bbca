"""Test Huffman codes against exhaustive search and token files for lossless round trips."""

import os
import random
from io import BytesIO
from itertools import accumulate, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tests.llm.support import make_documents_df, generate_prose
from tests.support import collect_rows
from tillscope.llm.huffman import HuffmanCode, compute_code_lengths
from tillscope.llm.token_files import read_token_files, write_token_files
from tillscope.llm.token_format import (
    DOCUMENT_DTYPE,
    TOKENS_PER_FRAME,
    encode_frames,
    encode_header,
    read_documents,
)
from tillscope.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *"aAZéΣς'sſİ1.,!~́̌  \x1c\x00 \t\n\x0b\r\U0001f600",
    "<|endoftext|>",
]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def assert_ids_match_reference(
    encoder: Encoder, reference: Tokenizer, texts: list[str]
) -> None:
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, encoder.end_id]
        for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array([*counts, 0]), max_bits).tolist()
    valid_lengths = [
        [*candidate, 0]
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**length for length in candidate) <= 1
    ]
    assert lengths in valid_lengths
    assert np.dot(lengths, [*counts, 0]) == np.dot(valid_lengths, [*counts, 0]).min()


def test_code_words_are_canonical():
    stream, checkpoints = HuffmanCode(np.uint8([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3]), 3
    )
    assert stream.rstrip(b"\0") == bytes([0b0_10_110_11, 0b1_0000000])
    assert checkpoints.tolist() == [0, 6]


@pytest.mark.parametrize("max_bits", [10, 24])
def test_blocks_decode_independently(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** (np.arange(1000) % 40), max_bits))
    ids = np.random.default_rng(9).integers(0, 1000, 640)
    stream, checkpoints = code.encode(ids, 64)
    assert code.max_bits == max_bits
    assert (
        code.decode(stream, checkpoints[[9, 2]], 64) == ids.reshape(10, 64)[[9, 2]]
    ).all()


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(np.ones(9), 3)


def test_detects_corrupt_or_truncated_file():
    code = HuffmanCode(np.uint8([1, 1]))
    entries = np.array([(7, False, 90)], DOCUMENT_DTYPE)
    data = encode_header(code, 16) + b"".join(
        encode_frames(code, 16, entries, np.arange(90) % 2)
    )
    # The corruption is synthetic.
    for corrupt_data in (
        data[:-3],
        data[:-9] + b"\xff" + data[-8:],
        b"no token file at all",
    ):
        with pytest.raises(ValueError, match="token file"):
            list(read_documents(BytesIO(corrupt_data)))


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    rng = random.Random(10)
    encoder = Encoder(
        get_tokenizer_path(name).read_text(), end_id=70_000, remembered_words=900
    )
    assert encoder.goes_by_word == by_word
    for _ in range(6):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
            for _ in range(200)
        ]
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 70_000]
            for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_alphabetic_words_use_model_directly_and_are_cached():
    reference = Tokenizer.from_file(str(get_tokenizer_path()))
    encoder = Encoder(reference.to_str(), end_id=1)
    encoder.tokenizer = tokenizer_spy = Mock(wraps=encoder.tokenizer)
    for _ in range(2):
        assert_ids_match_reference(
            encoder, reference, ["Größe ΟΔΟΣ Привет", "", " unheard\tGröße  unheard\n"]
        )
    assert tokenizer_spy.encode_batch_fast.call_count == 0
    assert tokenizer_spy.model.tokenize.call_count == 4


def test_words_with_same_prefix_and_suffix_do_not_collide():
    reference = Tokenizer.from_file(str(get_tokenizer_path()))
    encoder = Encoder(reference.to_str(), end_id=1)
    words = [f"overlong{middle}compound" for middle in ("cat", "dog", "1-2", "owl")]
    for texts in (words, words[::-1], words[:1], words[1:]):
        assert_ids_match_reference(encoder, reference, texts)


@pytest.mark.parametrize("change", ["added word", "replacement", "split", "cased"])
def test_encoder_matches_tokenizer_with_custom_letter_handling(change):
    reference = Tokenizer.from_file(str(get_tokenizer_path()))
    if change == "added word":
        reference.add_tokens(["ograp"])
    elif change == "replacement":
        reference.normalizer = normalizers.Replace("ph", "f")
    elif change == "split":
        steps = [
            pre_tokenizers.Split(Regex("ph"), "isolated"),
            pre_tokenizers.Whitespace(),
        ]
        reference.pre_tokenizer = pre_tokenizers.Sequence(steps)
    else:
        reference.normalizer = normalizers.NFC()
    encoder = Encoder(reference.to_str(), end_id=1)
    assert encoder.goes_by_word
    assert_ids_match_reference(
        encoder, reference, ["Photography, İzmir and the photograph."]
    )


def test_round_trip_preserves_token_ids_and_order(spark, tmp_path):
    rng = random.Random(11)
    rows = [
        (doc_id, generate_prose(rng, rng.randrange(300))) for doc_id in range(-20, 200)
    ]
    rows += [(300, None), (301, ""), (302, "twice"), (302, "twice")]
    rows += [(303, "1234 " * (TOKENS_PER_FRAME // 3)), (None, "last")]
    shuffled_df = make_documents_df(spark, rng.sample(rows, len(rows)))
    write_token_files(
        shuffled_df, str(tmp_path / "ids"), str(get_tokenizer_path()), end_id=1
    )

    reference = Tokenizer.from_file(str(get_tokenizer_path()))
    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    expected = [
        (
            doc_id,
            end - len(doc_tokens),
            len(doc_tokens),
            np.array(doc_tokens, "<u4").tobytes(),
        )
        for (doc_id, _), doc_tokens, end in zip(
            rows, ids, accumulate(map(len, ids)), strict=True
        )
    ]
    assert collect_rows(read_token_files(spark, str(tmp_path / "ids"))) == expected
    with pytest.raises(FileExistsError):
        write_token_files(
            shuffled_df, str(tmp_path / "ids"), str(get_tokenizer_path()), end_id=1
        )


def test_empty_input_writes_manifest_without_data_files(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), str(get_tokenizer_path()), end_id=1
    )
    assert not list(tmp_path.glob("*.bin"))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
