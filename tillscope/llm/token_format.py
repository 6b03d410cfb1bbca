"""The binary format of a token file. All numbers are little-endian.

Header
    ``TOKHUF01``, the vocabulary size (u32), tokens per block (u32), and one code length (u8) per
    token id.
Frames, repeated until the end of the file
    The document, token and stream byte counts, and the CRC-32 of the frame body (u32 each).
    For each document that starts in the frame: its id (i64), a null flag for the id (u8), and its
    token count (i64). For each block: its bit offset in the stream (u32). Then the bitstream.

A long document can span multiple frames.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from tillscope.llm.huffman import HuffmanCode
from tillscope.operators.arrays import register_pickle_by_value

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<i8")])
TOKENS_PER_FRAME = 1 << 20

_MAGIC = b"TOKHUF01"
_HEADER, _FRAME = "<8sII", "<IIII"


def encode_header(code: HuffmanCode, block_size: int) -> bytes:
    return (
        struct.pack(_HEADER, _MAGIC, len(code.lengths), block_size)
        + code.lengths.tobytes()
    )


def encode_frames(
    code: HuffmanCode, block_size: int, documents: np.ndarray, ids: np.ndarray
) -> Iterator[bytes]:
    """Encode ``DOCUMENT_DTYPE`` entries and their concatenated token ids as frames."""
    first_frame = (
        np.cumsum(documents["n_tokens"]) - documents["n_tokens"]
    ) // TOKENS_PER_FRAME
    for frame_index, start in enumerate(range(0, len(ids), TOKENS_PER_FRAME)):
        entries = documents[first_frame == frame_index]
        frame_ids = ids[start : start + TOKENS_PER_FRAME]
        stream, block_offsets = code.encode(frame_ids, block_size)
        body = entries.tobytes() + block_offsets.astype("<u4").tobytes() + stream
        yield struct.pack(
            _FRAME, len(entries), len(frame_ids), len(stream), zlib.crc32(body)
        ) + body


def read_documents(file: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``DOCUMENT_DTYPE`` entries that end in each frame and their concatenated ids."""
    magic, vocab_size, block_size = struct.unpack(
        _HEADER, _read(file, struct.calcsize(_HEADER))
    )
    if magic != _MAGIC:
        raise ValueError("this is no token file")
    code = HuffmanCode(np.frombuffer(_read(file, vocab_size), np.uint8))
    documents = np.empty(0, DOCUMENT_DTYPE)
    ids = np.empty(0, np.uint32)
    while first_byte := file.read(1):
        frame_header = first_byte + _read(file, struct.calcsize(_FRAME) - 1)
        n_documents, n_tokens, n_bytes, checksum = struct.unpack(_FRAME, frame_header)
        section_sizes = (
            n_documents * DOCUMENT_DTYPE.itemsize,
            4 * -(-n_tokens // block_size),
            n_bytes,
        )
        entries, block_offsets, stream = (_read(file, size) for size in section_sizes)
        if zlib.crc32(stream, zlib.crc32(entries + block_offsets)) != checksum:
            raise ValueError("a frame of the token file is damaged")

        blocks = code.decode(stream, np.frombuffer(block_offsets, "<u4"), block_size)
        ids = np.concatenate([ids, blocks.reshape(-1)[:n_tokens]])
        documents = np.concatenate([documents, np.frombuffer(entries, DOCUMENT_DTYPE)])
        is_complete = np.cumsum(documents["n_tokens"]) <= len(ids)
        n_complete_tokens = documents["n_tokens"][is_complete].sum()
        yield documents[is_complete], ids[:n_complete_tokens]
        documents = documents[~is_complete]
        ids = ids[n_complete_tokens:]


def _read(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise ValueError("the token file is cut short")
    return data


register_pickle_by_value(__name__)
