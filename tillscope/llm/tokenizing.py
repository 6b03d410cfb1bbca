"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from array import array
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillscope.operators.arrays import register_pickle_by_value

# Each task caches the ids of this many distinct words (about 80 MB) before clearing its cache.
MAX_CACHED_WORDS = 1_500_000
# The cache is cleared earlier if words are long, as in writing systems without spaces.
_MAX_CACHE_BYTES = 64 << 20

_SLOT_BITS = 22
_WORDS_PER_LOOKUP = 200_000
_WORDS_PER_CALL = 200
_TRAILING_PUNCTUATION = ".,;:!?*&%$#"
_SEPARATOR = "~"
_PROBE_TEXT = " One two,  three\tfour.\n\n5 67 it 's it?! no* ́e a b (c)\r\n"

# Latin, Greek and Cyrillic letters, none of which combines with the preceding letter.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Tokenizer steps and regex patterns that process these letters independently of their context.
_CHAR_LEVEL_STEPS = {"NFC", "Lowercase", "Whitespace", "WhitespaceSplit"}
_CHAR_LEVEL_PATTERNS = {
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}


class Encoder:
    """Encodes without special tokens, padding or truncation, and appends ``end_id`` to each text.

    Many tokenizers drop whitespace and never merge across it, or across the boundary between a
    letter and trailing punctuation. For those, a text's ids are the concatenation of its words'
    ids, so results are cached per word. A probe text detects whether the tokenizer works this way.

    Normalization and pre-tokenization take most of a tokenizer's time. When both are character
    level, their output is precomputed per letter and alphabetic words go straight to the model.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, remembered_words: int = MAX_CACHED_WORDS
    ):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.remembered_words = remembered_words
        self.n_ids = max(self.tokenizer.get_vocab_size(), end_id + 1)
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._separator = self._ids_of(_SEPARATOR)
        self._spellings = _build_normalized_letter_map(self.tokenizer)
        self._letters = "".join(map(chr, self._spellings))
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self.goes_by_word = len(self._separator) == 1 and np.array_equal(
            self._by_word(probe)[0], self._ids_of(_PROBE_TEXT)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Texts must not be null."""
        use_word_cache = self.goes_by_word
        ids, counts = (
            self._by_word(texts)
            if use_word_cache
            else self._one_by_one(texts.to_pylist())
        )
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self.id_type)

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ids_of(text) for text in texts]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, falling back to ``_one_by_one`` if any has the separator id."""
        ids = self._ids_of(f" {_SEPARATOR} ".join([*words, ""]))
        word_ends = np.flatnonzero(ids == self._separator)
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return ids[ids != self._separator], np.diff(word_ends, prepend=-1) - 1

    def _by_model(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the model. Matches ``_one_by_one`` if ``_spellings`` has every letter."""
        tokenize = self.tokenizer.model.tokenize
        letter_map = self._spellings
        ids_per_word = [
            [token.id for token in tokenize(word.translate(letter_map))]
            for word in words
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_word), self.id_type)
        return ids, np.fromiter(map(len, ids_per_word), np.int64, len(ids_per_word))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        text_starts = _get_offsets_and_data(word_lists.values)[0][
            word_lists.offsets.to_numpy()
        ]
        id_chunks = []
        token_offsets = np.zeros(len(text_starts), np.int64)
        for start in range(0, len(word_lists.values), _WORDS_PER_LOOKUP):
            words = _split_trailing_punctuation(
                word_lists.values[start : start + _WORDS_PER_LOOKUP]
            )
            cache_indices = self._learn(words)
            id_offsets, id_bytes = _get_offsets_and_data(self._ids.take(cache_indices))
            id_chunks.append(id_bytes.view(self.id_type))

            word_offsets = _get_offsets_and_data(words)[0]
            token_offsets += (
                id_offsets[np.searchsorted(word_offsets[:-1], text_starts)]
                // id_chunks[-1].itemsize
            )
            text_starts -= word_offsets[-1]
        return np.concatenate(id_chunks), np.diff(token_offsets)

    def _forget(self) -> None:
        # Every hash slot initially points to the empty word, which has no ids.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._ids = _ByteStringList(), _ByteStringList()

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any words that are missing.

        A hash collision, where a word's slot points to a different word, counts as a cache miss.
        """
        cache_bytes = len(self._words.data) + len(self._ids.data)
        if len(self._words) > self.remembered_words or cache_bytes > _MAX_CACHE_BYTES:
            self._forget()
        slots = _hash_to_slots(words)
        cache_indices = self._slots.take(slots)
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(cache_indices), words)
        ).to_numpy()
        new_words = words.take(misses).dictionary_encode()

        is_letters_only = (
            pc.binary_length(
                pc.utf8_ltrim(new_words.dictionary, self._letters)
            ).to_numpy()
            == 0
        )
        new_indices = np.empty(len(is_letters_only), np.int32)
        for mask, encode in (
            (is_letters_only, self._by_model),
            (~is_letters_only, self._together),
        ):
            new_indices[mask] = self._remember(
                new_words.dictionary.filter(mask), encode
            )
        self._slots[slots[misses]] = cache_indices[misses] = new_indices[
            new_words.indices.to_numpy()
        ]
        return cache_indices

    def _remember(self, words: pa.Array, encode: Callable) -> np.ndarray:
        """Cache words with their ids from ``encode``, and return their cache indices."""
        cache_indices = len(self._words) + np.arange(len(words))
        if len(words):
            word_batches = batched(
                words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
            ids, counts = map(
                np.concatenate, zip(*map(encode, word_batches), strict=True)
            )
            self._words.extend(*_get_offsets_and_data(words))
            self._ids.extend(np.append(0, np.cumsum(counts)) * ids.itemsize, ids)
        return cache_indices


class _ByteStringList:
    """A compact, append-only list of byte strings. Index 0 holds the empty string."""

    def __init__(self):
        self.data = bytearray()
        self._bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def extend(self, offsets: np.ndarray, data: np.ndarray) -> None:
        self._bounds.frombytes((offsets[1:] + len(self.data)).tobytes())
        self.data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


def _build_normalized_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalized, pre-tokenized form inside a word.

    Letters that split a word are omitted. The map is empty if a letter's context could matter.
    """
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    steps = [
        json.loads(step.__getstate__())
        for step in (normalizer, pre_tokenizer)
        if step is not None
    ]
    if pre_tokenizer is None or not all(map(_is_char_level_step, steps)):
        return {}
    normalize = str if normalizer is None else normalizer.normalize_str
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if any(text.isalpha() or normalize(text).isalpha() for text in added_tokens):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalize(text))]

    letter_forms = {
        char: "".join(pre_tokenize(char))
        for char in _LETTERS
        if normalize(char).isalpha()
    }
    return {
        ord(char): form
        for char, form in letter_forms.items()
        if pre_tokenize(f"a{char}a") == [f"a{form}a"]
    }


def _is_char_level_step(step: dict) -> bool:
    match step:
        case {"normalizers": substeps} | {"pretokenizers": substeps}:
            return all(map(_is_char_level_step, substeps))
        case {"type": "Replace" | "Split", "pattern": {"Regex": pattern}}:
            return pattern in _CHAR_LEVEL_PATTERNS
        case {"type": "ByteLevel", "add_prefix_space": False}:
            return True
    return step["type"] in _CHAR_LEVEL_STEPS


def _get_offsets_and_data(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data bytes of a large string or binary array."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
    )


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes to a ``_SLOT_BITS``-bit slot."""
    offsets, data = _get_offsets_and_data(words)
    preceding_8_bytes = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
    lengths = np.diff(offsets).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8).astype(np.uint8)
    prefixes = preceding_8_bytes[8:][offsets[:-1]] << excess_bits
    suffixes = preceding_8_bytes[offsets[1:]] >> excess_bits
    hashes = (prefixes + lengths) * np.uint64(
        0xBF58476D1CE4E5B9
    ) + suffixes * np.uint64(0x94D049BB133111EB)
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split off trailing punctuation that follows an ASCII letter, reusing the same data bytes."""
    offsets, data = _get_offsets_and_data(words)
    split_offsets = (
        offsets[:-1]
        + pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    )
    split_indices = np.flatnonzero(
        (offsets[:-1] < split_offsets) & (split_offsets < offsets[1:])
    )
    split_indices = split_indices[
        np.strings.isalpha(data.view("S1")[split_offsets[split_indices] - 1])
    ]
    new_offsets = np.insert(offsets, split_indices + 1, split_offsets[split_indices])
    return pa.LargeStringArray.from_buffers(
        len(new_offsets) - 1, *map(pa.py_buffer, (new_offsets, data))
    )


register_pickle_by_value(__name__)
