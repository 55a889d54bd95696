"""Vectorized tokenization of text batches into flat arrays, avoiding per-word Python loops."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cartload.llm.memory import release_freed_memory

SLICE_BYTES = 1 << 20
_SPACE_BYTE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str, lower: bool = True) -> bytes:
    """Build a byte table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(
        _SPACE_BYTE if chr(byte) in separators else byte for byte in range(256)
    )
    return table.lower() if lower else table


ASCII_PUNCTUATION = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
WHITESPACE_TRANSLATION = build_translation_table(whitespace)
ALPHANUMERIC_TRANSLATION = build_translation_table(ASCII_PUNCTUATION)


class Words:
    """The words of a batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION):
        encoded = texts.fill_null("").cast(pa.large_binary())
        self._data = b" ".join([b"", *encoded.to_pylist(), b" " * 8]).translate(
            translation
        )
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE_BYTE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1) + 1
        self.bounds = np.searchsorted(self._edges, text_starts) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``positions``, or all words by default."""
        if not len(self):
            return pa.array([], pa.large_string())
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(self._edges) - 1, pa.py_buffer(self._edges), pa.py_buffer(self._data)
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if positions is None else positions)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Words up to 16 bytes need two loads and no loop."""
        starts = self._edges[0::2]
        ends = self._edges[1::2]
        sizes = ends - starts
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        prefixes = uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = splitmix64(prefixes + sizes.view(np.uint64) * _HASH_MULTIPLIER)
        over_8_bytes = np.flatnonzero(sizes > 8)
        hashes[over_8_bytes] = splitmix64(
            hashes[over_8_bytes] ^ uint64_view[ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
        spans = zip(starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist())
        digests = [
            xxhash.xxh3_64_intdigest(self._data[start:end]) for start, end in spans
        ]
        hashes[over_16_bytes] = np.array(digests, np.uint64)
        return hashes


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes or list elements of ``column``.

    This bounds a task's working memory regardless of how many rows Spark puts in a batch.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        starts = sizes_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy())[:-1]
        splits = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
        for start, end in pairwise([*splits, len(batch)]):
            yield batch.slice(start, end - start)
    release_freed_memory()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padding at the end."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    windows = hashes.copy()
    for offset in range(1, width):
        windows *= _HASH_MULTIPLIER
        windows += padded[offset : offset + len(hashes)]
    return splitmix64(windows)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the last one's end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
