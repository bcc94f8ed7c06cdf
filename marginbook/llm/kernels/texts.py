"""Helpers for converting Arrow arrays of UTF-8 texts to flat byte buffers and integer word ids."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Separator bytes for the two ways of splitting text into words.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2 * 2**20


def flatten(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def unflatten(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts of at most ``max_bytes`` each. A longer text gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of values between consecutive offsets. An empty segment sums to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def build_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into ``num_rows`` lists by row index. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def compute_fingerprints(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary string that is stable across tasks."""
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def pack_prefix_bytes(words: pa.Array, num_bytes: int) -> np.ndarray:
    """Pack the first ``num_bytes`` (1 to 8) of each binary string, zero-padded, into an order-preserving integer."""
    data, offsets = flatten(words)
    first_eight = np.ndarray(len(data) + 1, ">u8", data + bytes(8), strides=1)[
        offsets[:-1]
    ]
    prefix_bits = 8 * np.minimum(np.diff(offsets), num_bytes).astype(np.uint64)
    return first_eight >> (64 - prefix_bits) << (8 * num_bytes - prefix_bits)


def lookup_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    if not len(sorted_keys):
        return np.zeros(keys.shape, np.int64)
    positions = np.searchsorted(sorted_keys, keys)
    return np.where(
        sorted_keys.take(positions, mode="clip") == keys, positions, len(sorted_keys)
    )


@dataclass(frozen=True)
class TokenizedWords:
    """The dictionary-encoded words of a batch of texts, with ASCII letters lowercased.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word of each text.
        offsets: The start offset of each text in ``ids``, followed by the total word count.
        starts: The start byte offset of each word, relative to the start of the first text.
        ends: The exclusive end byte offset of each word.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedWords:
    """Split each text into maximal runs of non-separator bytes."""
    data, offsets = flatten(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_bytes = data.translate(bytes(range(256)).lower(), separators)
    encoded = unflatten(word_bytes, sizes_to_offsets(ends - starts)).dictionary_encode()
    return TokenizedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )
