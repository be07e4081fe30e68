"""Hashing, grouping and lookup utilities for task-local NumPy and Arrow arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = ord(" ")
# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous group, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_by_group(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the sum of each contiguous group, or 0 for an empty group."""
    non_empty_sums = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    sums = np.zeros(len(sizes), non_empty_sums.dtype)
    sums[sizes > 0] = non_empty_sums
    return sums


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(values))


def count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element of `keys`, in input order."""
    keys = np.ascontiguousarray(keys)
    order = np.argsort(keys)
    run_lengths = find_runs(keys[order])[1]
    counts = np.empty(len(keys), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    return counts


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the size of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of space-prefixed texts, and the offsets of each prefix and the end.

    Nulls are treated as empty. The buffer is padded with eight trailing spaces for `hash_spans`.
    """
    prefixed = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), " "
    )
    offsets = sizes_to_offsets(pc.binary_length(prefixed).to_numpy())
    data = prefixed.buffers()[2][: offsets[-1]] if len(texts) else b""
    return bytes(data) + b" " * 8, offsets


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. `data` must extend eight bytes past the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    hashes[long_spans] += sum_by_group(
        hash_chunks(offsets, np.repeat(ends[long_spans], extra_chunks) - offsets),
        extra_chunks,
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = pack_texts(strings)
    return hash_spans(data, offsets[:-1] + 1, offsets[1:])


class HashIndex:
    """A compact hash table that maps distinct, uniformly distributed 64-bit keys to positions."""

    def __init__(self, keys: np.ndarray):
        bits = (2 * len(keys) + 1).bit_length()
        self._shift = 64 - bits
        order = np.argsort(keys)
        rank = np.arange(len(keys))
        # Linear probing: in sorted order, each key takes its home slot or the next free one.
        slots = np.maximum.accumulate(self._homes(keys[order]) - rank) + rank
        self._positions = np.full(max(2**bits, slots.max(initial=0) + 2), -1, np.int32)
        self._positions[slots] = order
        # Append a sentinel key for empty slots, which store position -1.
        self._keys = np.append(keys, np.uint64(0))

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the indexed array, or -1 if it is not found."""
        slots = self._homes(keys)
        positions = self._positions[slots]
        pending = np.flatnonzero(positions >= 0)
        while len(pending):
            candidates = positions[pending]
            pending = pending[
                (candidates >= 0) & (self._keys[candidates] != keys[pending])
            ]
            slots[pending] += 1
            positions[pending] = self._positions[slots[pending]]
        return positions


class BloomFilter:
    """A fixed-size Bloom filter for 64-bit keys. Allows false positives but no false negatives."""

    _PROBES = 8

    def __init__(self, size_bytes: int):
        self._bytes = np.zeros(size_bytes, np.uint8)

    def _places(self, keys: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        bits = (mix64(keys + np.uint64(probe)) % np.uint64(8 * len(self._bytes))).view(
            np.int64
        )
        return bits >> 3, (1 << (bits & 7)).astype(np.uint8)

    def add(self, keys: np.ndarray) -> None:
        """Add keys to the filter."""
        for probe in range(self._PROBES):
            np.bitwise_or.at(self._bytes, *self._places(keys, probe))

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter."""
        indices = np.arange(len(keys))
        for probe in range(self._PROBES):
            byte_offsets, mask = self._places(keys[indices], probe)
            indices = indices[self._bytes[byte_offsets] & mask != 0]
        return indices
