"""Batch word tokenization: word offsets, hashing and span removal."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from spokewise.llm.arrays import (
    SPACE_BYTE,
    GOLDEN_GAMMA,
    to_list_array,
    sum_by_group,
    hash_spans,
    list_sizes,
    mix64,
    concat_ranges,
    pack_texts,
)

CUT_COLUMNS = "n_cut_words bigint, cut_spans array<struct<start: bigint, end: bigint>>, cut_text string"


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Split words on ASCII whitespace.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
# Split words on any non-alphanumeric ASCII character.
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class RunHasher:
    """Hashes any run of consecutive words in constant time using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        count = len(word_hashes)
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(count, GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._inverse_powers = np.cumprod(np.full(count, inverse))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts])


class TokenizedTexts:
    """The normalised words of a batch of texts, indexed consecutively across the batch.

    Text `i` has `counts[i]` words, starting at index `firsts[i]`. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self._raw, self._offsets = pack_texts(texts)
        self._normal = self._raw.translate(translation_table)
        is_word_byte = np.frombuffer(self._normal, np.uint8) != SPACE_BYTE
        word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = word_bounds[0::2].copy()
        self._ends = word_bounds[1::2].copy()
        text_bounds = np.searchsorted(self._starts, self._offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self._normal, self._starts, self._ends)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def spelled(self, start: int, length: int) -> bytes:
        """Return a run of normalised words joined by single spaces."""
        return b" ".join(
            self._normal[self._starts[start] : self._ends[start + length - 1]].split()
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of `length` words within a text."""
        return concat_ranges(self.firsts, np.maximum(self.counts - length + 1, 0))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle start indices and lengths. A shorter, non-empty text is one shingle."""
        n_shingles = np.maximum(self.counts - length + 1, self.counts > 0)
        return concat_ranges(self.firsts, n_shingles), np.repeat(
            np.minimum(self.counts, length), n_shingles
        )

    def blocks(self, min_newlines: int) -> tuple[np.ndarray, np.ndarray]:
        """Return start indices and lengths of blocks delimited by at least `min_newlines` newlines."""
        newlines = np.flatnonzero(np.frombuffer(self._raw, np.uint8) == ord("\n"))
        newlines_before = np.bincount(
            np.searchsorted(self._starts, newlines), minlength=len(self) + 1
        )
        is_block_start = newlines_before >= min_newlines
        is_block_start[self.firsts] = True
        starts = np.flatnonzero(is_block_start[:-1])
        return starts, np.diff(starts, append=len(self))

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge half-open word runs into sorted, disjoint runs within each text."""
        _, starts, ends = merge_runs(self.text_of(starts), starts, ends)
        return starts, ends

    def runs_per_text(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Encode sorted runs as one `[start, end, ...]` list of text-relative indices per text."""
        text_indices = self.text_of(starts)
        bounds = np.column_stack([starts, ends]) - self.firsts[text_indices, None]
        return to_list_array(
            bounds.ravel(), 2 * np.bincount(text_indices, minlength=len(self.counts))
        )

    def runs_from(self, run_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the output of `runs_per_text`, clipping each run to the end of its text."""
        sizes = list_sizes(run_lists)
        clipped_bounds = np.minimum(
            run_lists.flatten().to_numpy(), np.repeat(self.counts, sizes)
        )
        starts, ends = (clipped_bounds + np.repeat(self.firsts, sizes)).reshape(-1, 2).T
        return starts[starts < ends], ends[starts < ends]

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, object]:
        """Remove the runs produced by `merged` from their texts and return the `CUT_COLUMNS`.

        Spans are half-open, zero-based character offsets into the original text. `cut_text` is
        null if nothing is removed, which avoids serializing unchanged texts back to Spark.
        """
        run_counts = np.bincount(self.text_of(starts), minlength=len(self.counts))
        byte_spans = zip(self._starts[starts].tolist(), self._ends[ends - 1].tolist())
        spans = [[] for _ in run_counts]
        texts = [None] * len(run_counts)
        for text_idx in np.flatnonzero(run_counts).tolist():
            byte_pos = self._offsets[text_idx] + 1
            char_pos = 0
            fragments = []
            for _ in range(run_counts[text_idx]):
                start, end = next(byte_spans)
                fragments.append(self._raw[byte_pos:start])
                span_start = char_pos + len(fragments[-1].decode())
                byte_pos = end
                char_pos = span_start + len(self._raw[start:end].decode())
                spans[text_idx].append({"start": span_start, "end": char_pos})
            texts[text_idx] = _join_fragments(
                [*fragments, self._raw[byte_pos : self._offsets[text_idx + 1]]]
            ).decode()
        n_removed = sum_by_group(ends - starts, run_counts)
        return {"n_cut_words": n_removed, "cut_spans": spans, "cut_text": texts}


def merge_runs(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open runs per group, sorted by group and start."""
    group_keys, group_indices = np.unique(groups, return_inverse=True)
    stride = int(ends.max(initial=0)) + 1
    starts = np.sort(group_indices * stride + starts)
    ends = np.sort(group_indices * stride + ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    group_indices, starts = np.divmod(starts[is_run_start], stride)
    return group_keys[group_indices], starts, ends[np.roll(is_run_start, -1)] % stride


def _join_fragments(fragments: list[bytes]) -> bytes:
    """Join the fragments around removed spans, keeping the whitespace with more newlines at each."""
    parts, separator = [], b""
    for fragment in fragments:
        body = fragment.strip()
        leading = fragment[: len(fragment) - len(fragment.lstrip())]
        separator = max(
            separator, leading, key=lambda space: (space.count(b"\n"), len(space))
        )
        if body:
            parts += [separator, body] if parts else [body]
            separator = fragment[len(leading) + len(body) :]
    return b"".join(parts)
