"""Benchmark decontamination: find and remove test passages in training text.

The benchmark's normalised word windows (n-grams) are broadcast as a hash set. Each task hashes its
documents' windows and verifies every hash match against the words, so the corpus is never shuffled.

If the benchmark is too large for one broadcast, a size-bounded Bloom filter prefilters the corpus.
Only candidate documents are scanned against the shards, so the corpus is read at most twice.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import BloomFilter, HashIndex, find_runs
from spokewise.llm.tasks import (
    Columns,
    broadcast_model,
    make_text_udf,
    text_of,
    unique_column_name,
    with_lookup,
    with_derived_columns,
)
from spokewise.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    CUT_COLUMNS,
    RunHasher,
    TokenizedTexts,
)
from spokewise.sources.scratch import materialize_to_parquet

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
# The Bloom filter uses one byte per benchmark byte up to this cap. Beyond it, false positives rise.
MAX_SIEVE_BYTES = 64 * 2**20

_MATCHES_SCHEMA = (
    f"n_words bigint, item_ids array<string>, word_runs array<bigint>, {CUT_COLUMNS}"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a window of the benchmark (`item_id`, `text`).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. A window is
    `window_words` consecutive words of an item, or the entire item if it is shorter. Adds
    `n_words`, `n_hit` (words in any matched window), `item_ids` (distinct, sorted as strings),
    `hit_spans` (half-open character offsets) and `clean_text` (the text with those spans removed).

    Null and empty texts have no words and pass through to `clean_text` unchanged. Long texts are
    never truncated. Benchmark items are deduplicated, and an item with a null id still matches but
    is omitted from `item_ids`. A benchmark larger than `shard_bytes` is broadcast in shards of
    about that size, with one scan of the candidate documents per shard; the result is the same.
    """

    def build_columns(matches: Column) -> dict[str, Column]:
        return {
            "n_words": matches["n_words"],
            "n_hit": matches["n_cut_words"],
            "item_ids": matches["item_ids"],
            "hit_spans": matches["cut_spans"],
            "clean_text": F.coalesce(matches["cut_text"], text_col),
        }

    matches_col = unique_column_name(docs)
    scanned_df = _with_matches(
        docs, matches_col, benchmark, window_words, text_col, shard_bytes
    )
    return scanned_df.withColumns(build_columns(F.col(matches_col))).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the `"documents"` that `with_contamination` would flag, or only matched `"spans"`."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    matches_col = unique_column_name(docs)
    scanned_df = _with_matches(
        docs, matches_col, benchmark, window_words, text_col, shard_bytes
    )
    if remove == "documents":
        return scanned_df.filter(F.col(matches_col)["n_cut_words"] == 0).drop(
            matches_col
        )
    return scanned_df.withColumn(
        text_col, F.coalesce(F.col(matches_col)["cut_text"], text_col)
    ).drop(matches_col)


def _with_matches(
    docs: DataFrame,
    name: str,
    benchmark: DataFrame,
    window_words: int,
    text_col: str,
    shard_bytes: int,
) -> DataFrame:
    """Add the matches against the full benchmark as the `_MATCHES_SCHEMA` struct column `name`."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_of("text").alias("text")
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    text = text_of(text_col)
    if total_bytes <= shard_bytes:
        scan_result = _scan_for_matches(
            _broadcast_window_index(items, window_words), text
        )
        return with_derived_columns(docs, scan_result, lambda result: {name: result})

    items, num_shards = materialize_to_parquet(items), math.ceil(
        total_bytes / shard_bytes
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    shards = [items.filter(shard_id == i) for i in range(num_shards)]
    prefilter = broadcast_model(
        docs.sparkSession,
        _BloomPrefilter(shards, window_words, min(total_bytes, MAX_SIEVE_BYTES)),
    )
    prefilter_udf = make_text_udf(
        lambda texts: prefilter.value.sift(texts),
        f"is_clear boolean, {_MATCHES_SCHEMA}",
    )
    flagged_df = with_derived_columns(
        docs, prefilter_udf(text), lambda result: {name: result}
    )
    matches = F.col(name)
    clean_df = flagged_df.filter(matches["is_clear"]).withColumn(
        name, matches.dropFields("is_clear")
    )
    candidates_df = materialize_to_parquet(
        flagged_df.filter(~matches["is_clear"]).drop(name)
    )
    return clean_df.union(
        _with_shard_matches(candidates_df, name, shards, window_words, text)
    )


def _with_shard_matches(
    docs: DataFrame,
    name: str,
    shards: Sequence[DataFrame],
    window_words: int,
    text: Column,
) -> DataFrame:
    """Scan the documents against each shard in turn, merging all matches in the final scan."""
    join_key, match_dfs = F.sha2(text, 256), []
    for shard in shards[:-1]:
        window_index = _broadcast_window_index(shard, window_words)
        scanned_df = with_derived_columns(
            docs, _scan_for_matches(window_index, text), lambda result: {name: result}
        )
        scanned_df = scanned_df.select(
            join_key.alias("key"), f"{name}.word_runs", f"{name}.item_ids"
        )
        match_dfs.append(
            materialize_to_parquet(scanned_df.filter(F.array_size("word_runs") > 0))
        )
        window_index.destroy()
    agg_exprs = [
        F.flatten(F.collect_list(field)).alias(field)
        for field in ("word_runs", "item_ids")
    ]
    grouped_by_text = reduce(DataFrame.union, match_dfs).distinct().groupBy("key")
    lookup_df = materialize_to_parquet(
        grouped_by_text.agg(F.struct(*agg_exprs).alias("value"))
    )
    previous_matches = F.col(name)

    def merge_item_ids(matches: Column) -> dict[str, Column]:
        all_item_ids = F.array_sort(
            F.array_union(matches["item_ids"], previous_matches["item_ids"])
        )
        return {
            name: matches.withField(
                "item_ids", F.coalesce(all_item_ids, matches["item_ids"])
            )
        }

    final_scan = _scan_for_matches(
        _broadcast_window_index(shards[-1], window_words),
        text,
        previous_matches["word_runs"],
    )
    return with_derived_columns(
        with_lookup(docs, join_key, lookup_df, name), final_scan, merge_item_ids
    )


def _broadcast_window_index(items: DataFrame, window_words: int) -> Broadcast:
    return broadcast_model(
        items.sparkSession, _WindowIndex(items.toArrow(), window_words)
    )


def _scan_for_matches(
    window_index: Broadcast, text: Column, previous_runs: Column | None = None
) -> Column:
    scan_udf = make_text_udf(
        lambda *inputs: window_index.value.scan(*inputs), _MATCHES_SCHEMA
    )
    return scan_udf(text, F.lit(previous_runs).cast("array<bigint>"))


class _BloomPrefilter:
    """A Bloom filter over the windows of all shards. It can rule out a match, not confirm one."""

    def __init__(self, shards: Sequence[DataFrame], window_words: int, size_bytes: int):
        self._filter = BloomFilter(size_bytes)
        self._lengths = set()
        for shard in shards:
            words = TokenizedTexts(
                shard.toArrow()["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION
            )
            starts, lengths = words.shingles(window_words)
            self._filter.add(RunHasher(words.hashes)(starts, lengths))
            self._lengths.update(np.unique(lengths).tolist())

    def sift(self, texts: pa.Array) -> Columns:
        """Flag texts that cannot match as `is_clear`, with no-match `_MATCHES_SCHEMA` values."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
        is_clear = np.ones(len(texts), bool)
        hash_runs = RunHasher(words.hashes)
        for length in self._lengths:
            starts = words.windows(length)
            candidate_starts = starts[
                self._filter.candidates(hash_runs(starts, length))
            ]
            is_clear[words.text_of(candidate_starts)] = False
        empty_runs = np.empty(0, np.int64)
        empty_lists = [[]] * len(texts)
        return {
            "is_clear": is_clear,
            "n_words": words.counts,
            "item_ids": empty_lists,
            "word_runs": empty_lists,
            **words.cut(empty_runs, empty_runs),
        }


class _WindowIndex:
    """A hash index of benchmark windows that also stores their words to verify matches."""

    def __init__(self, items: pa.Table, window_words: int):
        self._item_ids = items["item_id"].to_pylist()
        self._words = TokenizedTexts(
            items["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION
        )
        starts, lengths = self._words.shingles(window_words)
        hashes = RunHasher(self._words.hashes)(starts, lengths)
        order = np.argsort(hashes)
        group_starts = find_runs(hashes[order])[0]
        self._index = HashIndex(hashes[order][group_starts])
        self._bounds = np.append(group_starts, len(order)).astype(np.int32)
        self._firsts = starts[order].astype(np.int32)
        self._item_lengths = np.minimum(self._words.counts, window_words)

    def scan(self, texts: pa.Array, previous_runs: pa.ListArray) -> Columns:
        """Return the `_MATCHES_SCHEMA` columns, including word runs matched by previous shards."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
        hash_runs = RunHasher(words.hashes)
        matched_runs = [words.runs_from(previous_runs)]
        ids_by_text = defaultdict(set)
        for length in np.unique(self._item_lengths[self._item_lengths > 0]).tolist():
            starts = words.windows(length)
            entries = self._index.find(hash_runs(starts, length))
            starts = starts[entries >= 0]
            entries = entries[entries >= 0]
            is_match = np.zeros(len(starts), bool)
            ids_by_window = {}
            for i, (start, text_idx) in enumerate(
                zip(starts, words.text_of(starts).tolist())
            ):
                window = words.spelled(start, length)
                if window not in ids_by_window:
                    ids_by_window[window] = self._items_with(window, entries[i])
                is_match[i] = bool(ids_by_window[window])
                ids_by_text[text_idx] |= ids_by_window[window]
            matched_runs.append((starts[is_match], starts[is_match] + length))
        starts, ends = words.merged(*np.concatenate(matched_runs, axis=1))
        return {
            "n_words": words.counts,
            "item_ids": [
                sorted(ids_by_text[text_idx] - {None}) for text_idx in range(len(texts))
            ],
            "word_runs": words.runs_per_text(starts, ends),
            **words.cut(starts, ends),
        }

    def _items_with(self, window: bytes, entry: int) -> set[str | None]:
        """Return the ids of the items that contain this exact window, excluding hash collisions."""
        starts = self._firsts[self._bounds[entry] : self._bounds[entry + 1]]
        return {
            self._item_ids[item_idx]
            for start, item_idx in zip(starts, self._words.text_of(starts))
            if self._words.spelled(start, self._item_lengths[item_idx]) == window
        }
