"""Substring deduplication: keep the first occurrence of each line or passage and remove the rest.

Units are normalized, hashed and grouped by digest across the corpus. Every occurrence after the
first is shuffled back to its document as a run of words to remove. Quoted and syndicated passages
rarely align with line boundaries, so each window of `passage_words` words is also a unit, in
addition to lines or paragraphs.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import to_list_array, mix64, count_occurrences, find_runs
from spokewise.llm.exchange import Exchange
from spokewise.llm.tasks import (
    Columns,
    map_texts,
    make_text_udf,
    text_of,
    unique_column_name,
    with_lookup,
    with_derived_columns,
)
from spokewise.llm.words import (
    WHITESPACE_TRANSLATION,
    CUT_COLUMNS,
    RunHasher,
    TokenizedTexts,
    merge_runs,
)
from spokewise.sources.scratch import materialize_to_parquet

MIN_UNIT_WORDS = 1
PASSAGE_WORDS = 50
# Lines of up to this many words can match across unrelated texts by chance.
SHORT_UNIT_WORDS = 2
# Preset for `min_short_count`: a short line that occurs this often is treated as boilerplate.
BOILERPLATE_COUNT = 10

_LINE_BREAKS = {"line": 1, "paragraph": 2}
_UNIT_DTYPE = np.dtype(
    [
        ("digest", "u8"),
        ("doc", "i8"),
        ("first", "i4"),
        ("length", "i4"),
        ("bucket", "u4"),
    ]
)
# Sentinel digest for a known duplicate. Real digests are always odd, so it cannot collide.
_DUPLICATE_MARKER = 0


@dataclass(frozen=True)
class _DedupRules:
    """Settings that define deduplication units and the minimum count for removing short ones."""

    unit: str
    min_unit_words: int
    passage_words: int | None
    min_short_count: int

    def __post_init__(self) -> None:
        if self.unit not in _LINE_BREAKS:
            raise ValueError(f"unit must be 'line' or 'paragraph', not {self.unit!r}")
        if self.min_short_count < 2:
            raise ValueError(
                f"min_short_count must be at least 2, not {self.min_short_count}"
            )

    def needed_counts(self, lengths: np.ndarray) -> np.ndarray:
        """Return, for each unit length, the occurrence count required to remove duplicates."""
        is_short = (lengths <= SHORT_UNIT_WORDS) & (
            lengths != (self.passage_words or 0)
        )
        return np.where(is_short, self.min_short_count, 1)


def remove_duplicate_spans(
    docs: DataFrame,
    unit: str = "line",
    min_unit_words: int = MIN_UNIT_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_short_count: int = 2,
) -> DataFrame:
    """Remove lines and passages that occurred earlier in the same or another document.

    A word is removed if and only if it is part of a duplicate `unit` (`"line"` or `"paragraph"`) of
    at least `min_unit_words` words, or of any duplicate window of `passage_words` words. A line or
    paragraph of up to `SHORT_UNIT_WORDS` words must also occur `min_short_count` times in the whole
    corpus. The default removes every duplicate; a higher count preserves chance matches. Words are
    split on ASCII whitespace and compared with A-Z lowercased. Occurrences are ordered by the
    integer `id_col`, then by position.

    Replaces the text, and adds `n_removed_words` and `removed_spans`: half-open character offsets
    into the original text. A modified text is also trimmed, and may become empty.

    Null and empty texts are unchanged, as are rows with a null id, which cannot be ordered. Texts
    of any length are processed in full. An id must identify one text: duplicate rows count as one
    document and have the same spans removed. Units are compared by a 63-bit digest within buckets
    of bounded size, assigned by a second hash, so the false positive rate is about 1e-13 per unit
    at any scale.
    """
    result_col = unique_column_name(docs)
    columns = {
        text_col: F.coalesce(F.col(result_col)["cut_text"], text_col),
        "n_removed_words": F.col(result_col)["n_cut_words"],
        "removed_spans": F.col(result_col)["cut_spans"],
    }
    rules = _DedupRules(unit, min_unit_words, passage_words, min_short_count)
    deduplicated = _with_cuts(docs, result_col, rules, id_col, text_col)
    return deduplicated.withColumns(columns).drop(result_col)


def deduplicate_substrings(
    docs: DataFrame,
    unit: str = "line",
    min_unit_words: int = MIN_UNIT_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
    min_short_count: int = 2,
) -> DataFrame:
    """Deduplicate like `remove_duplicate_spans`, but add no columns and drop fully removed texts.

    For modified texts, `length_col` is updated to the new character count.
    """
    result_col = unique_column_name(docs)
    new_text = F.col(result_col)["cut_text"]
    columns = {text_col: F.coalesce(new_text, text_col)}
    if length_col:
        columns[length_col] = F.coalesce(F.length(new_text), length_col)
    rules = _DedupRules(unit, min_unit_words, passage_words, min_short_count)
    deduplicated = _with_cuts(docs, result_col, rules, id_col, text_col)
    return (
        deduplicated.filter(~new_text.eqNullSafe(""))
        .withColumns(columns)
        .drop(result_col)
    )


def _with_cuts(
    docs: DataFrame, result_col: str, rules: _DedupRules, id_col: str, text_col: str
) -> DataFrame:
    """Add the deduplication result as `result_col`, a struct of `CUT_COLUMNS`."""
    doc_id = F.col(id_col).cast("bigint")
    text = text_of(text_col)
    texts = docs.select(text.alias("text"), doc_id.alias("id")).filter("id IS NOT NULL")
    unit_counts = map_texts(
        texts.select("text"), partial(_count_max_units, rules), "units long"
    )
    exchange = Exchange.sized_for(
        docs.sparkSession, _UNIT_DTYPE, unit_counts.agg(F.sum("units")).first()[0] or 0
    )
    emit = partial(_emit_units, exchange, rules)
    # Routing depends on which duplicates share a batch, so the row order must be deterministic.
    units = exchange.send(texts.sortWithinPartitions("id"), emit)
    duplicates = exchange.relay(
        units,
        partial(_route_duplicates, exchange, rules),
        settle=partial(_mark_duplicates, rules),
    )
    runs_by_doc = materialize_to_parquet(
        exchange.receive(
            duplicates, _group_runs_by_document, "key bigint, value array<bigint>"
        )
    )
    cut_expr = make_text_udf(_cut_word_runs, CUT_COLUMNS)(
        F.when(F.col(result_col).isNotNull(), text), result_col
    )
    return with_derived_columns(
        with_lookup(docs, doc_id, runs_by_doc, result_col),
        cut_expr,
        lambda result: {result_col: result},
    )


def _count_max_units(rules: _DedupRules, texts: pa.Array) -> Columns:
    """Return an upper bound on a batch's units: lines or paragraphs, plus one window per word."""
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    return {"units": [len(words.blocks(_LINE_BREAKS[rules.unit])[0]) + len(words)]}


def _emit_units(
    exchange: Exchange, rules: _DedupRules, texts: pa.Array, ids: pa.Array
) -> np.ndarray:
    """Emit a batch's units. To avoid skew, only the first few of each are bucketed by content."""
    ids, row_indices = np.unique(ids.to_numpy(), return_index=True)
    words = TokenizedTexts(texts.take(row_indices), WHITESPACE_TRANSLATION)
    starts, lengths = words.blocks(_LINE_BREAKS[rules.unit])
    is_unit = lengths >= rules.min_unit_words
    starts = starts[is_unit]
    lengths = lengths[is_unit]
    if rules.passage_words:
        window_starts = words.windows(rules.passage_words)
        starts = np.concatenate([starts, window_starts])
        lengths = np.concatenate(
            [lengths, np.full(len(window_starts), rules.passage_words)]
        )
    text_indices = words.text_of(starts)
    units = np.empty(len(starts), _UNIT_DTYPE)
    units["digest"] = RunHasher(words.hashes)(starts, lengths) | np.uint64(1)
    units["bucket"] = exchange.bucket_of(
        RunHasher(mix64(words.hashes))(starts, lengths)
    )
    units["doc"], units["length"] = ids[text_indices], lengths
    units["first"] = starts - words.firsts[text_indices]
    duplicate_indices = _mark_duplicates(rules, units)
    units["bucket"][duplicate_indices] = exchange.bucket_of(
        units["doc"][duplicate_indices]
    )
    return units


def _rank_duplicates(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, zero-based ranks and occurrence counts of units that share a digest.

    Copies of the same occurrence, emitted by duplicate rows, share a rank and count once.
    """
    indices = np.flatnonzero(
        (count_occurrences(units["digest"]) > 1)
        & (units["digest"] != _DUPLICATE_MARKER)
    )
    indices = indices[
        np.lexsort([units[field][indices] for field in ("first", "doc", "digest")])
    ]
    starts, sizes = find_runs(units["digest"][indices])
    doc_ids = units["doc"][indices]
    word_offsets = units["first"][indices]
    occurrence_ids = np.zeros(len(indices), np.int64)
    occurrence_ids[1:] = np.cumsum(
        (doc_ids[1:] != doc_ids[:-1]) | (word_offsets[1:] != word_offsets[:-1])
    )
    ranks = occurrence_ids - np.repeat(occurrence_ids[starts], sizes)
    return indices, ranks, np.repeat(ranks[starts + sizes - 1] + 1, sizes)


def _mark_duplicates(rules: _DedupRules, units: np.ndarray) -> np.ndarray:
    """Mark units that are duplicates regardless of the rest of the corpus; return their indices.

    Enough occurrences of each unit stay unmarked for their bucket to check the minimum count.
    """
    indices, ranks, _ = _rank_duplicates(units)
    duplicate_indices = indices[ranks >= rules.needed_counts(units["length"][indices])]
    units["digest"][duplicate_indices] = _DUPLICATE_MARKER
    return duplicate_indices


def _route_duplicates(
    exchange: Exchange, rules: _DedupRules, units: np.ndarray
) -> np.ndarray:
    """Find a bucket's duplicates and re-bucket them by document."""
    indices, ranks, counts = _rank_duplicates(units)
    is_frequent = counts >= rules.needed_counts(units["length"][indices])
    units["digest"][indices[(ranks > 0) & is_frequent]] = _DUPLICATE_MARKER
    duplicates = units[units["digest"] == _DUPLICATE_MARKER]
    duplicates["bucket"] = exchange.bucket_of(duplicates["doc"])
    return duplicates


def _group_runs_by_document(repeats: np.ndarray) -> Columns:
    run_ends = repeats["first"] + repeats["length"]
    doc_ids, run_starts, run_ends = merge_runs(
        repeats["doc"], repeats["first"], run_ends
    )
    doc_starts, runs_per_doc = find_runs(doc_ids)
    bounds = np.column_stack([run_starts, run_ends]).ravel()
    return {
        "key": doc_ids[doc_starts],
        "value": to_list_array(bounds, 2 * runs_per_doc),
    }


def _cut_word_runs(texts: pa.Array, word_runs: pa.ListArray) -> Columns:
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    return words.cut(*words.runs_from(word_runs))
