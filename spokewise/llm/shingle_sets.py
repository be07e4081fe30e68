"""Convert documents to word shingle sets, pruned for a similarity join.

Shingles are 64-bit hashes, called tokens here. A token unique to one document can never match, so
it only contributes to the set size. Most documents have too many unique tokens to reach the
similarity threshold with any other document, and are pruned.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import (
    HashIndex,
    to_list_array,
    sum_by_group,
    mix64,
    count_occurrences,
    sizes_to_group_ids,
    concat_ranges,
    find_runs,
)
from spokewise.llm.exchange import Exchange
from spokewise.llm.tasks import Columns, look_up, map_texts, broadcast_model
from spokewise.llm.words import WHITESPACE_TRANSLATION, RunHasher, TokenizedTexts
from spokewise.sources.scratch import materialize_to_parquet

# Tokens in at least this many documents are counted up front and not shuffled by token, to avoid
# skew. Counts of undetected hot tokens are capped here, which bounds their postings per bucket.
MIN_HOT_COUNT = 1000
_MAX_HOT_TOKENS = 2**18
_MIN_COUNT_IN_BATCH = 3

MAX_MATCHES = 8
# Cost of verifying one token of a candidate, relative to scanning one posting list entry.
_VERIFY_COST = 1 / 16

_PROFILE_SCHEMA = (
    "id bigint, size bigint, digest_1 bigint, digest_2 bigint, "
    "common array<struct<token: bigint, count: bigint>>"
)
_SET_SCHEMA = "id bigint, size bigint, tokens array<bigint>, prefix int, matches int, typicality bigint"
# `count` is 0 until known. Each document also has a sentinel with its negated set size as `count`.
_POSTING_DTYPE = np.dtype(
    [("token", "u8"), ("doc", "i8"), ("count", "i4"), ("bucket", "u4")]
)


def build_shingle_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Build two materialized tables from rows of `text` and `id`.

    The first has each row's `id`, the `size` of its set and its `representative`: the smallest id
    with an identical set (empty sets are not grouped). The second has the representatives that
    might reach the `threshold`, with:

    * `tokens`: the tokens shared with another document, rarest first;
    * `prefix` and `matches`: prefix filter parameters. For two similar sets, the overlap of their
      first `prefix` tokens is at least the smaller of their `matches`;
    * `typicality`: a score that is highest for the base text of a near-duplicate cluster.
    """
    profiles = materialize_to_parquet(
        map_texts(texts, partial(_compute_profiles, shingle_words), _PROFILE_SCHEMA)
    )
    digest_cols = ["digest_1", "digest_2"]
    duplicate_groups = materialize_to_parquet(
        profiles.filter("size > 0")
        .groupBy(*digest_cols)
        .agg(F.min("id").alias("representative"), F.max("id").alias("last"))
        .filter("representative < last")
        .drop("last")
    )
    representative = F.when(F.col("id").isNotNull(), F.coalesce("representative", "id"))
    members = materialize_to_parquet(
        look_up(
            profiles.drop("common"), duplicate_groups, digest_cols, "id", "left"
        ).select("id", "size", representative.alias("representative"))
    )
    duplicate_ids = members.filter("id != representative").select("id")
    deduplicated = look_up(
        texts.filter("id IS NOT NULL"), duplicate_ids, ["id"], "text", "left_anti"
    )
    num_postings = (
        members.filter("id = representative").agg(F.sum(F.col("size") + 1)).first()[0]
    )
    exchange = Exchange.sized_for(texts.sparkSession, _POSTING_DTYPE, num_postings or 0)
    emit = partial(
        _emit_postings, exchange, _broadcast_hot_tokens(profiles), shingle_words
    )
    postings = exchange.send(deduplicated.select("text", "id"), emit)
    shared_postings = exchange.relay(
        postings,
        partial(_route_shared_tokens, exchange, MIN_HOT_COUNT),
        settle=partial(_saturate_excess_postings, MIN_HOT_COUNT),
    )
    return members, materialize_to_parquet(
        exchange.receive(
            shared_postings, partial(_assemble_sets, threshold), _SET_SCHEMA
        )
    )


def choose_required_matches(doc_freqs: np.ndarray, size: int, min_overlap: int) -> int:
    """Choose a set's required prefix matches from its tokens' ascending document frequencies.

    Each extra match extends the prefix by one token, whose posting list must be scanned. In return,
    fewer candidates need verifying, since each must appear in that many posting lists.
    """
    match_options = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
    num_postings = np.cumsum(doc_freqs - 1, dtype=float)[
        len(doc_freqs) - min_overlap + match_options - 1
    ]
    num_candidates = num_postings / match_options
    return int(
        match_options[np.argmin(num_postings + num_candidates * size * _VERIFY_COST)]
    )


def _distinct_tokens(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct tokens in one flat array, and the token count per text."""
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    starts, lengths = words.shingles(shingle_words)
    tokens = RunHasher(words.hashes)(starts, lengths)
    text_indices = words.text_of(starts)
    dedup_keys = tokens + mix64(np.arange(len(texts)))[text_indices]
    order = np.argsort(dedup_keys)
    keep_mask = np.zeros(len(tokens), bool)
    keep_mask[order[find_runs(dedup_keys[order])[0]]] = True
    return tokens[keep_mask], np.bincount(text_indices[keep_mask], minlength=len(texts))


def _compute_profiles(shingle_words: int, texts: pa.Array, ids: pa.Array) -> Columns:
    """Compute each set's size and 128-bit digest. Row 0 also lists the batch's common tokens."""
    tokens, sizes = _distinct_tokens(texts, shingle_words)
    digest = sum_by_group(tokens, sizes)
    is_first_occurrence = np.zeros(len(texts), bool)
    is_first_occurrence[np.unique(digest, return_index=True)[1]] = True
    sorted_tokens = np.sort(tokens[np.repeat(is_first_occurrence, sizes)])
    starts, counts = find_runs(sorted_tokens)
    is_common = counts >= _MIN_COUNT_IN_BATCH
    common_tokens = pa.StructArray.from_arrays(
        [sorted_tokens[starts[is_common]].view(np.int64), counts[is_common]],
        ["token", "count"],
    )
    return {
        "id": ids,
        "size": sizes,
        "digest_1": digest.view(np.int64),
        "digest_2": sum_by_group(mix64(tokens), sizes).view(np.int64),
        "common": to_list_array(
            common_tokens, len(common_tokens) * (np.arange(len(texts)) == 0)
        ),
    }


def _broadcast_hot_tokens(profiles: DataFrame) -> Broadcast:
    """Broadcast the most frequent tokens and their counts. Undercounts only affect token order."""
    hot_tokens = (
        profiles.select(F.inline("common"))
        .groupBy("token")
        .agg(F.least(F.sum("count"), F.lit(2**31 - 1)).alias("count"))
        .filter(F.col("count") >= MIN_HOT_COUNT)
        .orderBy(F.desc("count"), "token")
        .limit(_MAX_HOT_TOKENS)
        .toArrow()
    )
    index = HashIndex(hot_tokens["token"].to_numpy().view(np.uint64))
    return broadcast_model(
        profiles.sparkSession, (index, np.append(hot_tokens["count"].to_numpy(), 0))
    )


def _emit_postings(
    exchange: Exchange,
    hot: Broadcast,
    shingle_words: int,
    texts: pa.Array,
    ids: pa.Array,
) -> np.ndarray:
    """Emit (token, document) postings, bucketed by token, or by document if the count is known."""
    ids, row_indices = np.unique(ids.to_numpy(), return_index=True)
    tokens, sizes = _distinct_tokens(texts.take(row_indices), shingle_words)
    hot_index, hot_counts = hot.value
    counts = np.concatenate([hot_counts[hot_index.find(tokens)], -sizes[sizes > 0]])
    doc_ids = np.concatenate([ids[sizes_to_group_ids(sizes)], ids[sizes > 0]])
    tokens = np.pad(tokens, (0, len(doc_ids) - len(tokens)))
    records = np.empty(len(doc_ids), _POSTING_DTYPE)
    records["token"], records["doc"], records["count"] = tokens, doc_ids, counts
    records["bucket"] = exchange.bucket_of(
        np.where(counts == 0, tokens, doc_ids.view(np.uint64))
    )
    return records


def _saturate_excess_postings(max_count: int, records: np.ndarray) -> np.ndarray:
    """Set `count` to `max_count` on a token's postings beyond that cap, and return their indices.

    The token's remaining postings are enough to reach the same count.
    """
    tokens = records["token"]
    hot_indices = np.flatnonzero(
        (records["count"] == 0) & (count_occurrences(tokens) > max_count)
    )
    hot_indices = hot_indices[
        np.lexsort([records["doc"][hot_indices], tokens[hot_indices]])
    ]
    excess_indices = hot_indices[
        concat_ranges(0, find_runs(tokens[hot_indices])[1]) >= max_count
    ]
    records["count"][excess_indices] = max_count
    return excess_indices


def _route_shared_tokens(
    exchange: Exchange, max_count: int, records: np.ndarray
) -> np.ndarray:
    """Count a bucket's tokens, drop those that occur once, and re-bucket the rest by document."""
    known_counts = records["count"]
    bucket_counts = np.minimum(count_occurrences(records["token"]), max_count)
    records["count"] = np.where(known_counts == 0, bucket_counts, known_counts)
    records = records[records["count"] != 1]
    records["bucket"] = exchange.bucket_of(records["doc"])
    return records


def _assemble_sets(threshold: Fraction, records: np.ndarray) -> Columns:
    records = records[np.argsort(records["doc"])]
    sets = {
        name: [] for name in ("id", "size", "tokens", "prefix", "matches", "typicality")
    }
    for start, length in zip(*find_runs(records["doc"])):
        doc_postings = records[start : start + length]
        size = -int(doc_postings["count"].min())
        min_overlap = math.ceil(threshold * size)
        if length <= min_overlap:
            continue
        doc_postings = doc_postings[doc_postings["count"] > 0]
        tokens, first_indices = np.unique(doc_postings["token"], return_index=True)
        if len(tokens) < min_overlap:
            continue
        rarest_first = np.argsort(doc_postings["count"][first_indices], kind="stable")
        doc_freqs = doc_postings["count"][first_indices][rarest_first].astype(np.int64)
        matches = choose_required_matches(doc_freqs, size, min_overlap)
        median_freq = doc_freqs[len(doc_freqs) // 2]
        num_typical_tokens = np.count_nonzero(
            (2 * doc_freqs >= median_freq) & (doc_freqs <= 2 * median_freq)
        )
        sets["id"].append(doc_postings["doc"][0])
        sets["size"].append(size)
        sets["tokens"].append(tokens[rarest_first].view(np.int64))
        sets["prefix"].append(len(tokens) - min_overlap + matches)
        sets["matches"].append(matches)
        sets["typicality"].append(2 * num_typical_tokens - size)
    return sets
