"""Document likelihood under a unigram subword model, summed over all segmentations.

The pieces come from a pretrained vocabulary, whose scores are then adapted to the corpus. Pieces
never cross word boundaries, so a document's lattice is the concatenation of its word lattices, and
its probability is the product of the word probabilities and the end-of-sequence (EOS) probability.
A word-level model with add-one smoothing serves as the baseline.

The word counts grow with the corpus, so they stay in a DataFrame. Only a bounded number of the most
frequent words is broadcast, as hashes so that word length does not matter. This also keeps those
hot keys out of the join that looks up the remaining words. Words that are frequent only in the
scored texts are salted in that join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import HashIndex, to_list_array, hash_strings
from spokewise.llm.lattice import PieceVocabulary, read_pieces
from spokewise.llm.tasks import (
    Columns,
    look_up,
    map_texts,
    broadcast_model,
    make_text_udf,
    text_of,
    unique_column_name,
    with_derived_columns,
)
from spokewise.sources.scratch import materialize_to_parquet
from spokewise.sources.tables import ensure_min_partitions

# Total pseudocount given to the pretrained scores, so that no piece gets zero probability.
_PRIOR_PIECES = 1000
_SCORE_SUMS_SCHEMA = "words bigint, known bigint, log_counts double, log_chance double, rare array<string>"


@dataclass(frozen=True)
class CorpusModel:
    """Result of `fit_corpus_model`. `word_counts` is a materialized table of `word` and `count`."""

    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    vocabulary: PieceVocabulary
    log_chances: np.ndarray
    end_log_chance: float


def fit_corpus_model(
    docs: DataFrame, vocabulary_path: str, text_col: str = "text", passes: int = 2
) -> CorpusModel:
    """Count the words in the corpus and fit a SentencePiece vocabulary's probabilities to them.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one EOS token per row. Each
    of the `passes` of expectation maximisation scans the distinct words once. With zero passes or
    empty input, the pretrained scores are used.
    """
    texts = docs.select(text_of(text_col))
    partial_counts = map_texts(texts, _count_words, "word string, count bigint")
    word_counts = materialize_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_distinct, n_words = word_counts.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    n_docs = docs.count()
    pieces, prior = read_pieces(vocabulary_path)
    vocabulary = PieceVocabulary(pieces)
    broadcast_vocabulary = broadcast_model(docs.sparkSession, vocabulary)
    expected_counts = n_words * prior
    for _ in range(passes):
        smoothed = expected_counts + _PRIOR_PIECES * prior
        expected_counts = _compute_expected_counts(
            word_counts, broadcast_vocabulary, np.log(smoothed / smoothed.sum())
        )
    weights = np.append(expected_counts + _PRIOR_PIECES * prior, n_docs + 1)
    *log_probs, eos_log_prob = np.log(weights / weights.sum()).tolist()
    totals = n_docs, n_words + n_docs, n_distinct + (n_docs > 0)
    return CorpusModel(
        word_counts, *totals, vocabulary, np.array(log_probs), eos_log_prob
    )


def score_documents(
    docs: DataFrame,
    model: CorpusModel,
    text_col: str = "text",
    broadcast_words: int = 2**18,
) -> DataFrame:
    """Score each full text, replacing it with `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the text's log10 probability under the subword model. `base_score` sums
    log10((c + 1) / (N + V + 1)) over its tokens, where c is the token's training count and N and V
    are the total and distinct numbers of training tokens. `n_known` counts the tokens with c > 0.
    A null text is treated as empty, so its only token is EOS. `broadcast_words` affects only speed
    and memory.
    """
    scorer = broadcast_model(docs.sparkSession, _Scorer(model, broadcast_words))
    sums_col = unique_column_name(docs)
    sums = make_text_udf(lambda texts: scorer.value.sums(texts), _SCORE_SUMS_SCHEMA)(
        text_of(text_col)
    )
    with_sums = with_derived_columns(
        docs, sums, lambda result: {sums_col: result}
    ).drop(text_col)
    # The generated ids are non-deterministic, so materialize them before using them as a join key.
    row_id = F.monotonically_increasing_id()
    rows = materialize_to_parquet(
        with_sums.select(F.struct("*").alias("row"), row_id.alias("number"))
    )
    rare_words = rows.select(
        "number", F.explode(F.col("row")[sums_col]["rare"]).alias("word")
    )
    rare_sums = (
        look_up(rare_words, model.word_counts, ["word"], spread_by="number")
        .groupBy("number")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_counts"),
        )
    )
    merged_sums = F.col("row")[sums_col]
    for field in ("known", "log_counts"):
        merged_sums = merged_sums.withField(
            field, F.col("row")[sums_col][field] + F.zeroifnull(field)
        )
    merged_rows = rows.join(rare_sums, "number", "left").select(
        F.col("row").withField(sums_col, merged_sums).alias("row")
    )

    totals = F.col(sums_col)
    n_tokens = totals["words"] + 1
    log_counts = totals["log_counts"] + math.log10(model.texts + 1)
    scores = {
        "n_tokens": n_tokens,
        "n_known": totals["known"] + int(model.texts > 0),
        "base_score": log_counts
        - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1),
        "score": (totals["log_chance"] + model.end_log_chance) / math.log(10),
    }
    return merged_rows.select("row.*").withColumns(scores).drop(sums_col)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and each word's text index."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def _count_words(texts: pa.Array) -> Columns:
    words, counts = _split_words(texts)[0].value_counts().flatten()
    return {"word": words, "count": counts}


def _hash_words(words: pa.Array, counts: pa.Array) -> Columns:
    return {"key": hash_strings(words).view(np.int64), "count": counts}


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            counts = batch["count"].to_numpy()
            piece_counts += vocabulary.value.expected_uses(
                batch["word"], counts, log_probs
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    partial_counts = ensure_min_partitions(word_counts).mapInArrow(
        aggregate_partition, "piece bigint, uses double"
    )
    expected_counts = np.zeros(len(log_probs))
    for piece_id, total in partial_counts.groupBy("piece").sum("uses").collect():
        expected_counts[piece_id] = total
    return expected_counts


class _Scorer:
    """Scores texts with the subword model, caching counts and likelihoods of the most frequent words."""

    def __init__(self, model: CorpusModel, broadcast_words: int):
        repeated = model.word_counts.filter("count > 1").select("word", "count")
        hashed = map_texts(repeated, _hash_words, "key bigint, count bigint")
        frequent = (
            hashed.orderBy(F.desc("count"), "key").limit(broadcast_words).toArrow()
        )
        self._vocabulary = model.vocabulary
        self._log_chances = model.log_chances
        self._index = HashIndex(frequent["key"].to_numpy().view(np.uint64))
        self._log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0)
        # Log-likelihood cache for the frequent words, populated lazily by each worker.
        self._likelihoods = np.full(len(frequent) + 1, np.nan)

    def sums(self, texts: pa.Array) -> Columns:
        """Compute the `_SCORE_SUMS_SCHEMA` fields for each text.

        `known` and `log_counts` exclude the `rare` words, whose counts are not broadcast.
        """
        words, text_indices = _split_words(texts)
        encoded = words.dictionary_encode()
        cache_indices = self._index.find(hash_strings(encoded.dictionary))
        log_likelihoods = self._likelihoods[cache_indices]
        is_uncached = np.isnan(log_likelihoods)
        log_likelihoods[is_uncached] = self._vocabulary.log_likelihoods(
            encoded.dictionary.filter(is_uncached), self._log_chances
        )
        self._likelihoods[cache_indices[cache_indices >= 0]] = log_likelihoods[
            cache_indices >= 0
        ]
        codes = encoded.indices.to_numpy()
        is_rare = (cache_indices < 0)[codes]
        counts = np.bincount(text_indices, minlength=len(texts))
        rare_counts = np.bincount(text_indices[is_rare], minlength=len(texts))
        return {
            "words": counts,
            "known": counts - rare_counts,
            "log_counts": np.bincount(
                text_indices, self._log_counts[cache_indices][codes], len(texts)
            ),
            "log_chance": np.bincount(text_indices, log_likelihoods[codes], len(texts)),
            "rare": to_list_array(words.filter(is_rare), rare_counts),
        }
