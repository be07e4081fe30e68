"""Test document likelihoods against brute-force segmentation and exact word counts."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spokewise.llm.lattice import PieceVocabulary, read_pieces
from spokewise.llm.lm_scoring import _Scorer, fit_corpus_model, score_documents
from spokewise.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    with_edge_case_rows,
)

RANDOM = Random(8)
TRAINING_ROWS = with_edge_case_rows(
    " ".join(generate_words(RANDOM, 60)) for _ in range(80)
)
HELD_OUT_TEXTS = [
    " ".join(generate_words(RANDOM, 40, language)) for language in ("aa", "bb")
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(spark, path):
    return fit_corpus_model(documents(spark, TRAINING_ROWS), path)


def segmentations(data, piece_ids):
    if not data:
        return [[]]
    prefixes = [
        data[:size] for size in range(1, len(data) + 1) if data[:size] in piece_ids
    ]
    return [
        [piece_ids[prefix], *rest]
        for prefix in prefixes
        for rest in segmentations(data[len(prefix) :], piece_ids)
    ]


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def test_lattice_sums_over_all_segmentations(path):
    pieces, probs = read_pieces(path)
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    words = ["a", "nation", "über", "日本", "x\x00"]
    counts = np.array([1, 3, 2, 1, 5])
    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        word_segmentations = segmentations(f" {word}".encode(), piece_ids)
        likelihoods.append(
            sum(probs[segmentation].prod() for segmentation in word_segmentations)
        )
        for segmentation in word_segmentations:
            np.add.at(
                expected_counts,
                segmentation,
                count * probs[segmentation].prod() / likelihoods[-1],
            )
    vocabulary = PieceVocabulary(pieces)
    log_probs = np.log(probs)
    assert vocabulary.log_likelihoods(pa.array(words), log_probs) == pytest.approx(
        np.log(likelihoods)
    )
    assert np.allclose(
        vocabulary.expected_uses(pa.array(words), counts, log_probs), expected_counts
    )


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_word_scores_match_smoothed_unigram_reference(spark, model, broadcast_words):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    rows = with_edge_case_rows([*HELD_OUT_TEXTS, TRAINING_ROWS[0][1].upper()])
    docs_df = documents(spark, rows, "score", "number", "known")
    actual = score_documents(docs_df, model, broadcast_words=broadcast_words).collect()
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(actual) == len(rows)
    assert_extra_columns_preserved(actual)
    for row in actual:
        token_counts = [counts[token] for token in tokenize(dict(rows)[row.doc_id])]
        expected_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (
            row.base_score == pytest.approx(expected_score)
            and -math.inf < row.score < 0
        )


def test_frequent_word_skips_join_regardless_of_length(spark, path):
    texts = [f"{'ka' * 500} only{i}" for i in range(5)]
    model = fit_corpus_model(documents(spark, enumerate(texts)), path, passes=0)
    sums = _Scorer(model, broadcast_words=1).sums(pa.array(texts))
    assert sums["rare"].to_pylist() == [[f"only{i}"] for i in range(5)]
    assert sums["log_counts"] == pytest.approx([math.log10(6)] * 5)


def test_salts_join_key_skewed_only_at_scoring_time(spark, path, without_broadcasts):
    model = fit_corpus_model(documents(spark, [(1, "kaki to")]), path, passes=0)
    scored_df = score_documents(
        documents(spark, enumerate(["kaki unseen kaki"] * 40)), model
    )
    assert "_salt" in scored_df._jdf.queryExecution().optimizedPlan().toString()
    expected = 4, 3, pytest.approx(math.log10(2**3 / 7**4))
    assert (
        scored_df.select("n_tokens", "n_known", "base_score").collect()
        == [expected] * 40
    )


def test_score_is_log_marginal_probability_including_end_token(spark, path, model):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(read_pieces(path)[0])}
    probs = np.exp(model.log_chances)
    end_prob = math.exp(model.end_log_chance)
    likelihood = sum(
        probs[segmentation].prod()
        for segmentation in segmentations(b" kaki to mu", piece_ids)
    )
    actual = score_documents(documents(spark, [(1, "Kaki\n to mu")]), model).first()
    assert probs.sum() + end_prob == pytest.approx(1)
    assert actual.score == pytest.approx(math.log10(likelihood * end_prob))


def test_training_improves_held_out_scores_only_for_training_language(
    spark, path, model
):
    untrained_model = fit_corpus_model(documents(spark, []), path)
    docs_df = documents(spark, enumerate(HELD_OUT_TEXTS))
    before, after = (
        score_documents(docs_df, corpus_model).orderBy("doc_id").collect()
        for corpus_model in (untrained_model, model)
    )
    assert after[0].score > before[0].score and after[1].score < before[1].score
    assert [(row.n_known, row.base_score) for row in before] == [(0, 0)] * 2
    assert score_documents(documents(spark, []), model).collect() == []
