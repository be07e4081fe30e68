"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from spokewise.llm import exchange, jaccard_join, shingle_sets
from spokewise.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
    with_edge_case_rows,
)
from tests.support.graphs import components


def make_corpus():
    rng, texts = Random(3), []
    for num_words, num_copies, max_edits in [
        (150, 60, 4),
        (40, 12, 1),
        (300, 5, 6),
        (9000, 3, 90),
        (6, 3, 1),
    ]:
        base_words = generate_words(rng, num_words)
        texts += [
            replace_random_words(rng, base_words, rng.randint(0, max_edits))
            for _ in range(num_copies)
        ]
    chain_words = generate_words(rng, 400)
    shared_prefix = generate_words(rng, 80)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 7)]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(0, 25)) for _ in range(30)
    ]
    # With four-word shingles, similarity is 17/20 (exactly the threshold) and 16/20 (just below).
    for prefix_length in (20, 19):
        words = [f"w{prefix_length}.{i}" for i in range(23)]
        texts += [words, words[:prefix_length]]
    texts += [["a", "B"], ["A", "b"], ["b", "a"], ["ab"] * 9]
    rng.shuffle(texts)
    return with_edge_case_rows(map(" ".join, texts))


ROWS = make_corpus()


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(size, threshold):
    doc_shingles = {
        doc_id: shingles(text, size) for doc_id, text in ROWS if doc_id is not None
    }
    return {
        (a, b)
        for a, b in combinations(sorted(doc_shingles), 2)
        if (overlap := len(doc_shingles[a] & doc_shingles[b]))
        and overlap
        >= Fraction(str(threshold))
        * (len(doc_shingles[a]) + len(doc_shingles[b]) - overlap)
    }


@pytest.fixture
def as_at_scale(monkeypatch, without_broadcasts):
    monkeypatch.setattr(shingle_sets, "MIN_HOT_COUNT", 15)
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 4000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", 4)


@pytest.mark.parametrize("hot_tokens_are_missed", [False, True])
def test_components_match_brute_force(
    spark, monkeypatch, as_at_scale, hot_tokens_are_missed
):
    if hot_tokens_are_missed:
        monkeypatch.setattr(shingle_sets, "_MAX_HOT_TOKENS", 20)
    doc_ids = {doc_id for doc_id, _ in ROWS} - {None}
    component_by_doc = {
        doc_id: min(members)
        for members in components(doc_ids, brute_force_similar_pairs(4, 0.85))
        for doc_id in members
    }
    expected = [
        (doc_id, len(shingles(text, 4)), component_by_doc.get(doc_id))
        for doc_id, text in ROWS
    ]
    actual = similarity_components(documents(spark, ROWS, "size"), 4, 0.85).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize(("size", "threshold"), [(5, 0.8), (1, 0.3)])
def test_expanded_class_pairs_match_brute_force(spark, monkeypatch, size, threshold):
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 10_000)
    pairs, members = (
        df.collect()
        for df in find_similar_pairs(documents(spark, ROWS), size, threshold)
    )
    class_by_doc = dict(members)
    edges = set(map(tuple, pairs))
    actual = {
        (a, b)
        for a, b in combinations(sorted(class_by_doc.keys() - {None}), 2)
        if class_by_doc[a] == class_by_doc[b]
        or tuple(sorted([class_by_doc[a], class_by_doc[b]])) in edges
    }
    assert len(pairs) == len(edges) and actual == brute_force_similar_pairs(
        size, threshold
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    words = generate_words(Random(1), 100)
    text = " ".join(words)
    near_duplicate = " ".join(words[:-2])
    rows = [
        (5, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, text),
        (6, None),
        (7, None),
        (None, text),
    ]
    actual = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted((row.doc_id for row in actual), key=str) == [3, 6, 7, None]
    assert_extra_columns_preserved(actual)


def test_prefix_extension_stops_at_frequent_tokens():
    def get_required_matches(counts):
        return shingle_sets.choose_required_matches(
            np.array(counts), size=100, min_overlap=80
        )

    assert get_required_matches([2] * 100) == shingle_sets.MAX_MATCHES
    assert get_required_matches([2] * 23 + [5000] * 77) == 3
    assert get_required_matches([2] * 21 + [5000] * 79) == 1


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
