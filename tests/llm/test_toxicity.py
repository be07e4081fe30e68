"""Test fuzzy matching and toxicity scoring. All insults and misspellings are synthetic."""

from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from spokewise.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    replace_random_words,
    generate_words,
    with_edge_case_rows,
)

INSULTS = ["grobble", "snarfwit", "dunderplonk", "vexwad", "fribbler"]


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        edits(a[1:], b) + 1,
        edits(a, b[1:]) + 1,
        edits(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    is_transposition = len(a) > 1 and a[:2] == b[1::-1]
    return min(*costs, edits(a[2:], b[2:]) + 1) if is_transposition else min(costs)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=1, max_size=11)),
    st.lists(st.text("abcd", max_size=12)),
)
def test_automaton_finds_closest_term(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words + [term[1::-1] + term[3:] for term in terms]:
        candidates = [
            (edits(word, entry), entry)
            for entry in terms
            if edits(word, entry) <= allowed_edits(entry)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def make_labelled_texts(seed, count):
    random, rows = Random(seed), []
    for i in range(count):
        words = generate_words(random, random.randint(5, 200))
        toxic = int(i % 5 == 0)
        for word in (
            random.choices(INSULTS, k=random.randint(1, 3)) if toxic else ["gobble"]
        ):
            words.insert(random.randrange(len(words)), word)
        rows.append((" ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    random = Random(6)
    template_words = [*generate_words(random, 80, "bb"), *INSULTS[:2]]
    rows = make_labelled_texts(1, 600) + [
        (" ".join(replace_random_words(random, template_words, 1)), 1)
        for _ in range(25)
    ]
    rows += [(None, 0), ("", 0), ("kaki", None)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    training_df = spark.createDataFrame(
        [*rows_with_ids, rows_with_ids[0]], "doc_id long, text string, toxic int"
    )
    return fit_toxicity_model(training_df, training_df)


def score_texts(spark, model, texts):
    return [
        row.score
        for row in with_toxicity(documents(spark, enumerate(texts)), model).collect()
    ]


def test_lexicon_is_robust_to_near_duplicates(model):
    assert {
        term for term, strength in model.strengths.items() if strength > 0.5
    } == set(INSULTS)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*make_labelled_texts(2, 300))
    scores = score_texts(spark, model, texts)
    assert sum((score >= 0.5) == label for score, label in zip(scores, labels)) >= 297


def test_flags_misspellings_but_not_quotations_or_lookalikes(spark, model):
    abusive = ["You GROBLBE, you snarfw1t", "what a dundrplonck and v*xwad"]
    harmless = [
        'He said "you grobble" and left.',
        "> snarfwit\nno need for that",
        "gobble gobble",
    ]
    scores = score_texts(spark, model, abusive + harmless)
    assert [score >= 0.5 for score in scores] == [True, True, False, False, False]


def test_scores_edge_case_rows_and_terms_at_end_of_long_text(spark, model):
    rows = with_edge_case_rows(
        [" ".join([*generate_words(Random(7), 30_000), *INSULTS]), "kaki"]
    )
    actual = with_toxicity(documents(spark, rows, "score", "terms"), model).collect()
    assert [row.score >= 0.5 for row in actual] == [
        text == rows[0][1] for _, text in rows
    ]
    assert set(INSULTS) <= set(actual[0].terms) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert_extra_columns_preserved(actual)


def test_seed_terms_work_without_labels(spark):
    empty_df = spark.createDataFrame([], "doc_id long, text string, toxic int")
    seeded_model = fit_toxicity_model(empty_df, empty_df, seed_terms=["Grobble"])
    toxic_score, clean_score = score_texts(
        spark, seeded_model, ["grobble, groble", "kaki"]
    )
    assert toxic_score > 0.5 > clean_score
    assert with_toxicity(empty_df, seeded_model).collect() == []
