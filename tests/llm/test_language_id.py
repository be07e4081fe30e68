"""Test the language identification model's gradients and its accuracy on held-out texts."""

from random import Random

import numpy as np
import pytest

from spokewise.llm.language_id import (
    ByteNetwork,
    fit_language_model,
    filter_by_language,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    generate_words,
    with_edge_case_rows,
)


def make_labelled_texts(seed, count):
    rng = Random(seed)
    languages = rng.choices(list(SYLLABLES), k=count)
    return [
        (" ".join(generate_words(rng, rng.randint(3, 60), lang)), lang)
        for lang in languages
    ]


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        *make_labelled_texts(1, 400),
        (None, "none"),
        ("123", "digits"),
        ("kaki", None),
    ]
    docs_df = spark.createDataFrame(rows, "text string, lang string")
    return fit_language_model(docs_df, max_train_docs=150)


def test_predicts_language_of_held_out_texts(spark, network):
    held_out = make_labelled_texts(2, 200)
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(held_out)]
    )
    actual = with_language(docs_df, network).collect()
    assert network.languages == sorted(SYLLABLES)
    assert sum(row.lang_pred == held_out[row.doc_id][1] for row in actual) >= 198


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, network):
    rng = Random(3)
    rows = with_edge_case_rows(
        [
            " ".join(
                generate_words(rng, 10_000, "aa") + generate_words(rng, 20_000, "bb")
            ),
            "ka",
        ]
    )
    actual = with_language(documents(spark, rows, "score"), network).collect()
    assert (
        len(actual) == len(rows)
        and actual[0].lang_pred == "bb"
        and 0.6 < actual[0].score < 0.8
    )
    assert_extra_columns_preserved(actual)
    for row in actual:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)


def test_filter_keeps_requested_languages(spark, network):
    docs_df = documents(
        spark, enumerate(["kakiko tana", "schberung eilich", "12", None])
    )
    assert [row.doc_id for row in filter_by_language(docs_df, network).collect()] == [
        0,
        1,
    ]
    assert (
        filter_by_language(docs_df, network, ["bb"]).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_untrained_model_predicts_undetermined_language(spark):
    untrained_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    docs_df = documents(spark, [(1, "kaki"), (2, "")])
    assert [
        row.lang_pred for row in with_language(docs_df, untrained_model).collect()
    ] == ["und", "und"]
    assert filter_by_language(docs_df, untrained_model).count() == 1
    assert with_language(documents(spark, []), untrained_model).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(["a", "b", "c"], filters_per_width=2)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(97, 123, (5, 20)).astype(np.uint8)
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        network.weights[name][index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient[index], rel=1e-3
        )
