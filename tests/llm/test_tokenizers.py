"""Test token counting, encoding and decoding against the `tokenizers` library."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from spokewise.llm.bpe import (
    Encoder,
    with_decoded_text,
    with_round_trip,
    with_token_ids,
)
from spokewise.llm.token_counts import with_token_counts
from spokewise.llm.tokenizer_files import PreTokenizer, resolve_tokenizer_path
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    documents,
    generate_words,
    with_edge_case_rows,
)

RANDOM = Random(2)
ROWS = with_edge_case_rows(
    [
        " ".join(generate_words(RANDOM, word_count, lang))
        for lang in SYLLABLES
        for word_count in [*[60] * 20, 8000]
    ]
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(library):
    return Encoder(library, cache_size=100)


def encode_token_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("sStrevmld' \n\t1.Σé\u0301\u00a0"))
def test_encoding_matches_library_for_arbitrary_text(library, encoder, text):
    assert encoder.encode([text]).to_pylist() == [encode_token_ids(library, text)]


def test_encoding_matches_library_for_common_characters(library, encoder):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAD00),
        *range(0xF900, 2**16),
        *range(0x1F300, 0x1FB00),
    ]
    texts = [
        f"A{chr(code_point)}\u0301 1{chr(code_point)}" for code_point in code_points
    ]
    assert encoder.encode(texts).to_pylist() == [
        encode_token_ids(library, text) for text in texts
    ]


def test_document_round_trip_matches_library(spark, path, library):
    docs = documents(spark, ROWS, "token_ids", "decoded_text")
    actual = with_decoded_text(with_token_ids(docs, path), path).collect()
    assert len(actual) == len(ROWS) and with_round_trip(docs, path).collect() == actual
    assert_extra_columns_preserved(actual)
    for row in actual:
        expected_ids = encode_token_ids(library, row.text)
        assert (row.token_ids, row.n_tokens) == (expected_ids, len(expected_ids))
        assert row.decoded_text == library.decode(
            expected_ids, skip_special_tokens=False
        )
        assert library.normalizer or row.decoded_text == (row.text or "")


def test_decoding_skips_invalid_token_ids(spark, path, library):
    rows = [(None,), ([],), ([64, None, 10**6, -5, 158, 65],)]
    actual = with_decoded_text(
        spark.createDataFrame(rows, "token_ids array<int>"), path
    ).collect()
    assert [row.decoded_text for row in actual] == [
        "",
        "",
        library.decode([64, 158, 65]),
    ]


@pytest.mark.parametrize("table_size", [0, 200])
def test_token_counts_match_library_regardless_of_table_size(
    spark, path, library, table_size
):
    docs = documents(spark, ROWS, "n_tokens")
    counts_df = with_token_counts(docs, path, table_size=table_size, cache_size=50)
    actual = counts_df.collect()
    assert [row.n_tokens for row in actual] == [
        len(encode_token_ids(library, text)) for _, text in ROWS
    ]
    assert_extra_columns_preserved(actual)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark, path):
    counts_df = with_token_counts(documents(spark, []), path)
    assert with_decoded_text(with_token_ids(counts_df, path), path).collect() == []


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="supported"):
        PreTokenizer(Tokenizer(models.WordLevel({"a": 0}, "a")))
