"""Test the predefined corpus jobs on the sample tables."""

import struct
from hashlib import sha256
from zlib import crc32

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

from spokewise.llm import queries, sql
from spokewise.llm.tokenizer_files import resolve_tokenizer_path


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(database.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.jaccard_components, sql.JACCARD_COMPONENTS),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
    ],
    ids=["contamination", "components", "nearest"],
)
def test_job_matches_reference_sql(spark, folder, database, job, statement):
    actual_df = job(spark, folder)
    expected = database.sql(statement)
    assert actual_df.columns == expected.columns
    assert sorted(actual_df.collect()) == sorted(expected.fetchall())


def test_word_likelihoods_match_reference_sql(spark, folder, database, texts):
    folds = [(doc_id, crc32(str(doc_id).encode()) % 7 == 2) for doc_id in texts]
    database.register("folds", pd.DataFrame(folds, columns=["doc_id", "held_out"]))
    actual = sorted(queries.score_document_likelihoods(spark, folder).collect())
    expected = sorted(database.sql(sql.WORD_LIKELIHOODS).fetchall())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], 1e-9
    )


def test_token_counts_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = {doc_id: len(tokenizer.encode(text).ids) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.count_document_tokens(spark, folder).collect()) == sorted(
        expected
    )


def test_bpe_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(data).hexdigest() for data in hash_inputs),
            )
        )
    assert sorted(queries.compute_bpe_digests(spark, folder).collect()) == expected


def test_all_pages_are_classified_and_model_agrees_with_rules(spark, folder, database):
    actual = queries.classify_urls(spark, folder).collect()
    agreements = [
        (row.score >= 0.5) == (row.verdict == "allow") for row in actual if row.rule
    ]
    assert len(actual) == len(database.table("pages")) and sum(agreements) >= 0.9 * len(
        agreements
    )


def test_removes_long_duplicate_passages(spark, folder, texts):
    actual = queries.deduplicate_texts(spark, folder).collect()
    tokenized_docs = [row.text.split() for row in actual]
    passage_hashes = [
        hash(tuple(words[i : i + 50]))
        for words in tokenized_docs
        for i in range(len(words) - 49)
    ]
    assert len(actual) == len(texts) and len(set(passage_hashes)) == len(passage_hashes)


def test_language_accuracy_on_held_out_documents(spark, folder, database):
    languages = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    actual = queries.predict_languages(spark, folder).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in actual
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in actual if row.held_out
    ]
    assert len(actual) == len(languages) and sum(is_correct) >= 0.97 * len(is_correct)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    labels_df = queries.read_corpus_table(spark, folder, "labels")
    held_out_df = queries.score_toxicity(spark, folder).where("held_out")
    actual = held_out_df.join(labels_df, "doc_id").collect()
    assert all(crc32(str(row.doc_id).encode()) % 5 == 0 for row in actual)
    true_positives = sum(row.predicted * row.toxic for row in actual)
    assert true_positives >= 0.9 * max(
        sum(row.toxic for row in actual), sum(row.predicted for row in actual)
    )
