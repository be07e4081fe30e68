"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and encoding.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.bpe import with_round_trip
from spokewise.llm.decontamination import decontaminate
from spokewise.llm.jaccard_join import drop_near_duplicates
from spokewise.llm.language_id import fit_language_model, filter_by_language
from spokewise.llm.queries import ENCODING_TOKENIZER, read_corpus_table, read_documents
from spokewise.llm.substring_dedup import BOILERPLATE_COUNT, deduplicate_substrings
from spokewise.llm.tokenizer_files import resolve_tokenizer_path
from spokewise.sources.scratch import materialize_to_parquet


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no labelled language."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping each group's lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and passages, update `n_chars` and drop documents left empty."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return deduplicate_substrings(
        docs, length_col=length_col, min_short_count=BOILERPLATE_COUNT
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded_text`. Null text is encoded as an empty string."""
    return with_round_trip(docs, resolve_tokenizer_path(ENCODING_TOKENIZER))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
