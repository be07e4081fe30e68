"""Ready-made jobs that run each corpus operator over a full table in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id,
text), `labels` (doc_id, toxic), `pages` (page_id, url) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.bpe import ids_digest, with_decoded_text, with_token_ids
from spokewise.llm.decontamination import with_contamination
from spokewise.llm.jaccard_join import similarity_components
from spokewise.llm.language_id import fit_language_model, with_language
from spokewise.llm.lm_scoring import fit_corpus_model, score_documents
from spokewise.llm.substring_dedup import BOILERPLATE_COUNT, remove_duplicate_spans
from spokewise.llm.tasks import text_of
from spokewise.llm.token_counts import with_token_counts
from spokewise.llm.tokenizer_files import resolve_tokenizer_path
from spokewise.llm.top_k import quantize, top_inner_products
from spokewise.llm.toxicity import fit_toxicity_model, with_toxicity
from spokewise.llm.url_filter import Rule, filter_urls
from spokewise.sources.tables import ensure_min_partitions

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = (
    Rule("com", "/", allow=True),
    Rule("example.com", "/en/", allow=False),
    Rule("www.example.com", "/en/", allow=True),
    Rule("net", "/es/", allow=False),
    Rule("net", "/fr/", allow=False),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matched benchmark items by 10-gram overlap."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_contamination(
        read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context `limit`."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return with_token_counts(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.octet_length(text_of("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return similarity_components(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def compute_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir)
    encoded = with_token_ids(read_documents(spark, data_dir), tokenizer_path)
    return with_decoded_text(encoded, tokenizer_path).select(
        "doc_id",
        "n_tokens",
        ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to similarity to rule-matched URLs."""
    classified = filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "ratio", "score"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    return with_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    docs = read_documents(spark, data_dir)
    return remove_duplicate_spans(docs, min_short_count=BOILERPLATE_COUNT).select(
        "doc_id", "text", "n_removed_words", "removed_spans"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return with_toxicity(docs, fit_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def score_document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's subword and word log10 likelihoods, holding out a seventh of them."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = _assign_fold(7) == 2
    vocabulary_path = resolve_tokenizer_path(SUBWORD_VOCABULARY, tokenizer_dir)
    model = fit_corpus_model(docs.filter(~held_out), vocabulary_path)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
