"""Toxicity scoring based on abusive terms, their misspellings and their context.

The lexicon is learned from labelled texts and can be seeded. Each match is weighted by the term's
strength, the confidence in that term's misspellings, and whether the context indicates abuse or
quotation. Logistic regression converts the summed weights into a score.
"""

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.fitting import balanced_sample, fit_logistic, sigmoid
from spokewise.llm.fuzzy_lexicon import FuzzyLexicon
from spokewise.llm.tasks import (
    Columns,
    fields,
    map_texts,
    broadcast_model,
    make_text_udf,
    text_of,
    with_derived_columns,
)
from spokewise.sources.scratch import materialize_to_parquet
from spokewise.sources.tables import ensure_min_partitions

# Symbols used to mask a letter are treated as part of the word.
_WORD_PATTERN = re.compile(r"\w++(?:[*@$!]\w++)*+")
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|[“„][^“”\n]{1,400}[”“]|«[^«»\n]{1,400}»'
    r"|(?<!\w)['‘][^'‘’\n]{1,400}['’](?!\w)|^>.*",
    re.MULTILINE,
)
# Reported-speech and second-person markers in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quoted reported word term slur insult "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir tu toi vous tú eres usted".split()
)
_CONTEXT_WORDS = 5
# Baseline log odds that a term is used abusively, and the adjustment for each context type.
_PLAIN = 3.0
_QUOTED = -5.0
_REPORTED = -3.0
_ADDRESSED = 1.0

# Odds ratio of toxicity when an abusive term is present, and the prior log odds
# that a word is abusive.
_TERM_ODDS_RATIO, _TERM_LOG_ODDS = 50, -7.0
_MIN_STRENGTH_LOG_ODDS = -2.0
_CHANCE_OVERLAP = 2
_DECAY_PER_EDIT = 0.8
_MAX_VARIANTS = 100_000
# Intercept, abuse, quotation and length. Two terms in plain context make a text toxic.
_PRIOR_COEFFICIENTS = (-3.0, 4.0, 0.0, 0.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_train_docs: int = 20_000,
    max_terms: int = 4096,
) -> "ToxicityModel":
    """Fit a toxicity model on at most `max_train_docs` documents labelled 0 or 1 in `labels`.

    The sample is class-balanced; other labels and null ids are ignored. The lexicon contains the
    `seed_terms`, which must be single words, and at most `max_terms` learned terms. If either class
    is missing, an untrained model with only the seed terms is returned.
    """
    doc_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    )
    sampled_labels = balanced_sample(
        doc_labels.filter("label IN (0, 1)"), "id", max_train_docs, "id"
    )
    texts = docs.select(text_of(text_col).alias("text"), F.col(id_col).alias("id"))
    # The sample is bounded, so it is safe to broadcast. Deduplicate so repeated texts count once.
    joined = texts.join(F.broadcast(sampled_labels), "id").select(
        "text", "label", "weight"
    )
    sample = ensure_min_partitions(materialize_to_parquet(joined.distinct()))
    seeds = {term.casefold(): 1.0 for term in seed_terms}
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        return ToxicityModel(seeds)

    counts = materialize_to_parquet(
        map_texts(
            sample.drop("weight"),
            _count_words,
            "word string, toxic bigint, clean bigint",
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    strengths = _estimate_term_strengths(sample, counts, max_terms) | seeds
    model = ToxicityModel(strengths, _find_term_variants(counts, strengths))
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def build_training_rows(
        batch: pa.Array, label: pa.Array, weight: pa.Array
    ) -> Columns:
        return {
            "row": np.column_stack(
                [model_broadcast.value.features(batch)[0], label, weight]
            ).tolist()
        }

    training_rows = (
        map_texts(sample, build_training_rows, "row array<double>")
        .toArrow()["row"]
        .to_pylist()
    )
    matrix = np.array(sorted(training_rows))
    model.coefficients = fit_logistic(
        matrix[:, :-2], matrix[:, -2], matrix[:, -1], _PRIOR_COEFFICIENTS
    )
    return model


def with_toxicity(
    docs: DataFrame, model: "ToxicityModel", text_col: str = "text"
) -> DataFrame:
    """Add a document-level toxicity `score` from 0 to 1 and the sorted matching lexicon `terms`.

    Null and empty texts get the same low score as any text without words.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> Columns:
        features, terms = model_broadcast.value.features(texts)
        return {
            "score": sigmoid(features @ model_broadcast.value.coefficients),
            "terms": terms,
        }

    scores = make_text_udf(score_texts, "score double, terms array<string>")(
        text_of(text_col)
    )
    return with_derived_columns(docs, scores, fields("score", "terms"))


class ToxicityModel:
    """A lexicon with term strengths from 0 to 1, plus logistic regression coefficients.

    `variants` are fuzzy matches of lexicon terms, with their toxic and clean document counts. A
    variant that is not mostly toxic is treated as an unrelated, harmless word and lowers the
    confidence in unseen variants.
    """

    def __init__(
        self,
        strengths: Mapping[str, float],
        variants: Iterable[tuple[str, int, int]] = (),
    ):
        self.strengths = dict(strengths)
        self.coefficients = np.array(_PRIOR_COEFFICIENTS)
        self._harmless = set()
        self._seen = Counter()
        self._abusive = Counter()
        lexicon = FuzzyLexicon(strengths)
        for word, n_toxic, n_clean in variants:
            self._seen[lexicon.match(word)] += 1
            if n_toxic > n_clean:
                self._abusive[lexicon.match(word)] += 1
            else:
                self._harmless.add(word)
        self._lexicon = None

    def __getstate__(self) -> dict:
        """Exclude the automaton from the pickled state; each worker rebuilds it."""
        return {**self.__dict__, "_lexicon": None}

    def features(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the feature vector and the matched lexicon terms for each text."""
        casefolded = [text.casefold() for text in texts.to_pylist()]
        tokenized = [_WORD_PATTERN.findall(text) for text in casefolded]
        matches = dict(self._suspects(set().union(*tokenized) - self._harmless))
        features, terms = [], []
        for text, words in zip(casefolded, tokenized):
            matched_words = matches.keys() & words
            abuse = quotation = 0.0
            for word, abuse_prob in (
                _score_in_context(text, words, matched_words) if matched_words else ()
            ):
                abuse += matches[word][1] * abuse_prob
                quotation += matches[word][1] * (1 - abuse_prob)
            log_length = math.log1p(len(words) / 1000)
            features.append([1, math.log1p(abuse), math.log1p(quotation), log_length])
            terms.append(sorted({matches[word][0] for word in matched_words}))
        return np.array(features), terms

    def _suspects(self, words: set[str]) -> Iterator[tuple[str, tuple[str, float]]]:
        """Yield `(word, (term, weight))` for each word that matches a lexicon term."""
        self._lexicon = self._lexicon or FuzzyLexicon(self.strengths)
        for word in words:
            if match := self._lexicon.match(word):
                confidence = (self._abusive[match] + 1) / (self._seen[match] + 1)
                weight = (
                    self.strengths[match.term]
                    * confidence**2
                    * _DECAY_PER_EDIT**match.edits
                )
                yield word, (match.term, weight)


def _score_in_context(
    text: str, words: list[str], matched_words: set[str]
) -> Iterator[tuple[str, float]]:
    """Yield each occurrence of a matched word with the probability that it is used abusively."""
    quote_bounds = [
        bound for quote in _QUOTATION_PATTERN.finditer(text) for bound in quote.span()
    ]
    word_starts = (
        [word.start() for word in _WORD_PATTERN.finditer(text)]
        if quote_bounds
        else None
    )
    for i, word in enumerate(words):
        if word in matched_words:
            left_context = words[max(i - _CONTEXT_WORDS, 0) : i]
            context = left_context + words[i + 1 : i + 1 + _CONTEXT_WORDS]
            log_odds = (
                _PLAIN
                + _QUOTED
                * bool(quote_bounds and bisect(quote_bounds, word_starts[i]) % 2)
                + _REPORTED * (not _REPORTED_SPEECH_WORDS.isdisjoint(left_context))
                + _ADDRESSED * (not _SECOND_PERSON_WORDS.isdisjoint(context))
            )
            yield word, 1 / (1 + math.exp(-log_odds))


def _distinct_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.casefold()))


def _count_words(texts: pa.Array, labels: pa.Array) -> Columns:
    clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
    for text, label in zip(texts.to_pylist(), labels.to_pylist()):
        counts_by_label[label].update(_distinct_words(text))
    words = list(clean_counts.keys() | toxic_counts.keys())
    return {
        "word": words,
        "toxic": [toxic_counts.get(word, 0) for word in words],
        "clean": [clean_counts.get(word, 0) for word in words],
    }


def _estimate_term_strengths(
    sample: DataFrame, counts: DataFrame, max_terms: int
) -> dict[str, float]:
    """Estimate the probability that each word is abusive, dropping words below the threshold.

    Every rare word in a toxic text looks abusive if that text has many near-duplicates. To correct
    for this, a word's toxic count is discounted by its largest overlap with a stronger term.
    """
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return {}
    clean_weight = math.log(
        (total_toxic + total_clean) / (_TERM_ODDS_RATIO * total_toxic + total_clean)
    )
    toxic_weight = clean_weight + math.log(_TERM_ODDS_RATIO)

    def compute_log_odds(
        n_toxic: Column | int, n_clean: Column | int
    ) -> Column | float:
        return n_toxic * toxic_weight + n_clean * clean_weight + _TERM_LOG_ODDS

    log_odds = compute_log_odds(F.col("toxic"), F.col("clean"))
    ranked = counts.filter(log_odds >= _MIN_STRENGTH_LOG_ODDS).orderBy(
        log_odds.desc(), "word"
    )
    candidates = ranked.take(max_terms)
    bitmaps = _build_document_bitmaps(
        sample.filter("label = 1").select("text"), [row[0] for row in candidates]
    )
    strengths, selected_bitmaps = {}, []
    for (word, n_toxic, n_clean), bitmap in zip(candidates, bitmaps):
        overlap = max(
            ((bitmap & other).bit_count() for other in selected_bitmaps), default=0
        )
        adjusted_log_odds = compute_log_odds(
            n_toxic - max(overlap - _CHANCE_OVERLAP, 0), n_clean
        )
        if adjusted_log_odds >= _MIN_STRENGTH_LOG_ODDS:
            strengths[word] = float(sigmoid(adjusted_log_odds))
            selected_bitmaps.append(bitmap)
    return strengths


def _build_document_bitmaps(texts: DataFrame, words: list[str]) -> list[int]:
    """Build one bitmap per word, with a bit set for each text that contains it."""
    if not words:
        return []
    word_index = {word: i for i, word in enumerate(words)}

    def pack_bitmaps(batch: pa.Array) -> Columns:
        present = np.zeros((len(word_index), len(batch)), bool)
        for text_idx, text in enumerate(batch.to_pylist()):
            present[
                [
                    word_index[word]
                    for word in word_index.keys() & _distinct_words(text)
                ],
                text_idx,
            ] = 1
        return {"bits": [np.packbits(present, axis=1).tobytes()]}

    blocks = map_texts(texts, pack_bitmaps, "bits binary").collect()
    bits = np.hstack(
        [np.frombuffer(row[0], np.uint8).reshape(len(words), -1) for row in blocks]
    )
    return [int.from_bytes(row.tobytes()) for row in bits]


def _find_term_variants(
    counts: DataFrame, terms: Iterable[str]
) -> list[tuple[str, int, int]]:
    """Return the sample's most frequent inexact matches of `terms`, with their counts."""
    lexicon_broadcast = broadcast_model(counts.sparkSession, FuzzyLexicon(terms))

    def filter_variants(
        words: pa.Array, toxic_counts: pa.Array, clean_counts: pa.Array
    ) -> Columns:
        matches = map(lexicon_broadcast.value.match, words.to_pylist())
        is_variant = pa.array([bool(match and match.edits) for match in matches])
        columns = {"word": words, "toxic": toxic_counts, "clean": clean_counts}
        return {name: column.filter(is_variant) for name, column in columns.items()}

    variants = map_texts(
        counts, filter_variants, "word string, toxic bigint, clean bigint"
    )
    return variants.orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").take(
        _MAX_VARIANTS
    )
