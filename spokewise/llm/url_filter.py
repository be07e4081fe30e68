"""Rule-based URL filtering, with character-level language models as a fallback.

One variable-order Markov model is trained on accepted URLs and another on rejected URLs. A URL's
ratio is its per-character log-likelihood ratio under the two models. A logistic regression fitted
on held-out URLs calibrates that ratio into an acceptance probability.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.fitting import balanced_sample, fit_logistic
from spokewise.llm.tasks import (
    Columns,
    WorkerCache,
    map_texts,
    broadcast_model,
    make_text_udf,
    text_of,
    with_derived_columns,
)
from spokewise.sources.scratch import materialize_to_parquet
from spokewise.sources.tables import ensure_min_partitions

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_NGRAM_CACHE_SIZE = 2**18
# One fold is held out from training and used for calibration.
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    host: str
    path: str
    allow: bool


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: "UrlModel | None" = None,
    min_score: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add the `with_rules` and `with_url_scores` columns, plus a `verdict` of allow or block.

    A matching rule determines the verdict; otherwise, a URL is allowed if it scores at least
    `min_score`. If no `model` is given, one is trained on the URLs that match a rule. If there are
    none, or they all have the same verdict, no classifier can be fitted and every score is 0.5.
    """
    labelled = with_rules(pages, rules, url_col)
    model = model or fit_url_model(labelled, "rule_allows", url_col)
    is_allowed = F.coalesce("rule_allows", F.col("score") >= min_score)
    scored = with_url_scores(labelled, model, url_col)
    return scored.withColumn("verdict", F.when(is_allowed, "allow").otherwise("block"))


def with_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host` and `path`, its longest matching `rule`, and `rule_allows`.

    The host follows the first `://` and has A-Z lower-cased. Host and path are empty for a null URL
    or one without `://`. If no rule matches, `rule` and `rule_allows` are null. Ties are broken by
    rule order. Rules are inlined into the query plan, so use at most a few hundred.
    """
    url = text_of(url_col)
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.allow).alias("allow"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, allow: boolean>")
    )
    return parsed.withColumns(
        {"rule": longest_match["name"], "rule_allows": longest_match["allow"]}
    )


def fit_url_model(
    urls: DataFrame,
    accepted_col: str,
    url_col: str = "url",
    order: int = 5,
    max_train_urls: int = 200_000,
    max_ngrams: int = 300_000,
) -> "UrlModel":
    """Fit a model on URLs with a boolean label, ignoring rows whose label is null.

    At most `max_train_urls` distinct URLs are used. Each character is predicted from up to
    `order` - 1 preceding characters, using only the `max_ngrams` most frequent n-grams.
    """
    label = F.col(accepted_col).cast("boolean").alias("label")
    labelled = urls.select(text_of(url_col).alias("url"), label)
    sample = ensure_min_partitions(
        materialize_to_parquet(balanced_sample(labelled, "url", max_train_urls, "url"))
    )
    is_holdout = F.crc32("url") % _CALIBRATION_FOLDS == 0

    def count_ngrams(batch: pa.Array, labels: pa.Array) -> Columns:
        max_order_counts = defaultdict(Counter)
        counts = Counter()
        for url, accepted in zip(batch.to_pylist(), labels.to_pylist()):
            max_order_counts[accepted].update(_extract_ngrams(url, order))
        for accepted, ngrams in max_order_counts.items():
            for gram, count in ngrams.items():
                for start in range(order):
                    counts[accepted, gram[start:]] += count
        labels, ngrams = zip(*counts)
        return {"label": labels, "gram": ngrams, "count": list(counts.values())}

    training = sample.filter(~is_holdout).select("url", "label")
    counts = (
        map_texts(
            training, count_ngrams, "label boolean, gram string, count bigint", 2**17
        )
        .groupBy("label", "gram")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), F.length("gram"), "gram", "label")
        .take(max_ngrams)
    )
    model = UrlModel(counts, order)
    if len({row["label"] for row in counts}) == 2:
        holdout = with_url_scores(sample.filter(is_holdout), model).select(
            "ratio", "label", "weight"
        )
        ratio, accepted, weight = (
            column.to_numpy() for column in holdout.toArrow().columns
        )
        features = np.column_stack([np.ones(len(ratio)), ratio])
        model.calibration = fit_logistic(
            features, accepted, weight, prior=(0, 1)
        ).tolist()
    return model


def with_url_scores(
    pages: DataFrame, model: "UrlModel", url_col: str = "url"
) -> DataFrame:
    """Add each full URL's log-likelihood `ratio` and its acceptance probability as `score`.

    A null URL is scored as an empty string, using only the probability of the end marker.
    """
    model_broadcast = broadcast_model(pages.sparkSession, model)
    intercept, slope = model.calibration

    def compute_ratios(urls: pa.Array) -> Columns:
        return {"ratio": list(map(model_broadcast.value.ratio, urls.to_pylist()))}

    def build_columns(result: Column) -> dict[str, Column]:
        ratio = result["ratio"]
        return {"ratio": ratio, "score": 1 / (1 + F.exp(-intercept - slope * ratio))}

    return with_derived_columns(
        pages,
        make_text_udf(compute_ratios, "ratio double")(text_of(url_col)),
        build_columns,
    )


class MarkovModel:
    """A character n-gram model that interpolates all orders with Witten-Bell smoothing."""

    def __init__(self, counts: dict[str, int]):
        self._counts = counts
        self._totals = Counter()
        self._followers = Counter()
        for gram, count in counts.items():
            self._totals[gram[:-1]] += count
            self._followers[gram[:-1]] += 1

    def chance(self, gram: str) -> float:
        """Return the probability of the last character given its longest known context."""
        prob = _UNSEEN_PROBABILITY
        for start in reversed(range(len(gram))):
            context = gram[start:-1]
            n_continuations = self._followers[context]
            if not n_continuations:
                break
            count = self._counts.get(gram[start:], 0)
            prob = (count + n_continuations * prob) / (
                self._totals[context] + n_continuations
            )
        return prob


class UrlModel:
    """Markov models of accepted and rejected URLs, with a calibration intercept and slope."""

    def __init__(self, counts: Iterable[tuple[bool, str, int]], order: int):
        counts_by_label = {True: {}, False: {}}
        for accepted, gram, count in counts:
            counts_by_label[accepted][gram] = count
        models = MarkovModel(counts_by_label[True]), MarkovModel(counts_by_label[False])
        self._order = order
        self._log_ratios = WorkerCache(
            partial(_log_likelihood_ratio, *models), _NGRAM_CACHE_SIZE
        )
        self.calibration = [0.0, 0.0]

    def ratio(self, url: str) -> float:
        """Return the per-character log-likelihood ratio of accepted to rejected."""
        ngrams = _extract_ngrams(url, self._order)
        return sum(map(self._log_ratios.__getitem__, ngrams)) / len(ngrams)


def _log_likelihood_ratio(
    accepted: MarkovModel, rejected: MarkovModel, gram: str
) -> float:
    return math.log(accepted.chance(gram) / rejected.chance(gram))


def _extract_ngrams(url: str, order: int) -> list[str]:
    """Return the character n-grams of the lower-cased URL, padded with start and end markers."""
    padded = _START * (order - 1) + url.lower() + _END
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]
