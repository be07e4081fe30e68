"""Language identification with a small byte-level convolutional network.

Each text is split into fixed-length windows. Filters of several widths are convolved over each
window's byte embeddings, followed by max pooling and a softmax. The window probabilities are then
averaged over the text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.arrays import sizes_to_group_ids
from spokewise.llm.fitting import balanced_sample
from spokewise.llm.tasks import (
    Columns,
    fields,
    broadcast_model,
    make_text_udf,
    text_of,
    unique_column_name,
    with_derived_columns,
)

UNDETERMINED = "und"
WINDOW_BYTES = 64

_WIDTHS = (2, 3, 4)
_SPAN = max(_WIDTHS)
_EMBEDDING_SIZE = 8
_WINDOWS_PER_TRAINING_TEXT = 3
# Keep batches small enough for the activations to fit in the CPU cache.
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.02
_IS_LETTER_BYTE = np.array([chr(byte).isalpha() or byte >= 128 for byte in range(256)])


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_train_docs: int = 20_000,
    filters_per_width: int = 16,
    steps_per_language: int = 120,
) -> "ByteNetwork":
    """Train the network on windows sampled from at most `max_train_docs` labelled texts.

    The sample is deduplicated and balanced across languages. Rows with no label or no letters are
    excluded. Training is deterministic and independent of the input partitioning.
    """
    label = F.col(lang_col).cast("string").alias("label")
    labelled = docs.select(text_of(text_col).alias("text"), label).filter(
        _has_letter(F.col("text"))
    )
    text_bytes = F.concat(F.lit(" "), "text").cast("binary")
    n_offsets = F.greatest(F.length(text_bytes) - WINDOW_BYTES + 1, F.lit(1))
    windows = [
        F.substring(
            text_bytes,
            F.pmod(F.hash("text", F.lit(seed)), n_offsets) + 1,
            F.lit(WINDOW_BYTES),
        )
        for seed in range(_WINDOWS_PER_TRAINING_TEXT)
    ]
    sample = balanced_sample(
        labelled, "text", max_train_docs, F.array(*windows).alias("windows")
    )
    examples = sorted(
        (row["label"], window) for row in sample.collect() for window in row["windows"]
    )
    network = ByteNetwork(
        sorted({language for language, _ in examples}), filters_per_width
    )
    if len(network.languages) > 1:
        label_ids = {
            language: index for index, language in enumerate(network.languages)
        }
        network.train(
            _to_byte_windows([bytes(window) for _, window in examples])[0],
            np.array([label_ids[language] for language, _ in examples]),
            steps_per_language * len(label_ids),
        )
    return network


def with_language(
    docs: DataFrame, network: "ByteNetwork", text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using the full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the network was
    trained on no languages. Ties are broken by language name in ascending order.
    """
    return with_derived_columns(
        docs, _predict_language(docs, network, text_col), fields("lang_pred", "score")
    )


def filter_by_language(
    docs: DataFrame,
    network: "ByteNetwork",
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep texts predicted as one of `languages` (default: any) that score at least `min_score`.

    The default `min_score` lets bilingual texts pass. Texts without letters are always dropped. If
    the network was trained on no languages, all other texts are kept.
    """
    if not network.languages:
        return docs.filter(_has_letter(text_of(text_col)))
    allowed_languages = network.languages if languages is None else [*languages]
    keep_col = unique_column_name(docs)

    def build_keep_flag(prediction: Column) -> dict[str, Column]:
        is_confident = (prediction["score"] > 0) & (prediction["score"] >= min_score)
        return {
            keep_col: is_confident & prediction["lang_pred"].isin(allowed_languages)
        }

    return (
        with_derived_columns(
            docs, _predict_language(docs, network, text_col), build_keep_flag
        )
        .filter(keep_col)
        .drop(keep_col)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _predict_language(docs: DataFrame, network: "ByteNetwork", text_col: str) -> Column:
    broadcast_network = broadcast_model(docs.sparkSession, network)
    text = text_of(text_col)
    predict_udf = make_text_udf(
        lambda texts: broadcast_network.value.predict(texts),
        "lang_pred string, score double",
    )
    return predict_udf(
        F.when(_has_letter(text), F.concat(F.lit(" "), text)).cast("binary")
    )


def _to_byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as zero-padded windows with A-Z lowercased, and each window's text index."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    data = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0")
        for text, count in zip(texts, window_counts)
    )
    windows = np.frombuffer(data.lower(), np.uint8).reshape(-1, WINDOW_BYTES)
    return np.pad(windows, [(0, 0), (0, _SPAN - 1)]), sizes_to_group_ids(
        np.array(window_counts, int)
    )


class ByteNetwork:
    """Byte-level CNN: embeddings, convolutions of several widths, max pooling, ReLU and softmax."""

    def __init__(self, languages: list[str], filters_per_width: int):
        self.languages = languages
        # All filters share one weight matrix, with narrower filters masked to zero beyond their width.
        widths = np.repeat(_WIDTHS, filters_per_width)
        self._in_reach = np.repeat(np.arange(_SPAN), _EMBEDDING_SIZE)[:, None] < widths
        normal = np.random.default_rng(0).normal
        weights = {
            "embeddings": normal(0, 0.5, (256, _EMBEDDING_SIZE)),
            "filters": normal(0, 0.2, self._in_reach.shape) * self._in_reach,
            "filter_bias": np.zeros(len(widths)),
            "output": normal(0, 0.1, (len(widths), len(languages))),
            "output_bias": np.zeros(len(languages)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def predict(self, texts: pa.Array) -> Columns:
        """Predict each text's language and score, weighting windows by their letter byte count."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        windows, text_indices = _to_byte_windows(texts.fill_null(b"").to_pylist())
        pooled = np.empty((len(windows), self._in_reach.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_STEP):
            batch = slice(start, start + _WINDOWS_PER_STEP)
            self._convolve(windows[batch])[-1].max(axis=0, out=pooled[batch])
        weighted_probs = self._classify(pooled)[-1].T * _IS_LETTER_BYTE[windows].sum(
            axis=1
        )
        votes = np.array(
            [
                np.bincount(text_indices, lang_probs, len(texts))
                for lang_probs in weighted_probs
            ]
        )
        totals = votes.sum(axis=0)
        labels = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": labels[np.where(totals > 0, votes.argmax(axis=0), -1)],
            "score": votes.max(axis=0) / np.where(totals > 0, totals, 1),
        }

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Minimise cross-entropy with Adam.

        About half the windows are randomly truncated to mimic the last window of a text.
        """
        rng = np.random.default_rng(0)
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
            lengths = rng.integers(2 * _SPAN, 2 * WINDOW_BYTES, (_WINDOWS_PER_STEP, 1))
            batch = windows[batch_indices] * (np.arange(windows.shape[1]) < lengths)
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            for name, grad in self.gradients(batch, labels[batch_indices]).items():
                first_moments[name] += 0.1 * (grad - first_moments[name])
                second_moments[name] += 0.01 * (grad**2 - second_moments[name])
                rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                self.weights[name] -= (
                    learning_rate * first_moments[name] / (1 - 0.9**step) / rms
                )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        return self._classify(self._convolve(windows)[-1].max(axis=0))[-1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each weight array."""
        spans, patches, activations = self._convolve(windows)
        features, grad_logits = self._classify(activations.max(axis=0))
        rows = np.arange(len(windows))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.weights["output"].T) * (features > 0)
        # Max pooling propagates the gradient only to the position of each filter's largest activation.
        max_indices = activations.argmax(axis=0), rows[:, None]
        grad_patches = (grad_pooled[:, :, None] * self.weights["filters"].T).reshape(
            -1, _EMBEDDING_SIZE
        )
        byte_ids = spans[max_indices].ravel()
        return {
            "embeddings": np.array(
                [np.bincount(byte_ids, grad, 256) for grad in grad_patches.T]
            ).T,
            "filters": np.einsum("wfk,wf->kf", patches[max_indices], grad_pooled)
            * self._in_reach,
            "filter_bias": grad_pooled.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return byte spans, their embeddings and the activations, indexed by position and window."""
        spans = sliding_window_view(windows, _SPAN, axis=1).transpose(1, 0, 2)
        patches = (
            self.weights["embeddings"]
            .take(spans, axis=0)
            .reshape(-1, len(self._in_reach))
        )
        shape = *spans.shape[:2], -1
        return (
            spans,
            patches.reshape(shape),
            (patches @ self.weights["filters"]).reshape(shape),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
