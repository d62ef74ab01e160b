"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel, which makes the regression linear. Each partition computes
partial sums of the normal equations, so training uses all labelled rows while the linear system has a fixed size.
Isotonic regression then maps ridge scores to the probability that a document is high quality.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop, when, width_bucket

from reelyard.llm.tasks import (
    Columns,
    matrix_to_list_array,
    map_batches,
    map_column,
    map_tasks,
    list_array_to_matrix,
)
from reelyard.llm.words import Words
from reelyard.operators.joins import lookup
from reelyard.operators.lineage import store_with_metrics

# Byte classes whose relative frequencies in a text are used as features.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "pauses": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
STATISTICS = (
    "log_words",
    "log_word_length",
    *BYTE_CLASSES,
    "words_without_letters",
    "commonest_word",
    "stuttered_words",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_lines",
)
MIN_STDDEV = 0.05
CALIBRATION_BINS = 500

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)


def compute_text_statistics(text: Column) -> Column:
    """Compute the `STATISTICS` of each text as an array. All values are 0 if the text is null or has no words."""
    return map_column(text.cast("string"), _compute_batch_statistics, "ARRAY<FLOAT>")


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel on the standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            list_array_to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(angles)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, and the knots of the calibration curve from scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        stats_df: DataFrame,
        labels_df: DataFrame,
        num_features: int = 384,
        l2_penalty: float = 0.1,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on every document in `stats_df` (`doc_id`, `statistics`) with a `quality` of 0 or 1 in `labels_df`.

        Null ids, other label values and texts without words are ignored. Multiple labels for an id are averaged, and
        documents are not deduplicated. With no training data, every text that has words scores 1.
        """
        avg_labels_df = (
            labels_df.where("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        has_words = col("statistics")[0] > 0
        examples_df, metrics = store_with_metrics(
            lookup(
                stats_df.select("doc_id", "statistics"), avg_labels_df, "doc_id"
            ).select("statistics", "label"),
            mean=avg(when(has_words, col("label"))),
            **{
                name: stddev_pop(when(has_words, col("statistics")[i]))
                for i, name in enumerate(STATISTICS)
            },
        )
        stddevs = np.maximum([metrics[name] or 0 for name in STATISTICS], MIN_STDDEV)
        features = FourierFeatures.draw(
            stddevs * np.sqrt(len(STATISTICS)), num_features, seed
        )
        if metrics["mean"] is None:
            return cls(features, np.zeros(num_features), np.zeros(1), np.ones(1))

        # Centre the labels so that an out-of-distribution text gets the ridge score of an average example.
        examples_df = examples_df.where(has_words).withColumn(
            "centred", col("label") - metrics["mean"]
        )
        equations = _build_normal_equations(examples_df, features)
        inverse = np.linalg.inv(equations[:-1] + l2_penalty * np.eye(num_features))
        weights = inverse @ equations[-1]
        return cls(
            features,
            weights,
            *_fit_calibration(examples_df, features, weights, inverse),
        )

    def score(self, statistics: Column) -> Column:
        """Predict from its statistics the probability that a text is high quality; 0 if it is null or has no words."""
        return map_column(statistics, self._score, "DOUBLE")

    def _score(self, statistics: pa.Array) -> pa.Array:
        has_words = pc.list_element(statistics, 0).to_numpy() > 0
        ridge_scores = self.features(statistics) @ self.weights
        return pa.array(
            np.interp(ridge_scores, self.ridge_scores, self.probabilities).round(9)
            * has_words
        )


def fit_isotonic_regression(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``totals / counts``, weighted by `counts`, using pool adjacent violators."""
    pools = []
    for total, count in zip(totals, counts):
        pool = np.array([total, count, 1])
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(num_bins), total / count) for total, count, num_bins in pools]
    )


def _build_normal_equations(
    examples_df: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` with ``X.T @ y`` as an extra row, for features X and centred labels y."""

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((len(features.phases) + 1, len(features.phases)))
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            sums[:-1] += feature_matrix.T @ feature_matrix
            sums[-1] += batch["centred"].to_numpy() @ feature_matrix
        yield np.arange(len(sums)), matrix_to_list_array(sums)

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for row, values in zip(
                batch["row"].to_pylist(),
                list_array_to_matrix(batch["sums"], len(features.phases)),
            ):
                sums[row] = sums.get(row, 0) + values
        yield list(sums), list(sums.values())

    schema = "row INT, sums ARRAY<DOUBLE>"
    sums_df = map_tasks(
        map_tasks(examples_df, compute_partial_sums, schema).repartition("row"),
        merge_partial_sums,
        schema,
    )
    return np.array([sums for _, sums in sorted(sums_df.collect())])


def _fit_calibration(
    examples_df: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    score_batch = partial(
        _score_leave_one_out, features=features, weights=weights, inverse=inverse
    )
    bins_df = (
        map_batches(examples_df, score_batch, "ridge_score DOUBLE, label DOUBLE")
        .groupBy(width_bucket("ridge_score", lit(-1.0), lit(1.0), CALIBRATION_BINS))
        .agg(avg("ridge_score"), F.sum("label"), F.count("*"))
    )
    _, ridge_scores, label_sums, counts = np.array(
        sorted(bins_df.collect()), np.float64
    ).T
    return ridge_scores, fit_isotonic_regression(label_sums, counts)


def _score_leave_one_out(
    batch: pa.RecordBatch,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> Columns:
    """Compute each example's leave-one-out ridge score, so that overfitting does not bias the calibration."""
    feature_matrix = features(batch["statistics"])
    leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
    return (feature_matrix @ weights - leverage * batch["centred"].to_numpy()) / (
        1 - leverage
    ), batch["label"]


def _compute_batch_statistics(texts: pa.Array) -> pa.ListArray:
    words = Words.of(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_non_alpha = ~pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    stats = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for row, text, (start, end) in zip(
        stats, texts.cast(pa.binary()).to_pylist(), pairwise(words.bounds.tolist())
    ):
        if start < end:
            codes = words.codes[start:end]
            byte_ratios = (
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                @ _BYTE_CLASS_MATRIX
                / len(text)
            )
            word_ratios = np.array(
                [np.count_nonzero(is_non_alpha[codes]), *_count_repetitions(codes)]
            ) / len(codes)
            row[:] = (
                len(codes),
                word_lengths[codes].sum() / len(codes),
                *byte_ratios,
                *word_ratios,
                _duplicate_line_ratio(text),
            )
    # Log and square root transforms spread out the small values, where typical texts differ.
    return matrix_to_list_array(
        np.hstack([np.log1p(stats[:, :2]), np.sqrt(stats[:, 2:])])
    )


def _count_repetitions(codes: np.ndarray) -> list[int]:
    """Count repeats of the most frequent word, consecutive repeats, duplicate words and duplicate bigrams."""
    sorted_codes = np.sort(codes)
    bigrams = np.sort(codes[:-1].astype(np.int64) << 32 | codes[1:])
    consecutive_repeats, word_repeats, bigram_repeats = (
        values[1:] == values[:-1] for values in (codes, sorted_codes, bigrams)
    )
    top_word_repeats = np.bincount(
        np.cumsum(~word_repeats), word_repeats, minlength=1
    ).max()
    return [
        top_word_repeats,
        *map(np.count_nonzero, (consecutive_repeats, word_repeats, bigram_repeats)),
    ]


def _duplicate_line_ratio(text: bytes) -> float:
    lines = text.split(b"\n")
    return 1 - sum(map(len, set(lines))) / sum(map(len, lines))
