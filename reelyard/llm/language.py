"""Hierarchical language identification: predict the language family, then the language within it.

Each level uses one-vs-one classification with linear SVMs over hashed byte trigrams. Closely related languages are
therefore distinguished by classifiers trained on only those two languages.

A level with more than `MAX_BRANCHING_FACTOR` classes is partitioned recursively: first predict the partition, then the
class within it. This keeps the number of classifiers linear in the number of languages.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, when, xxhash64

from reelyard.llm.tasks import (
    Columns,
    lengths_to_offsets,
    matrix_to_list_array,
    map_column,
    map_groups,
    list_array_to_matrix,
    create_broadcast_table,
)
from reelyard.operators.lineage import stored

UNDETERMINED = "und"

# Language families, with the ISO 639-1 codes of their members.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

MAX_BRANCHING_FACTOR = 16
FEATURE_BITS = 12
NUM_FEATURES = 1 << FEATURE_BITS
SVM_COST = 10.0
GRADIENT_TOLERANCE = 0.05
# A text exactly on the SVM margin gets a confidence of 0.98.
CONFIDENCE_SLOPE = 4.0

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)

# The languages on one side of a binary classifier: a merged partition, a whole family, or a single language.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, and SVM weights for each pair of groups (the first is the positive class)."""

    families: list[LanguageGroup]
    machines: dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        per_language: int = 1000,
        families: Mapping[str, Iterable[str]] = LANGUAGE_FAMILIES,
    ) -> "LanguageModel":
        """Train on `text` and `lang`, using a hash-based sample of up to roughly `per_language` rows per language.

        Rows with a null or `und` label, or with no letters, are ignored. Duplicate rows count once.
        A language missing from `families` forms its own family. Each classifier is trained in a separate task.
        Any number of languages is supported.
        """
        sample_df = stored(_sample_per_language(docs, per_language))
        family_by_language = {
            code: family for family, codes in families.items() for code in codes
        }
        languages_by_family = defaultdict(list)
        min_buckets = dict(sample_df.groupBy("lang").agg(F.min("place")).collect())
        for language in sorted(min_buckets):
            languages_by_family[family_by_language.get(language, language)].append(
                language
            )
        family_groups = list(map(tuple, languages_by_family.values()))

        pairs = [
            pair
            for sides in (family_groups, *map(_to_singleton_groups, family_groups))
            for pair in _generate_group_pairs(sides)
        ]
        schema = "contest INT, lang STRING, sign INT, quota INT"
        quotas_df = create_broadcast_table(
            docs.sparkSession,
            _allocate_training_samples(pairs, per_language, min_buckets),
            schema,
        )
        examples_df = sample_df.join(quotas_df, "lang").where("place < quota")
        weight_rows = map_groups(
            examples_df,
            "contest",
            _train_pairwise_classifier,
            "contest INT, weights BINARY",
        ).collect()
        return cls(
            family_groups,
            {
                pairs[row.contest]: np.frombuffer(row.weights, "<f4")
                for row in weight_rows
            },
        )

    def identify(self, text: Column) -> Column:
        """Predict each text's language as a (`lang`, `score`) struct, scored by its lowest pairwise confidence (0-1).

        Returns `und` with score 0 if the text is null or has no letters, or if the model had no training data.
        Ties go to the language that sorts first.
        """
        return map_column(
            text.cast("string"), self._identify, "STRUCT<lang STRING, score DOUBLE>"
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = extract_trigram_features(texts)
            predicted_family, family_margin = self._winners(features, self.families)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            for family_idx, family in enumerate(self.families):
                mask = has_letter & (predicted_family == family_idx)
                predicted_language, language_margin = self._winners(
                    features[mask], _to_singleton_groups(family)
                )
                languages[mask] = np.array(family, object)[predicted_language]
                scores[mask] = 1 / (
                    1
                    + np.exp(
                        -CONFIDENCE_SLOPE
                        * np.minimum(language_margin, family_margin[mask])
                    )
                )
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang", "score"]
        )

    def _winners(
        self, features: np.ndarray, sides: list[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Classify recursively, returning each row's group index and the minimum margin along its decision path."""
        partitions = _partition_groups(sides)
        best_partition, margins = self._round(
            features, list(map(_merge_groups, partitions))
        )
        predictions = lengths_to_offsets(list(map(len, partitions)))[best_partition]
        for partition_idx, partition in enumerate(partitions):
            if len(partition) > 1 and (mask := best_partition == partition_idx).any():
                child_predictions, child_margins = self._winners(
                    features[mask], partition
                )
                predictions[mask] += child_predictions
                margins[mask] = np.minimum(margins[mask], child_margins)
        return predictions, margins

    def _round(
        self, features: np.ndarray, sides: list[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each row, the index of the group with the largest minimum pairwise margin, and that margin.

        A group that wins all of its pairwise comparisons is always selected.
        """
        min_margins = np.full((len(sides), len(features)), np.inf)
        for i, j in combinations(range(len(sides)), 2):
            margins = np.einsum("ij,j->i", features, self.machines[sides[i], sides[j]])
            min_margins[i], min_margins[j] = np.minimum(
                min_margins[i], margins
            ), np.minimum(min_margins[j], -margins)
        return min_margins.argmax(axis=0), min_margins.max(axis=0)


def extract_trigram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its words' hashed byte trigrams."""
    padded = [
        b" %b " % text
        for text in pc.utf8_lower(texts.fill_null("")).cast(pa.binary()).to_pylist()
    ]
    data = np.frombuffer(b"".join(padded).translate(_LETTERS_ONLY), np.uint8).astype(
        np.uint32
    )
    buckets = (
        (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    ) >> (32 - FEATURE_BITS)
    # Trigrams that span a word boundary go to bucket 0, which is then dropped.
    buckets = (buckets + 1) * (data[1:-1] != _SPACE)
    counts = np.empty((len(texts), NUM_FEATURES), np.float32)
    for row, (start, end) in enumerate(
        pairwise(lengths_to_offsets(list(map(len, padded))).tolist())
    ):
        counts[row] = np.bincount(buckets[start : end - 2], minlength=NUM_FEATURES + 1)[
            1:
        ]
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def fit_linear_svm(signed_features: np.ndarray, cost: float = SVM_COST) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + cost * sum(max(0, 1 - signed_features @ w)^2)`` by dual coordinate descent."""
    weights = np.zeros(signed_features.shape[1], signed_features.dtype)
    duals = np.zeros(len(signed_features))
    hessian_diag = np.einsum("ij,ij->i", signed_features, signed_features) + 0.5 / cost
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > GRADIENT_TOLERANCE:
        max_gradient = 0.0
        for row in rng.permutation(len(signed_features)):
            gradient = signed_features[row] @ weights - 1 + duals[row] * 0.5 / cost
            if gradient < 0 or duals[row]:
                step = float(max(-duals[row], -gradient / hessian_diag[row]))
                duals[row] += step
                weights += step * signed_features[row]
                max_gradient = max(max_gradient, abs(gradient))
    return weights


def _sample_per_language(docs: DataFrame, per_language: int) -> DataFrame:
    """Sample by hash bucket (`place`). Each language has as many buckets as rows, so a bucket averages one row."""
    labelled_df = docs.selectExpr("doc_id", "string(lang)", "string(text)").where(
        col("lang") != UNDETERMINED
    )
    counts = labelled_df.groupBy("lang").count().collect()
    features = map_column(
        col("text"),
        lambda texts: matrix_to_list_array(extract_trigram_features(texts)),
        "ARRAY<FLOAT>",
    )
    return (
        labelled_df.join(
            create_broadcast_table(
                docs.sparkSession, counts, "lang STRING, rows BIGINT"
            ),
            "lang",
        )
        .withColumn("draw", xxhash64("doc_id", "text"))
        .withColumn("place", pmod("draw", "rows"))
        .where(when(col("place") < per_language, col("text").rlike(r"\p{L}")))
        .dropDuplicates(["lang", "draw"])
        .select("lang", "draw", "place", features.alias("features"))
    )


def _to_singleton_groups(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


def _merge_groups(sides: list[LanguageGroup]) -> LanguageGroup:
    return tuple(chain.from_iterable(sides))


def _partition_groups(sides: list[LanguageGroup]) -> list[list[LanguageGroup]]:
    """Split groups into at most `MAX_BRANCHING_FACTOR` contiguous, balanced partitions, one per group if they fit."""
    num_partitions = min(len(sides), MAX_BRANCHING_FACTOR)
    return [
        sides[i * len(sides) // num_partitions : (i + 1) * len(sides) // num_partitions]
        for i in range(num_partitions)
    ]


def _generate_group_pairs(
    sides: list[LanguageGroup],
) -> Iterator[tuple[LanguageGroup, LanguageGroup]]:
    if len(sides) > 1:
        partitions = _partition_groups(sides)
        yield from combinations(map(_merge_groups, partitions), 2)
        yield from chain.from_iterable(map(_generate_group_pairs, partitions))


def _allocate_training_samples(
    pairs: list[tuple[LanguageGroup, LanguageGroup]],
    samples_per_group: int,
    min_buckets: Mapping[str, int],
) -> Iterator[tuple[int, str, int, int]]:
    """Split each group's sample quota evenly across its languages, with at least one row per language."""
    for pair_idx, pair in enumerate(pairs):
        for sign, group in zip((1, -1), pair):
            quota = -(-samples_per_group // len(group))
            yield from (
                (pair_idx, language, sign, max(quota, min_buckets[language] + 1))
                for language in group
            )


def _train_pairwise_classifier(examples: pa.Table) -> Columns:
    examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
    signed_features = list_array_to_matrix(
        examples["features"], NUM_FEATURES, np.float32
    )
    signed_features *= examples["sign"].to_numpy()[:, None]
    return examples["contest"][:1], [
        fit_linear_svm(signed_features).astype("<f4").tobytes()
    ]
