"""Hierarchical language identification: predict the language family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) over hashed byte trigrams. A classifier
for two related languages is trained on only those two, so its weights focus on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    isnotnull,
    lit,
    xxhash64,
)

from farehouse.llm.arrays import Ragged, make_struct_array
from farehouse.llm.frames import per_text, with_struct_fields
from farehouse.llm.words import NOT_ALPHANUMERIC, normalise_bytes, text_bytes

UNDETERMINED = "und"
# Groups of closely related languages, by ISO 639-1 code. Any other label is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 12
_NUM_FEATURES = 2**_FEATURE_BITS
# A model with this many classifiers takes 64 MB.
_MAX_CLASSIFIERS = 4096
_SVM_COST = 10.0
_TOLERANCE = 0.05

# The languages in a binary classifier's positive and negative classes.
ClassPair = tuple[Sequence[str], Sequence[str]]


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative trigram frequencies: a unit vector, or zero without letters."""
    data = text_bytes(pc.utf8_lower(texts))
    normalised = normalise_bytes(
        np.append(np.uint8(ord(" ")), data.values), NOT_ALPHANUMERIC + b"0123456789"
    )
    trigrams = np.ndarray(len(data.values), "<u4", normalised, strides=(1,)) & 0xFFFFFF
    buckets = np.repeat(
        np.arange(len(data), dtype=np.uint32) << _FEATURE_BITS, data.sizes
    )
    buckets += trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    is_letter = normalised[1 : len(buckets) + 1] != ord(" ")
    counts = (
        np.bincount(buckets, is_letter, len(data) * _NUM_FEATURES)
        .astype(np.float32)
        .reshape(-1, _NUM_FEATURES)
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    return Ragged(
        _extract_features(texts).astype(np.float16).ravel(),
        np.arange(len(texts) + 1) * _NUM_FEATURES,
    ).to_packed()


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit a class-balanced linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al.)."""
    examples = examples.sort_by([("draw", "ascending"), ("side", "ascending")])
    y = examples["side"].to_numpy().astype(np.float32)
    signed_x = (
        Ragged.from_packed(examples["features"], np.float16).values.reshape(
            -1, _NUM_FEATURES
        )
        * y[:, None]
    )
    regularisation = np.where(y > 0, np.mean(y > 0), np.mean(y < 0)) / _SVM_COST
    hessian_diag = np.einsum("ij,ij->i", signed_x, signed_x) + regularisation
    weights = np.zeros(_NUM_FEATURES, np.float32)
    dual_coefs = np.zeros(len(y))
    rng = np.random.default_rng(0)
    max_violation = np.inf
    while max_violation > _TOLERANCE:
        max_violation = 0.0
        for row in rng.permutation(len(y)):
            gradient = (
                signed_x[row] @ weights - 1 + regularisation[row] * dual_coefs[row]
            )
            if step := float(max(-gradient / hessian_diag[row], -dual_coefs[row])):
                max_violation = max(max_violation, abs(gradient))
                dual_coefs[row] += step
                weights += step * signed_x[row]
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
    )


def _build_class_pairs(families: Sequence[Sequence[str]]) -> list[ClassPair]:
    """Return all pairs of families, followed by all language pairs within each family."""
    language_pairs = [
        ((left,), (right,))
        for family in families
        for left, right in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _vote(margins: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top-voted class and its minimum margin. Break ties by that margin, then by class order."""
    votes = np.zeros((n_classes, len(margins)))
    min_margins = np.ones((n_classes, len(margins)))
    for (positive, negative), margin in zip(
        combinations(range(n_classes), 2), margins.T.clip(-1, 1)
    ):
        for class_idx, signed_margin in ((positive, margin), (negative, -margin)):
            votes[class_idx] += signed_margin > 0
            min_margins[class_idx] = np.minimum(min_margins[class_idx], signed_margin)
    predicted = (votes + min_margins / 4).argmax(axis=0)
    return predicted, min_margins[predicted, np.arange(len(margins))]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted language identifier: languages grouped by family, and one row of weights per pairwise classifier."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def _margins(self, features: np.ndarray, offset: int, n_classes: int) -> np.ndarray:
        # Sum row by row so that a text's margins do not depend on the rest of the batch.
        return np.einsum(
            "tf,mf->tm",
            features,
            self.weights[offset : offset + n_classes * (n_classes - 1) // 2],
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            offset = len(self.families) * (len(self.families) - 1) // 2
            family_pred, family_margin = _vote(
                self._margins(features, 0, len(self.families)), len(self.families)
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            for family_idx, family in enumerate(self.families):
                rows = np.flatnonzero(has_letter & (family_pred == family_idx))
                lang_idx, margin = _vote(
                    self._margins(features[rows], offset, len(family)), len(family)
                )
                predictions[rows] = np.array(family, object)[lang_idx]
                scores[rows] = (1 + np.minimum(margin, family_margin[rows])) / 2
                offset += len(family) * (len(family) - 1) // 2
        return make_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )

    def with_languages(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `lang_pred`, predicted from the full text, and `score`, its minimum pairwise margin scaled to [0, 1].

        Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
        Identical texts get identical predictions, and empty input returns an empty DataFrame.
        """
        return with_struct_fields(
            docs_df,
            per_text(text_col, "lang_pred string, score double", lambda: self._predict),
        )


def _sample_training_texts(
    labelled_df: DataFrame, counts: Mapping[str, int], per_language: int
) -> DataFrame:
    """Sample each label's distinct texts with the smallest hashes, prefiltering by hash to minimise the shuffle."""
    oversample_size = 1.5 * per_language + 30
    fractions = [
        lit(value)
        for lang, count in counts.items()
        for value in (lang, oversample_size / count)
    ]
    sampled_df = labelled_df.where(
        col("draw") < create_map(*fractions)[col("label")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return sampled_df.withColumn("turn", row_number).where(col("turn") <= per_language)


def fit_language_model(
    docs_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on at most `per_language` distinct full texts per label, sampled by hash.

    Each classifier is fitted in its own task. Rows with a null label or no letters are dropped, and duplicate rows
    count once. With a single label the model always predicts that label; with none it always predicts `und`.
    """
    labelled_df = docs_df.select(col(label_col).cast("string"), text_col).toDF(
        "label", "text"
    )
    labelled_df = labelled_df.where(isnotnull("label") & col("text").rlike(r"\p{L}"))
    labelled_df = labelled_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts = dict(
        labelled_df.groupBy("label")
        .agg(approx_count_distinct("draw"))
        .take(_MAX_CLASSIFIERS + 2)
    )
    grouped_langs = [
        [lang for lang in members if lang in counts] for members in families.values()
    ]
    ungrouped_langs = counts.keys() - {
        lang for members in grouped_langs for lang in members
    }
    model_families = sorted(
        [*filter(None, grouped_langs), *([lang] for lang in ungrouped_langs)]
    )
    if (
        sum(
            len(classes) * (len(classes) - 1) // 2
            for classes in (model_families, *model_families)
        )
        > _MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"these labels need over {_MAX_CLASSIFIERS} machines; group more of them into families"
        )
    if not (class_pairs := _build_class_pairs(model_families)):
        return LanguageModel(model_families, np.zeros((0, _NUM_FEATURES), np.float32))

    targets = [
        {"label": lang, "machine": classifier_id, "side": sign}
        for classifier_id, class_pair in enumerate(class_pairs)
        for sign, langs in zip((1, -1), class_pair)
        for lang in langs
    ]
    features = per_text("text", "binary", lambda: _extract_packed_features).alias(
        "features"
    )
    train_df = _sample_training_texts(labelled_df, counts, per_language).select(
        "label", "draw", features
    )
    train_df = train_df.join(
        broadcast(docs_df.sparkSession.createDataFrame(pa.Table.from_pylist(targets))),
        "label",
    )
    classifiers = sorted(
        train_df.groupBy("machine")
        .applyInArrow(_fit_svm, "machine long, weights binary")
        .collect()
    )
    return LanguageModel(
        model_families,
        np.stack([np.frombuffer(weights, np.float32) for _, weights in classifiers]),
    )
