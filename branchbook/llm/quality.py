"""A quality classifier using NBSVM, a support vector machine over naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Each binary feature is scaled by its log-count
ratio between the two classes, computed in Spark over all labelled rows. A linear hinge-loss model is then fitted
on a bounded sample by dual coordinate descent (Hsieh, Chang, Lin, Keerthi and Sundararajan, 2008), and its margins
are calibrated to probabilities by a sigmoid fitted to cross-validated margins (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchbook.llm.arrays import RaggedArray, TokenizedTexts, mix64
from branchbook.llm.workers import count_slots, slice_batches, make_text_udf
from branchbook.operators.lookup import join_lookup
from branchbook.sources.checkpoints import checkpoint_as_table

_WORD_ORDERS, _WORD_SLOTS = (1, 2), 1 << 20
_SHAPE_ORDERS = (1, 2, 3, 5)
_SHAPE_SLOTS = 1 << 18
_N_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS

# Long texts contain nearly every shape, so a shape n-gram counts only if it occurs at this share of word positions.
_MIN_SHAPE_SHARE = 0.03
# Minimum document frequency. Rarer n-grams would only let the model memorize the texts that contain them.
_MIN_TEXTS = 3
_N_FOLDS = 3

# The character class of each byte in a word shape. Punctuation maps to itself.
_BYTE_CLASSES = np.array(
    [
        ord(
            "A"
            if char.isupper()
            else "a" if char.islower() else "9" if char.isdigit() else char
        )
        for char in map(chr, range(128))
    ]
    + [ord("a")] * 128,
    np.uint32,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: the log-count ratio and weight of every feature slot, plus Platt scaling. About 10 MB."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        margins = _compute_margins(_extract_features(texts), self.ratios, self.weights)
        return _sigmoid(self.slope * margins + self.intercept)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    cost: float = 1.0,
    max_sample_rows: int = 5_000,
    max_sample_bytes: int = 16 << 20,
) -> QualityModel:
    """Train a model on the documents whose id is labelled 0 or 1 in ``labels``.

    Log-count ratios use all of them. Weights are fitted on a hash-based sample of distinct, untruncated texts, capped
    by ``max_sample_rows`` and ``max_sample_bytes``. ``cost`` is the SVM's C, trading hinge loss against regularization.

    Null ids, other labels and ids with conflicting labels are ignored. A null text is treated as empty. Unless both
    classes are present, every score is the smoothed share of label 1, which is 0.5 if there are no labels at all.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    ).where("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("mean"))
        .where("mean IN (0, 1)")
    )
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    labelled_texts = join_lookup(
        texts,
        checkpoint_as_table(consistent_labels.selectExpr("id", "int(mean) AS label")),
        ["id"],
    ).drop("id")

    counts = count_slots(labelled_texts, _slots_by_class, 2 * _N_SLOTS).reshape(
        2, _N_SLOTS
    )
    rows, sample_labels = _sample_training_set(
        labelled_texts, max_sample_rows, max_sample_bytes
    )
    if len(set(sample_labels)) < 2:
        zeros = np.zeros(_N_SLOTS, np.float32)
        return QualityModel(
            zeros,
            zeros,
            0.0,
            float(np.log((sample_labels.sum() + 1) / ((1 - sample_labels).sum() + 1))),
        )

    ratios = _log_count_ratios(counts)
    weights, bias = _fit_scaled_svm(rows, sample_labels, ratios, cost)
    slope, intercept = _fit_sigmoid(
        _cross_validated_margins(rows, sample_labels, counts, cost), sample_labels
    )
    return QualityModel(ratios, weights, slope, intercept + slope * bias)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1, computed only from the row's full text. A null text is scored as empty.

    Does not shuffle or drop rows. Other columns are preserved unless ``score_column`` overwrites one.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
        "DOUBLE",
    )
    return documents.withColumn(score_column, score_udf(text_column))


def fit_hinge_loss(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_slots: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimizing ``(|w|^2 + b^2) / 2 + cost * hinge loss`` on sparse (slots, values) rows.

    Each step solves the dual exactly for one row's Lagrange multiplier. Shrinking removes rows well outside the margin
    from the active set until the rest have converged, after which all rows are checked again.
    """
    weights, bias = np.zeros(n_slots, np.float32), 0.0
    alphas, signs = [0.0] * len(rows), signs.tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active_set = range(len(rows))
    for _ in range(max_passes):
        max_violation, near_margin = 0.0, []
        for i in rng.permutation(active_set).tolist():
            (slots, values), old_alpha = rows[i], alphas[i]
            gradient = signs[i] * (float(weights.take(slots) @ values) + bias) - 1
            new_alpha = alphas[i] = min(
                max(old_alpha - gradient / hessian_diag[i], 0.0), cost
            )
            if new_alpha != old_alpha:
                weights[slots] += (new_alpha - old_alpha) * signs[i] * values
                bias += (new_alpha - old_alpha) * signs[i]
                max_violation = max(max_violation, abs(gradient))
            if new_alpha or gradient < tolerance:
                near_margin.append(i)
        if max_violation < tolerance and len(active_set) == len(rows):
            break
        active_set = (
            near_margin
            if max_violation >= tolerance and near_margin
            else range(len(rows))
        )
    return weights, bias


def _extract_features(texts: pa.Array) -> RaggedArray:
    """Return two segments per text: the distinct slots of its word n-grams, then of its frequent shape n-grams."""
    words = TokenizedTexts(texts, fold_case=False)
    hashes = words.hashes()
    shapes = _extract_word_shapes(words, hashes)
    feature_groups = [
        (hashes, _WORD_ORDERS, _WORD_SLOTS, 0),
        (shapes, _SHAPE_ORDERS, _SHAPE_SLOTS, _WORD_SLOTS),
    ]
    keys = []
    for group_index, (tokens, orders, n_slots, slot_offset) in enumerate(
        feature_groups
    ):
        base_keys = ((2 * np.arange(len(texts)) + group_index) << 32) + slot_offset
        for ngrams in map(tokens.ngrams, orders):
            keys.append(
                np.repeat(base_keys, ngrams.sizes)
                + (ngrams.values.view(np.int64) & (n_slots - 1))
            )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    is_frequent = counts >= _MIN_SHAPE_SHARE * hashes.sizes.take(keys >> 33)
    keys = keys.compress(is_frequent | (keys.astype(np.int32) < _WORD_SLOTS))
    return RaggedArray(
        keys.astype(np.int32),
        np.searchsorted(keys, np.arange(2 * len(texts) + 1) << 32),
    )


def _extract_word_shapes(words: TokenizedTexts, hashes: RaggedArray) -> RaggedArray:
    """Hash the classes of each word's first, middle and last byte, along with whether it repeats the previous word."""
    is_repeat = np.zeros(len(hashes.values) + 1, np.uint32)
    is_repeat[1:-1] = hashes.values[1:] == hashes.values[:-1]
    is_repeat[words.offsets] = 0
    shapes = is_repeat[:-1]
    for positions in (
        words.starts,
        (words.starts + words.ends - 1) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES.take(words.bytes.take(positions))
    return RaggedArray(mix64(shapes.astype(np.uint64)), words.offsets)


def _slots_by_class(rows: pa.RecordBatch) -> np.ndarray:
    features = _extract_features(rows["text"])
    return features.values + np.repeat(
        rows["label"].to_numpy() * _N_SLOTS, np.diff(features.offsets[::2])
    )


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothed in proportion to class totals so that rarity alone favours neither class."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = (counts + 2 * totals / totals.sum()) / totals
    return np.where(
        counts.sum(axis=0) >= _MIN_TEXTS, np.log(frequencies[1] / frequencies[0]), 0
    ).astype(np.float32)


def _scale_features(features: RaggedArray, ratios: np.ndarray) -> np.ndarray:
    """Return the features' ratios, L2-normalized per segment so a long text's words do not outweigh its few shapes."""
    values = ratios.take(features.values)
    norms = np.sqrt(RaggedArray(values * values, features.offsets).reduce(np.add))
    return values / np.repeat(np.maximum(norms, 1e-6), features.sizes)


def _compute_margins(
    features: RaggedArray, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    terms = _scale_features(features, ratios) * weights.take(features.values)
    return RaggedArray(terms.astype(np.float64), features.offsets[::2]).reduce(np.add)


def _sample_training_set(
    labelled_texts: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[RaggedArray], np.ndarray]:
    """Return features and labels for the distinct texts with the smallest hashes, within the row and byte limits."""
    hashed_texts = labelled_texts.selectExpr(
        "*", "xxhash64(text, label) AS draw", "octet_length(text) AS n_bytes"
    )
    hashed_texts = hashed_texts.where(F.col("n_bytes") <= max_bytes)
    candidates = (
        hashed_texts.select("draw", "n_bytes")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    sample_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["n_bytes"].to_numpy()) <= max_bytes
    ]
    if not len(sample_hashes):
        return [], np.zeros(0, np.int32)
    sample = (
        hashed_texts.where(F.col("draw") <= int(sample_hashes[-1]))
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    rows = []
    for features in (
        _extract_features(batch["text"]) for batch in slice_batches(sample.to_batches())
    ):
        for bounds in np.lib.stride_tricks.sliding_window_view(features.offsets, 3)[
            ::2
        ]:
            rows.append(
                RaggedArray(features.values[bounds[0] : bounds[-1]], bounds - bounds[0])
            )
    return rows, sample["label"].to_numpy()


def _fit_scaled_svm(
    rows: Sequence[RaggedArray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    return fit_hinge_loss(
        [(row.values, _scale_features(row, ratios)) for row in rows],
        2.0 * labels - 1,
        _N_SLOTS,
        cost,
    )


def _cross_validated_margins(
    rows: Sequence[RaggedArray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Return each row's out-of-fold margin, using ratios and weights fitted without that row."""
    folds = np.argsort(np.argsort(labels, kind="stable")) % _N_FOLDS
    margins = np.zeros(len(rows))
    for fold in range(_N_FOLDS):
        test_indices, train_indices = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for i in test_indices:
            train_counts[labels[i], rows[i].values] -= 1
        ratios = _log_count_ratios(train_counts)
        weights, bias = _fit_scaled_svm(
            [rows[i] for i in train_indices], labels[train_indices], ratios, cost
        )
        margins[test_indices] = [
            _compute_margins(rows[i], ratios, weights)[0] + bias for i in test_indices
        ]
    return margins


def _fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method. Targets are smoothed to keep the slope finite."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        predicted = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (predicted * (1 - predicted))[:, None]
        ) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - predicted))
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
