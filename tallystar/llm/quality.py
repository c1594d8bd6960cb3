"""Text quality scoring by ordinal regression with a cumulative logit link (McCullagh, 1980).

Each text is scored from its hashed word and word-shape features. Ordered thresholds on the score
give the probability of reaching each grade, ``P(grade >= g) = sigmoid(score - threshold[g])``.
These probabilities determine the expected grade and the tail probability used to filter texts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import RaggedArray, mix64
from tallystar.llm.batches import BatchColumns, map_batches, make_text_udf
from tallystar.llm.features import FEATURES_SCHEMA, SparseRows, count_hashes
from tallystar.llm.words import WORD_BYTE_MASK, split_words
from tallystar.operators.joins import broadcast_if_small

HASH_BITS = 20

# The first hash buckets are reserved for word-shape and text-length features.
_SHAPE_HASH_BITS = 12
_SHAPE_WEIGHT = 2.0

_REGULARIZATION_STRENGTH = 0.5
_MAX_ITERATIONS = 80
_LBFGS_HISTORY_SIZE = 8


def _byte_shape(byte: bytes) -> int:
    char_classes = (
        (byte.isupper(), b"A"),
        (byte.isdigit(), b"0"),
        (byte.islower() or byte > b"\x7f", b"a"),
    )
    return ord(next((shape for matches, shape in char_classes if matches), byte))


_BYTE_SHAPES = np.array([_byte_shape(bytes([byte])) for byte in range(256)], np.uint64)


def quality_features(texts: pa.Array) -> SparseRows:
    """Extract lowercased word counts and word-shape frequencies from each full text.

    A shape encodes the class of a word's first and last character and whether it repeats the
    previous word, which captures all-caps text, tables and repetition in any language. Word counts
    are only weakly normalised by length, so a few abusive words still register in a long text.
    """
    raw_words = split_words(texts)
    hashes = raw_words.hashes()
    is_repeat = np.diff(hashes.values, prepend=np.uint64(0)) == 0
    is_repeat[hashes.offsets[:-1][hashes.lengths > 0]] = False
    first, last = (
        _BYTE_SHAPES[raw_words.data[raw_words.starts + offset]]
        for offset in (0, raw_words.sizes - 1)
    )
    shapes = mix64((first << 8 | last) << 8 | is_repeat)
    length_bins = mix64(np.frexp(hashes.lengths)[1].astype(np.uint64))
    words = split_words(pc.ascii_lower(texts), WORD_BYTE_MASK).hashes()

    shift = HASH_BITS - _SHAPE_HASH_BITS
    feature_groups = [
        RaggedArray(shapes >> shift, hashes.offsets),
        RaggedArray(np.repeat(length_bins, hashes.lengths) >> shift, hashes.offsets),
        RaggedArray(
            np.where(words.values >> (64 - shift), words.values, ~words.values),
            words.offsets,
        ),
    ]
    counts = count_hashes(feature_groups, HASH_BITS)
    text_lengths = np.repeat(hashes.lengths.astype(np.float32), counts.buckets.lengths)
    scales = np.where(
        counts.buckets.values >> _SHAPE_HASH_BITS,
        np.sqrt(text_lengths),
        text_lengths / _SHAPE_WEIGHT**2,
    )
    return SparseRows(counts.buckets, np.sqrt(counts.amounts / scales))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
):
    """Run L-BFGS with backtracking line search on an objective that returns (loss, gradient)."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step -= alphas[-1] * y
        s, y = history[-1] if history else (None, None)
        step *= s @ y / (y @ y) if history else 1 / (1 + np.linalg.norm(step))
        for (s, y), alpha in zip(history, reversed(alphas)):
            step += (alpha - y @ step / (s @ y)) * s
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= 1e-5 * loss:
            break
    return params


def _compute_feature_scales(
    features: SparseRows, labels: np.ndarray, width: int
) -> np.ndarray:
    """Score each bucket's association with the grades using the square root of its G statistic.

    Scaling by these scores penalises the many noise words more than the few informative ones.
    """
    indicators = SparseRows(features.buckets, np.ones_like(features.amounts))
    observed = np.stack(
        [indicators.weighted_sum(labels == label, width) for label in np.unique(labels)]
    )
    expected = np.outer(np.bincount(labels) / len(labels), observed.sum(axis=0))
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return np.sqrt(np.maximum(g_statistic - np.log(width), 0))


def fit_cumulative_link(
    features: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds for labels 0, 1, ... by penalised maximum likelihood."""
    width, n_thresholds = 1 << HASH_BITS, labels.max()
    active_buckets = np.flatnonzero(
        np.bincount(features.buckets.values, minlength=width)
    )
    feature_ids = np.zeros(width, np.int32)
    feature_ids[active_buckets] = np.arange(len(active_buckets))
    features = SparseRows(
        RaggedArray(feature_ids[features.buckets.values], features.buckets.offsets),
        features.amounts,
    )
    scales = _compute_feature_scales(features, labels, len(active_buckets))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds, weights = np.split(params, [n_thresholds])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        scores = features.dot(weights * scales)
        edges = np.hstack([-np.inf, thresholds, np.inf])
        lower_margin = scores - edges[labels]
        upper_margin = edges[labels + 1] - scores
        gaps = np.diff(edges)[labels]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gaps))
        )
        lower_term, upper_term = (
            _sigmoid(-margin) + 1 / np.expm1(gaps)
            for margin in (lower_margin, upper_margin)
        )
        threshold_grad = (
            np.bincount(labels, lower_term)[1:] - np.bincount(labels, upper_term)[:-1]
        )
        weight_grad = (
            features.weighted_sum(upper_term - lower_term, len(active_buckets)) * scales
            + _REGULARIZATION_STRENGTH * weights
        )
        return loss.sum() + _REGULARIZATION_STRENGTH * weights @ weights / 2, np.hstack(
            [threshold_grad, weight_grad]
        )

    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_params = np.concatenate(
        [np.log(label_cdf / (1 - label_cdf)), np.zeros(len(active_buckets))]
    )
    thresholds, fitted_weights = np.split(
        minimize(objective, initial_params), [n_thresholds]
    )
    weights = np.zeros(width, np.float32)
    weights[active_buckets] = fitted_weights * scales
    return weights, thresholds


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model: sorted training grades, thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def rate(self, text: Column | str, min_grade: float) -> Column:
        """Return a struct of ``expected_grade`` and ``tail_probability``, P(grade >= min_grade).

        The result depends only on the full, untruncated text, so duplicate rows score the same.
        Null or blank text gets the lowest grade with probability 1. Both fields are null if the
        model had no training examples.
        """
        schema = "expected_grade double, tail_probability double"
        if not len(self.grades):
            return F.lit(None).cast(f"struct<{schema}>")
        return make_text_udf(partial(self._predict, min_grade=min_grade), schema)(text)

    def _predict(self, texts: pa.Array, min_grade: float) -> BatchColumns:
        features = quality_features(texts)
        scores = np.where(
            features.buckets.lengths > 0, features.dot(self.weights), -np.inf
        )
        tail_probs = _sigmoid(scores[:, None] - self.thresholds)
        grade_probs = -np.diff(tail_probs, axis=1, prepend=1, append=0)
        return grade_probs @ self.grades, np.clip(
            grade_probs @ (self.grades >= min_grade), 0, 1
        )


def train_quality_model(
    docs: DataFrame, ratings: DataFrame, sample_size: int = 8000
) -> QualityModel:
    """Fit the model in a single task on up to ``sample_size`` rated texts, sampled by id hash.

    ``ratings`` has ``doc_id`` and a numeric ``grade`` (higher is better); a document may have
    several ratings. Rows with a null id, grade or text are dropped; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    sample_order = [F.xxhash64("doc_id"), "grade"]
    sampled_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double"))
        .dropna()
        .join(texts, "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(sample_size)
    )
    features_udf = make_text_udf(
        lambda text: quality_features(text).to_columns(), FEATURES_SCHEMA
    )
    examples = (
        texts.where(F.col("text").isNotNull())
        .join(broadcast_if_small(sampled_ratings, sample_size), "doc_id")
        .select("doc_id", "grade", features_udf("text").alias("features"))
        .select("doc_id", "grade", "features.*")
        .orderBy(*sample_order, "buckets")
        .limit(sample_size)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        if all_batches := list(batches):
            sample = pa.concat_batches(all_batches)
            grades, labels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
            weights, thresholds = fit_cumulative_link(
                SparseRows.from_batch(sample), labels
            )
            yield [grades], [thresholds], [weights.tobytes()]

    schema = "grades array<double>, thresholds array<double>, weights binary"
    model_rows = map_batches(examples.coalesce(1), fit, schema).collect()
    grades, thresholds, weights = model_rows[0] if model_rows else ([], [], b"")
    return QualityModel(
        np.array(grades), np.array(thresholds), np.frombuffer(weights, np.float32)
    )
