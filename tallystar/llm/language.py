"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The
classifier for two similar languages is trained on only those two, so its weights focus on the
features that distinguish them. The second stage runs only the predicted family's classifiers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.arrays import GOLDEN_RATIO_64, RaggedArray
from tallystar.llm.batches import BatchColumns, map_groups, make_text_udf
from tallystar.llm.features import (
    FEATURES_SCHEMA,
    SparseRows,
    count_hashes,
    hellinger_normalize,
)
from tallystar.operators.joins import spread

UNDETERMINED_LANGUAGE = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Indo-Iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
    "Austronesian": ("id", "jv", "ms", "tl"),
    "Dravidian": ("kn", "ml", "ta", "te"),
}

HASH_BITS = 16
MAX_NGRAM_LENGTH = 4

# The model is shipped to every executor; this limit caps its weights at 256 MB.
MAX_CLASSIFIERS = 1024

_SVM_COST = 4.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.1

# Scale the sigmoid so that an SVM margin of 1 maps to a confidence of 0.95.
_CONFIDENCE_SLOPE = np.log(19)

_LETTER_PATTERN = r"\p{L}"
_LETTERS_OR_SPACE = np.array(
    [
        byte if bytes([byte]).isalpha() or byte > 127 else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)

# One class of a binary classifier: a whole family or a single language.
LanguageGroup = tuple[str, ...]


def ngram_features(texts: pa.Array) -> SparseRows:
    """Extract hashed byte n-grams from full lowercased texts, mapping ASCII non-letters to spaces."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), "   ", ""
    )
    content = RaggedArray.from_texts(padded)
    symbols = np.full(len(content.values) + MAX_NGRAM_LENGTH, ord(" "), np.uint64)
    symbols[: len(content.values)] = _LETTERS_OR_SPACE.take(content.values)
    starts = content.window_starts(MAX_NGRAM_LENGTH)
    ngrams, hashes = symbols, []
    for offset in range(1, MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | symbols[offset:]
        hashes.append(
            RaggedArray(ngrams.take(starts.values) * GOLDEN_RATIO_64, starts.offsets)
        )
    return hellinger_normalize(count_hashes(hashes, HASH_BITS))


def fit_svm(features: SparseRows, labels: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Fit SVM weights with squared hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    Each epoch iterates over the rows in a seeded permutation of ``order``.
    """
    weights = np.zeros(1 << HASH_BITS)
    duals = np.zeros(len(features))
    feature_values = RaggedArray(features.amounts, features.buckets.offsets)
    regularization = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(order):
            buckets = features.buckets[row]
            values = labels[row] * feature_values[row]
            gradient = weights.take(buckets) @ values - 1 + regularization * duals[row]
            if step := max(-gradient / (1 + regularization), -duals[row]):
                duals[row] += step
                weights[buckets] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights.astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, and the SVM weights for each pair of classes."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and a ``score`` in [0, 1], based only on the full text.

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
        languages. Predictions are deterministic, and ties resolve to the first language code.
        """
        predict = make_text_udf(self._predict, "lang_pred string, score double")
        return predict(F.make_valid_utf8(text))

    def _predict(self, texts: pa.Array) -> BatchColumns:
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        if self.families and has_letter.true_count:
            valid_rows = np.flatnonzero(has_letter)
            features = ngram_features(texts.filter(has_letter))
            family_ids, family_scores = self._tournament(features, self.families)
            for family_id in np.unique(family_ids):
                family, rows = self.families[family_id], np.flatnonzero(
                    family_ids == family_id
                )
                lang_ids, lang_scores = self._tournament(
                    features.take(rows), [(code,) for code in family]
                )
                languages[valid_rows[rows]] = np.array(family, object)[lang_ids]
                scores[valid_rows[rows]] = family_scores[rows] * lang_scores
        return languages, scores

    def _tournament(
        self, features: SparseRows, classes: Sequence[LanguageGroup]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's class index and confidence, by largest minimum pairwise margin."""
        min_margins = np.full((len(classes), len(features)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margin = features.dot(self.machines[classes[i], classes[j]])
            min_margins[i] = np.minimum(min_margins[i], margin)
            min_margins[j] = np.minimum(min_margins[j], -margin)
        return min_margins.argmax(0), 1 / (
            1 + np.exp(-_CONFIDENCE_SLOPE * min_margins.max(0))
        )


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, with one Spark task per classifier.

    Samples at most ``texts_per_language`` distinct texts per language by hash. Rows that are
    unlabelled, labelled ``und`` or contain no letters are ignored; if no rows remain, the model
    has no languages.
    """
    sample_hash = F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw")
    labelled = docs.select("lang", "text", sample_hash).where(
        (F.col("lang") != UNDETERMINED_LANGUAGE) & F.col("text").rlike(_LETTER_PATTERN)
    )
    thresholds = (
        _compute_sampling_thresholds(labelled, texts_per_language)
        .limit(MAX_CLASSIFIERS + 2)
        .collect()
    )
    observed_families = _group_by_family([lang for lang, _ in thresholds], families)
    class_pairs = list(combinations(observed_families, 2))
    for family in observed_families:
        class_pairs += combinations([(code,) for code in family], 2)
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"over {MAX_CLASSIFIERS} machines are needed; group languages in families"
        )
    if not class_pairs:
        return LanguageModel(observed_families, {})
    threshold = F.create_map(*[F.lit(value) for row in thresholds for value in row])[
        F.col("lang")
    ]
    sample = labelled.where(F.col("draw") <= threshold).distinct()
    return LanguageModel(observed_families, _fit_classifiers(sample, class_pairs))


def _compute_sampling_thresholds(labelled: DataFrame, sample_size: int) -> DataFrame:
    """Compute a hash threshold per language that selects nearly ``sample_size`` distinct texts.

    Languages with fewer texts keep all of them. Hashes are counted in a log-scale histogram, which
    has at most about a thousand rows per language.
    """
    histogram = (
        labelled.select("lang", "draw")
        .distinct()
        .groupBy("lang", F.floor(16 * F.log2("draw")))
        .agg(
            F.count("*").alias("texts"),
            F.min("draw").alias("first"),
            F.max("draw").alias("last"),
        )
    )
    running_count = F.sum("texts").over(Window.partitionBy("lang").orderBy("first"))
    bin_fits = running_count <= sample_size
    first_text_fits = running_count - F.col("texts") < sample_size
    threshold = F.when(bin_fits, F.col("last")).when(first_text_fits, F.col("first"))
    return histogram.select("lang", threshold.alias("draw")).groupBy("lang").max("draw")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[LanguageGroup]:
    family_by_code = {code: codes for codes in families.values() for code in codes}
    known = set(languages)
    return sorted(
        {tuple(sorted(known & set(family_by_code.get(code, [code])))) for code in known}
    )


def _fit_classifiers(
    sample: DataFrame, class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]]
) -> dict[tuple[LanguageGroup, LanguageGroup], np.ndarray]:
    assignments: dict[str, list[Column]] = {}
    for pair_id, class_pair in enumerate(class_pairs):
        for label, codes in zip((1.0, -1.0), class_pair):
            for code in codes:
                assignment = F.struct(
                    F.lit(pair_id).alias("contest"), F.lit(label).alias("sign")
                )
                assignments.setdefault(code, []).append(assignment)
    assignment_map = F.map_from_arrays(
        F.lit(list(assignments)), F.array(*map(F.array, assignments.values()))
    )

    # Long texts are easy to classify; add short prefixes so the margin reflects short texts too.
    prefix = F.substring("text", 1, (8 + F.pmod("draw", F.lit(40))).cast("int"))
    augmented = spread(sample, "draw").select(
        "lang", "draw", F.posexplode(F.array("text", prefix)).alias("view", "text")
    )
    featurize = make_text_udf(
        lambda texts: ngram_features(texts).to_columns(), FEATURES_SCHEMA
    )
    examples = augmented.withColumn(
        "features", featurize(F.make_valid_utf8("text"))
    ).select("draw", "view", "features.*", F.inline(assignment_map[F.col("lang")]))

    def fit(group: pa.RecordBatch) -> BatchColumns:
        labels, views, hashes = (
            group[name].to_numpy() for name in ("sign", "view", "draw")
        )
        weights = fit_svm(
            SparseRows.from_batch(group), labels, np.lexsort([labels, views, hashes])
        )
        return group["contest"][:1], [weights.tobytes()]

    partitioned = examples.repartitionById(len(class_pairs), "contest")
    fitted = map_groups(
        partitioned, ["contest"], fit, "contest int, weights binary"
    ).collect()
    return {
        class_pairs[pair_id]: np.frombuffer(weights, np.float32)
        for pair_id, weights in fitted
    }


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows whose text is in one of ``languages`` (by default, any of the model's languages).

    Texts that are undetermined or score below ``min_score`` are dropped. Rows are evaluated
    independently, so duplicates and other columns are preserved, and empty input gives empty output.
    By default, a model with no languages drops only texts without letters.
    """
    if not (model.families or languages):
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    prediction = model.identify("text")
    allowed = list(languages or [code for family in model.families for code in family])
    return docs.where(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )
