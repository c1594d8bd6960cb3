"""Test the ordinal quality model on synthetic texts and ratings, and on the sample data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.llm.arrays import RaggedArray
from tallystar.llm.features import SparseRows
from tallystar.llm.jobs import is_held_out, quality_scores
from tallystar.llm.quality import fit_cumulative_link, train_quality_model
from tallystar.llm.tables import read_corpus_table
from tests.llm.corpus import documents, generate_words
from tests.tables import create_dataframe, values

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    buckets = rng.integers(2, size=6000)
    levels = np.searchsorted(
        [-1, 0, 2], np.array([-1, 1.5])[buckets] + rng.logistic(size=6000)
    )
    features = SparseRows(RaggedArray.from_rows(buckets[:, None]), np.ones(6000))
    weights, thresholds = fit_cumulative_link(features, levels)
    assert weights[1] - weights[0] == pytest.approx(2.5, abs=0.15)
    assert thresholds - weights[0] == pytest.approx([0, 1, 3], abs=0.15)


def test_predicts_non_contiguous_grades_for_unseen_texts(spark):
    marker_words = {1: ["awful"] * 4, 2: ["awful"], 4: [], 5: ["splendid"] * 2}
    grades = {doc_id: list(marker_words)[doc_id % 4] for doc_id in range(440)}
    texts = {
        n: " ".join(generate_words(n, 30, 200) + marker_words[grade])
        for n, grade in grades.items()
    }
    docs = documents(spark, texts | {-1: None, -2: " "})
    ratings = create_dataframe(
        spark,
        RATINGS_SCHEMA,
        [*list(grades.items())[:400], (None, 9), (0, None), (-1, 9)],
    )
    model = train_quality_model(docs, ratings, sample_size=300)
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    predictions = dict(values(docs, "doc_id", model.rate("text", min_grade=3)))
    assert predictions[-1] == predictions[-2] == (1.0, 0.0)
    for doc_id in range(400, 440):
        assert predictions[doc_id].expected_grade == pytest.approx(
            grades[doc_id], abs=0.5
        )
        assert (predictions[doc_id].tail_probability > 0.5) == (grades[doc_id] >= 3)


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], None), ([(1, 3), (1, 3)], (3.0, 1.0))]
)
def test_trains_with_single_grade_or_no_ratings(spark, ratings, expected):
    docs = documents(spark, {1: "some words"})
    model = train_quality_model(docs, create_dataframe(spark, RATINGS_SCHEMA, ratings))
    assert values(docs, model.rate("text", min_grade=3)) == [(expected,)]


def test_retention_rates_on_held_out_sample_documents(spark, larger_sample_dir):
    labels = read_corpus_table(spark, larger_sample_dir, "labels").where(is_held_out())
    is_clean = F.expr("quality = 1 and toxic = 0")
    scored = quality_scores(spark, larger_sample_dir).join(labels, "doc_id")
    retention_rates = dict(
        values(scored.groupBy(is_clean).agg(F.avg(F.col("kept").cast("int"))))
    )
    assert retention_rates[True] >= 0.97 and retention_rates[False] <= 0.2
