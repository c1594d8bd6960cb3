"""Test language identification on synthetic languages and the sample data."""

import random

import pytest
from pyspark.sql import functions as F

from tallystar.llm.jobs import language_id
from tallystar.llm.language import filter_by_language, train_language_model
from tallystar.llm.tables import read_corpus_table
from tests.tables import create_dataframe, values

# Two pairs of related languages, each differing by one syllable, and one with no known family.
SYLLABLES = {
    "da": "sk ve ne og til af ikke",
    "no": "sk ve ne og til av ikke",
    "ru": "на по ст ко ра ни ы",
    "uk": "на по ст ко ра ни ї",
    "xx": "zu qo wi ju",
}


def generate_text(lang: str, seed: int, num_words: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(lang, seed)) for lang in SYLLABLES for seed in range(40)
    ]
    rows += [(None, "unlabelled"), ("zz", None), ("zz", "123"), ("und", "unknown")]
    docs = create_dataframe(spark, "lang string, text string", rows)
    return train_language_model(docs, texts_per_language=30)


def test_trains_classifiers_only_for_family_pairs_and_related_languages(model):
    assert model.families == [("da", "no"), ("ru", "uk"), ("xx",)]
    assert len(model.machines) == 3 + 2 and (("da",), ("ru",)) not in model.machines


def test_distinguishes_related_languages_in_unseen_uppercase_text(spark, model):
    rows = [
        (lang, generate_text(lang, seed).upper())
        for lang in SYLLABLES
        for seed in range(100, 120)
    ]
    predictions = values(
        create_dataframe(spark, "lang string, text string", rows),
        "lang",
        model.identify("text"),
    )
    assert all(
        lang == lang_pred and 0.5 < score <= 1
        for lang, (lang_pred, score) in predictions
    )


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        generate_text("xx", 1, 2000) + generate_text("uk", 1, 60_000),
        None,
        "",
        "12 + 3 = €",
    ]
    predictions = values(
        create_dataframe(spark, "text string", zip(texts)), model.identify("text")
    )
    assert (
        predictions[0][0].lang_pred == "uk" and predictions[1:] == [(("und", 0.0),)] * 3
    )


def test_filter_returns_matching_rows_unchanged(spark, model):
    rows = [
        (generate_text("da", 200), "mine"),
        (generate_text("ru", 200), None),
        (None, "gone"),
        ("42", "gone"),
    ]
    docs = create_dataframe(spark, "text string, score string", rows)
    assert values(filter_by_language(docs, model)) == rows[:2]
    assert values(filter_by_language(docs, model, ["ru"])) == rows[1:2]


@pytest.mark.parametrize(
    ("label", "expected"), [("en", ("en", 1.0)), (None, ("und", 0.0))]
)
def test_trains_with_single_language_or_no_labels(spark, label, expected):
    docs = create_dataframe(spark, "lang string, text string", [(label, "words")])
    model = train_language_model(docs)
    assert values(docs, model.identify("text")) == [(expected,)]
    assert filter_by_language(docs, model).count() == 1


def test_accuracy_on_held_out_sample_documents(spark, larger_sample_dir):
    docs = read_corpus_table(spark, larger_sample_dir, "documents")
    held_out = (
        language_id(spark, larger_sample_dir).where("held_out").join(docs, "doc_id")
    )
    ((correct, total),) = values(
        held_out, F.count_if(F.expr("lang = lang_pred")), F.count("*")
    )
    assert total > 200 and correct / total >= 0.98
