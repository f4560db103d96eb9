"""Test the byte-level language classifier's gradients and its accuracy on held-out text in synthetic languages."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

# The first two languages use the same letters and differ only in letter order.
SYLLABLES = {
    "ka": "ka lo mi nu re sa",
    "ak": "ak ol im un er as",
    "gr": "κα λο μι νυ",
    "rare": "zö wü ßä qy",
}


def make_labelled_documents(spark, seed, counts_by_lang):
    rng = Random(seed)
    languages = Counter(counts_by_lang).elements()
    samples = [
        (generate_text(rng, rng.randint(8, 60), SYLLABLES[lang]), lang)
        for lang in languages
    ]
    return documents(
        spark,
        [(doc_id, *sample) for doc_id, sample in enumerate(samples)],
        "lang string",
    )


@pytest.fixture(scope="module")
def training(spark):
    invalid_df = documents(
        spark,
        [(1, None, "no text"), (2, "123", "no letter"), (None, "abc", None)],
        "lang string",
    )
    return with_conflicting_columns(
        make_labelled_documents(
            spark, 0, {"ka": 900, "ak": 100, "gr": 100, "rare": 8}
        ).union(invalid_df)
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, max_documents=200, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        weight.astype(float)
        for weight in LanguageModel.untrained(list("abc"), rng).weights
    ]
    model = LanguageModel(list("abc"), *weights)
    windows = rng.integers(256, size=(6, 64))
    labels = np.arange(6) % 3

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(6), labels]).mean()

    for weight, gradient in zip(weights, model.gradients(windows, labels), strict=True):
        step = 1e-8 * rng.normal(size=weight.shape) * (gradient != 0)
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


def test_predicts_language_of_held_out_documents(spark, model):
    assert model.languages == sorted(SYLLABLES)
    predictions = identify_languages(
        make_labelled_documents(spark, 1, dict.fromkeys(SYLLABLES, 50)), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_scores_full_text_and_rejects_mixed_language_text(spark, model):
    rng = Random(2)
    majority_ka_text = f"{generate_text(rng, 2000, SYLLABLES['ak'])} {generate_text(rng, 8000, SYLLABLES['ka'])}"
    mixed_text = " ".join(
        generate_text(rng, 200, syllables) for syllables in SYLLABLES.values()
    )
    docs = with_conflicting_columns(
        documents(
            spark, [(1, majority_ka_text), (2, mixed_text), (3, "12 + 34"), (4, None)]
        )
    )
    prediction = identify_languages(docs, model).first()
    assert (prediction.lang_pred, round(prediction.score, 1)) == ("ka", 0.8)
    assert filter_by_language_score(docs, model).collect() == [docs.first()]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_documents())), model
    ).collect()
    assert [(row.doc_id, row.text) for row in predictions] == make_edge_case_documents()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in (SYLLABLES if has_letter else ["und"])
            and (0 < row.score <= 1) == has_letter
        )


def test_training_is_independent_of_partitioning(training):
    baseline_model, repartitioned_model = (
        train_language_model(docs, 100, steps=3)
        for docs in (training, training.repartition(3))
    )
    assert all(map(np.array_equal, baseline_model.weights, repartitioned_model.weights))


def test_model_trained_without_labels_predicts_undetermined(spark, model):
    empty_df = documents(spark, [], "lang string")
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(
        documents(spark, [(1, "abc")]), train_language_model(empty_df)
    ).first()[2:] == ("und", 0)
