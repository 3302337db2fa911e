"""Test language identification on synthetic languages, each with its own alphabet."""

import random

import numpy as np
import pytest

from crewmart.llm.language import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
    identify_language,
)
from tests.llm.corpora import documents, generate_random_text, with_conflicting_columns

ALPHABETS = {
    f"x{seed}": "".join(random.Random(seed).sample("abcdefghijklmnopqrstuvwxyzéñß", 9))
    for seed in range(7)
} | {"y": "жзиклмно"}


def create_examples_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, texts).withColumn(
        "found", identify_language("text", model)
    )
    return [row.found for row in predictions_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    ("languages", "parting_bits"), [(2, 1), (4, 4), (6, 16), (40, 17)]
)
def test_codewords_meet_minimum_hamming_distance(languages, parting_bits):
    codewords = generate_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= parting_bits
    assert (abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = generate_codewords(5)
    model = LanguageModel(
        list("abcde"), codewords, np.ones(codewords.shape), None, None
    )
    margins = 3.0 * codewords[2:3]
    margins[0, :3] *= -1
    assert model.distances(margins).argmin() == 2
    margins[0, :3] *= 20
    assert model.distances(margins).argmin() != 2
    model.reliability[2, :3] = 0.01
    assert model.distances(margins).argmin() == 2


@pytest.mark.parametrize("count", [3, 8])
def test_identifies_language_of_unseen_texts(spark, count):
    alphabets = dict(list(ALPHABETS.items())[-count:])
    rows = [
        (language, generate_random_text(f"{language}{i}", 30, alphabet))
        for language, alphabet in alphabets.items()
        for i in range(400 if language == "y" else 60)
    ]
    rows += [rows[0]] * 50 + [(None, "abc"), ("digits", "123"), ("nothing", None)]
    model = fit_language_model(create_examples_df(spark, rows), max_per_language=60)
    assert model.languages == sorted(alphabets)

    expected = [language for language in alphabets for _ in range(20)]
    texts = [
        generate_random_text(seed, 8, alphabets[language])
        for seed, language in enumerate(expected)
    ]
    predictions = predict_languages(spark, model, texts)
    assert [row.language for row in predictions] == expected
    assert np.mean([row.ambiguous for row in predictions]) < 0.2
    assert all(
        0 < row.score <= 1 and row.runner_up != row.language for row in predictions
    )

    long_text = f"{generate_random_text(1, 500, alphabets['x6'])} {generate_random_text(2, 200_000, alphabets['y'])}"
    edge_cases = [
        long_text,
        generate_random_text(3, 8, alphabets["y"]).upper(),
        "字",
        None,
        "",
        "1 + 2 😀́",
    ]
    mixed_language, uppercase, unknown_script, *non_alphabetic = predict_languages(
        spark, model, edge_cases
    )
    assert mixed_language.language == uppercase.language == "y"
    assert unknown_script.language in alphabets and unknown_script.ambiguous
    assert {tuple(row) for row in non_alphabetic} == {("und", 0.0, None, True)}


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("only", "abc")], "only")]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = fit_language_model(create_examples_df(spark, rows))
    assert [row.language for row in predict_languages(spark, model, ["xyz", None])] == [
        expected,
        "und",
    ]
    assert predict_languages(spark, model, []) == []
