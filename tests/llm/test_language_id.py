"""Test language identification on held-out texts. The unit tests use synthetic languages generated from alphabets."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import language_id, queries
from ledgerspark.llm.language_id import (
    build_codewords,
    identify_languages,
    filter_identified_documents,
    train_identifier,
)
from tests.llm.support import documents, generate_text
from tests.support import get_dataset_path, collect_sorted_rows

ALPHABETS = dict(
    zip(
        "pqrstuvw",
        ["abcde", "cdefg", "efghi", "jklmn", "opqrs", "äöüßx", "абвгд", "語文字漢本"],
    )
)
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    return train_identifier(
        spark.createDataFrame(
            [*rows, (None, "x"), ("123", "y"), ("abc", None)], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 50])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert (
        distances.min() >= codewords.shape[1] / 4
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_identifies_unseen_texts_despite_bit_errors(spark, model):
    rng = random.Random(2)
    df = spark.createDataFrame(
        [
            (generate_text(rng, 15, alphabet).upper(), lang)
            for lang, alphabet in ALPHABETS.items()
        ],
        LABELLED_SCHEMA,
    )
    corrupted_model = replace(
        model, weights=np.vstack([-model.weights[:2], model.weights[2:]])
    )
    assert model.languages == list(ALPHABETS)
    assert (
        identify_languages(df, model)
        .filter("lang_pred = lang AND score > 0.8 AND NOT ambiguous")
        .count()
        == 8
    )
    assert (
        identify_languages(df, corrupted_model).filter("lang_pred = lang").count() == 8
    )


def test_decoding_downweights_unreliable_bits_per_language():
    codewords = build_codewords(3)
    identity_calibration = np.array([[1.0, 0.0]] * 3)
    margins = np.array([[3.0, 3.0, 3.0]])
    uniform_model = language_id.LanguageIdentifier(
        list("abc"), codewords, np.full((3, 3), 1 / 3), None, identity_calibration
    )
    assert uniform_model.decode(margins)[0, 0] == pytest.approx(
        uniform_model.decode(margins)[0, 1]
    )
    weighted_model = replace(
        uniform_model, reliability=np.array([[1 / 3] * 3, [0.0, 0.5, 0.5], [1 / 3] * 3])
    )
    assert weighted_model.decode(margins).argmax() == 1


def test_margins_are_independent_of_batching(model):
    texts = [
        generate_text(random.Random(3), 70_000, "abcde"),
        "",
        "?!",
        "opq rs",
        None,
        "语 x",
    ]
    batch_margins = language_id._compute_margins(pa.array(texts), model.weights)
    per_text_margins = np.vstack(
        [
            language_id._compute_margins(pa.array([text], pa.string()), model.weights)
            for text in texts
        ]
    )
    assert batch_margins == pytest.approx(per_text_margins, abs=1e-4)


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(4)
    mixed_language_text = (
        f"{generate_text(rng, 20_000, 'abcde')} {generate_text(rng, 200_000, 'opqrs')}"
    )
    df = documents(
        spark, [None, "", "12 ?! …", mixed_language_text, "ωψχ φυτ"]
    ).selectExpr("*", "'mine' AS score")
    result = identify_languages(df.union(df), model).orderBy("doc_id").collect()[::2]
    assert [(row.lang_pred, row.score, row.ambiguous) for row in result[:3]] == [
        ("und", 0.0, False)
    ] * 3
    assert (result[3].lang_pred, result[3].ambiguous, result[4].ambiguous) == (
        "t",
        False,
        True,
    )
    assert collect_sorted_rows(
        filter_identified_documents(df, model), "doc_id", "score"
    ) == [(3, "mine")]
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labelled, expected", [([], ("und", 0.0)), ([("abc", "p")], ("p", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, labelled, expected):
    model = train_identifier(spark.createDataFrame(labelled, LABELLED_SCHEMA))
    df = documents(spark, ["xyz"])
    assert collect_sorted_rows(identify_languages(df, model), "lang_pred", "score") == [
        expected
    ]
    assert filter_identified_documents(df, model).count() == 1


def test_query_is_accurate_on_held_out_fold(spark):
    data_dir = get_dataset_path("sf0.01")
    predictions = queries.predicted_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    count, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert count > 200 and accuracy > 0.95
