"""Tests for the models on held-out generated data and on inputs with little training data."""

import pytest
from pyspark.sql import functions as F

from ledgerspark import Books, Table
from ledgerspark.plans.learning import jobs, models
from ledgerspark.plans.ledger.rules import YEAR_END
from tests.support import get_dataset_path, collect_sorted_rows

MODEL_CASES = {
    "labels": (
        lambda df, path: models.suggest_labels(df, "id", "actual", "answer", path),
        "bigint",
        "answer",
    ),
    "flag": (
        lambda df, path: models.score_flag(df, "id", "actual", path),
        "boolean",
        "score",
    ),
    "medians": (
        lambda df, path: models.forecast_by_medians(
            df, [["kind"]], "actual", "answer", path
        ),
        "int",
        "answer",
    ),
}


@pytest.fixture(scope="module")
def books(spark):
    return Books(spark, get_dataset_path("sf0.1"))


def read_metrics(spark, output: str):
    return Table(spark, f"{output}/metrics").read().first()


def test_cost_account_suggestions_beat_majority_class_baseline(spark, books, output):
    test_pdf = (
        jobs.suggest_cost_accounts(books, output)
        .where("learning_set = 'test'")
        .toPandas()
    )
    metrics = read_metrics(spark, output)
    assert metrics.accuracy == pytest.approx(
        (test_pdf.actual_account_id == test_pdf.suggested_account_id).mean()
    )
    assert (
        metrics.test_rows >= 1000
        and metrics.accuracy >= metrics.baseline_accuracy + 0.40
    )
    predictions = models.load_pipeline_model(spark, output).transform(
        spark.range(1).withColumn("tokens", F.lit(["paliwo"]))
    )
    assert int(predictions.first().suggestion) in set(test_pdf.actual_account_id)


def test_private_scores_rank_private_lines_higher(spark, books, output):
    test_pdf = (
        jobs.score_private_expenses(books, output)
        .where("learning_set = 'test'")
        .toPandas()
    )
    is_private = test_pdf.is_private.astype(bool)
    auc = (test_pdf.score.rank()[is_private].mean() - (is_private.sum() + 1) / 2) / (
        ~is_private
    ).sum()
    assert len(test_pdf) >= 1000 and auc >= 0.70
    assert read_metrics(spark, output).area_under_roc == pytest.approx(auc, abs=0.001)


def test_mapping_suggestions_beat_majority_class_baseline(spark, books, output):
    jobs.suggest_mappings(books, output, YEAR_END)
    metrics = read_metrics(spark, output)
    assert (
        metrics.test_rows >= 100
        and metrics.accuracy >= metrics.baseline_accuracy + 0.30
    )


def test_delay_forecasts_beat_median_baseline(spark, books, output):
    jobs.forecast_payment_delays(books, output)
    metrics = read_metrics(spark, output)
    assert (
        metrics.test_rows >= 500
        and metrics.mean_absolute_error <= 0.8 * metrics.baseline_error
    )


def test_rarest_class_is_predicted_with_high_cardinality_labels(
    spark, output, monkeypatch
):
    monkeypatch.setattr(models, "MODEL_WEIGHTS", 1 << 18)
    df = spark.range(2401).selectExpr(
        "id", "id div 2 AS actual", "'train' AS learning_set"
    )
    df = df.withColumn(
        "tokens",
        F.expr("transform(array('a', 'b', 'c'), letter -> concat(letter, actual))"),
    )
    predictions = models.suggest_labels(df, "id", "actual", "answer", output)
    assert collect_sorted_rows(predictions.where("id = 2400"), "answer") == [(1200,)]


def make_training_examples(spark, label_expr: str, label_type: str):
    """Build 60 examples in three categories, one of which has no features."""
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id",
        "nullif(id % 3, 2) AS kind",
        f"CAST({label_expr} AS {label_type}) AS actual",
    )
    tokens = F.expr("array_compact(array(string(kind)))")
    return df.withColumns(
        {"learning_set": models.learning_set("actual", "id"), "tokens": tokens}
    )


@pytest.mark.parametrize("learner", MODEL_CASES)
def test_predicts_every_row_without_test_label_leakage(spark, output, learner):
    fit_predict, label_type, prediction_col = MODEL_CASES[learner]

    def collect_predictions(test_label: int) -> list[tuple]:
        label_expr = (
            f"CASE WHEN id % 5 = 0 THEN {test_label} WHEN id > 5 THEN id % 3 END"
        )
        return collect_sorted_rows(
            fit_predict(make_training_examples(spark, label_expr, label_type), output),
            "id",
            prediction_col,
        )

    first = collect_predictions(0)
    second = collect_predictions(9)
    assert len(first) == 60 and all(value is not None for _, value in first)
    assert [value for _, value in first] == pytest.approx(
        [value for _, value in second], abs=1e-6
    )


@pytest.mark.parametrize("learner", MODEL_CASES)
@pytest.mark.parametrize(
    "label, expected", [("IF(id = 5, 1, NULL)", None), ("0", 0), ("1", 1)]
)
def test_handles_missing_or_constant_training_labels(
    spark, output, learner, label, expected
):
    fit_predict, label_type, prediction_col = MODEL_CASES[learner]
    assert (
        collect_sorted_rows(
            fit_predict(make_training_examples(spark, label, label_type), output),
            prediction_col,
        )
        == [(expected,)] * 60
    )
