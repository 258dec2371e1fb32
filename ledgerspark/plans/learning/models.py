"""Generic model training, persistence and scoring.

The `learning_set` column assigns each example to a split: 'train' rows fit the model, 'test' rows are held out
for evaluation, and 'open' rows are unlabelled. Every row gets a prediction. Each training function saves its
model and the `predictions` and `metrics` tables under an output directory, and returns the predictions.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators.joins import join_summary
from ledgerspark.operators.layout import repartition_small_input
from ledgerspark.operators.medians import lower_median
from ledgerspark.sources.scratch import checkpoint
from ledgerspark.sources.tables import Table

TEST_EVERY = 5
# Feature hashing keeps model size independent of data volume. No labels are dropped: with very many classes,
# the number of hash buckets is reduced to cap the number of weights.
HASHED_FEATURES = 1 << 14
MODEL_WEIGHTS = 1 << 23
SCORE_BINS = 10_000
# Digits beyond this precision are nondeterministic because they depend on task completion order.
SCORE_PLACES = 6
# Prior weight (pseudo-count) of the current forecast when blending it with the next level's group median.
PRIOR_ROWS = 0.5


def learning_set(label: str, key: str) -> Column:
    """Assign the split: 'open' if unlabelled, 'test' if the key is divisible by `TEST_EVERY`, otherwise 'train'."""
    return F.expr(
        f"CASE WHEN {label} IS NULL THEN 'open' WHEN {key} % {TEST_EVERY} = 0 THEN 'test' ELSE 'train' END"
    )


def words(text: str) -> Column:
    """Tokenize the full text into lowercase letter sequences. Null input yields an empty array."""
    return F.expr(rf"regexp_extract_all(lower(coalesce({text}, '')), r'\p{{L}}+', 0)")


def load_pipeline_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the latest model saved under `output` by `suggest_labels` or `score_flag`. Its input column is `tokens`."""
    return PipelineModel.load(Table(spark, f"{output}/model").read().first().path)


def suggest_labels(
    examples: DataFrame, key: str, label_col: str, prediction_col: str, output: str
) -> DataFrame:
    """Fit naive Bayes on `tokens` to predict the integer `label_col`, and add `prediction_col` and `confidence`.

    The metrics compare test accuracy with a majority-class baseline. The confidence is useful for ranking
    suggestions, but is uncalibrated and overestimates their accuracy.
    """
    examples = checkpoint(
        repartition_small_input(examples, key).select(
            key, "learning_set", label_col, "tokens"
        )
    )
    train_df = examples.filter("learning_set = 'train'")
    label_counts = (
        train_df.groupBy(label_col).count().orderBy(F.desc("count"), label_col)
    )
    labels = [row[label_col] for row in label_counts.collect()]
    if labels:
        pipeline = Pipeline(
            stages=[
                _build_hashing_tf(
                    min(HASHED_FEATURES, MODEL_WEIGHTS // len(labels) + 1)
                ),
                NaiveBayes(smoothing=0.01),
                IndexToString(
                    inputCol="prediction",
                    outputCol="suggestion",
                    labels=[str(label) for label in labels],
                ),
            ]
        )
        label_array = F.expr(f"array({', '.join(f'{label}L' for label in labels)})")
        indexed_df = train_df.withColumn(
            "label", F.array_position(label_array, F.col(label_col)) - 1
        )
        scored_df = _fit_and_save(pipeline, indexed_df, output).transform(examples)
        confidence = F.round(F.array_max(vector_to_array("probability")), SCORE_PLACES)
        output_cols = {
            prediction_col: F.col("suggestion").cast("bigint"),
            "confidence": confidence,
        }
    else:
        scored_df = examples
        output_cols = {
            prediction_col: F.lit(None).cast("bigint"),
            "confidence": F.lit(None).cast("double"),
        }
    return _save_predictions_and_metrics(
        scored_df.withColumns(output_cols).select(
            key, "learning_set", label_col, *output_cols
        ),
        output,
        lambda test_df: test_df.agg(
            F.count("*").alias("test_rows"),
            F.expr(f"avg(int({label_col} = {prediction_col})) AS accuracy"),
            F.avg((F.col(label_col) == next(iter(labels), None)).cast("int")).alias(
                "baseline_accuracy"
            ),
        ),
    )


def score_flag(examples: DataFrame, key: str, flag: str, output: str) -> DataFrame:
    """Fit logistic regression on `tokens` to predict the boolean `flag`, and add its probability as `score`.

    The metrics report the area under the ROC curve on the test set.
    """
    examples = checkpoint(
        repartition_small_input(examples, key).select(
            key, "learning_set", flag, "tokens"
        )
    )
    train_df = examples.filter("learning_set = 'train'").withColumn(
        "label", F.col(flag).cast("double")
    )
    if train_df.isEmpty():
        scored_df = examples.withColumn("score", F.lit(None).cast("double"))
    else:
        classifier = LogisticRegression(
            family="binomial", maxIter=20, regParam=0.001, standardization=False
        )
        model = _fit_and_save(
            Pipeline(stages=[_build_hashing_tf(), classifier]), train_df, output
        )
        scored_df = model.transform(examples).withColumn(
            "score", F.round(vector_to_array("probability")[1], SCORE_PLACES)
        )
    return _save_predictions_and_metrics(
        scored_df.select(key, "learning_set", flag, "score"),
        output,
        lambda test_df: _area_under_roc(test_df, flag),
    )


def forecast_by_medians(
    examples: DataFrame,
    grouping_levels: Sequence[Sequence[str]],
    label_col: str,
    prediction_col: str,
    output: str,
) -> DataFrame:
    """Predict the integer `label_col` from smoothed medians over increasingly granular `grouping_levels`.

    The forecast starts at the global training median and is blended with each level's group median, weighted
    by group size. Medians suit the evaluation metric, mean absolute error, which is reported alongside a
    global-median baseline. The model is stored as a table so it scales with the number of groups.
    """
    examples = checkpoint(examples)
    train_df = examples.filter("learning_set = 'train'")
    group_keys = list(
        dict.fromkeys(key for level_keys in grouping_levels for key in level_keys)
    )
    level_structs = [
        f"struct({level} AS level, {', '.join(f'IF({key in level_keys}, {key}, NULL) AS {key}' for key in group_keys)})"
        for level, level_keys in enumerate([[], *grouping_levels])
    ]
    exploded_df = train_df.selectExpr(
        label_col, f"inline(array({', '.join(level_structs)}))"
    )
    group_medians = lower_median(exploded_df, ["level", *group_keys], label_col)
    model = (
        Table(examples.sparkSession, f"{output}/model").replace(group_medians).read()
    )

    global_median = model.filter("level = 0").selectExpr("double(max(median))").scalar()
    scored_df = examples.withColumn(prediction_col, global_median)
    for level, level_keys in enumerate(grouping_levels, start=1):
        level_medians = model.filter(f"level = {level}").select(
            *level_keys, "median", "row_count"
        )
        blend_sql = f"coalesce((median * row_count + {prediction_col} * {PRIOR_ROWS}) / (row_count + {PRIOR_ROWS}), {prediction_col})"
        scored_df = (
            join_summary(scored_df, level_medians, level_keys)
            .withColumn(prediction_col, F.expr(blend_sql))
            .drop("median", "row_count")
        )
    return _save_predictions_and_metrics(
        scored_df,
        output,
        lambda test_df: test_df.withColumn("baseline", global_median).agg(
            F.count("*").alias("test_rows"),
            F.expr(f"avg(abs({label_col} - {prediction_col})) AS mean_absolute_error"),
            F.expr(f"avg(abs({label_col} - baseline)) AS baseline_error"),
        ),
    )


def _build_hashing_tf(features: int = HASHED_FEATURES) -> HashingTF:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )


def _fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, output: str
) -> PipelineModel:
    """Fit the pipeline, save it to a unique path so reruns are safe, and record that path in the `model` table."""
    spark = train_df.sparkSession
    path = f"{output}/pipelines/{uuid.uuid4().hex}"
    model = pipeline.fit(train_df)
    model.save(path)
    Table(spark, f"{output}/model").replace(
        spark.range(0, 1, 1, 1).select(F.lit(path).alias("path"))
    )
    return model


def _save_predictions_and_metrics(
    predictions: DataFrame,
    output: str,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    spark = predictions.sparkSession
    saved_predictions = (
        Table(spark, f"{output}/predictions").replace(predictions).read()
    )
    Table(spark, f"{output}/metrics").replace(
        compute_metrics(saved_predictions.filter("learning_set = 'test'"))
    )
    return saved_predictions


def _area_under_roc(test_df: DataFrame, flag: str) -> DataFrame:
    """Approximate ROC AUC, the probability that a positive ranks above a negative, from a score histogram."""
    histogram = test_df.groupBy(F.floor(F.col("score") * SCORE_BINS).alias("bin")).agg(
        F.count_if(flag).cast("double").alias("flagged"),
        F.count_if(~F.col(flag)).cast("double").alias("unflagged"),
    )
    negatives_below = (
        F.sum("unflagged").over(Window.orderBy("bin")) - F.col("unflagged") / 2
    )
    return histogram.withColumn("outscored", negatives_below).selectExpr(
        "bigint(coalesce(sum(flagged + unflagged), 0)) AS test_rows",
        "try_divide(sum(flagged * outscored), sum(flagged) * sum(unflagged)) AS area_under_roc",
    )
