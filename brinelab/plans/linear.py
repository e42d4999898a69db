"""Linear baseline jobs: fitting, interpreting and evaluating least-squares models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from brinelab.functions.aggregates import rmse
from brinelab.functions.numeric import all_finite
from brinelab.models.linear import LinearSpec, run_full_batch_adam, compute_moments
from brinelab.operators.experiments import (
    cross_join_test_sets,
    cross_validate_linear,
    mark_unseen,
    score,
    score_linear_sets,
)
from brinelab.operators.metrics import (
    compare_predictors,
    holdout_report,
    regression_metrics,
)
from brinelab.operators.ranking import top_k
from brinelab.operators.selection import ablation_table, leave_one_out_sets
from brinelab.operators.splits import repeated_split, side
from brinelab.operators.statistics import correlation_matrix
from brinelab.plans.inputs import (
    read_complete_rows,
    get_or_create_frozen_split,
    read_split_rows,
)
from brinelab.sources.files import Outputs
from brinelab.sources.tables import literal_table
from brinelab.study import (
    ADDED_DESCRIPTORS,
    CORE_DESCRIPTORS,
    EARLY_FEATURES,
    EXPANDED_DESCRIPTORS,
    FEATURE_SETS,
    FINAL_FEATURES,
    KEY,
    REPEAT_SEEDS,
    TARGET,
)


def linear_coefficient_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model on the six early descriptors and rank its coefficients by magnitude.

    Writes ``early_correlations`` and the test set metrics as ``early_scores``.
    """
    outputs = Outputs(spark, out_dir)
    split_df = read_split_rows(spark, data_dir)
    model = LinearSpec(EARLY_FEATURES).fit(split_df)
    correlations_df = correlation_matrix(split_df, [*EARLY_FEATURES, TARGET]).select(
        "feature_a", "feature_b", "r"
    )
    outputs.report("early_correlations", correlations_df, "feature_a", "feature_b")
    outputs.report(
        "early_scores", regression_metrics(score(model, side(split_df, "test")))
    )
    return model.coefficient_ranking(spark)


def linear_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model with the dataset's ``baseline_log_s`` estimate, on the test rows that have one."""
    split_df = read_split_rows(spark, data_dir)
    test_df = side(split_df, "test").filter(all_finite(["baseline_log_s"]))
    predictions_df = (
        LinearSpec(EARLY_FEATURES)
        .fit(split_df)
        .predict(test_df, [KEY, TARGET, "baseline_log_s"])
    )
    return compare_predictors(
        predictions_df, {"linear": "prediction", "baseline": "baseline_log_s"}
    )


def linear_test_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the test rows with the linear model's predictions, as the CSV ``linear_test_predictions``.

    Unlike elsewhere, the residual in this export is predicted minus measured.
    """
    split_df = read_split_rows(spark, data_dir)
    test_df = side(split_df, "test").drop("split")
    predictions_df = (
        LinearSpec(EARLY_FEATURES).fit(split_df).predict(test_df, test_df.columns)
    )
    predictions_df = predictions_df.withColumn(
        "residual", col("prediction") - col(TARGET)
    )
    Outputs(spark, out_dir).csv("linear_test_predictions", predictions_df)
    return predictions_df.select(
        KEY, "dataset", "structure_id", TARGET, "prediction", "residual"
    )


def linear_holdout_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit on the frozen split's core descriptors and return train and test metrics. Writes ``linear_results``."""
    outputs = Outputs(spark, out_dir)
    split_df = get_or_create_frozen_split(spark, data_dir, outputs)
    predictions_df = score(
        LinearSpec(CORE_DESCRIPTORS).fit(split_df), split_df, ["split"]
    )
    outputs.report(
        "linear_results",
        holdout_report(predictions_df).select(
            lit("LinearRegression").alias("model"), "*"
        ),
    )
    return regression_metrics(predictions_df, ["split"])


def linear_adam_trace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit on the core descriptors with 200 Adam steps and return the loss after each. Writes ``adam_parameters``."""
    moments = compute_moments(
        read_complete_rows(spark, data_dir), CORE_DESCRIPTORS, TARGET
    ).get(())
    trace = run_full_batch_adam(moments) if moments else []
    final_parameters = zip([*CORE_DESCRIPTORS, "bias"], trace[-1][1]) if trace else []
    Outputs(spark, out_dir).report(
        "adam_parameters",
        literal_table(spark, final_parameters, "term string, value double"),
    )
    steps = [
        (step, loss, parameters[-1]) for step, (loss, parameters) in enumerate(trace)
    ]
    return literal_table(spark, steps, "step int, mse double, bias double")


def linear_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a linear model on each of the four feature sets, using the same split."""
    return score_linear_sets(read_split_rows(spark, data_dir), FEATURE_SETS)


def linear_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the six added descriptors cheaply, by refitting a linear model without each."""
    scores_df = score_linear_sets(
        read_split_rows(spark, data_dir),
        leave_one_out_sets(EXPANDED_DESCRIPTORS, ADDED_DESCRIPTORS),
    )
    return ablation_table(scores_df, ADDED_DESCRIPTORS).drop("n_test")


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the four feature sets by five-fold cross-validation RMSE, and include the test RMSE of each."""
    cv_results_df = cross_validate_linear(
        read_split_rows(spark, data_dir), FEATURE_SETS
    )
    ranked_df = top_k(
        cv_results_df, ["mean_val_rmse", "feature_set"], len(FEATURE_SETS)
    )
    return ranked_df.select(*ranked_df.drop("test_rmse").columns, "test_rmse")


def linear_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every train/test dataset pair with 25 seeds, reporting RMSE on all test rows and on unseen molecules."""
    df = read_complete_rows(spark, data_dir, spread=True).withColumnRenamed(
        "dataset", "train_set"
    )
    df = repeated_split(df, REPEAT_SEEDS, {"test": 0.1}, by=["train_set"])
    model = LinearSpec(FINAL_FEATURES, unique_only=True).fit(df, ["train_set", "seed"])
    predictions_df = score(
        model,
        cross_join_test_sets(df),
        ["train_set", "test_set", "seed", "structure_id"],
    )
    residual = col("residual")
    metrics_df = (
        mark_unseen(predictions_df, side(df, "train"), "structure_id")
        .groupBy("train_set", "test_set", "seed")
        .agg(
            count("*").alias("n_test"),
            rmse(residual).alias("rmse"),
            count_if("unseen").alias("n_unseen"),
            rmse(when(col("unseen"), residual)).alias("rmse_unseen"),
        )
    )
    train_counts = [(*group, n_rows) for group, n_rows in model.sizes.items()]
    train_counts_df = literal_table(
        spark, train_counts, "train_set string, seed int, n bigint"
    )
    return metrics_df.join(train_counts_df, ["train_set", "seed"], "left").select(
        "train_set",
        "test_set",
        "seed",
        zeroifnull("n").alias("n_fit"),
        "n_test",
        "rmse",
        "n_unseen",
        "rmse_unseen",
    )
