"""Experiments that fit and score many models, using columns rather than loops for folds, seeds and datasets."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    when,
    zeroifnull,
)

from brinelab.cluster import Workspace, checkpoint, store
from brinelab.models.base import Model, RegressorSpec, collect_per_group
from brinelab.models.batched_forest import BatchedForestSpec, ForestVariant
from brinelab.models.forest import Forest, ForestSpec
from brinelab.models.linear import compute_moments, merge_moments
from brinelab.models.network import Networks
from brinelab.operators.joins import join_summary, salted_join
from brinelab.operators.metrics import (
    holdout_report,
    regression_metrics,
    with_residuals,
)
from brinelab.operators.shaping import (
    pivot,
    repeat_rows,
    union_tables,
    union_with_label,
)
from brinelab.operators.splits import assign_folds, side
from brinelab.sources.tables import literal_table
from brinelab.study import KEY, TARGET

FOLDS = 5
# Target size (rows * trees) of each batch that a grid search fits and scores.
TURN_ROWS = 1 << 28


def score(
    model: Model,
    rows: DataFrame,
    keep: Sequence[str] = (),
    target: str = TARGET,
    key: str = KEY,
) -> DataFrame:
    """Return the key, ``keep`` and target columns with the model's predictions and residuals."""
    return with_residuals(
        model.predict(rows, list(dict.fromkeys([key, *keep, target]))), target
    )


def score_feature_sets(
    rows: DataFrame, spec: RegressorSpec, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Refit ``spec`` per ``feature_set`` on one split and return the test set's ``n_rows``, ``rmse`` and ``r2``.

    The feature sets are fitted together as groups, with each set's excluded features held constant. Batched
    forests build the same trees faster by fitting variants that share nodes.
    """
    features = _distinct_features(feature_sets.values())
    replicated = rows.withColumn("feature_set", explode(lit(list(feature_sets))))
    sets_by_feature = {
        feature: [name for name, subset in feature_sets.items() if feature in subset]
        for feature in features
    }
    in_set = col("feature_set").isin
    masked = replicated.withColumns(
        {
            name: when(in_set(sets_by_feature[name]), col(name)).otherwise(0)
            for name in features
        }
    )
    if isinstance(spec := replace(spec, features=features), BatchedForestSpec):
        variants = {
            name: ForestVariant(subset, spec.min_leaf)
            for name, subset in feature_sets.items()
        }
        model = spec.fit_variants(rows, "feature_set", variants)
    else:
        model = spec.fit(masked, ["feature_set"])
    scored = score(model, side(masked, "test"), ["feature_set"], spec.target, spec.key)
    return checkpoint(
        regression_metrics(scored, ["feature_set"], spec.target).drop("mse")
    )


def score_linear_sets(
    rows: DataFrame, feature_sets: Mapping[str, Sequence[str]], target: str = TARGET
) -> DataFrame:
    """Compute ``score_feature_sets`` for least squares in a single scan, without replicating rows."""
    split_moments = compute_moments(
        rows, _distinct_features(feature_sets.values()), target, ["split"]
    )
    test = split_moments.pop(("test",), None)
    train = merge_moments(split_moments.values())
    scores = []
    if test and train:
        fits = {name: train.fit(features) for name, features in feature_sets.items()}
        scores = [
            (name, test.n_rows, math.sqrt(test.mse(fit)), test.r2(fit))
            for name, fit in fits.items()
        ]
    return literal_table(
        rows.sparkSession,
        scores,
        "feature_set string, n_rows bigint, rmse double, r2 double",
    )


def _distinct_features(feature_sets: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for features in feature_sets for name in features))


def expand_folds(train: DataFrame, folds: int = FOLDS, key: str = KEY) -> DataFrame:
    """Replicate the rows once per ``fold``, labeling that fold's rows 'test' and the rest 'train'."""
    return expand_assigned_folds(checkpoint(assign_folds(train, folds, key)), folds)


def expand_assigned_folds(df: DataFrame, folds: int) -> DataFrame:
    """Replicate rows as in ``expand_folds``, using their existing ``fold`` column."""
    df = df.withColumnRenamed("fold", "_own_fold")
    split_label = when(col("fold") == col("_own_fold"), "test").otherwise("train")
    return (
        repeat_rows(df, "fold", range(folds))
        .withColumn("split", split_label)
        .drop("_own_fold")
    )


def summarize_folds(fold_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the mean and population standard deviation of validation ('val') and training RMSE across folds."""
    # Rounding removes floating-point noise from summation order, so settings that give the same model tie exactly.
    rmse = F.round("rmse", 10)
    agg_exprs = F.round(avg(rmse), 13).alias("mean"), F.round(
        stddev_pop(rmse), 13
    ).alias("std")
    split_stats = fold_scores.groupBy(*by, "split").agg(*agg_exprs)
    wide = pivot(
        split_stats, by, "split", {"test": "val", "train": "train"}, ["mean", "std"]
    )
    return wide.toDF(
        *by, "mean_val_rmse", "std_val_rmse", "mean_train_rmse", "std_train_rmse"
    )


def cross_validate(
    train: DataFrame, spec: RegressorSpec, folds: int = FOLDS
) -> DataFrame:
    """Cross-validate any regressor and return a single ``summarize_folds`` row. All folds are fitted together."""
    expanded = expand_folds(
        train.select(spec.key, spec.target, *spec.features), folds, spec.key
    )
    scored = score(
        spec.fit(expanded, ["fold"]), expanded, ["fold", "split"], spec.target, spec.key
    )
    return summarize_folds(
        regression_metrics(scored, ["fold", "split"], spec.target), []
    )


def holdout_report_with_cv(
    rows: DataFrame, spec: RegressorSpec, folds: int = FOLDS
) -> DataFrame:
    """Return a one-row ``holdout_report`` with the mean and standard deviation of CV RMSE on the training set."""
    cv_summary = cross_validate(side(rows, "train"), spec, folds)
    scored = score(spec.fit(rows), rows, ["split"], spec.target, spec.key)
    return join_summary(
        holdout_report(scored, actual=spec.target), cv_summary, []
    ).selectExpr(
        *(
            "n_train",
            "n_test",
            "mean_val_rmse AS cv_rmse_mean",
            "std_val_rmse AS cv_rmse_std",
        ),
        *("train_rmse", "train_r2", "test_rmse", "test_r2"),
    )


def cross_validate_linear(
    rows: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    folds: int = FOLDS,
    target: str = TARGET,
    key: str = KEY,
) -> DataFrame:
    """Cross-validate least squares on the training set for each ``feature_set``.

    Returns the ``summarize_folds`` columns and the ``test_rmse`` of a refit on the full training set.
    A single aggregation covers all folds, feature sets and splits.
    """
    features = _distinct_features(feature_sets.values())
    train, test = (
        side(rows, name).select(key, target, *features) for name in ("train", "test")
    )
    fold_moments = compute_moments(
        union_tables([assign_folds(train, folds, key), test]),
        features,
        target,
        ["fold"],
    )
    test_moments = fold_moments.pop((None,), None)
    train_moments = merge_moments(fold_moments.values())
    scores = []
    for name, subset in feature_sets.items():
        test_rmse = (
            math.sqrt(test_moments.mse(train_moments.fit(subset)))
            if test_moments and train_moments
            else None
        )
        for fold, held_out in fold_moments.items():
            if fold_train := merge_moments(
                moments for other, moments in fold_moments.items() if other != fold
            ):
                fit, splits = fold_train.fit(subset), {
                    "test": held_out,
                    "train": fold_train,
                }
                scores += [
                    (name, test_rmse, split, math.sqrt(moments.mse(fit)))
                    for split, moments in splits.items()
                ]
    schema = "feature_set string, refit_rmse double, split string, rmse double"
    summary = summarize_folds(
        literal_table(rows.sparkSession, scores, schema), ["feature_set", "refit_rmse"]
    )
    return summary.withColumnRenamed("refit_rmse", "test_rmse")


def search_forest_grid(
    train: DataFrame,
    spec: ForestSpec,
    grid: Mapping[str, Sequence[int]],
    folds: int = FOLDS,
) -> DataFrame:
    """Return ``summarize_folds`` for every combination of ``trees``, ``max_depth``, ``min_split`` and ``min_leaf``.

    All combinations use the same folds. Only ``min_leaf`` changes which splits are chosen, so only the largest
    forest is fitted per fold and leaf size, and the other combinations are derived from it.
    """
    expanded = expand_folds(
        train.select(spec.key, spec.target, *spec.features), folds, spec.key
    )
    summary = summarize_folds(
        score_forest_grid(expanded, spec, grid),
        ["trees", "max_depth", "min_split", "min_leaf"],
    )
    return checkpoint(summary)


def score_forest_grid(
    expanded: DataFrame, spec: ForestSpec, grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Compute metrics for every ``search_forest_grid`` combination, per ``fold`` and ``split`` of ``expanded``.

    Large folds run in sequential batches, and each batch frees its trees' disk space once they are scored.
    """
    tree_counts = sorted(grid["trees"])
    limits = list(product(grid["max_depth"], grid["min_split"]))
    largest_spec = replace(
        spec,
        trees=tree_counts[-1],
        max_depth=max(grid["max_depth"]),
        min_split=min(grid["min_split"]),
    )

    def evaluate_forest(forest: Forest, rows: DataFrame) -> DataFrame:
        scored = forest.predict_reduced(
            rows, [spec.key, "fold", "split", spec.target], tree_counts, limits
        )
        long = scored.select(
            "*", posexplode("predictions").alias("variant", "prediction")
        )
        return regression_metrics(
            with_residuals(long, spec.target), ["variant", "fold", "split"], spec.target
        )

    def run_batch(rows: DataFrame) -> DataFrame:
        with Workspace(rows.sparkSession) as workspace:
            forests = largest_spec.fit_leaf_sizes(
                rows, grid["min_leaf"], ["fold"], workspace.store
            )
            return store(
                union_with_label(
                    {
                        size: evaluate_forest(forest, rows)
                        for size, forest in forests.items()
                    },
                    "min_leaf",
                )
            )

    n_rows, n_folds = expanded.agg(count("*"), count_distinct("fold")).first()
    n_batches = max(1, min(n_folds, math.ceil(n_rows * largest_spec.trees / TURN_ROWS)))
    fold_scores = union_tables(
        run_batch(expanded.filter(pmod("fold", n_batches) == batch))
        for batch in range(n_batches)
    )
    variants = [
        (index, n_trees, *limit)
        for index, (n_trees, limit) in enumerate(product(tree_counts, limits))
    ]
    settings = literal_table(
        expanded.sparkSession,
        variants,
        "variant int, trees int, max_depth int, min_split int",
    )
    return settings.join(fold_scores, "variant").drop("variant")


def score_trials(
    networks: Networks, rows: DataFrame, target: str = TARGET, key: str = KEY
) -> DataFrame:
    """Return the table of trained networks with each network's ``test_rmse``."""
    metrics = regression_metrics(
        score(networks, side(rows, "test"), (), target, key), ["model"], target
    )
    return networks.table.join(
        metrics.select("model", col("rmse").alias("test_rmse")), "model", "left"
    )


def cross_join_test_sets(rows: DataFrame) -> DataFrame:
    """Cross join the test rows with every ``train_set`` value, renaming their own ``train_set`` to ``test_set``."""
    datasets = sorted(
        row.train_set for row in collect_per_group(rows.select("train_set").distinct())
    )
    test_df = side(rows, "test").withColumnRenamed("train_set", "test_set")
    return test_df.withColumn("train_set", explode(lit(datasets).cast("array<string>")))


def mark_unseen(test_df: DataFrame, train_df: DataFrame, item_col: str) -> DataFrame:
    """Add ``unseen``: whether the row's ``item_col`` is absent from ``train_df`` for its ``train_set`` and ``seed``.

    The seeds in which an item was used for training are packed into a bitmask, so 64 seeds share one shuffled row.
    """
    word_index = expr("shiftright(seed, 6) AS _word")
    seed_bit = expr("shiftleft(1L, seed & 63)")
    seed_masks = train_df.groupBy("train_set", item_col, word_index).agg(
        bit_or(seed_bit).alias("_seeds")
    )
    joined = salted_join(
        test_df.select("*", word_index),
        seed_masks,
        ["train_set", item_col, "_word"],
        "left",
    )
    return joined.select(
        *test_df.columns,
        (zeroifnull("_seeds").bitwiseAND(seed_bit) == 0).alias("unseen"),
    )
