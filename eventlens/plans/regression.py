"""Regression jobs over ``labelled_points`` (LibSVM lines with 79 features)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ml
from eventlens.operators.running import running_count
from eventlens.session import job_folder
from eventlens.sources.libsvm import parse_libsvm
from eventlens.sources.tables import read_table

NUM_FEATURES = 79
# Settings of the original job: 10 iterations, regularization 0.3, elastic-net mix 0.8.
FIT_SETTINGS = {"max_iter": 10, "reg_param": 0.3, "elastic_net": 0.8}
# Regularizations to choose from, and iterations enough for the final model to converge.
REG_PARAMS = (0.01, 0.03, 0.1, 0.3, 1.0)
FINAL_ITERATIONS = 500


def labelled_points_scan(spark: SparkSession, folder: str) -> DataFrame:
    """point_id, label and a 79-feature vector per data line."""
    return parse_libsvm(read_table(spark, folder, "labelled_points"), NUM_FEATURES, keep=("point_id",))


def fitted_model(spark: SparkSession, folder: str):
    points = labelled_points_scan(spark, folder)
    return ml.linear_regression_fit(points, **FIT_SETTINGS)


def linear_regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and coefficients of the elastic-net fit."""
    return ml.model_terms(spark, fitted_model(spark, folder))


def linear_regression_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted model to a new folder, load it back and report its terms."""
    model = fitted_model(spark, folder)
    path = os.path.join(job_folder(spark, "linear-regression"), "model")
    ml.save_model(model, path)
    return ml.model_terms(spark, ml.load_model(path))


def regression_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled point scored by the fitted model."""
    points = labelled_points_scan(spark, folder)
    model = ml.linear_regression_fit(points, **FIT_SETTINGS)
    return ml.predictions(model, points, keep=("point_id",))


def regression_training_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """n, RMSE, MAE and R squared of the fitted model on its training points."""
    return ml.regression_metrics(regression_predictions(spark, folder))


def select_regularization(points: DataFrame, path: str, reg_params: Sequence[float] = REG_PARAMS, folds: int = 5) -> DataFrame:
    """Cross-validate ``reg_params`` on ``points``, fit the best on all of them and save that
    model to ``path``.

    Returns ``reg_param``, ``cv_rmse`` and whether it was ``chosen``. Points are dealt to the
    folds in turn by ``point_id``. One pass over them serves all settings and folds. Of equal
    errors the stronger regularization is chosen. Without points nothing is chosen or saved.
    """
    numbered = running_count(points, [], ["point_id"], "number")
    moments = ml.fold_moments(numbered.withColumn("fold", (F.col("number") - 1) % folds), "fold", folds, NUM_FEATURES)
    errors = ml.cross_validated_errors(moments, list(reg_params), FIT_SETTINGS["elastic_net"])
    chosen = None
    if moments[:, 0, 0].any():
        chosen = min(zip(errors, reg_params), key=lambda found: (found[0], -found[1]))[1]
        settings = FIT_SETTINGS | {"reg_param": chosen, "max_iter": FINAL_ITERATIONS}
        ml.save_model(ml.linear_regression_fit(points, **settings), path)
    rows = [(reg, error, reg == chosen) for reg, error in zip(reg_params, errors)]
    return points.sparkSession.createDataFrame(rows, "reg_param double, cv_rmse double, chosen boolean")


def regression_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The cross-validated error of each regularization; the best one's model is saved."""
    path = os.path.join(job_folder(spark, "selected-regression"), "model")
    return select_regularization(labelled_points_scan(spark, folder), path)


def elastic_net_objective(points: DataFrame, terms: dict[str, float], reg: float = 0.3, mix: float = 0.8) -> float:
    """The objective the fit minimises, for checking a model: squared error of the
    standardised label plus the elastic-net penalty on standardised weights."""
    from pyspark.ml.functions import vector_to_array

    arr = points.select("label", vector_to_array("features").alias("x"))
    n_feat = NUM_FEATURES
    stats = arr.agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop("label").alias("sy"),
        *[F.stddev_pop(F.col("x")[j]).alias(f"s{j}") for j in range(n_feat)],
    ).first()
    sy = stats["sy"]
    w = [terms[f"w{j + 1}"] for j in range(n_feat)]
    pred = F.lit(terms["intercept"])
    for j in range(n_feat):
        if w[j]:
            pred = pred + F.col("x")[j] * F.lit(w[j])
    sse = arr.agg(F.sum(((F.col("label") - pred) / F.lit(sy)) ** 2).alias("s")).first()["s"]
    u = [w[j] * (stats[f"s{j}"] or 0.0) / sy for j in range(n_feat)]
    penalty = (reg / sy) * (mix * sum(abs(x) for x in u) + (1 - mix) / 2 * sum(x * x for x in u))
    return sse / (2 * stats["n"]) + penalty
