"""Elastic-net linear regression with MLlib: fit, persist, load, score and evaluate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def linear_regression_fit(df: DataFrame, features: str = "features", label: str = "label", max_iter: int = 10,
                          reg_param: float = 0.3, elastic_net: float = 0.8, **params) -> LinearRegressionModel:
    """Fit least squares with an elastic-net penalty (features standardised, intercept
    fitted); the optimiser runs distributed over the partitions of ``df``."""
    lr = LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg_param,
                          elasticNetParam=elastic_net, **params)
    return lr.fit(df)


def model_terms(spark: SparkSession, model: LinearRegressionModel) -> DataFrame:
    """The fitted model as a ``(term, value)`` table: ``intercept`` and ``w1`` .. ``wN``."""
    rows = [("intercept", float(model.intercept))]
    rows += [(f"w{i + 1}", float(v)) for i, v in enumerate(model.coefficients.toArray())]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def save_model(model: LinearRegressionModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(path)


def predictions(model: LinearRegressionModel, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every row: ``prediction = intercept + w . features``."""
    return model.transform(df).select(*keep, "label", "prediction")


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``rmse``, ``mae`` and ``r2`` of the predictions, in one pass
    (``r2`` from the labels' variance)."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_pop(label).alias("spread"),
    )
    sst = F.col("spread") * F.col("n")
    return agg.select(
        "n",
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        (F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )


def fold_moments(points: DataFrame, fold: str, folds: int, size: int) -> np.ndarray:
    """For each fold, the sums of all products of two of: 1, the ``size`` features, the label.

    Least squares needs nothing else of the data. Each task adds up its own points, and only
    these sums, whose size does not depend on the number of points, reach the driver.
    """
    width = size + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((folds, width, width))
        for batch in batches:
            x = np.ones((len(batch), width))
            x[:, 1:-1] = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            x[:, -1] = batch["y"].to_numpy(zero_copy_only=False)
            number = batch["fold"].to_numpy(zero_copy_only=False)
            for i in range(folds):
                sums[i] += x[number == i].T @ x[number == i]
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([sums.tobytes()], pa.binary())], ["all", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py()) for part in group["sums"])
        return pa.table({"sums": pa.array([total.tobytes()], pa.binary())})

    columns = points.select(F.col(fold).cast("int").alias("fold"), vector_to_array("features").alias("x"), F.col("label").alias("y"))
    found = columns.mapInArrow(run, "all long, sums binary").groupBy("all").applyInArrow(add, "sums binary").head()
    return np.frombuffer(found[0] if found else bytes(8 * folds * width * width)).reshape(folds, width, width)


def elastic_net_weights(moments: np.ndarray, reg_param: float, elastic_net: float, tolerance: float = 1e-10) -> np.ndarray:
    """Intercept and weights that minimise the elastic-net objective, from the ``moments`` of
    the training points. Features and label are standardised by their population deviation;
    constant features get no weight. Each weight in turn is set to its best value until
    none moves by more than ``tolerance``."""
    n = moments[0, 0]
    if not n:
        return np.zeros(len(moments) - 1)
    mean = moments[0, 1:] / n
    covariance = moments[1:, 1:] / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0))
    spread[spread <= 1e-9 * np.abs(mean)] = 0
    weights = np.zeros(len(mean) - 1)
    used = np.flatnonzero(spread[:-1])
    if spread[-1] and len(used):
        scale = spread[used]
        own = covariance[np.ix_(used, used)] / np.outer(scale, scale)
        label = covariance[used, -1] / (scale * spread[-1])
        penalty = reg_param / spread[-1]
        u, moved = np.zeros(len(used)), np.inf
        while moved > tolerance:
            before = u.copy()
            for j in range(len(u)):
                pull = label[j] - own[j] @ u + own[j, j] * u[j]
                u[j] = np.sign(pull) * max(abs(pull) - penalty * elastic_net, 0) / (own[j, j] + penalty * (1 - elastic_net))
            moved = np.abs(u - before).max()
        weights[used] = u * spread[-1] / scale
    return np.concatenate(([mean[-1] - weights @ mean[:-1]], weights))


def cross_validated_errors(moments: np.ndarray, reg_params: list[float], elastic_net: float) -> list[float]:
    """The root mean squared error over all points for each of ``reg_params``, each fold being
    predicted by a model trained on the others."""
    total, errors = moments.sum(0), []
    for reg_param in reg_params:
        squares = 0.0
        for fold in moments:
            residual = np.append(-elastic_net_weights(total - fold, reg_param, elastic_net), 1.0)
            squares += residual @ fold @ residual
        errors.append(float(np.sqrt(max(squares, 0) / total[0, 0])) if total[0, 0] else float("nan"))
    return errors
