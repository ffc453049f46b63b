"""The regularization is chosen by errors that match models fitted one by one."""

import numpy as np
from pyspark.ml.linalg import Vectors

from eventlens.operators import ml
from eventlens.plans import regression


def exact_weights(x, y, reg, mix, steps=20_000):
    """The elastic-net minimiser by proximal gradient steps on the standardised points."""
    spread, own = x.std(0), y.std()
    used = spread > 0
    z = (x[:, used] - x[:, used].mean(0)) / spread[used]
    t = (y - y.mean()) / own
    step = 1 / (np.linalg.norm(z, 2) ** 2 / len(y) + reg / own)
    u = np.zeros(used.sum())
    for _ in range(steps):
        u = u - step * (z.T @ (z @ u - t) / len(y) + reg / own * (1 - mix) * u)
        u = np.sign(u) * np.maximum(np.abs(u) - step * reg / own * mix, 0)
    w = np.zeros(x.shape[1])
    w[used] = u * own / spread[used]
    return np.concatenate(([y.mean() - w @ x.mean(0)], w))


def test_errors_and_choice_match_models_fitted_one_by_one(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = np.zeros((60, regression.NUM_FEATURES))
    x[:, :6] = rng.normal(3, 2, (60, 6)).round(2)
    y = x[:, 0] * 2 - x[:, 1] + rng.normal(0, 0.5, 60)
    # Gaps between the ids, and rows out of order.
    rows = [(int(7 * i), float(y[i]), Vectors.dense(x[i])) for i in rng.permutation(60)]
    points = spark.createDataFrame(rows, ["point_id", "label", "features"])
    found = regression.select_regularization(points, str(tmp_path / "model")).collect()
    errors = []
    for r in found:
        squares = 0.0
        for fold in range(5):
            own = np.arange(60) % 5 == fold
            w = exact_weights(x[~own], y[~own], r.reg_param, 0.8)
            squares += ((y[own] - w[0] - x[own] @ w[1:]) ** 2).sum()
        errors.append(np.sqrt(squares / 60))
        assert abs(r.cv_rmse / errors[-1] - 1) < 1e-3
    assert [r.chosen for r in found] == [e == min(errors) for e in errors]
    saved = ml.load_model(str(tmp_path / "model"))
    want = exact_weights(x, y, found[int(np.argmin(errors))].reg_param, 0.8)
    assert np.allclose([saved.intercept, *saved.coefficients], want, atol=0.02)


def test_no_points_choose_nothing(spark, tmp_path):
    points = spark.createDataFrame([(1, 1.0, Vectors.dense([0.0] * regression.NUM_FEATURES))], ["point_id", "label", "features"])
    found = regression.select_regularization(points.limit(0), str(tmp_path / "model")).collect()
    assert len(found) == 5 and not any(r.chosen for r in found)
    assert not (tmp_path / "model").exists()
    assert sum(r.chosen for r in regression.select_regularization(points, str(tmp_path / "model")).collect()) == 1
