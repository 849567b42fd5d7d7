import numpy as np

from mlworks.operators.learners import gradient_descent, gradient_descent_many


def _numpy_gd(x, y, loss, step, penalty, reg, iters):
    w = np.zeros(x.shape[1])
    for t in range(1, iters + 1):
        m = x @ w
        r = (1 / (1 + np.exp(-m)) - y) if loss == "logistic" else (m - y)
        g = x.T @ r / len(y)
        eta = step / np.sqrt(t)
        if penalty == "l2":
            w = w * (1 - eta * reg) - eta * g
        else:
            w = w - eta * g
            if penalty == "l1":
                w = np.sign(w) * np.maximum(np.abs(w) - eta * reg, 0)
    return w


def test_descent_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(size=300) > 0).astype(float)
    df = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "features array<double>, label double")
    configs = [{"step": 1.0}, {"step": 0.5, "penalty": "l2", "reg": 0.1}, {"step": 1.0, "penalty": "l1", "reg": 0.05}]
    runs = gradient_descent_many(df.repartition(3), "features", "label", configs, "logistic", 7, record_at=[3, 7])
    for cfg, run in zip(configs, runs):
        for t in (3, 7):
            want = _numpy_gd(x, y, "logistic", cfg["step"], cfg.get("penalty"), cfg.get("reg", 0.0), t)
            assert np.allclose(run["weights"][t], want, atol=1e-10)
    single = gradient_descent(df, "features", "label", "squared", 5, 0.1)
    assert np.allclose(single["weights"], _numpy_gd(x, y, "squared", 0.1, None, 0.0, 5), atol=1e-10)


def test_divergence_is_reported(spark):
    df = spark.createDataFrame([([1e200, 1.0], 1.0), ([2e200, -1.0], 0.0)], "features array<double>, label double")
    out = gradient_descent(df, "features", "label", "squared", 5, 10.0)
    assert out["diverged"]
