"""Walk-forward classifiers: fit on each (series, fold)'s train rows and
score P(up) on its test rows.

All groups are fitted in one grouped job: each group's rows (bounded by the
series' time span, not by the data volume) go to one task, which fits every
named classifier on them. A classifier is any function of the type below:
logistic regression and naive Bayes are here, tree ensembles in ``trees``.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.config import ModelParams

PREDICTION_SCHEMA = (
    "venue string, pair string, fold int, model string, bar_start timestamp_ntz, "
    "label int, proba double, pred int"
)
GROUP = ("venue", "pair", "fold")

#: Takes features and 0/1 labels, both labels present, and returns a function
#: from features to the probability of label 1.
Classifier = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]]


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def newton(size: int, max_iter: int = 1000, tol: float = 1e-10) -> Generator[np.ndarray, tuple, np.ndarray]:
    """Newton's method for whoever can evaluate the loss: yields points, is sent
    (loss, gradient, second derivatives) there, and returns the minimum. A step
    that would raise the loss is halved."""
    w = np.zeros(size)
    loss, grad, hess = yield w
    for _ in range(max_iter):
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        new = yield w - step
        while new[0] > loss + 1e-12 * (1.0 + loss) and np.max(np.abs(step)) >= tol:
            step = step / 2.0
            new = yield w - step
        w, (loss, grad, hess) = w - step, new
        if np.max(np.abs(step)) < tol:
            break
    return w


def log_loss(xb: np.ndarray, y: np.ndarray, w: np.ndarray) -> tuple:
    """Summed log-loss of sigmoid(xb w) with its first and second derivatives; sums over disjoint rows add up."""
    z = xb @ w
    p = sigmoid(z)
    return (np.logaddexp(0.0, z) - y * z).sum(), xb.T @ (p - y), (xb * (p * (1.0 - p))[:, None]).T @ xb


def penalised(parts: tuple, w: np.ndarray, strength: float = 1.0) -> tuple:
    """``strength`` times the log-loss plus half the squared weights; the last, the intercept, is free."""
    loss, grad, hess = parts
    free = np.append(w[:-1], 0.0)
    return 0.5 * free @ free + strength * loss, strength * grad + free, strength * hess + np.diag(np.append(np.ones(len(w) - 1), 0.0))


def fit_logistic(x: np.ndarray, y: np.ndarray, max_iter: int = 1000, tol: float = 1e-10,
                 strength: float = 1.0) -> np.ndarray:
    """Weights (last entry the intercept) minimising
    0.5 |w|^2 + strength * sum log-loss(sigmoid(x w + b), y); the intercept is
    not penalised."""
    xb = np.hstack([x, np.ones((len(x), 1))])
    search = newton(xb.shape[1], max_iter, tol)
    w = next(search)
    while True:
        try:
            w = search.send(penalised(log_loss(xb, y, w), w, strength))
        except StopIteration as end:
            return end.value


def logistic(max_iter: int = 1000, strength: float = 1.0) -> Classifier:
    def fit(x: np.ndarray, y: np.ndarray):
        w = fit_logistic(x, y, max_iter, strength=strength)
        return lambda rows: sigmoid(rows @ w[:-1] + w[-1])
    return fit


def on_columns(fit: Classifier, columns: Sequence[int]) -> Classifier:
    """``fit`` on some of the features only, given by their places."""
    def fit_some(x: np.ndarray, y: np.ndarray):
        score = fit(x[:, columns], y)
        return lambda rows: score(rows[:, columns])
    return fit_some


def naive_bayes(x: np.ndarray, y: np.ndarray):
    """Independent normal features per label; variances are raised by 1e-9."""
    parts = [(np.log((y == k).mean()), x[y == k].mean(0), x[y == k].var(0) + 1e-9) for k in (0, 1)]

    def score(rows: np.ndarray) -> np.ndarray:
        s0, s1 = (share - 0.5 * (np.log(v) + (rows - m) ** 2 / v).sum(1) for share, m, v in parts)
        return sigmoid(s1 - s0)
    return score


def grouped_predictions(scaled: DataFrame, features: Sequence[str],
                        classifiers: Mapping[str, Classifier]) -> DataFrame:
    """One row per test row of every (series, fold) group and named classifier.
    A group whose train labels are all equal gets that label from all of them.
    Rows are fitted in time order, so that a classifier which draws from them by
    a fixed seed gives the same scores in every run."""
    feats = list(features)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bar_start")
        train = pdf[pdf["role"] == "train"]
        test = pdf[pdf["role"] == "test"]
        x, y = train[feats].to_numpy(dtype=float), train["label"].to_numpy(dtype=float)
        rows = test[feats].to_numpy(dtype=float)
        parts = []
        for name, fit in classifiers.items():
            if len(test) == 0 or len(train) == 0 or y.min() == y.max():
                proba = np.full(len(test), float(y[0]) if len(train) else 0.5)
            else:
                proba = fit(x, y)(rows)
            parts.append(pd.DataFrame({
                "venue": test["venue"], "pair": test["pair"], "fold": test["fold"].astype("int32"),
                "model": name, "bar_start": test["bar_start"], "label": test["label"].astype("int32"),
                "proba": proba, "pred": (proba >= 0.5).astype("int32"),
            }))
        return pd.concat(parts)

    cols = [*GROUP, "bar_start", "role", *feats, "label"]
    return scaled.select(*cols).groupBy(*GROUP).applyInPandas(per_group, PREDICTION_SCHEMA)


def logistic_predictions(scaled: DataFrame, features: Sequence[str],
                         params: ModelParams = ModelParams(),
                         name: str = "LogisticRegression") -> DataFrame:
    """One row per test row of every (series, fold) group."""
    return grouped_predictions(scaled, features, {name: logistic(params.logistic_max_iter)})


def fitted_logistic(train: DataFrame, keys: Sequence[str], features: Sequence[str],
                    params: ModelParams = ModelParams()) -> DataFrame:
    """One logistic regression per group of unscaled train rows, as a table:
    keys, train_rows, weights (last the intercept) and the means and deviations
    that scale the features. Where all labels are equal, the intercept is infinite."""
    feats, max_iter = list(features), params.logistic_max_iter
    types = dict(train.dtypes)

    def per_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = pdf[feats].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)
        means = x.mean(0)
        deviations = np.where(x.min(0) == x.max(0), 1.0, x.std(0))
        if y.min() == y.max():
            weights = np.append(np.zeros(len(feats)), np.inf if y[0] else -np.inf)
        else:
            weights = fit_logistic((x - means) / deviations, y, max_iter)
        return pd.DataFrame([[*key, len(pdf), weights, means, deviations]])

    schema = ", ".join([*[f"{k} {types[k]}" for k in keys], "train_rows long", "weights array<double>",
                        "means array<double>", "deviations array<double>"])
    return train.select(*keys, *feats, "label").groupBy(*keys).applyInPandas(per_group, schema)


def logistic_probability(features: Sequence[str]) -> Column:
    """Probability of label 1 for rows that carry the columns of ``fitted_logistic``;
    NULL if a feature is."""
    z = F.element_at("weights", -1)
    for i, name in enumerate(features):
        z = z + F.col("weights")[i] * (F.col(name) - F.col("means")[i]) / F.col("deviations")[i]
    return 1.0 / (1.0 + F.exp(-z))
