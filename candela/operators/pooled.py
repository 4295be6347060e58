"""One logistic regression per period on the rows of all series together.

A period's model learns from everything known before it, so its rows are no
group that one task could hold. They stay where they are: each task sums the
loss with its first and second derivatives over its own rows, Spark adds the
sums up, and a Newton step follows from them. Periods are calendar units, so
their number, and with it all that reaches the driver, follows the time span
and not the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.models import log_loss, newton, penalised


def _scales(rows: DataFrame, known: str, features: Sequence[str], periods: Sequence) -> dict:
    """Rows, their sum of labels, means and deviations of everything known before each period.

    Each row is read once: the moments of single periods merge into those of longer spans.
    """
    arrays = {name: F.array(*[f(F.col(c)) for c in features]) for name, f in
              (("mean", F.avg), ("var", F.var_pop), ("low", F.min), ("high", F.max))}
    parts = rows.groupBy(known).agg(F.count("*").alias("n"), F.sum("label").alias("ones"), *[a.alias(n) for n, a in arrays.items()])
    parts = parts.orderBy(known).toPandas()
    scales = {}
    for period in periods:
        before = parts[parts[known] < period]
        if len(before):
            n = before["n"].to_numpy(float)[:, None]
            mean, var, low, high = (np.stack(before[c]) for c in arrays)
            middle = (n * mean).sum(0) / n.sum()
            spread = np.sqrt((n * (var + (mean - middle) ** 2)).sum(0) / n.sum())
            flat = low.min(0) == high.max(0)
            scales[period] = int(n.sum()), int(before["ones"].sum()), middle, np.where(flat | (spread == 0), 1.0, spread)
    return scales


def _summed_losses(rows: DataFrame, known: str, features: Sequence[str], scales: dict, points: dict) -> dict:
    """Log-loss and derivatives of each period's train rows at its point."""
    feats, size = list(features), len(features) + 1

    def task(batches):
        sums = {period: np.zeros(1 + size + size * size) for period in points}
        for batch in batches:
            x, y, since = batch[feats].to_numpy(float), batch["label"].to_numpy(float), batch[known].to_numpy()
            for period, w in points.items():
                own = since < period
                if own.any():
                    _, _, mean, deviation = scales[period]
                    xb = np.hstack([(x[own] - mean) / deviation, np.ones((own.sum(), 1))])
                    sums[period] += np.concatenate([np.ravel(part) for part in log_loss(xb, y[own], w)])
        yield pd.DataFrame({"period": list(sums), "sums": list(sums.values())})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"period": pdf["period"][:1], "sums": [np.sum(np.stack(pdf["sums"]), axis=0)]})

    schema = "period long, sums array<double>"
    total = rows.select(known, *feats, "label").mapInPandas(task, schema).groupBy("period").applyInPandas(add, schema)
    return {r.period: (r.sums[0], np.array(r.sums[1:1 + size]), np.array(r.sums[1 + size:]).reshape(size, size)) for r in total.collect()}


def fitted_by_period(rows: DataFrame, known: str, features: Sequence[str], periods: Sequence[int], max_iter: int = 100) -> DataFrame:
    """A model for each of ``periods`` that has train rows: those with ``known``,
    the number of the period in which a row's label was known, below the period's own.

    Returns period, train_rows, weights (last the intercept), means and deviations.
    Where all labels are equal, the intercept is infinite. ``rows`` is read
    once for every Newton step and should be stored.
    """
    scales = _scales(rows, known, features, periods)
    size = len(features) + 1
    found = {p: np.append(np.zeros(size - 1), np.inf if ones else -np.inf) for p, (n, ones, *_) in scales.items() if ones in (0, n)}
    searches = {p: newton(size, max_iter) for p in scales if p not in found}
    points = {p: next(search) for p, search in searches.items()}
    while points:
        for period, parts in _summed_losses(rows, known, features, scales, points).items():
            try:
                points[period] = searches[period].send(penalised(parts, points[period]))
            except StopIteration as end:
                found[period] = end.value
                del points[period]
    table = [(p, scales[p][0], found[p].tolist(), scales[p][2].tolist(), scales[p][3].tolist()) for p in sorted(found)]
    return rows.sparkSession.createDataFrame(table, "period long, train_rows long, weights array<double>, means array<double>, deviations array<double>")
