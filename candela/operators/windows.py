"""Row-based window primitives over keyed series.

A series is the rows sharing the partition keys, ordered by a time column;
offsets and frames count rows, not elapsed time, so gaps are skipped over.
All windows of a pipeline share one partitioning by the series keys, so the
data is shuffled once and every later window reuses that distribution.

Exponential averages are recursive, which window frames cannot express
directly. They are computed exactly as a segmented scan built from running
sums, see :func:`exp_smooth`.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest exponent of the per-segment weights q^-j; keeps them far below the
# double range (e^300 is about 1e130), and so bounds the segment length.
_SEGMENT_EXPONENT = 300.0


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: Sequence[str], order: str, n: int):
    """Frame of the current row and the ``n - 1`` rows before it."""
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def running(keys: Sequence[str], order: str):
    return series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)


def full_window(agg: Column, present: Column, keys: Sequence[str], order: str, n: int) -> Column:
    """``agg`` over the trailing n rows, NULL unless all n hold a value."""
    w = trailing(keys, order, n)
    return F.when(F.count(present).over(w) == n, agg.over(w))


def exp_smooth(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    specs: Mapping[str, tuple[str, float]],
    index_col: str,
    segment_rows: int | None = None,
) -> DataFrame:
    """Exponential averages ``e[0] = x[0]``, ``e[i] = (1 - a) e[i-1] + a x[i]``.

    ``specs`` maps output column -> (input column, a). ``index_col`` is the
    0-based position of each row among the rows where the inputs start
    (NULL before that); all specs of one call share it.

    Closed form: with ``q = 1 - a`` and ``u[0] = x[0]``, ``u[i] = a x[i]``,
    ``e[i] = sum_k q^(i-k) u[k]``. Rows are cut into segments of S rows so
    that ``q^-j`` (j the position inside the segment) stays finite; inside a
    segment ``local[i] = q^j * running_sum(u[k] q^-k)`` is the average
    restarted at zero. The true value adds the carry of earlier segments,
    ``e[i] = local[i] + q^(j+1) E``, where E, the value at the end of the
    previous segment, folds the segment-end locals: ``E = E' q^S + local_end``.
    Only the last row of each segment folds the ends so far; the rows after it
    look its value up. So the cost is linear in the series length up to millions
    of rows (one row in hundreds folds one value in hundreds), and nothing is truncated.
    ``segment_rows`` can shorten segments (tests use it to force carries).
    """
    if not specs:
        return df
    alphas = {name: float(a) for name, (_, a) in specs.items()}
    for name, a in alphas.items():
        if not 0.0 < a <= 1.0:
            raise ValueError(f"{name}: smoothing factor must be in (0, 1], got {a}")
    slopes = [-math.log(1.0 - a) for a in alphas.values() if a < 1.0]
    seg_len = max(1, int(_SEGMENT_EXPONENT / max(slopes))) if slopes else 1
    if segment_rows is not None:
        seg_len = min(seg_len, int(segment_rows))

    idx = F.col(index_col)
    seg = F.floor(idx / seg_len)
    out = df.withColumn("_seg", seg).withColumn("_j", idx - F.col("_seg") * seg_len)
    j = F.col("_j")
    in_segment = Window.partitionBy(*keys, "_seg").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    before = series_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)

    locals_: dict[str, Column] = {}
    for name, (src, a) in specs.items():
        x = F.col(src)
        if a >= 1.0:
            continue
        q = 1.0 - a
        u = F.when(idx == 0, x).otherwise(x * a)
        weighted = u * F.exp(j * F.lit(-math.log(q)))
        locals_[f"_local_{name}"] = F.pow(F.lit(q), j) * F.sum(weighted).over(in_segment)
    out = out.withColumns(locals_) if locals_ else out

    # Segment ends are a window partition of their own, so no other row pays for them.
    ends = Window.partitionBy(*keys, "_end").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("_end", j == seg_len - 1)
    carries: dict[str, Column] = {}
    for name, (_, a) in specs.items():
        if a < 1.0:
            q_seg = F.lit((1.0 - a) ** seg_len)
            so_far = F.collect_list(F.when(F.col("_end"), F.col(f"_local_{name}"))).over(ends)
            carries[f"_carry_{name}"] = F.when(F.col("_end"), F.aggregate(so_far, F.lit(0.0), lambda acc, v: acc * q_seg + v))
    out = out.withColumns(carries) if carries else out

    finals: dict[str, Column] = {}
    for name, (src, a) in specs.items():
        x = F.col(src)
        if a >= 1.0:
            finals[name] = F.when(idx.isNotNull(), x)
            continue
        carry = F.coalesce(F.last(f"_carry_{name}", ignorenulls=True).over(before), F.lit(0.0))
        value = F.col(f"_local_{name}") + F.when(F.col("_seg") > 0, F.pow(F.lit(1.0 - a), j + 1) * carry).otherwise(F.lit(0.0))
        finals[name] = F.when(idx.isNotNull(), value)
    out = out.withColumns(finals)
    return out.drop("_seg", "_j", "_end", *locals_.keys(), *carries.keys())
