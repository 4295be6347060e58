"""Feature groups and train-only scaling per series and fold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.config import BOUNDED_PREFIXES, LOG_PREFIXES
from candela.functions.scalar import signed_log1p


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def feature_group(name: str) -> str:
    """'bounded', 'log' or 'rest' by case-sensitive name prefix."""
    if name.startswith(BOUNDED_PREFIXES):
        return "bounded"
    if name.startswith(LOG_PREFIXES):
        return "log"
    return "rest"


def feature_groups(columns: Sequence[str]) -> dict[str, list[str]]:
    groups: dict[str, list[str]] = {"bounded": [], "log": [], "rest": []}
    for c in columns:
        groups[feature_group(c)].append(c)
    return groups


def standard_scaled(folds: DataFrame, group_keys: Sequence[str], features: Sequence[str],
                    role_col: str = "role") -> DataFrame:
    """(x - mean) / sd with mean and population sd of the group's train rows
    (sd 0 divides by 1). Statistics are window aggregates over the group
    partition, so rows are never joined back to a statistics table."""
    whole = Window.partitionBy(*group_keys)
    train = F.col(role_col) == "train"
    stats = {}
    for c in features:
        stats[f"_mu_{c}"] = F.avg(F.when(train, F.col(c))).over(whole)
        stats[f"_sd_{c}"] = F.stddev_pop(F.when(train, F.col(c))).over(whole)
    out = folds.withColumns(stats)
    scaled = {}
    for c in features:
        sd = F.col(f"_sd_{c}")
        divisor = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        scaled[c] = (F.col(c) - F.col(f"_mu_{c}")) / divisor
    return out.withColumns(scaled).drop(*stats.keys())


def group_scaled(folds: DataFrame, group_keys: Sequence[str], features: Sequence[str],
                 role_col: str = "role", log_fn=signed_log1p) -> DataFrame:
    """Bounded columns pass through, log columns get ``log_fn`` then z-scores,
    the rest z-scores; columns outside the groups are dropped."""
    groups = feature_groups(features)
    out = folds.withColumns({c: log_fn(F.col(c)) for c in groups["log"]})
    return standard_scaled(out, group_keys, groups["log"] + groups["rest"], role_col)
