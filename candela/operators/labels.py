"""Direction labels and the labelled training table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.config import FEATURE_COLUMNS, LABEL_THRESHOLD
from candela.functions.scalar import binary_direction, ternary_direction
from candela.operators.indicators import with_forward_return


def with_direction(bars: DataFrame, keys: Sequence[str], order: str,
                   threshold: float = LABEL_THRESHOLD) -> DataFrame:
    """Adds forward_return, label_ternary (1, -1, 0) and label (1, 0, NULL)."""
    out = with_forward_return(bars, keys, order)
    return out.withColumn("label_ternary", ternary_direction("forward_return", threshold)) \
              .withColumn("label", binary_direction("label_ternary"))


def labelled_rows(features_and_labels: DataFrame, keys: Sequence[str], order: str,
                  features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Rows with a binary label and every feature present: keys, features,
    close and label. Feature and label columns are computed in the same
    window pass, so no join is needed to align them."""
    kept = features_and_labels.filter(F.col("label").isNotNull())
    kept = kept.na.drop(subset=list(features))
    return kept.select(*keys, order, *features, "close", F.col("label").cast("int"))
