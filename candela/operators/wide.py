"""The wide export: header rules, null profile, duplicates and reshaping.

A wide export has one row per hour (``open_dt`` text) and five columns per
pair named ``<base><quote>_<field>``, the quote being the four characters
before the ``_``. Reshaping turns each row into one row per pair with an
``inline`` generator, which runs inside the scan's stage.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("open", "high", "low", "close", "volume")
TIME_COLUMN = "open_dt"
TIME_TARGET = "datetime"
QUOTE_LENGTH = 4
HOUR_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_NAME = re.compile(r"([a-z0-9]+)_([a-z]+)")


class MalformedHeader(ValueError):
    """A wide-export column name breaks the naming rules or collides."""


@dataclass(frozen=True)
class WideColumn:
    position: int
    source: str
    target: str
    symbol: str | None
    field: str | None


def rename_column(name: str, quote_length: int = QUOTE_LENGTH) -> tuple[str, str, str]:
    """``velausdt_open`` -> (``open-VELA``, ``VELA``, ``open``)."""
    parts = _NAME.fullmatch(name)
    if parts is None:
        raise MalformedHeader(f"{name!r} is not <pair>_<field>")
    symbol = parts[1][:-quote_length].upper()
    return f"{parts[2]}-{symbol}", symbol, parts[2]


def column_map(columns: list[str], quote_length: int = QUOTE_LENGTH) -> list[WideColumn]:
    """Long-form names of every column, in file order."""
    out = []
    for i, name in enumerate(columns, start=1):
        if name == TIME_COLUMN:
            out.append(WideColumn(i, name, TIME_TARGET, None, None))
        else:
            target, symbol, field = rename_column(name, quote_length)
            out.append(WideColumn(i, name, target, symbol, field))
    return out


def validate_header(columns: list[str], quote_length: int = QUOTE_LENGTH) -> dict[str, dict[str, str]]:
    """Checks the header; returns {symbol: {field: source column}}.

    The first column must be ``open_dt``; every other name is lower-case
    ``<base><quote>_<field>`` with a non-empty base, a known field, and each
    pair carries all five fields. Malformed or colliding names raise.
    """
    if not columns or columns[0] != TIME_COLUMN:
        raise MalformedHeader(f"first column must be {TIME_COLUMN!r}")
    pairs: dict[str, dict[str, str]] = {}
    targets: set[str] = set()
    for name in columns[1:]:
        m = _NAME.fullmatch(name)
        if not m or len(m.group(1)) <= quote_length or m.group(2) not in FIELDS:
            raise MalformedHeader(f"malformed column name {name!r}")
        target, symbol, field = rename_column(name, quote_length)
        if target in targets or target == TIME_TARGET:
            raise MalformedHeader(f"column {name!r} collides on {target!r}")
        targets.add(target)
        pairs.setdefault(symbol, {})[field] = name
    for symbol, fields in pairs.items():
        missing = [f for f in FIELDS if f not in fields]
        if missing:
            raise MalformedHeader(f"pair {symbol} lacks {', '.join(missing)}")
    return pairs


# The charting tool's own CSV layout: first column ``OpenDt``, then
# ``<BASE><QUOTE>-<field>`` such as ``BTCUSDT-open``.
CSV_TIME_COLUMN = "OpenDt"
_CSV_NAME = re.compile(r"([A-Z0-9]+)-([a-z]+)")


def canonical_csv_names(columns: list[str], quote_length: int = QUOTE_LENGTH) -> list[str]:
    """Names of a CSV export's columns in the canonical layout:
    ``OpenDt`` -> ``open_dt`` and ``BTCUSDT-open`` -> ``btcusdt_open``.

    The CSV rule splits each name at its ``-``, takes the field after it and
    the pair before it (base followed by a ``quote_length`` quote). Names
    that break the rule raise; collisions are left to :func:`validate_header`.
    """
    if not columns or columns[0] != CSV_TIME_COLUMN:
        raise MalformedHeader(f"first column must be {CSV_TIME_COLUMN!r}")
    out = [TIME_COLUMN]
    for name in columns[1:]:
        m = _CSV_NAME.fullmatch(name)
        if not m or len(m.group(1)) <= quote_length or m.group(2) not in FIELDS:
            raise MalformedHeader(f"malformed column name {name!r}")
        out.append(f"{m.group(1).lower()}_{m.group(2)}")
    return out


def null_profile(wide: DataFrame) -> DataFrame:
    """Per column: present and missing counts, the row count, and whether any
    cell of the table is missing. One aggregate pass, then an unpivot."""
    cols = wide.columns
    counts = wide.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    least = F.least(*[F.col(f"_n{i}") for i in range(len(cols))]) if len(cols) > 1 \
        else F.col("_n0")
    stacked = counts.select(
        "_total",
        (least < F.col("_total")).alias("any_null_in_table"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"))
            for i, c in enumerate(cols)
        ])),
    )
    return stacked.select(
        "column_name",
        F.col("non_null").cast("bigint"),
        (F.col("_total") - F.col("non_null")).cast("bigint").alias("null_count"),
        F.col("_total").cast("bigint").alias("total_rows"),
        "any_null_in_table",
    )


def row_digest(wide: DataFrame) -> Column:
    """A short text that is equal for equal rows; -0.0 equals 0.0."""
    cells = [F.col(f"`{name}`") + 0.0 if kind == "double" else F.col(f"`{name}`") for name, kind in wide.dtypes]
    return F.md5(F.to_json(F.struct(*[c.alias(name) for c, name in zip(cells, wide.columns)])))


def duplicate_hours(wide: DataFrame) -> DataFrame:
    """open_dt values stored more than once, with distinct versions."""
    versions = wide.groupBy(TIME_COLUMN, row_digest(wide).alias("_row")).agg(F.count(F.lit(1)).alias("_c"))
    per_hour = versions.groupBy(TIME_COLUMN).agg(
        F.sum("_c").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
    )
    return per_hour.filter(F.col("copies") >= 2).withColumn(
        "conflicting", F.col("distinct_versions") > 1)


def parsed_hour(text: str = TIME_COLUMN):
    """The hour parsed from exact 'YYYY-MM-DD HH:MM:SS' text, else NULL."""
    c = F.col(text)
    return F.when(c.rlike(HOUR_PATTERN), F.expr(f"try_cast({text} AS TIMESTAMP_NTZ)"))


def split_rows(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with a reason).

    Exact repeats count once; an hour whose copies differ in any cell, and
    rows whose hour does not parse, go to quarantine. Whole rows are shuffled
    once, by hour, with repeats already merged; only quarantined ones are read again.
    """
    cols = [F.col(f"`{c}`") for c in wide.columns]
    tagged = wide.withColumns({"datetime": parsed_hour(), "_row": row_digest(wide)})
    # Unparseable texts never meet: very many rows can share one, such as an empty text.
    hours = tagged.filter(F.col("datetime").isNotNull()).groupBy("datetime").agg(
        F.any_value(F.struct(*cols)).alias("_cells"), F.min("_row").alias("_low"), F.max("_row").alias("_high"))
    good = hours.filter(F.col("_low") == F.col("_high")).select("_cells.*", "datetime")
    conflicts = hours.filter(F.col("_low") < F.col("_high")).select("datetime")
    bad = tagged.filter(F.col("datetime").isNull()).withColumn("reason", F.lit("unparseable_hour")).unionByName(
        tagged.join(conflicts, "datetime", "left_semi").withColumn("reason", F.lit("conflicting_copies")))
    distinct = bad.groupBy("_row").agg(F.any_value(F.struct(*cols, "datetime", "reason")).alias("_cells"), F.count(F.lit(1)).alias("copies"))
    return good, distinct.select("_cells.*", "copies")


def to_long(rows: DataFrame, pairs: dict[str, dict[str, str]]) -> DataFrame:
    """One row per hour and pair; all-NULL cells stay."""
    structs = [
        F.struct(F.lit(symbol).alias("symbol"),
                 *[F.col(f"`{fields[f]}`").cast("double").alias(f) for f in FIELDS])
        for symbol, fields in sorted(pairs.items())
    ]
    return rows.select("datetime", F.inline(F.array(*structs))).select(
        "symbol", "datetime", *FIELDS)
