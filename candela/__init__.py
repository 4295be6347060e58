"""candela: market time-series analytics on Spark.

Curates raw exchange candle feeds, resamples them into OHLCV bars, computes
technical indicators and direction labels, runs walk-forward model
validation and compares the fee-adjusted returns of trading signals with
simple baselines. Every stage is a DataFrame -> DataFrame function that runs
for all series at once, partitioned by series.
"""

__version__ = "0.1.0"
