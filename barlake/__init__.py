"""barlake: daily price-bar analytics on Spark.

The package turns raw daily bar feeds (open, high, low, close, volume per
ticker and session), intraday trade prints and bar corrections into market
statistics, time-series features and fitted models, written as DataFrame /
Spark SQL plans so that Catalyst and adaptive execution pick the physical
strategy.

Layout:
    functions  column expressions: strict date parsing, returns, labels, splits
    sources    readers and sinks: tables, CSV drops, Parquet / CSV / JDBC
    operators  DataFrame -> DataFrame building blocks
    plans      end-to-end jobs over a folder of tables
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
