"""barlake: market price-bar (OHLCV) analytics on Spark, in batch and Structured Streaming.

The library turns a topic of JSON bar messages, landed vendor history files and
intraday trades into typed daily bars and the analytics built on them: per-bar
price means and trends, monthly volumes, windowed volume statistics with surge
flags, resampled bars, data-quality reports and topic/consumer bookkeeping.

Every analytic is a plain ``DataFrame -> DataFrame`` function (see
:mod:`barlake.operators`), so the same code runs on a batch table or a stream.
:mod:`barlake.plans` wires them to the landed tables, and
:mod:`barlake.streaming` runs them as checkpointed streaming queries.
"""

__version__ = "0.1.0"
