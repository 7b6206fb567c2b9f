"""Statistical and machine learning models of prices.

Spark handles all partitioning and shuffling. NumPy only processes inputs of bounded size: a batch of series, a
tile of tickers, or an aggregate whose size depends only on the date range.
"""
