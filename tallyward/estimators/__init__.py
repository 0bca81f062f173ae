"""Statistical estimators fitted to the feeds.

Spark first aggregates the rows to sufficient statistics, so fitting iterates over tables whose size depends on the
date range and the number of distinct codes, not on the number of orders.
"""
