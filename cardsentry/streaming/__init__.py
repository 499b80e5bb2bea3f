"""Structured Streaming jobs that keep stored results exact with late and out-of-order data.

Transactions can arrive weeks late and none may be dropped, so no watermark could ever evict state
from Spark's state store. These jobs keep their state in day-partitioned warehouse tables instead,
and each micro-batch reprocesses only the keys and days that it can affect.
"""
