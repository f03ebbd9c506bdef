"""eventlens: event-time analytics on Spark DataFrames and streams.

Jobs read the shop's event tables (clicks, logins, orders, payments, user
actions and raw text lines) and compute windowed counts, rankings, running
aggregates, stream joins, payment reconciliation, late-data handling and
sequence patterns, in batch and as Structured Streaming queries.
"""

__version__ = "0.1.0"
