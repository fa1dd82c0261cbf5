"""keyflux: keyed event analytics on Spark DataFrames and Structured Streaming.

The library turns raw event feeds (JSON device readings, click logs, text
lines, user actions and keyed feeds) into typed tables, running per-key
aggregates, time and count windows, periodic reports, joins and rule
matches.  Every operator is a plain function over DataFrames; streaming
jobs use Spark's state store for what must survive a restart.
"""

__version__ = "0.1.0"
