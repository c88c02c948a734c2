"""cyclelens: calendar seasonality of daily prices around monthly option expirations.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions, so Catalyst plans the whole job and no row passes through
a Python worker. Each grouping, window and join is led by the series key
(``ticker`` by default), which is what lets the work spread over a cluster by
security.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
