"""eventlens: behaviour analytics and recommendations as PySpark DataFrame jobs.

Event logs go in; recommendation models, navigation hints and page-variant
decisions come out. Every operator is a function from DataFrames to a
DataFrame so that Catalyst plans the whole job; the streaming package holds
the Structured Streaming twins of the batch folds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
