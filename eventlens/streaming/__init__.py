"""Structured Streaming twins of the batch folds.

Each job reads a table folder as a file stream, runs one micro-batch per new
file (``availableNow`` runs everything present, then stops) and keeps its
progress in a checkpoint below ``spark.checkpoint.dir``. Sinks are written per
micro-batch id with dynamic partition overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it. Custom per-user state
(open trails, waiting journeys) uses ``applyInPandasWithState``.
"""
