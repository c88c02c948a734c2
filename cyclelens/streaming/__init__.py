"""Structured Streaming jobs: the bars table, the cycles table and served request metrics.

Each job reads its input with ``readStream`` and applies every micro-batch
with ``foreachBatch``. The per-batch action is idempotent (a maximum-version
merge, a bucket rewrite, or an overwrite of the batch's own output folder), so
a batch replayed after a restart from the checkpoint leaves the same result
and nothing is lost or applied twice.
"""
