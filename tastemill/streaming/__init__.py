"""Structured Streaming jobs over the arrival feed.

Each job is ``readStream -> foreachBatch`` with a checkpoint in the shared
folder. The batch function is idempotent: replaying an epoch after a crash
finds its rows already stored (by id) and redoes an unfinished version under
the same number, so the published result does not depend on micro-batch
sizes or restarts.
"""
